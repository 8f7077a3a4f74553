"""Column-expression helpers used across the operators (all JVM-side built-ins)."""
