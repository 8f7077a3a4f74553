"""Personal-data detection and masking with JVM regular expressions.

Detection is one wide aggregation (a match count per column and pattern), so it
reads every row once whatever the number of columns. Masking is a row-local
projection of nested `regexp_replace` calls: no shuffle, streaming-safe.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import analysed_fields, col, is_string
from ..functions.numbers import round_even

# Personal-data patterns in detection and masking order: (type, regex, mask).
# \d is ASCII in Java regular expressions, as intended.
PII_PATTERNS: tuple[tuple[str, str, str], ...] = (
    ("email", r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}", "***@***.***"),
    ("phone", r"(?:\+?\d{1,3}[-.\s]?)?\(?\d{2,4}\)?[-.\s]?\d{3,4}[-.\s]?\d{3,4}", "***-***-****"),
    ("ssn", r"\b\d{3}-\d{2}-\d{4}\b", "***-**-****"),
    ("credit_card", r"\b(?:\d[ -]*?){13,19}\b", "****-****-****-****"),
    ("ip_address", r"\b(?:\d{1,3}\.){3}\d{1,3}\b", "***.***.***.***"),
)
PII_TYPES = tuple(t for t, _, _ in PII_PATTERNS)

# A character every match of the pattern contains: values without it are skipped
# before the (much slower) full regular expression runs.
_REQUIRED = {"email": "@"}


def may_match(v, pii_type: str):
    """A cheap test that is true for every value the pattern could match."""
    need = _REQUIRED.get(pii_type)
    return v.contains(need) if need else v.rlike("[0-9]")


def matches(v, pii_type: str, pattern: str):
    """`v` contains a match of the pattern (null for null)."""
    return F.when(may_match(v, pii_type), v.rlike(pattern)).otherwise(F.when(v.isNotNull(), F.lit(False)))
_BY_TYPE = {t: (p, m) for t, p, m in PII_PATTERNS}

DETECT_SCHEMA = "column string, pii_type string, n_values bigint, n_match bigint, match_pct double"


def match_counts(df: DataFrame, columns: Sequence[str], patterns=PII_PATTERNS) -> DataFrame:
    """(column, pii_type, n_values, n_match) for every column and pattern, in one scan."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column string, pii_type string, n_values bigint, n_match bigint")
    structs = []
    for c in columns:
        v = col(c)
        for t, p, _ in patterns:
            structs.append(F.struct(F.lit(c).alias("column"), F.lit(t).alias("pii_type"),
                                    F.count(v).alias("n_values"), F.count_if(matches(v, t, p)).alias("n_match")))
    return df.agg(F.array(*structs).alias("a")).select(F.inline("a"))


def flagged(counts: DataFrame, threshold: float = 0.1) -> DataFrame:
    share = F.col("n_match") / F.col("n_values")
    return counts.where((F.col("n_values") > 0) & (share > threshold)).select(
        "column", "pii_type", "n_values", "n_match", round_even(share * 100, 1).alias("match_pct"))


def detect(df: DataFrame, columns: Sequence[str] | None = None, exclude: Iterable[str] = (),
           threshold: float = 0.1, wide: DataFrame | None = None) -> DataFrame:
    """Columns where more than `threshold` of non-null values contain a pattern match.
    With `wide` (shared statistics holding match counts), no extra scan is made."""
    if wide is not None and columns is None:
        return flagged(wide.select(F.inline("pii")), threshold)
    if columns is None:
        columns = [f.name for f in analysed_fields(df, exclude) if is_string(f.dataType)]
    return flagged(match_counts(df, list(columns)), threshold)


def mask_expr(c, types: Sequence[str]):
    """`c` with each known type's matches masked, applied in the given order."""
    out = c
    for t in types:
        if t in _BY_TYPE:
            p, m = _BY_TYPE[t]
            out = F.when(may_match(out, t), F.regexp_replace(out, p, m)).otherwise(out)
    return out


def redact(df: DataFrame, mapping: Mapping[str, Sequence[str]]) -> DataFrame:
    """Mask matches in the mapped columns; unknown columns and types are skipped, nulls stay null."""
    changes = {c: mask_expr(col(c), ts) for c, ts in mapping.items()
               if c in df.columns and any(t in _BY_TYPE for t in ts)}
    return df.withColumns(changes) if changes else df


def auto_redact_plan(df: DataFrame, exclude: Iterable[str] = (), threshold: float = 0.1) -> dict[str, list[str]]:
    """Detect, then map each flagged column to its flagged types in pattern order.

    The detection result has at most (string columns × patterns) rows, so it is
    collected to build the masking projection.
    """
    rows = detect(df, exclude=exclude, threshold=threshold).select("column", "pii_type").collect()
    plan: dict[str, list[str]] = {}
    for r in rows:
        plan.setdefault(r["column"], []).append(r["pii_type"])
    return {c: [t for t in PII_TYPES if t in ts] for c, ts in plan.items()}
