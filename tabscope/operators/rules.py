"""Example user rules for the pluggable insight and chart hooks.

A user rule takes the table and returns cards (type, severity, column, title,
detail); a chart suggester takes the table and its column roles and returns
suggestions (id, type, x, y, title). These examples show the shape and are
useful on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import analysed_fields, col, is_string
from .consistency import folded


def inconsistent_spelling(exclude=()):
    """Card per text column whose values collide once case and outer spaces are ignored
    (e.g. 'Sales', 'sales ', 'SALES')."""
    def rule(df: DataFrame) -> DataFrame:
        fields = [f for f in analysed_fields(df, exclude) if is_string(f.dataType)]
        long = df.select(F.inline(F.array(*[F.struct(F.lit(f.name).alias("column"), col(f.name).alias("value"))
                                            for f in fields]))).where(F.col("value").isNotNull())
        distinct = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
        groups = distinct.groupBy("column", folded(F.col("value")).alias("norm")) \
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"))
        per_col = groups.where(F.col("variants") > 1).groupBy("column").agg(
            F.count(F.lit(1)).alias("groups"), F.sum("rows").alias("rows"))
        return per_col.select(
            F.lit("consistency").alias("type"), F.lit("warning").alias("severity"), "column",
            F.format_string("Inconsistent spelling in '%s'", "column").alias("title"),
            F.format_string("%d values are written several ways (%d rows)", "groups", "rows").alias("detail"))
    return rule


def category_share_chart(df: DataFrame, roles: DataFrame) -> DataFrame:
    """Suggest a pie chart of the first categorical column."""
    first = roles.where(F.col("role") == "categorical").orderBy("position").limit(1)
    return first.select(F.concat(F.lit("pie_"), "column").alias("id"), F.lit("pie").alias("type"),
                        F.col("column").alias("x"), F.lit(None).cast("string").alias("y"),
                        F.concat(F.lit("Share of rows by "), "column").alias("title"))
