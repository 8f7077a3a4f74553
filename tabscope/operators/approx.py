"""Profile statistics for very large tables with bounded memory per task.

Exact medians and distinct counts hold every distinct value of a column in one
place; these variants use Spark's sketches instead (a quantile summary with a
stated rank error, HyperLogLog++ for distinct counts) and stay exact where that
is cheap: counts, moments, extremes, null shares, low cardinalities and outlier
counts for the fences actually used.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import analysed_fields, as_double, is_numeric, type_name
from ..functions.numbers import round_even
from . import insights, profile

# Quantile summary accuracy: rank error at most n / ACCURACY (well inside 1% of n).
ACCURACY = 10_000


def numeric_summary(df: DataFrame, exclude: Iterable[str] = (), accuracy: int = ACCURACY) -> DataFrame:
    fields = [f for f in analysed_fields(df, exclude) if is_numeric(f.dataType)]
    if not fields:
        return df.sparkSession.createDataFrame([], "column string, count bigint, mean double, std double, min double, "
                                                   "max double, q25 double, q50 double, q75 double")
    structs = []
    for f in fields:
        v = as_double(f.name, f.dataType)
        q = F.percentile_approx(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
        structs.append(F.struct(
            F.lit(f.name).alias("column"), F.count(v).alias("count"),
            round_even(F.avg(v), 4).alias("mean"), round_even(F.stddev_samp(v), 4).alias("std"),
            F.min(v).alias("min"), F.max(v).alias("max"),
            q[0].alias("q25"), q[1].alias("q50"), q[2].alias("q75")))
    return df.agg(F.array(*structs).alias("a")).select(F.inline("a"))


def column_profile(df: DataFrame, exclude: Iterable[str] = (), rsd: float = 0.01,
                   exact_below: int = 40) -> DataFrame:
    """Exact null percentages and HyperLogLog++ distinct counts; columns whose estimate is
    at most `exact_below` are recounted exactly (a cheap pass: they have few values).

    The table is unpivoted to (position, value) and each column gets one sketch
    in a grouped aggregation, so the sketch buffers do not multiply with the
    column count inside one generated aggregate; Spark merges partial sketches.
    """
    fields = analysed_fields(df, exclude)
    spark = df.sparkSession
    long = profile.long_text(df, fields)
    rows = long.groupBy("position").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("value").isNull()).alias("nulls"),
        F.approx_count_distinct("value", rsd).alias("approx")).collect()
    by_pos = {r["position"]: r for r in rows}
    small = [f for i, f in enumerate(fields) if by_pos.get(i + 1) is None or by_pos[i + 1]["approx"] <= exact_below]
    exact = {}
    if small:
        exact = {r["column"]: r["distinct_count"]
                 for r in profile.column_stats(df, small, with_top=False).select("column", "distinct_count").collect()}
    out = []
    for i, f in enumerate(fields):
        r = by_pos.get(i + 1)
        n, nulls, est = (r["n"], r["nulls"], r["approx"]) if r else (0, 0, 0)
        null_pct = 0.0 if n == 0 else nulls * 100.0 / n
        out.append((f.name, i + 1, type_name(f.dataType), null_pct, int(exact.get(f.name, est))))
    res = spark.createDataFrame(out, "column string, position int, dtype string, null_raw double, approx_distinct bigint")
    return res.select("column", "position", "dtype", round_even(F.col("null_raw"), 1).alias("null_pct"), "approx_distinct")


def outliers(df: DataFrame, exclude: Iterable[str] = (), accuracy: int = ACCURACY) -> DataFrame:
    cards = insights.outliers(df, exclude, approx_accuracy=accuracy)
    return cards.select("column", "q1", "q3", "lower", "upper", "n_outliers", "pct", "severity")
