"""Exact quantiles of groups of any size, by histograms that are refined where it matters.

Spark's exact `percentile` keeps every distinct value of a group in one task. Here the
values are only counted in bins at first, which Spark adds up before the shuffle. The bins
that hold a wanted rank are cut finer until they are small, and only then are their values
looked at. Every other value is read, but never moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Wanted bins up to this number are sent to all tasks; more are joined by a shuffle.
BROADCAST_BINS = 100_000


def _with_ranks(bins: DataFrame, within: list[str], ranks: list[Column]) -> DataFrame:
    """Those of `bins` (with `before` where their group starts) that hold a wanted rank, with the values before each."""
    earlier = Window.partitionBy(*within).orderBy("low").rowsBetween(Window.unboundedPreceding, -1)
    placed = bins.withColumn("before", F.col("before") + F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return placed.where(F.exists(F.array(*ranks), lambda r: (r >= F.col("before")) & (r < F.col("before") + F.col("n"))))


def grouped_quantiles(df: DataFrame, key: str, value: str, probs: Sequence[float], bin_rows: int = 100_000) -> DataFrame:
    """(key, q): the quantiles `probs` of each group's values, interpolated linearly at
    position p × (n − 1). Nulls and NaN are no values. A group without values has no row; null
    is a group. `bin_rows` is how many values of a bin may be sorted together.
    """
    rows = df.select(F.col(key).alias("k"), F.col(value).cast("double").alias("v")).where("v is not null and not isnan(v)")
    # The logarithm never falls as values rise, so bins are in the order of the values. That of the smallest double is over -746.
    size = F.when(F.col("v") == 0, 0).otherwise(F.floor((F.log(F.abs("v")) + 746) * 128))
    rows = rows.withColumn("bin", F.when(F.col("v") < 0, -size).otherwise(size))
    places = [F.lit(float(p)) * (F.col("total") - 1) for p in probs]
    ranks = [rank for place in places for rank in (F.floor(place), F.ceil(place))]
    counted = [F.count(F.lit(1)).alias("n"), F.min("v").alias("low"), F.max("v").alias("high")]

    bins = rows.groupBy("k", "bin").agg(*counted).withColumn("total", F.sum("n").over(Window.partitionBy("k")))
    wanted = _with_ranks(bins.withColumn("before", F.lit(0)), ["k"], ranks).cache()

    def inside(bins: DataFrame) -> DataFrame:
        named = bins.select(F.col("k").alias("of"), F.col("bin").alias("in"), "low", "high", "before", "total")
        return rows.join(F.broadcast(named) if few else named,
                         F.col("k").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("in")) & F.col("v").between(F.col("low"), F.col("high")))

    while True:
        large = F.col("n") > bin_rows
        several = F.col("low") < F.col("high")
        bins_in_all, rest = wanted.agg(F.count(F.lit(1)), F.count_if(large & several)).first()
        few = bins_in_all <= BROADCAST_BINS
        if not rest:
            break
        part = F.floor((F.col("v") - F.col("low")) / (F.col("high") - F.col("low")) * 1024)
        finer = inside(wanted.where(large & several)).groupBy("k", "bin", "before", "total", part.alias("part")).agg(*counted).drop("part")
        finer = finer.withColumn("start", F.col("before"))
        wanted = wanted.where(~(large & several)).unionByName(_with_ranks(finer, ["k", "bin", "start"], ranks).drop("start")).cache()

    known = wanted.where(~several).select("k", "total", "before", "n", F.array("low").alias("values"))
    opened = inside(wanted.where(several)).groupBy("k", "total", "before").agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("v")).alias("values"))
    within = lambda rank: (rank >= F.col("before")) & (rank < F.col("before") + F.col("n"))
    # A bin of one value holds it once, whatever its number.
    at = lambda rank: F.get("values", F.when(F.size("values") == 1, 0).otherwise(rank - F.col("before")).cast("int"))
    found = known.unionByName(opened).groupBy("k", "total").agg(*[F.max(F.when(within(rank), at(rank))).alias(f"v{i}") for i, rank in enumerate(ranks)])
    quantiles = []
    for i, place in enumerate(places):
        low, high = F.col(f"v{2 * i}"), F.col(f"v{2 * i + 1}")
        between = (F.ceil(place) - place) * low + (place - F.floor(place)) * high
        quantiles.append(F.when(low == high, low).otherwise(between))
    return found.select(F.col("k").alias(key), F.array(*quantiles).alias("q"))


def grouped_median(df: DataFrame, key: str, value: str) -> DataFrame:
    """(key, median) of every group; null for a group without values."""
    medians = grouped_quantiles(df, key, value, [0.5]).select(F.col(key).alias("mk"), F.col("q")[0].alias("median"))
    keys = df.select(F.col(key).alias("k")).distinct()
    return keys.join(medians, F.col("k").eqNullSafe(F.col("mk")), "left").select(F.col("k").alias(key), "median")
