"""How far each column of a table determines each other one."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import analysed_fields, as_text
from ..session import materialize


def column_dependencies(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """(determinant, dependent, n_rows, n_values, n_kept, strength, baseline) for every ordered pair of columns.

    Only rows with a determinant count: n_rows of them, with n_values distinct ones. n_kept is
    the most rows that can stay if each determinant may go with one dependent value only, null
    being such a value and NaN being null. strength is their share: 1 where the determinant
    fixes the dependent. baseline is the share of the commonest dependent value, which needs no
    determinant; both are null without rows.

    A value that occurs once keeps one row whatever it goes with, so only values that repeat are
    counted in pairs. They are found by 128-bit digests; then a number stands for each.
    """
    fields = analysed_fields(df, exclude)
    names = [f.name for f in fields]
    schema = "determinant string, dependent string, n_rows bigint, n_values bigint, n_kept bigint, strength double, baseline double"
    if len(fields) < 2:
        return df.sparkSession.createDataFrame([], schema)
    texts = [as_text(f.name, f.dataType) for f in fields]
    digests = F.array(*[F.coalesce(F.unhex(F.md5(text)), F.lit(b"")) for text in texts])
    rows = df.select(F.monotonically_increasing_id().alias("row"), digests.alias("cells"))
    cells = rows.select("row", F.posexplode("cells").alias("i", "value"))
    # the first row of a value numbers it; missing values are -1
    number = F.when(F.length("value") == 0, -1).otherwise(F.min("row")).alias("a")
    repeated = materialize(cells.groupBy("i", "value").agg(F.count("*").alias("n"), number).where("n > 1 or a = -1"))
    met = materialize(_pairs(cells.join(repeated, ["i", "value"]).select("row", "i", "a")))
    both = met.unionByName(met.select(F.col("j").alias("i"), F.col("i").alias("j"), F.col("b").alias("a"), F.col("a").alias("b"), "n"))

    total, filled = df.agg(F.count("*"), F.array(*[F.count(text) for text in texts])).first()
    every = df.sparkSession.createDataFrame(
        [(i, j, names[i], names[j], n, total - n) for i, n in enumerate(filled) for j in range(len(names)) if i != j],
        "i int, j int, determinant string, dependent string, n_rows bigint, n_missing bigint")
    values = repeated.where("a >= 0").groupBy("i").agg(F.sum(F.col("n") - 1).alias("again"))
    more = both.where("a >= 0").groupBy("i", "j", "a").agg(F.max("n").alias("most")).groupBy("i", "j").agg(F.sum(F.col("most") - 1).alias("more"))
    # the commonest dependent values, less the rows in which the determinant is missing
    dependents = repeated.select(F.col("i").alias("j"), F.col("a").alias("b"), "n")
    highest = dependents.groupBy("j").agg(F.max("n").alias("highest"))
    likely = dependents.join(F.broadcast(highest), "j").join(F.broadcast(every.select("i", "j", "n_missing")), "j").where("n >= highest - n_missing")
    without = both.where("a = -1").select("i", "j", "b", F.col("n").alias("lost"))
    common = likely.join(without, ["i", "j", "b"], "left").groupBy("i", "j").agg(F.max(F.col("n") - F.coalesce("lost", F.lit(0))).alias("commonest"))

    found = every.join(values, "i", "left").join(more, ["i", "j"], "left").join(common, ["i", "j"], "left")
    n_values = F.col("n_rows") - F.coalesce("again", F.lit(0))
    found = found.withColumn("n_values", n_values).withColumn("n_kept", F.col("n_values") + F.coalesce("more", F.lit(0)))
    share = lambda n: F.when(F.col("n_rows") > 0, n / F.col("n_rows"))
    return found.select("determinant", "dependent", "n_rows", "n_values", "n_kept", share(F.col("n_kept")).alias("strength"),
                        share(F.greatest("commonest", F.lit(1))).alias("baseline"))


def _pairs(cells: DataFrame) -> DataFrame:
    """(i, j, a, b, n): how many rows have value a in column i and b in a later column j, if several do or one is missing."""
    rows = cells.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("i", "a"))).alias("cells"))
    # each cell with those behind it
    left = rows.select("cells", F.posexplode("cells").alias("place", "left"))
    pairs = left.select("left.i", "left.a", F.explode(F.slice("cells", F.col("place") + 2, F.size("cells"))).alias("right"))
    counts = pairs.groupBy("i", F.col("right.i").alias("j"), "a", F.col("right.a").alias("b")).agg(F.count("*").alias("n"))
    return counts.where("n > 1 or a = -1 or b = -1")
