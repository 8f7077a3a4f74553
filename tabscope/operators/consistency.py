"""Values that disagree: spellings of one word, and repeated entries of one thing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import clean, col, is_string
from ..functions.text import trim_unicode


def folded(value: Column) -> Column:
    """The value without outer white space and case."""
    return F.lower(trim_unicode(value))


def spellings(df: DataFrame) -> DataFrame:
    """(column, value, folded, n_rows) for text values that share their folded form with another spelling
    in the same column."""
    names = [f.name for f in df.schema.fields if is_string(f.dataType)]
    if not names:
        return df.sparkSession.createDataFrame([], "column string, value string, folded string, n_rows bigint")
    pairs = F.array(*[F.struct(F.lit(n).alias("column"), col(n).alias("value")) for n in names])
    counts = df.select(F.inline(pairs)).where("value is not null").groupBy("column", "value").agg(F.count("*").alias("n_rows"))
    counts = counts.withColumn("folded", folded(F.col("value")))
    alike = F.count("*").over(Window.partitionBy("column", "folded"))
    return counts.withColumn("alike", alike).where("alike > 1").select("column", "value", "folded", "n_rows")


def conflicts(df: DataFrame, key: str, order_by: str, changed_at: str) -> DataFrame:
    """(`key`, column, n_rows, n_values, latest_row) for every column in which rows of one key disagree.

    Null is a value of its own, and NaN is null. latest_row is the `order_by` of the row
    changed last, ties going to the larger one.
    """
    latest = df.groupBy(key).agg(F.count("*").alias("n_rows"), F.max(F.struct(changed_at, order_by))[order_by].alias("latest_row"))
    fields = [f for f in df.schema.fields if f.name not in (key, order_by, changed_at)]
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column"), clean(f.name, f.dataType).cast("string").alias("value")) for f in fields])
    values = df.select(key, F.inline(pairs)).groupBy(key, "column").agg(
        (F.count_distinct("value") + F.max(F.col("value").isNull().cast("long"))).alias("n_values"))
    return values.where("n_values > 1").join(latest, key).select(key, "column", "n_rows", "n_values", "latest_row")
