"""What changed between two uploads of one file name.

Columns and records are compared as multisets. The n-th copy of a record meets the n-th
copy in the other version, so what is left over on either side was added or removed. All
windows stay within one file, whose size the screening limits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.uploads import base_name


def previous_versions(accepted: DataFrame) -> DataFrame:
    """(file_id, previous_id) for every upload whose name was uploaded before."""
    by_name = Window.partitionBy("name").orderBy("file_id")
    named = accepted.select("file_id", base_name(F.col("filename")).alias("name"))
    return named.select("file_id", F.lag("file_id").over(by_name).alias("previous_id")).where("previous_id is not null")


def compared_columns(pairs: DataFrame, heads: DataFrame) -> DataFrame:
    """Per pair: columns_added, columns_removed, and `shared`, the places of the columns that both have."""
    copy = F.row_number().over(Window.partitionBy("file_id", "header").orderBy("place"))
    fields = heads.select("file_id", F.posexplode("header").alias("place", "header")).withColumn("copy", copy)
    new = pairs.join(fields, "file_id").select("file_id", "header", "copy", F.col("place").alias("new"))
    old = pairs.join(fields.withColumnRenamed("file_id", "previous_id"), "previous_id").select(
        "file_id", "header", "copy", F.col("place").alias("old"))
    both = F.struct("new", "old")
    found = new.join(old, ["file_id", "header", "copy"], "full").groupBy("file_id").agg(
        F.count_if(F.col("old").isNull()).cast("int").alias("columns_added"),
        F.count_if(F.col("new").isNull()).cast("int").alias("columns_removed"),
        F.sort_array(F.collect_list(F.when(F.col("new").isNotNull() & F.col("old").isNotNull(), both))).alias("shared"))
    return pairs.join(found, "file_id", "left").select(
        "file_id", "previous_id", F.coalesce("columns_added", F.lit(0)).alias("columns_added"),
        F.coalesce("columns_removed", F.lit(0)).alias("columns_removed"),
        F.coalesce("shared", F.array().cast("array<struct<new:int,old:int>>")).alias("shared"))


def changed_records(columns: DataFrame, recs: DataFrame) -> DataFrame:
    """(file_id, change, record, fields): records added to or removed from the previous version.

    They are compared on the shared columns; without any, every record counts.
    """
    data = recs.where("record >= 1").select(F.col("file_id").alias("source"), "record", "fields")

    def side(change: str, file: str, place: str) -> DataFrame:
        values = F.transform("shared", lambda s: F.coalesce(F.try_element_at("fields", s[place] + 1), F.lit("")))
        return data.join(columns, F.col("source") == F.col(file)).select(
            "file_id", F.lit(change).alias("change"), "record", "fields",
            F.when(F.size("shared") == 0, F.array(F.lit(change))).otherwise(values).alias("values"))

    copy = F.row_number().over(Window.partitionBy("file_id", "values", "change").orderBy("record"))
    both = side("added", "file_id", "new").unionByName(side("removed", "previous_id", "old")).withColumn("copy", copy)
    alone = both.groupBy("file_id", "values", "copy").agg(
        F.count("*").alias("n"), *[F.first(c).alias(c) for c in ("change", "record", "fields")])
    return alone.where("n = 1").select("file_id", "change", "record", "fields")


def version_changes(columns: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per re-uploaded file: columns and records added and removed."""
    counts = changes.groupBy("file_id").agg(F.count_if(F.col("change") == "added").alias("rows_added"),
                                            F.count_if(F.col("change") == "removed").alias("rows_removed"))
    return columns.join(counts, "file_id", "left").select(
        "file_id", "previous_id", "columns_added", "columns_removed",
        F.coalesce("rows_added", F.lit(0)).alias("rows_added"), F.coalesce("rows_removed", F.lit(0)).alias("rows_removed"))
