"""Uploads with the same columns, stacked into one table for each such layout.

Two uploads share a layout if their headers hold the same names equally often, in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.uploads import null_token
from .upload_profile import column_types


def file_layouts(accepted: DataFrame, heads: DataFrame) -> DataFrame:
    """(file_id, layout_id, header, places) for every upload that adds records.

    layout_id is the smallest file_id with the layout, and its header sets the order of columns.
    places tells where the file has each of them, from 1; the n-th column of a repeated name
    meets the n-th one. An upload with the bytes of an earlier one in its layout is left out.
    """
    layout = heads.select("file_id", "header", F.sha2(F.to_json(F.struct(F.sort_array("header"))), 256).alias("layout"))
    first = layout.groupBy("layout").agg(F.min(F.struct("file_id", "header")).alias("first"))
    files = layout.join(first, "layout").select("file_id", F.col("first.file_id").alias("layout_id"), F.col("first.header").alias("shared"), "header")

    contents = files.join(accepted.select("file_id", F.sha2("content", 256).alias("bytes")), "file_id")
    kept = contents.groupBy("layout_id", "bytes").agg(F.min("file_id").alias("file_id")).select("file_id")

    def fields(header: str, place: str) -> DataFrame:
        copy = F.row_number().over(Window.partitionBy("file_id", "name").orderBy(place))
        return files.select("file_id", F.posexplode(header).alias(place, "name")).withColumn("copy", copy)

    met = fields("shared", "at").join(fields("header", "place"), ["file_id", "name", "copy"])
    places = met.groupBy("file_id").agg(F.sort_array(F.collect_list(F.struct("at", (F.col("place") + 1).alias("place")))).alias("met"))
    return files.join(kept, "file_id", "left_semi").join(places, "file_id").select(
        "file_id", "layout_id", F.col("shared").alias("header"), F.col("met.place").alias("places"))


def stacked_records(files: DataFrame, recs: DataFrame) -> DataFrame:
    """(layout_id, file_id, record, cells): every data record in its layout's order; missing fields and null tokens are null."""
    def cell(place):
        value = F.try_element_at("fields", place)
        return F.when(~null_token(value), value)

    return recs.where("record >= 1").join(files, "file_id").select(
        "layout_id", "file_id", F.col("record").cast("bigint").alias("record"), F.transform("places", cell).alias("cells"))


def layout_columns(files: DataFrame, stacked: DataFrame) -> DataFrame:
    """(layout_id, position, header, type): the narrowest type that a column's values fit in all its files.

    Whole numbers beyond 64 bits make their column double.
    """
    heads = files.where("file_id = layout_id").select("layout_id", F.posexplode("header").alias("at", "header")) \
        .select("layout_id", (F.col("at") + 1).alias("position"), "header")
    cells = stacked.select(F.col("layout_id").alias("file_id"), F.posexplode("cells").alias("at", "value")) \
        .select("file_id", (F.col("at") + 1).alias("position"), F.lit("").alias("header"), "value")
    types = column_types(cells).select(F.col("file_id").alias("layout_id"), "position", "type")
    long = cells.where(F.col("value").isNotNull() & F.col("value").try_cast("bigint").isNull()).groupBy(F.col("file_id").alias("layout_id"), "position").agg(F.lit(True).alias("long"))
    kind = F.when((F.col("type") == "bigint") & F.col("long").isNotNull(), "double").otherwise(F.coalesce("type", F.lit("double")))
    return heads.join(types, ["layout_id", "position"], "left").join(long, ["layout_id", "position"], "left").select(
        "layout_id", "position", "header", kind.alias("type"))
