"""Charts that model replies propose, evaluated on a whole table.

Equal proposals are one chart. All charts with the same columns share one grouped count,
so the work grows with the pairs of columns that are asked for, not with the replies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import as_double, as_text, clean, is_numeric
from ..functions.numbers import plain_decimal
from .quantiles import grouped_quantiles

_DATA = "x string, y string, label string, n bigint, y_mean double, y_min double, y_median double, y_max double"


def _member(chart: Column, name: str) -> tuple[Column, Column]:
    """A member of the chart as text, and whether it is missing, null or empty."""
    value = F.variant_get(chart, f"$.{name}", "variant")
    kind = F.schema_of_variant(value)
    text = F.when(kind == "STRING", F.variant_get(value, "$", "string")).otherwise(F.to_json(value))
    absent = value.isNull() | (kind == "VOID") | ((kind == "STRING") & (text == ""))
    return F.when(~absent, text), absent | (kind == "STRING")


def proposals(replies: DataFrame, columns: list[str]) -> DataFrame:
    """(reply_id, type, x, y, title, chart_id, reason) for replies with a chart.

    chart_id is the smallest reply with the same chart; reason says why one can't be drawn.
    """
    chart = F.parse_json("chart")
    (kind, _), (x, x_text), (y, y_text), (title, _) = (_member(chart, n) for n in ("type", "x", "y", "title"))
    known = F.array(*map(F.lit, columns)) if columns else F.array().cast("array<string>")
    reason = (F.when(~F.schema_of_variant(chart).startswith("OBJECT"), "not an object")
              .when(x.isNull(), "no x").when(~x_text | ~F.array_contains(known, x), "x is not a column")
              .when(y.isNotNull() & (~y_text | ~F.array_contains(known, y)), "y is not a column"))
    found = replies.where("chart is not null").select(
        "reply_id", F.coalesce(kind, F.lit("bar")).alias("type"), x.alias("x"), y.alias("y"), title.alias("title"), reason.alias("reason"))
    key = [F.col("type"), F.col("x"), F.coalesce("y", F.lit("")).alias("y_name")]
    charts = found.where("reason is null").groupBy(*key).agg(F.min("reply_id").alias("chart_id"))
    named = found.withColumn("y_name", F.when(F.col("reason").isNull(), F.coalesce("y", F.lit(""))))
    return named.join(charts, ["type", "x", "y_name"], "left").select("reply_id", "type", "x", "y", "title", "chart_id", "reason")


def _label(df: DataFrame, name: str) -> Column:
    kind = df.schema[name].dataType
    return plain_decimal(as_double(name, kind)) if isinstance(kind, (T.DoubleType, T.FloatType)) else as_text(name, kind)


def pair_data(df: DataFrame, pairs: list[tuple[str, str | None]]) -> DataFrame:
    """Per pair of columns and distinct x: the rows with both values, and a summary of a numeric y."""
    if not pairs:
        return df.sparkSession.createDataFrame([], _DATA)

    def point(i: int, x: str, y: str | None) -> Column:
        there = F.lit(True) if y is None else clean(y, df.schema[y].dataType).isNotNull()
        number = as_double(y, df.schema[y].dataType) if y is not None and is_numeric(df.schema[y].dataType) else F.lit(None).cast("double")
        return F.struct(F.lit(i).alias("pair"), F.when(there, _label(df, x)).alias("label"), number.alias("value"))

    points = df.select(F.inline(F.array(*[point(i, x, y) for i, (x, y) in enumerate(pairs)]))).where("label is not null")
    data = points.groupBy("pair", "label").agg(
        F.count("*").alias("n"), F.avg("value").alias("y_mean"), F.min("value").alias("y_min"), F.max("value").alias("y_max"))
    medians = grouped_quantiles(points.select(F.struct("pair", "label").alias("at"), "value"), "at", "value", [0.5]).select(
        "at.pair", "at.label", F.col("q")[0].alias("y_median"))
    names = df.sparkSession.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pairs)], "pair int, x string, y string")
    return names.join(data, "pair").join(medians, ["pair", "label"], "left").select(
        "x", "y", "label", "n", "y_mean", "y_min", "y_median", "y_max")


def chart_data(df: DataFrame, found: DataFrame) -> DataFrame:
    """(chart_id, type, x, y, label, n, y_mean, y_min, y_median, y_max) of every chart in `found` (from `proposals`)."""
    charts = found.where("chart_id = reply_id").select("chart_id", "type", "x", "y")
    # at most one pair for any two columns of the table
    pairs = sorted(((r.x, r.y) for r in charts.select("x", "y").distinct().collect()), key=lambda p: (p[0], p[1] or ""))
    data = pair_data(df, pairs).withColumnsRenamed({"x": "px", "y": "py"})
    return charts.join(data, (F.col("x") == F.col("px")) & F.col("y").eqNullSafe(F.col("py"))).drop("px", "py")
