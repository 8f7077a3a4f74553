"""Facts about a table for a language model, and calling a caller-supplied model.

The digest is a small table (section, rank, text) built from the profile: shape,
types, samples, the full description and the top insight cards. Models are
plain callables `list[str] -> list[str | None]`, applied to batches of prompts
in an Arrow-batched pandas UDF; a failed batch yields nulls.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import insights, profile

Model = Callable[[Sequence[str]], Sequence[str | None]]


def _fmt(c):
    return F.coalesce(c.cast("string"), F.lit("null"))


def digest(df: DataFrame, exclude: Iterable[str] = (), order_by: str | None = None, top_insights: int = 10) -> DataFrame:
    """(section, rank, text): shape, dtypes, samples, describe rows, top insights."""
    exclude = list(exclude)
    fields = [f for f in df.schema.fields if f.name not in exclude]
    prof = profile.column_profile(df, exclude, order_by)
    shape = df.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("shape").alias("section"), F.lit(1).alias("rank"),
        F.format_string("%d rows x %d columns", "n", F.lit(len(fields))).alias("text"))
    dtypes = prof.select(F.lit("dtypes").alias("section"), "position",
                         F.concat_ws(": ", "column", "dtype").alias("text")).withColumnRenamed("position", "rank")
    samples = prof.select(F.lit("samples").alias("section"), F.col("position").alias("rank"),
                          F.concat(F.col("column"), F.lit(": "), F.array_join("sample", ", ")).alias("text"))
    desc = profile.describe_all(df, exclude).join(prof.select("column", "position"), "column")
    describe = desc.select(F.lit("describe").alias("section"), F.col("position").alias("rank"), F.concat_ws(
        ", ", F.concat(F.col("column"), F.lit(":")),
        *[F.concat(F.lit(f"{k}="), _fmt(F.col(k))) for k in
          ("count", "unique", "top", "freq", "mean", "std", "min", "q25", "q50", "q75", "max")]).alias("text"))
    cards = insights.insight_report(df, exclude, order_by).where(F.col("rank") <= top_insights).select(
        F.lit("insights").alias("section"), "rank", F.concat_ws(": ", "title", "detail").alias("text"))
    out = shape
    for p in (dtypes, samples, describe, cards):
        out = out.unionByName(p.select("section", F.col("rank").cast("int").alias("rank"), "text"))
    return out


SECTION_ORDER = ("shape", "dtypes", "samples", "describe", "insights")


def digest_text(dig: DataFrame) -> DataFrame:
    """The digest as one text (one row), sections in a fixed order."""
    order = F.create_map(*[x for i, s in enumerate(SECTION_ORDER) for x in (F.lit(s), F.lit(i))])
    lines = F.array_sort(F.collect_list(F.struct(order[F.col("section")].alias("o"), "rank",
                                                 F.concat(F.upper("section"), F.lit(" | "), "text").alias("t"))))
    return dig.agg(F.array_join(F.transform(lines, lambda s: s["t"]), "\n").alias("digest"))


def apply_model(df: DataFrame, prompt_col: str, model: Model, out_col: str = "reply") -> DataFrame:
    """Adds the model's reply to each prompt (null where the model fails)."""
    @F.pandas_udf("string")
    def call(prompts: pd.Series) -> pd.Series:
        try:
            return pd.Series(list(model(prompts.tolist())), dtype="object")
        except Exception:  # the model failed on this batch
            return pd.Series([None] * len(prompts), dtype="object")
    return df.withColumn(out_col, call(F.col(prompt_col)))


def outline_narrative(dig: DataFrame) -> DataFrame:
    """A plain-prose narrative written directly from the digest, used when no model is
    configured: the shape, then each of the top insight cards as a sentence."""
    sentences = F.when(F.col("section") == "shape", F.concat(F.lit("The table has "), F.col("text"), F.lit(".")))\
        .when(F.col("section") == "insights", F.concat(F.col("text"), F.lit(".")))
    order = F.when(F.col("section") == "shape", F.lit(0)).otherwise(F.lit(1))
    picked = dig.where(F.col("section").isin("shape", "insights"))
    return picked.agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct(order.alias("o"), "rank", sentences.alias("s")))),
        lambda x: x["s"]), " ").alias("narrative"))
