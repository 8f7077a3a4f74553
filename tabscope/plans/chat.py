"""Jobs over logged model replies about the roster: extraction and safe execution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import replies, reply_charts
from ..session import materialize, new_job_dir
from ..sources.tables import read_table
from .roster import roster


def _replies(spark, tables_dir):
    return read_table(spark, tables_dir, "chat_replies")


def extract_json_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replies.extract_replies(_replies(spark, tables_dir))


def answer_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of each proposed query run read-only against the roster as `data`."""
    ex = replies.extract_replies(_replies(spark, tables_dir)).where(F.col("code").isNotNull())
    runs = replies.run_queries(spark, roster(spark, tables_dir, spread_out=False), ex.select("code"))
    return ex.join(runs, "code").select("reply_id", "status", "n_rows", "scalar")


def chat_answer_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every reply, run its query, and record answer, outcome and result size.

    Writes `results/` (up to 50 rows per ok reply, as JSON) and `errors/`
    (the message of each failed query) under `out_dir`.
    """
    ex = replies.extract_replies(_replies(spark, tables_dir))
    runs = replies.run_queries(spark, roster(spark, tables_dir, spread_out=False), ex.select("code"))
    joined = ex.join(runs, "code", "left")
    out_dir = out_dir or new_job_dir(spark, "chat_answer_run")
    joined.where(F.col("status") == "ok").select("reply_id", F.posexplode("rows").alias("row", "json")) \
        .write.mode("errorifexists").parquet(f"{out_dir}/results")
    joined.where(F.col("status") == "error").select("reply_id", "code", "error") \
        .write.mode("errorifexists").parquet(f"{out_dir}/errors")
    return joined.select(
        "reply_id", "parsed", "answer", "code",
        F.when(F.col("code").isNull(), F.lit("no_code")).otherwise(F.col("status")).alias("status"),
        F.when(F.col("status") == "ok", F.col("n_rows")).cast("int").alias("n_rows"))


def chat_chart_data(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Data of every chart that replies propose, evaluated on the whole roster.

    Writes `data/`, `links/` (each reply's chart and title) and `undrawable/` (with the
    reason) under `out_dir`.
    """
    df = roster(spark, tables_dir)
    # the extraction is a large expression, so its result is fixed before it is taken apart
    charts = materialize(replies.extract_replies(_replies(spark, tables_dir)).select("reply_id", "chart"))
    found = materialize(reply_charts.proposals(charts, df.columns))
    out_dir = out_dir or new_job_dir(spark, "chat_chart_data")
    found.where("reason is null").select("reply_id", "chart_id", "title").write.mode("errorifexists").parquet(f"{out_dir}/links")
    found.where("reason is not null").select("reply_id", "type", "x", "y", "title", "reason") \
        .write.mode("errorifexists").parquet(f"{out_dir}/undrawable")
    reply_charts.chart_data(df, found).write.mode("errorifexists").parquet(f"{out_dir}/data")
    return spark.read.parquet(f"{out_dir}/data")
