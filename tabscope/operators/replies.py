"""Model replies: pulling the JSON object out of free text, and running the query it
proposes against a table in a read-only way.

Extraction is pure Spark expressions over a column of replies (works on streams
too). Running proposed queries is inherently one Spark query per distinct SQL
text: texts are de-duplicated first, each distinct text runs once on the
cluster, and outcomes are joined back to every reply that proposed it.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import parse_strict
from ..functions.text import trim_unicode
from ..session import materialize, new_job_dir
from . import sqlops
from .readonly_sql import NotReadOnly, read_only_query


def _object(v) -> F.Column:
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def extract_json(reply) -> F.Column:
    """A struct (parsed, answer, code, chart) from one raw reply column.

    Trims white space and a code fence (``` or ```json), parses strict JSON and,
    failing an object, the span from the first '{' to the last '}'.
    """
    t = trim_unicode(reply)
    body = trim_unicode(F.regexp_replace(F.regexp_replace(t, r"^```(?:json)?\s*", ""), r"\s*```$", ""))
    v = F.coalesce(_object(parse_strict(body)),
                   _object(parse_strict(F.regexp_extract(body, r"(?s)\{.*\}", 0))))
    ans = F.variant_get(v, "$.answer", "variant")
    ans_type = F.schema_of_variant(ans)
    answer = F.when(v.isNull(), t).when(ans.isNull(), t) \
        .when(ans_type == "STRING", F.variant_get(ans, "$", "string")).otherwise(F.to_json(ans))
    code_v = F.variant_get(v, "$.code", "variant")
    code = F.when(F.schema_of_variant(code_v) == "STRING", F.variant_get(code_v, "$", "string"))
    chart_v = F.variant_get(v, "$.chart", "variant")
    chart = F.when(chart_v.isNotNull(), F.to_json(chart_v))
    return F.struct(
        (reply.isNotNull() & v.isNotNull()).alias("parsed"),
        F.when(reply.isNotNull(), answer).alias("answer"),
        code.alias("code"),
        chart.alias("chart"))


def extract_replies(replies: DataFrame, id_col: str = "reply_id", text_col: str = "reply") -> DataFrame:
    return replies.select(id_col, extract_json(F.col(text_col)).alias("e")).select(id_col, "e.*")


RUN_SCHEMA = "code string, status string, n_rows int, scalar string, error string, rows array<string>"


def run_queries(spark: SparkSession, table: DataFrame, codes: DataFrame, max_rows: int = 50,
                view: str = sqlops.VIEW, double_quoted_identifiers: bool = True, batch: int = 50) -> DataFrame:
    """(code, status, n_rows, scalar, error, rows) for each distinct non-null code.

    status is 'rejected' unless the code is one statement that only reads `view`
    (see `readonly_sql`; it is then never run), 'error' if planning or running it fails,
    else 'ok' with up to `max_rows` result rows kept as JSON. Generated queries usually quote
    names with double quotes, so by default those are read as identifiers while the queries
    run (the session setting is restored afterwards).

    The texts come in and the outcomes are written `batch` at a time, so the session never
    holds more than that.
    """
    sqlops.register(table, view)
    texts = materialize(codes.where(F.col("code").isNotNull()).select("code").distinct())
    folder = new_job_dir(spark, "query-runs")
    key = "spark.sql.ansi.doubleQuotedIdentifiers"
    before = spark.conf.get(key, None)
    if double_quoted_identifiers:
        spark.conf.set(key, "true")
    try:
        each = (row["code"] for row in texts.toLocalIterator())
        for part in itertools.count():
            outcomes = [_run(spark, code, max_rows, view) for code in itertools.islice(each, batch)]
            if part and not outcomes:
                break
            spark.createDataFrame(outcomes, RUN_SCHEMA).coalesce(1).write.parquet(f"{folder}/part={part}")
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
    return spark.read.schema(RUN_SCHEMA).parquet(folder).drop("part")


def _run(spark: SparkSession, code: str, max_rows: int, view: str) -> tuple:
    try:
        res = read_only_query(spark, code, view).limit(max_rows)
        # Names may repeat, so columns are taken by place; a repeated name gets its place added.
        names = [n if n not in res.columns[:i] else f"{n}_{i + 1}" for i, n in enumerate(res.columns)]
        res = res.toDF(*names)
        first = F.col(sqlops.quote_name(names[0])).cast("string") if names else F.lit(None)
        rows = res.select(F.to_json(F.struct("*")).alias("j"), first.alias("s")).collect()
        scalar = rows[0]["s"] if len(rows) == 1 and len(res.columns) == 1 else None
        return code, "ok", len(rows), scalar, None, [r["j"] for r in rows]
    except NotReadOnly as reason:
        return code, "rejected", None, None, str(reason), None
    except Exception as e:  # the query failed: record the error, keep going
        return code, "error", None, None, str(e).strip() or type(e).__name__, None
