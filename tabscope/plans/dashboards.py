"""Dashboard jobs: merge save histories into current documents; evaluate widgets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dashboards as dash
from ..session import new_job_dir
from ..sources import versioned
from ..sources.tables import read_table
from .roster import ORDER_KEY, roster


def _saves(spark, tables_dir):
    return read_table(spark, tables_dir, "dashboard_saves")


def dashboard_latest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current document per dashboard, written as the dashboards table (keyed by dash_id,
    full document kept) with the invalid saves in `quarantine/`."""
    saves = _saves(spark, tables_dir)
    out_dir = out_dir or new_job_dir(spark, "dashboard_latest")
    cur = dash.latest(saves)
    path = versioned.write_version(cur, f"{out_dir}/dashboards")
    dash.invalid_saves(saves).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(path).drop("doc")


def _widget_rows(spark, tables_dir):
    """Widgets of the current dashboards (a few per dashboard; collected as specs)."""
    ws = dash.widgets(dash.latest(_saves(spark, tables_dir)))
    return [r.asDict() for r in ws.orderBy("dash_id", "widget_pos").collect()]


def dashboard_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data of every widget of the current dashboards against the roster."""
    data, _ = dash.dashboard_data(roster(spark, tables_dir), _widget_rows(spark, tables_dir), ORDER_KEY)
    return data


def dashboard_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Evaluate every widget and store the chart data per widget, plus each widget's status."""
    return refresh(roster(spark, tables_dir), _widget_rows(spark, tables_dir), ORDER_KEY, out_dir or new_job_dir(spark, "dashboard_refresh"))


def refresh(df: DataFrame, rows: list[dict], order_by: str, out_dir: str) -> DataFrame:
    """Chart data of the widgets `rows` (dash_id, id, ...), stored under `out_dir`, each dashboard's rows together, with each widget's status.

    Dashboards may use the same widget id.
    """
    spark = df.sparkSession
    data, status = dash.dashboard_data(df, [row | {"id": str(place)} for place, row in enumerate(rows)], order_by)
    owners = spark.createDataFrame([(str(place), r["dash_id"], r["id"]) for place, r in enumerate(rows)], "place string, dash_id string, id string")
    named = lambda found: found.withColumnRenamed("widget_id", "place").join(F.broadcast(owners), "place").drop("place").withColumnRenamed("id", "widget_id")
    stored = named(data).select(*data.columns, "dash_id")
    # A folder for each dashboard would mean as many small files as there are dashboards.
    stored.repartition("dash_id").sortWithinPartitions("dash_id", "widget_id").write.mode("errorifexists").parquet(f"{out_dir}/chart_data")
    named(spark.createDataFrame(status, "widget_id string, status string, error string")) \
        .write.mode("errorifexists").parquet(f"{out_dir}/status")
    return spark.read.schema(stored.schema).parquet(f"{out_dir}/chart_data")
