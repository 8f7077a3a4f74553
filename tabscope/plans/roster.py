"""Profiling and statistics jobs over the roster table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from ..operators import approx, browse, charts, cleaning, consistency, dependencies, insights, pii, profile, sqlops
from ..session import new_job_dir
from ..sources.tables import read_table

ORDER_KEY = "row_no"
EXCLUDE = (ORDER_KEY,)


def roster(spark: SparkSession, tables_dir: str, spread_out: bool = True) -> DataFrame:
    return read_table(spark, tables_dir, "roster", spread_out)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.column_profile(roster(spark, tables_dir), EXCLUDE, ORDER_KEY)


def column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.column_roles(roster(spark, tables_dir), EXCLUDE)


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.numeric_summary(roster(spark, tables_dir), EXCLUDE)


def categorical_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.categorical_summary(roster(spark, tables_dir), EXCLUDE)


def describe_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe_all(roster(spark, tables_dir), EXCLUDE)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.correlation_matrix(roster(spark, tables_dir), EXCLUDE)


def _stats(df):
    from ..functions.columns import analysed_fields
    return profile.column_stats(df, analysed_fields(df, EXCLUDE))


def insight_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.overview(roster(spark, tables_dir), EXCLUDE)


def insight_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.missing(_stats(roster(spark, tables_dir)))


def insight_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.outliers(roster(spark, tables_dir), EXCLUDE)


def insight_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.correlations(roster(spark, tables_dir), EXCLUDE)


def insight_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.skew(roster(spark, tables_dir), EXCLUDE)


def insight_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = roster(spark, tables_dir)
    return insights.cardinality(_stats(df), df, EXCLUDE)


def insight_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.duplicates(roster(spark, tables_dir), EXCLUDE)


def insight_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.constant(_stats(roster(spark, tables_dir)))


def insight_sparse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.sparse(_stats(roster(spark, tables_dir)))


def insight_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.insight_report(roster(spark, tables_dir), EXCLUDE, ORDER_KEY)


# ---- charts -------------------------------------------------------------------------------


def suggest_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = roster(spark, tables_dir)
    return charts.suggest_charts(df, profile.column_roles(df, EXCLUDE))


def chart_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.histogram(roster(spark, tables_dir), "salary", bins=20)


def chart_scatter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.scatter(roster(spark, tables_dir), "age", "salary", "dept", ORDER_KEY, limit=5000)


def chart_bar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.group_agg_topk(roster(spark, tables_dir), "dept", "age", ["mean"], k=20).select("rank", "x", "y")


def chart_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = roster(spark, tables_dir)
    return charts.box(df, [f.name for f in charts.first_numeric(df, EXCLUDE, 6)])


def chart_timeseries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.timeseries(roster(spark, tables_dir), "hired", "age", ORDER_KEY, limit=5000)


def chart_corr_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = roster(spark, tables_dir)
    return charts.correlation_heatmap(df, charts.first_numeric(df, EXCLUDE, 12))


def chart_pie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.pie(roster(spark, tables_dir), "dept", ORDER_KEY, limit=5000)


def chart_violin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.violin(roster(spark, tables_dir), "salary", points=50)


def chart_density2d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.density2d(roster(spark, tables_dir), "age", "salary", bins=20)


def group_agg_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.group_agg_topk(roster(spark, tables_dir), "dept", "salary",
                                 ["mean", "sum", "count", "median", "min", "max"], k=50)


# ---- browsing -----------------------------------------------------------------------------


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return browse.select_columns(roster(spark, tables_dir), ["salary", "dept", "Email", "nope", "age", "row_no"])


def sort_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return browse.sort_rows(roster(spark, tables_dir), "salary", ascending=False, order_by=ORDER_KEY,
                            keep=[ORDER_KEY, "salary"])


def paginate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return browse.paginate(roster(spark, tables_dir), page=3, per_page=500, order_by=ORDER_KEY, keep=[ORDER_KEY])


def head_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return browse.head_rows(roster(spark, tables_dir), 500, ORDER_KEY)


def raw_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return browse.raw_series(roster(spark, tables_dir), "dept", "salary", "remote", ORDER_KEY, limit=5000)


# ---- personal data ------------------------------------------------------------------------

REDACT_MAP = {
    "email": ["email"],
    "phone": ["phone"],
    "notes": ["email", "phone", "ssn", "credit_card", "ip_address"],
    "full_name": ["passport"],
    "nope": ["email"],
}


def pii_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pii.detect(roster(spark, tables_dir), exclude=EXCLUDE)


def pii_redact(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = pii.redact(roster(spark, tables_dir), REDACT_MAP)
    return df.select(ORDER_KEY, "full_name", "email", "phone", "notes")


def pii_auto_redact(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Detect personal data over all rows, then write a masked copy of the roster.

    Writes `redacted/` (the masked table, no unmasked samples anywhere) and
    `report/` (each redacted column with its masked types) under `out_dir`.
    """
    df = roster(spark, tables_dir)
    plan = pii.auto_redact_plan(df, exclude=EXCLUDE)
    out_dir = out_dir or new_job_dir(spark, "pii_auto_redact")
    pii.redact(df, plan).write.mode("errorifexists").parquet(f"{out_dir}/redacted")
    spark.createDataFrame([(c, ts) for c, ts in plan.items()], "column string, masked_types array<string>") \
        .write.mode("errorifexists").parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/redacted")


# ---- SQL ----------------------------------------------------------------------------------

SQL_QUERY_TEXT = ("SELECT dept, COUNT(*) AS n, AVG(age) AS avg_age, MAX(hours_week) AS max_hours "
                  "FROM data GROUP BY dept")


def sql_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sqlops.sql_query(roster(spark, tables_dir), SQL_QUERY_TEXT)


def sql_starters(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = roster(spark, tables_dir)
    return sqlops.sql_starters(df, profile.column_roles(df, EXCLUDE))


# Per department: rows, mean age, and rows older than that mean.
SQL_JOINS_TEXT = """
WITH d AS (
  SELECT dept, COUNT(*) AS n_rows, AVG(age) AS avg_age
  FROM data WHERE dept IS NOT NULL GROUP BY dept
)
SELECT d.dept, d.n_rows, d.avg_age,
       COUNT(CASE WHEN r.age > d.avg_age THEN 1 END) AS n_above
FROM d JOIN data AS r ON r.dept = d.dept
GROUP BY d.dept, d.n_rows, d.avg_age
"""


def sql_joins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sqlops.sql_query(roster(spark, tables_dir), SQL_JOINS_TEXT)


def sql_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank by age within department, previous row and running count in file order.

    Written with skew-proof building blocks rather than one window per
    department, since one department may hold a large share of all rows.
    """
    df = roster(spark, tables_dir).where(F.col("dept").isNotNull()).select(ORDER_KEY, "dept", "age")
    ranked = sqlops.grouped_rank_desc(df, ["dept"], "age")
    running = sqlops.grouped_lag_and_count(ranked, ["dept"], ORDER_KEY)
    return running.select(ORDER_KEY, F.col("_rank").alias("age_rank"), F.col("prev").alias("prev_row_no"),
                          "running_count")


# Cities with remote staff but no on-site staff.
SQL_SET_OPS_TEXT = """
SELECT city FROM data WHERE remote = true AND city IS NOT NULL
EXCEPT
SELECT city FROM data WHERE remote = false AND city IS NOT NULL
"""


def sql_set_ops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sqlops.sql_query(roster(spark, tables_dir), SQL_SET_OPS_TEXT)


# Row counts and weekly hours by department and remote flag, with subtotals.
SQL_GROUPING_SETS_TEXT = """
SELECT CAST(GROUPING(dept) + GROUPING(remote) AS INT) AS level, dept, remote,
       COUNT(*) AS n, SUM(hours_week) AS hours
FROM data
GROUP BY ROLLUP(dept, remote)
"""


def sql_grouping_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sqlops.sql_query(roster(spark, tables_dir), SQL_GROUPING_SETS_TEXT)


# ---- very large tables --------------------------------------------------------------------


def approx_numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.numeric_summary(roster(spark, tables_dir), EXCLUDE)


def approx_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.column_profile(roster(spark, tables_dir), EXCLUDE)


def approx_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.outliers(roster(spark, tables_dir), EXCLUDE)


def csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Roster id, name, department, salary and notes as CSV text, written under `out_dir`."""
    from ..sources.csv_files import csv_records, export_csv
    recs = csv_records(roster(spark, tables_dir), [ORDER_KEY, "full_name", "dept", "salary", "notes"], ORDER_KEY)
    out_dir = out_dir or new_job_dir(spark, "csv_export")
    export_csv(recs, f"{out_dir}/csv")
    return recs


def inconsistent_spelling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text values of the roster that differ only in case or outer white space."""
    return consistency.spellings(roster(spark, tables_dir))


def record_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose entries disagree, with the columns in conflict and the latest entry."""
    return consistency.conflicts(roster(spark, tables_dir), "emp_code", ORDER_KEY, "updated_at")


def column_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each roster column determines each other one: keys, lookup columns and rules with their exceptions."""
    return dependencies.column_dependencies(roster(spark, tables_dir), EXCLUDE)


def roster_clean(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """A typed roster without repeated rows, ready for charts and SQL.

    Writes `roster/`, and `unreadable/` with every date and score that could not be read,
    under `out_dir`.
    """
    out_dir = out_dir or new_job_dir(spark, "roster_clean")
    rows, unread = cleaning.clean_table(roster(spark, tables_dir), ORDER_KEY, labels=["dept", "city", "currency"],
                                        dates=["hired"], numbers=["score_raw"])
    unread.write.mode("errorifexists").parquet(f"{out_dir}/unreadable")
    rows.write.mode("errorifexists").parquet(f"{out_dir}/roster")
    return spark.read.parquet(f"{out_dir}/roster")
