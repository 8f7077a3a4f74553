"""The combined analysis of the roster, and the pluggable insight and chart hooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import analysed_fields
from ..operators import charts, insights, pii, profile, rules
from ..session import materialize
from .roster import EXCLUDE, ORDER_KEY, roster


def _long(df: DataFrame, section: str, item: str, fields: list[str]) -> DataFrame:
    return df.select(F.lit(section).alias("section"), F.col(item).cast("int").alias("item"),
                     F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value"))
                                        for f in fields])))


def analyze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insight cards, chart suggestions, column statistics and personal-data findings as
    one table (section, item, field, value), all from one shared column profile.

    Two scans build the shared profile: value counts (nulls, distinct values,
    most frequent value) and one wide aggregation (moments, quartiles,
    skewness, date shares, personal-data matches, pair correlations). Both are
    checkpointed, and every section reads them; only duplicates, first values
    and outlier counts need their own passes.
    """
    df = roster(spark, tables_dir)
    fields = analysed_fields(df, EXCLUDE)
    stats = materialize(profile.column_stats(df, fields))
    wide = materialize(profile.wide_stats(df, EXCLUDE, dates=True, pairs=True, patterns=pii.PII_PATTERNS,
                                          cache=False))
    roles = profile.column_roles(df, EXCLUDE, stats, wide=wide)
    report = insights.insight_report(df, EXCLUDE, ORDER_KEY, stats=stats, wide=wide)
    suggestions = charts.suggest_charts(df, roles)
    numeric = profile.numeric_summary(df, EXCLUDE, wide=wide)
    categorical = profile.categorical_summary(df, EXCLUDE, stats)
    pos = stats.select("column", "position")
    found = pii.detect(df, exclude=EXCLUDE, wide=wide)
    parts = [
        _long(report, "insight", "rank", ["type", "severity", "column", "other_column", "title", "detail"]),
        _long(suggestions, "chart", "rank", ["id", "type", "x", "y", "title"]),
        _long(numeric.join(pos, "column"), "statistic", "position",
              ["column", "count", "mean", "std", "median", "min", "max"]),
        _long(categorical.join(pos, "column"), "statistic", "position", ["column", "count", "unique", "top", "freq"]),
        _long(found.join(pos, "column").withColumn("item", F.row_number().over(Window.orderBy("position", "pii_type"))), "pii", "item",
              ["column", "pii_type", "n_values", "n_match", "match_pct"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def custom_insights(spark: SparkSession, tables_dir: str, user_rules=None) -> DataFrame:
    """The insight report with user rules' cards added after the built-in ones; a rule
    that fails is skipped. Defaults to the bundled spelling-consistency rule."""
    if user_rules is None:
        user_rules = [("inconsistent_spelling", rules.inconsistent_spelling(EXCLUDE))]
    return insights.insight_report(roster(spark, tables_dir), EXCLUDE, ORDER_KEY, custom_rules=user_rules)


def custom_charts(spark: SparkSession, tables_dir: str, suggesters=None) -> DataFrame:
    """Chart suggestions with user suggesters' results after the built-in ones."""
    if suggesters is None:
        suggesters = [("category_share", rules.category_share_chart)]
    df = roster(spark, tables_dir)
    return charts.suggest_charts(df, profile.column_roles(df, EXCLUDE), custom=suggesters)
