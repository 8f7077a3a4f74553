"""Insight cards: overview, missing values, outliers, correlations, skew,
cardinality, duplicates, constant and sparse columns, and the ranked report.

Each rule returns a small DataFrame of cards. Statistics come from wide
aggregations (one scan for many columns); only per-column results, bounded by
the column count, are ever brought to the Spark driver (for outlier fences).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import analysed_fields, as_double, clean, col, is_numeric, is_string
from ..functions.numbers import pct, round_even
from ..session import materialize
from . import profile

SEVERITY_ORDER = ("warning", "success", "info")


def _fields(df: DataFrame, exclude: Iterable[str]) -> list[T.StructField]:
    return analysed_fields(df, exclude)


def overview(df: DataFrame, exclude: Iterable[str] = (), wide: DataFrame | None = None) -> DataFrame:
    n_cols = len(_fields(df, exclude))
    counted = wide.select("n_rows") if wide is not None else df.agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(
        F.lit("overview").alias("type"),
        F.when(F.col("n_rows") > 0, "info").otherwise("warning").alias("severity"),
        "n_rows",
        F.lit(n_cols).cast("int").alias("n_columns"),
    )


def missing(stats: DataFrame, warn_pct: float = 20.0) -> DataFrame:
    """Total null cells and the column with most nulls (earliest on ties)."""
    agg = stats.agg(
        F.sum("n_null").alias("total_nulls"),
        F.max(F.struct("n_null", (-F.col("position")).alias("neg_pos"), "column", "n_rows")).alias("w"),
    )
    worst_pct = pct(F.col("w.n_null"), F.col("w.n_rows"))
    return agg.where(F.col("total_nulls") > 0).select(
        F.lit("missing").alias("type"),
        F.when(worst_pct > warn_pct, "warning").otherwise("info").alias("severity"),
        F.col("total_nulls").cast("bigint").alias("total_nulls"),
        F.col("w.column").alias("worst_column"),
        worst_pct.alias("worst_pct"),
    )


def quartile_fences(df: DataFrame, fields: Sequence[T.StructField], max_columns: int, min_count: int,
                    approx_accuracy: int | None = None, wide: DataFrame | None = None) -> list[dict]:
    """Quartiles and 1.5·IQR fences of the first `max_columns` fields with enough values
    and a non-zero IQR. The result has one entry per column, so it is collected."""
    if not fields:
        return []
    if wide is None and approx_accuracy is None:
        wide = profile.wide_stats(df, columns=[f.name for f in fields], dates=False, pairs=False, cache=False)
    if wide is not None and approx_accuracy is None:
        by_name = {r["column"]: r for r in profile.numeric_from_wide(wide).collect()}
        stats = [dict(n=by_name[f.name]["n"], q=[by_name[f.name]["q"][0], by_name[f.name]["q"][2]]
                      if by_name[f.name]["q"] is not None else None) for f in fields]
        return _choose_fences(fields, stats, max_columns, min_count)
    structs = []
    for f in fields:
        v = as_double(f.name, f.dataType)
        probs = F.array(F.lit(0.25), F.lit(0.75))
        q = (F.percentile_approx(v, probs, approx_accuracy) if approx_accuracy
             else F.percentile(v, probs))
        structs.append(F.struct(F.lit(f.name).alias("column"), F.count(v).alias("n"), q.alias("q")))
    row = df.agg(F.array(*structs).alias("a")).first()
    return _choose_fences(fields, row["a"], max_columns, min_count)


def _choose_fences(fields, stats, max_columns, min_count) -> list[dict]:
    chosen = []
    for f, s in zip(fields, stats):
        if s["n"] >= min_count and s["q"] is not None and s["q"][0] != s["q"][1]:
            q1, q3 = float(s["q"][0]), float(s["q"][1])
            iqr = q3 - q1
            chosen.append(dict(field=f, n=s["n"], q1=q1, q3=q3, lower=q1 - 1.5 * iqr, upper=q3 + 1.5 * iqr))
        if len(chosen) == max_columns:
            break
    return chosen


def fence_counts(df: DataFrame, fences: list[dict]) -> DataFrame:
    """(column, q1, q3, lower, upper, n, n_outliers): exact counts strictly outside the fences."""
    spark = df.sparkSession
    if not fences:
        return spark.createDataFrame([], "column string, q1 double, q3 double, lower double, "
                                         "upper double, n bigint, n_outliers bigint")
    structs = []
    for fc in fences:
        f = fc["field"]
        v = as_double(f.name, f.dataType)
        structs.append(F.struct(
            F.lit(f.name).alias("column"),
            F.lit(fc["q1"]).alias("q1"), F.lit(fc["q3"]).alias("q3"),
            F.lit(fc["lower"]).alias("lower"), F.lit(fc["upper"]).alias("upper"),
            F.lit(fc["n"]).cast("bigint").alias("n"),
            F.count_if((v < F.lit(fc["lower"])) | (v > F.lit(fc["upper"]))).alias("n_outliers"),
        ))
    return df.agg(F.array(*structs).alias("a")).select(F.inline("a"))


def outliers(df: DataFrame, exclude: Iterable[str] = (), max_columns: int = 10, min_count: int = 10,
             warn_pct: float = 5.0, approx_accuracy: int | None = None, wide: DataFrame | None = None) -> DataFrame:
    """Values strictly outside [Q1 − 1.5·IQR, Q3 + 1.5·IQR] per numeric column."""
    fields = [f for f in _fields(df, exclude) if is_numeric(f.dataType, with_boolean=False)]
    fences = quartile_fences(df, fields, max_columns, min_count, approx_accuracy, wide)
    counts = fence_counts(df, fences)
    share = pct(F.col("n_outliers"), F.col("n"))
    return counts.where(F.col("n_outliers") > 0).select(
        "column",
        F.lit("outlier").alias("type"),
        F.when(share > warn_pct, "warning").otherwise("info").alias("severity"),
        "q1", "q3", "lower", "upper",
        F.col("n_outliers").cast("bigint").alias("n_outliers"),
        share.alias("pct"),
    )


def correlations(df: DataFrame, exclude: Iterable[str] = (), threshold: float = 0.7,
                 wide: DataFrame | None = None) -> DataFrame:
    pairs = profile.correlation_matrix(df, exclude) if wide is None else wide.select(F.inline("pairs"))
    return pairs.where(F.col("r").isNotNull() & (F.abs("r") > threshold)).select(
        "col_a", "col_b",
        F.lit("correlation").alias("type"),
        F.lit("success").alias("severity"),
        round_even(F.col("r"), 3).alias("r"),
        F.when(F.col("r") > 0, "positive").otherwise("negative").alias("direction"),
    )


def skew(df: DataFrame, exclude: Iterable[str] = (), max_columns: int = 10, min_count: int = 20,
         threshold: float = 2.0, wide: DataFrame | None = None) -> DataFrame:
    """Adjusted sample skewness G1 = g1 · sqrt(n(n−1)) / (n−2) of the first numeric columns."""
    fields = [f for f in _fields(df, exclude) if is_numeric(f.dataType, with_boolean=False)]
    spark = df.sparkSession
    if not fields:
        return spark.createDataFrame([], "column string, type string, severity string, skew double, direction string")
    if wide is not None:
        per_col = profile.numeric_from_wide(wide).where(~F.col("is_bool")).select("position", "column", "n", "g1")
    else:
        structs = []
        for i, f in enumerate(fields):
            v = as_double(f.name, f.dataType)
            structs.append(F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                                    F.count(v).alias("n"), F.skewness(v).alias("g1")))
        per_col = df.agg(F.array(*structs).alias("a")).select(F.inline("a"))
    per_col = per_col.where(F.col("n") >= min_count)
    examined = per_col.withColumn("k", F.row_number().over(Window.orderBy("position"))).where(F.col("k") <= max_columns)
    n = F.col("n").cast("double")
    g = F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2)
    return examined.where(F.col("g1").isNotNull()).withColumn("G", g).where(F.abs("G") > threshold).select(
        "column",
        F.lit("skew").alias("type"),
        F.lit("info").alias("severity"),
        round_even(F.col("G"), 2).alias("skew"),
        F.when(F.col("G") > 0, "right").otherwise("left").alias("direction"),
    )


def cardinality(stats: DataFrame, df: DataFrame, exclude: Iterable[str] = (), threshold: int = 100) -> DataFrame:
    names = [f.name for f in _fields(df, exclude) if is_string(f.dataType)]
    return stats.where(F.col("column").isin(names) & (F.col("distinct_count") > threshold)).select(
        "column",
        F.lit("cardinality").alias("type"),
        F.lit("info").alias("severity"),
        "distinct_count",
    )


def duplicates(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Rows repeating an earlier row in every analysed column (nulls equal, NaN is null)."""
    fields = _fields(df, exclude)
    cleaned = df.select(*[clean(f.name, f.dataType).alias(f.name) for f in fields])
    groups = cleaned.groupBy(*[col(f.name) for f in fields]).agg(F.count(F.lit(1)).alias("n"))
    agg = groups.agg(F.sum(F.col("n") - 1).alias("dups"), F.sum("n").alias("rows"))
    return agg.where(F.col("dups") > 0).select(
        F.lit("duplicates").alias("type"),
        F.lit("warning").alias("severity"),
        F.col("dups").cast("bigint").alias("n_duplicates"),
        pct(F.col("dups"), F.col("rows")).alias("pct"),
    )


def constant(stats: DataFrame) -> DataFrame:
    return stats.where(F.col("distinct_count") == 1).select(
        "column",
        F.lit("data_quality").alias("type"),
        F.lit("warning").alias("severity"),
        F.col("top").alias("value"),
    )


def sparse(stats: DataFrame, threshold: float = 0.5) -> DataFrame:
    frac = F.col("n_null") / F.col("n_rows")
    return stats.where((F.col("n_rows") > 0) & (frac > threshold)).select(
        "column",
        F.lit("data_quality").alias("type"),
        F.lit("warning").alias("severity"),
        round_even(frac * 100, 0).cast("int").alias("null_pct"),
    )


CARD_COLUMNS = ("type", "severity", "column", "other_column", "title", "detail")

InsightRule = Callable[[DataFrame], DataFrame]


def _cards(df: DataFrame, exclude: Iterable[str], stats: DataFrame, order_by: str | None,
           wide: DataFrame | None = None) -> list[DataFrame]:
    """Built-in rule cards in the common card schema plus sort keys (rule, pos_a, pos_b)."""
    fields = _fields(df, exclude)
    pos = F.create_map(*[x for i, f in enumerate(fields) for x in (F.lit(f.name), F.lit(i + 1))])
    none = F.lit(None).cast("string")
    out = []
    ov = overview(df, exclude, wide)
    out.append(ov.select(
        "type", "severity", none.alias("column"), none.alias("other_column"),
        F.when(F.col("n_rows") > 0, F.lit("Dataset overview")).otherwise(F.lit("Empty dataset")).alias("title"),
        F.when(F.col("n_rows") > 0, F.format_string("%d rows and %d columns", "n_rows", "n_columns"))
        .otherwise(F.lit("The table has no rows")).alias("detail"),
        F.lit(1).alias("rule"), F.lit(0).alias("pos_a"), F.lit(0).alias("pos_b")))
    ms = missing(stats)
    out.append(ms.select(
        "type", "severity", F.col("worst_column").alias("column"), none.alias("other_column"),
        F.lit("Missing values").alias("title"),
        F.format_string("%d missing cells; '%s' is missing %s%%", "total_nulls", "worst_column",
                        F.col("worst_pct").cast("string")).alias("detail"),
        F.lit(2).alias("rule"), pos[F.col("worst_column")].alias("pos_a"), F.lit(0).alias("pos_b")))
    ot = outliers(df, exclude, wide=wide)
    out.append(ot.select(
        "type", "severity", "column", none.alias("other_column"),
        F.format_string("Outliers in '%s'", "column").alias("title"),
        F.format_string("%d values (%s%%) outside [%s, %s]", "n_outliers", F.col("pct").cast("string"),
                        F.col("lower").cast("string"), F.col("upper").cast("string")).alias("detail"),
        F.lit(3).alias("rule"), pos[F.col("column")].alias("pos_a"), F.lit(0).alias("pos_b")))
    co = correlations(df, exclude, wide=wide)
    out.append(co.select(
        "type", "severity", F.col("col_a").alias("column"), F.col("col_b").alias("other_column"),
        F.format_string("Strong %s correlation", "direction").alias("title"),
        F.format_string("'%s' and '%s' have r = %s", "col_a", "col_b", F.col("r").cast("string")).alias("detail"),
        F.lit(4).alias("rule"), pos[F.col("col_a")].alias("pos_a"), pos[F.col("col_b")].alias("pos_b")))
    sk = skew(df, exclude, wide=wide)
    out.append(sk.select(
        "type", "severity", "column", none.alias("other_column"),
        F.format_string("Skewed distribution in '%s'", "column").alias("title"),
        F.format_string("%s-skewed, skewness %s", "direction", F.col("skew").cast("string")).alias("detail"),
        F.lit(5).alias("rule"), pos[F.col("column")].alias("pos_a"), F.lit(0).alias("pos_b")))
    ca = cardinality(stats, df, exclude)
    out.append(ca.select(
        "type", "severity", "column", none.alias("other_column"),
        F.format_string("High cardinality in '%s'", "column").alias("title"),
        F.format_string("%d distinct values", "distinct_count").alias("detail"),
        F.lit(6).alias("rule"), pos[F.col("column")].alias("pos_a"), F.lit(0).alias("pos_b")))
    du = duplicates(df, exclude)
    out.append(du.select(
        "type", "severity", none.alias("column"), none.alias("other_column"),
        F.lit("Duplicate rows").alias("title"),
        F.format_string("%d duplicate rows (%s%%)", "n_duplicates", F.col("pct").cast("string")).alias("detail"),
        F.lit(7).alias("rule"), F.lit(0).alias("pos_a"), F.lit(0).alias("pos_b")))
    return out


def _quality_cards(df: DataFrame, exclude: Iterable[str], stats: DataFrame) -> list[DataFrame]:
    fields = _fields(df, exclude)
    pos = F.create_map(*[x for i, f in enumerate(fields) for x in (F.lit(f.name), F.lit(i + 1))])
    none = F.lit(None).cast("string")
    cs = constant(stats).select(
        "type", "severity", "column", none.alias("other_column"),
        F.format_string("Constant column '%s'", "column").alias("title"),
        F.format_string("Every non-null value is '%s'", "value").alias("detail"),
        F.lit(1).alias("rule"), pos[F.col("column")].alias("pos_a"), F.lit(0).alias("pos_b"))
    sp = sparse(stats).select(
        "type", "severity", "column", none.alias("other_column"),
        F.format_string("Sparse column '%s'", "column").alias("title"),
        F.format_string("%d%% of values are missing", "null_pct").alias("detail"),
        F.lit(2).alias("rule"), pos[F.col("column")].alias("pos_a"), F.lit(0).alias("pos_b"))
    return [cs, sp]


def run_custom_rules(df: DataFrame, rules: Sequence[tuple[str, InsightRule]]) -> list[DataFrame]:
    """Run user rules in order; a rule that fails is skipped.

    Each rule's cards are computed inside the guard (Spark is lazy, so a
    failure would otherwise surface later) and checkpointed to the shared
    folder. A rule returns columns among type, severity, column,
    other_column, title and detail.
    """
    out = []
    for i, (name, rule) in enumerate(rules):
        try:
            cards = rule(df)
            cols = set(cards.columns)
            cards = cards.select(
                *[(F.col(c).cast("string") if c in cols else F.lit(None).cast("string")).alias(c)
                  for c in CARD_COLUMNS],
                F.lit(name).alias("rule_name"))
            cards = materialize(cards)
        except Exception:  # a failing user rule is logged by Spark and skipped
            continue
        out.append(cards.withColumn("custom_order", F.lit(i)))
    return out


def insight_report(df: DataFrame, exclude: Iterable[str] = (), order_by: str | None = None,
                   custom_rules: Sequence[tuple[str, InsightRule]] = (), stats: DataFrame | None = None,
                   wide: DataFrame | None = None) -> DataFrame:
    """All cards, ranked: built-ins by severity (warning, success, info), stable in rule
    and column order; then constant and sparse cards; then custom rules' cards."""
    fields = _fields(df, exclude)
    # one row per column, read by several rules: computed once
    stats = stats if stats is not None else materialize(profile.column_stats(df, fields))
    wide = wide if wide is not None else profile.wide_stats(df, exclude, dates=False)
    sev = F.create_map(*[x for i, s in enumerate(SEVERITY_ORDER) for x in (F.lit(s), F.lit(i))])
    parts = []
    for c in _cards(df, exclude, stats, order_by, wide):
        parts.append(c.select(*CARD_COLUMNS, F.lit(0).alias("grp"), F.coalesce(sev[F.col("severity")], F.lit(9)).alias("sev"),
                              "rule", "pos_a", "pos_b", F.lit(0).alias("seq")))
    for c in _quality_cards(df, exclude, stats):
        parts.append(c.select(*CARD_COLUMNS, F.lit(1).alias("grp"), F.lit(0).alias("sev"),
                              "rule", "pos_a", "pos_b", F.lit(0).alias("seq")))
    for c in run_custom_rules(df, custom_rules):
        parts.append(c.select(*CARD_COLUMNS, F.lit(2).alias("grp"), F.lit(0).alias("sev"),
                              F.col("custom_order").alias("rule"), F.lit(0).alias("pos_a"), F.lit(0).alias("pos_b"),
                              F.monotonically_increasing_id().alias("seq")))
    allc = parts[0]
    for p in parts[1:]:
        allc = allc.unionByName(p)
    w = Window.orderBy("grp", "sev", "rule", "pos_a", "pos_b", "seq")
    return allc.select(F.row_number().over(w).cast("int").alias("rank"), *CARD_COLUMNS)
