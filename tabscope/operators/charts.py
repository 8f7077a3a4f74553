"""Chart suggestions and the data behind each chart type.

Plans compute small statistics first (extremes, quartiles: one row per column,
collected) and then bin or count in one more scan with those values as
literals, so no chart ever moves raw rows through one task or the Spark driver,
except the capped raw series (≤ 5,000 points) that a scatter or line shows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import analysed_fields, as_double, clean, col, is_numeric
from ..functions.dates import parse_date_text
from . import profile
from .correlation import correlation_pairs
from .quantiles import grouped_median

ChartSuggester = Callable[[DataFrame, DataFrame], DataFrame]
SUGGESTION_SCHEMA = "rank int, id string, type string, x string, y string, title string"


def suggest_charts(df: DataFrame, roles: DataFrame,
                   custom: Sequence[tuple[str, ChartSuggester]] = ()) -> DataFrame:
    """Up to six charts picked from column roles, always from the first columns of a role:
    histogram, scatter, bar, box, time series and correlation heatmap. Suggestions of
    custom suggesters `(df, roles) -> rows (id, type, x, y, title)` follow, in order;
    a suggester that fails is skipped."""
    def names(role):
        return F.transform(
            F.sort_array(F.collect_list(F.when(F.col("role") == role, F.struct("position", "column")))),
            lambda s: s["column"])

    r = roles.agg(names("numeric").alias("N"), names("categorical").alias("C"), names("temporal").alias("T"))
    N, C, Tm = F.col("N"), F.col("C"), F.col("T")

    def first(a, i=1):
        return F.try_element_at(a, F.lit(i))

    none = F.lit(None).cast("string")

    def cand(order, cond, id_, type_, x, y, title):
        return F.struct(F.lit(order).alias("o"), cond.alias("ok"), id_.alias("id"), F.lit(type_).alias("type"),
                        x.alias("x"), y.alias("y"), title.alias("title"))

    cands = F.array(
        cand(1, F.size(N) >= 1, F.concat(F.lit("hist_"), first(N)), "histogram", first(N), none,
             F.concat(F.lit("Distribution of "), first(N))),
        cand(2, F.size(N) >= 2, F.concat(F.lit("scatter_"), first(N), F.lit("_"), first(N, 2)), "scatter",
             first(N), first(N, 2), F.concat(first(N), F.lit(" vs "), first(N, 2))),
        cand(3, (F.size(C) >= 1) & (F.size(N) >= 1), F.concat(F.lit("bar_"), first(C), F.lit("_"), first(N)), "bar",
             first(C), first(N), F.concat(F.lit("Average "), first(N), F.lit(" by "), first(C))),
        cand(4, F.size(N) >= 2, F.lit("box_comparison"), "box", none, none, F.lit("Numeric distributions")),
        cand(5, (F.size(Tm) >= 1) & (F.size(N) >= 1), F.concat(F.lit("timeseries_"), first(Tm), F.lit("_"), first(N)),
             "timeseries", first(Tm), first(N), F.concat(first(N), F.lit(" over "), first(Tm))),
        cand(6, F.size(N) >= 3, F.lit("correlation_heatmap"), "heatmap", none, none, F.lit("Correlation matrix")),
    )
    built = r.select(F.inline(cands)).where("ok").select(F.col("o").cast("bigint").alias("o"), "id", "type", "x", "y", "title")
    parts = [built]
    for i, (name, fn) in enumerate(custom):
        try:
            extra = fn(df, roles)
            cols = set(extra.columns)
            extra = extra.select(
                (F.lit(100 + i).cast("bigint") * F.lit(1 << 32) + F.monotonically_increasing_id()).alias("o"),
                *[(F.col(c).cast("string") if c in cols else F.lit(None).cast("string")).alias(c)
                  for c in ("id", "type", "x", "y", "title")])
            from ..session import materialize
            parts.append(materialize(extra))
        except Exception:  # a failing suggester is skipped
            continue
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.row_number().over(Window.orderBy("o")).cast("int").alias("rank"), "id", "type", "x", "y", "title")


def _extremes(df: DataFrame, v) -> dict:
    row = df.agg(F.count(v).alias("n"), F.min(v).alias("m"), F.max(v).alias("M")).first()
    return dict(n=row["n"], m=row["m"], M=row["M"])


def _bin(v, m: float, M: float, bins: int):
    w = (M - m) / bins
    return F.least(F.floor((v - F.lit(m)) / F.lit(w)).cast("int") + 1, F.lit(bins))


def histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Equal-width bins from min to max of the non-null values; the last bin is closed."""
    dt = df.schema[column].dataType
    if not is_numeric(dt):
        raise ValueError(f"column {column} is not numeric")
    v = as_double(column, dt)
    spark = df.sparkSession
    schema = "bin int, lo double, hi double, count bigint"
    e = _extremes(df, v)
    if not e["n"]:
        return spark.createDataFrame([], schema)
    m, M = float(e["m"]), float(e["M"])
    if m == M:
        return df.where(v.isNotNull()).agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(1).alias("bin"), F.lit(m).alias("lo"), F.lit(M).alias("hi"), "count")
    w = (M - m) / bins
    counts = df.where(v.isNotNull()).groupBy(_bin(v, m, M, bins).alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(m) + (F.col("bin") - 1) * F.lit(w)).alias("lo"),
        F.when(F.col("bin") == bins, F.lit(M)).otherwise(F.lit(m) + F.col("bin") * F.lit(w)).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Histogram of a non-numeric column: (bin, x, count) per distinct non-null value,
    bins numbered in value order."""
    from .browse import global_rank
    xv = clean(column, df.schema[column].dataType)
    counts = df.where(xv.isNotNull()).groupBy(xv.cast("string").alias("x")).agg(F.count(F.lit(1)).alias("count"))
    # a column may have very many values: number them without a single-task window
    return global_rank(counts.orderBy("x")).select(F.col("rank").cast("int").alias("bin"), "x", "count")


def density2d(df: DataFrame, x: str, y: str, bins: int = 20) -> DataFrame:
    """Counts on a bins × bins grid of equal-width cells over complete (x, y) pairs."""
    vx = as_double(x, df.schema[x].dataType)
    vy = as_double(y, df.schema[y].dataType)
    pairs = df.where(vx.isNotNull() & vy.isNotNull()).select(vx.alias("x"), vy.alias("y"))
    row = pairs.agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("mx"), F.max("x").alias("Mx"),
                    F.min("y").alias("my"), F.max("y").alias("My")).first()
    if not row["n"]:
        return df.sparkSession.createDataFrame([], "bx int, by int, count bigint")

    def axis(c, m, M):
        return F.lit(1) if m == M else _bin(F.col(c), float(m), float(M), bins)

    return pairs.groupBy(axis("x", row["mx"], row["Mx"]).alias("bx"), axis("y", row["my"], row["My"]).alias("by")) \
        .agg(F.count(F.lit(1)).alias("count"))


def raw_points(df: DataFrame, x: str, y: str | None, color: str | None, order_by: str,
               limit: int = 5000) -> DataFrame:
    """The first `limit` complete rows (x, y and color all present) in `order_by` order."""
    cols = [c for c in (x, y, color) if c]
    cond = None
    for c in cols:
        e = clean(c, df.schema[c].dataType).isNotNull()
        cond = e if cond is None else cond & e
    return df.where(cond).orderBy(col(order_by)).limit(limit)


def scatter(df: DataFrame, x: str, y: str, color: str | None, order_by: str, limit: int = 5000) -> DataFrame:
    pts = raw_points(df, x, y, color, order_by, limit)
    series = (clean(color, df.schema[color].dataType).cast("string") if color else F.lit(None).cast("string"))
    return pts.select(col(order_by).alias(order_by),
                      as_double(x, df.schema[x].dataType).alias("x"),
                      as_double(y, df.schema[y].dataType).alias("y"),
                      series.alias("series"))


def pie(df: DataFrame, x: str, order_by: str, limit: int = 5000) -> DataFrame:
    """Row count and share per x value over the first `limit` rows where x is present."""
    taken = raw_points(df, x, None, None, order_by, limit)
    xs = clean(x, df.schema[x].dataType).cast("string")
    counts = taken.groupBy(xs.alias("x")).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select("x", "count", (F.col("count") / total).alias("share"))


def timeseries(df: DataFrame, t: str, y: str, order_by: str, limit: int = 5000) -> DataFrame:
    """The earliest `limit` (time, y) points, ties by `order_by`; text times must be real dates."""
    dt = df.schema[t].dataType
    tv = parse_date_text(col(t)) if isinstance(dt, T.StringType) else col(t).cast("timestamp_ntz")
    yv = clean(y, df.schema[y].dataType)
    pts = (df.select(col(order_by).alias(order_by), tv.alias("t"), yv.alias("y"))
           .where(F.col("t").isNotNull() & F.col("y").isNotNull())
           .orderBy("t", order_by).limit(limit))
    return pts.select(F.row_number().over(Window.orderBy("t", order_by)).cast("int").alias("rank"),
                      order_by, "t", "y")


def box(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers (furthest values inside the 1.5·IQR fences) and outlier counts."""
    spark = df.sparkSession
    schema = ("column string, n bigint, mean double, q1 double, median double, q3 double, "
              "lower_whisker double, upper_whisker double, n_outliers bigint")
    if not columns:
        return spark.createDataFrame([], schema)
    vs = {c: as_double(c, df.schema[c].dataType) for c in columns}
    wide = profile.wide_stats(df, columns=list(columns), dates=False, pairs=False, cache=False)
    by_name = {r["column"]: r for r in profile.numeric_from_wide(wide).collect()}
    first = [by_name[c] for c in columns]
    structs = []
    for c, s in zip(columns, first):
        v = vs[c]
        if not s["n"]:
            structs.append(F.struct(F.lit(c).alias("column"), F.lit(0).cast("bigint").alias("n"),
                                    *[F.lit(None).cast("double").alias(k) for k in
                                      ("mean", "q1", "median", "q3", "lower_whisker", "upper_whisker")],
                                    F.lit(None).cast("bigint").alias("n_outliers")))
            continue
        q1, q2, q3 = (float(x) for x in s["q"])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inside = (v >= F.lit(lo)) & (v <= F.lit(hi))
        structs.append(F.struct(
            F.lit(c).alias("column"), F.lit(s["n"]).cast("bigint").alias("n"),
            F.lit(float(s["mean"])).alias("mean"), F.lit(q1).alias("q1"), F.lit(q2).alias("median"),
            F.lit(q3).alias("q3"),
            F.min(F.when(inside, v)).alias("lower_whisker"), F.max(F.when(inside, v)).alias("upper_whisker"),
            F.count_if((v < F.lit(lo)) | (v > F.lit(hi))).cast("bigint").alias("n_outliers")))
    return df.agg(F.array(*structs).alias("a")).select(F.inline("a"))


def violin(df: DataFrame, column: str, points: int = 50) -> DataFrame:
    """Gaussian kernel density at `points` evenly spaced values from min to max.

    Bandwidth 0.9 · min(s, IQR / 1.34) · n^(−1/5) (Silverman), s alone when the IQR is 0.
    All points are summed in one scan: one aggregate per evaluation point.
    """
    spark = df.sparkSession
    schema = "point int, x double, density double"
    v = as_double(column, df.schema[column].dataType)
    wide = profile.wide_stats(df, columns=[column], dates=False, pairs=False, cache=False)
    s = profile.numeric_from_wide(wide).first()
    n = s["n"] if s else 0
    if not n:
        return spark.createDataFrame([], schema)
    m, M = float(s["min"]), float(s["max"])
    sd = float(s["std"]) if s["std"] is not None else 0.0
    iqr = float(s["q"][2]) - float(s["q"][0])
    spread = min(sd, iqr / 1.34) if iqr > 0 else sd
    h = 0.9 * spread * n ** (-0.2)
    if m == M or not h > 0:
        return spark.createDataFrame([(1, m, None)], schema)
    xs = [m + i * (M - m) / (points - 1) for i in range(points)]
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    sums = [F.sum(F.exp(F.lit(-0.5) * F.pow((F.lit(x) - v) / F.lit(h), 2))) for x in xs]
    return df.where(v.isNotNull()).agg(F.array(*[
        F.struct(F.lit(i + 1).alias("point"), F.lit(x).alias("x"), (sm * F.lit(norm)).alias("density"))
        for i, (x, sm) in enumerate(zip(xs, sums))]).alias("a")).select(F.inline("a"))


def correlation_heatmap(df: DataFrame, columns: Sequence[T.StructField]) -> DataFrame:
    """Full matrix, diagonal included; undefined cells (including a constant column's
    diagonal) are 0."""
    pairs = correlation_pairs(df, columns)
    spark = df.sparkSession
    if not columns:
        return spark.createDataFrame([], "col_a string, col_b string, r double")
    diag = df.agg(F.array(*[
        F.struct(F.lit(f.name).alias("col_a"), F.lit(f.name).alias("col_b"),
                 F.when(F.regr_sxx(as_double(f.name, f.dataType), as_double(f.name, f.dataType)) > 0, F.lit(1.0))
                 .otherwise(F.lit(0.0)).alias("r"))
        for f in columns]).alias("a")).select(F.inline("a"))
    upper = pairs.select("col_a", "col_b", F.coalesce("r", F.lit(0.0)).alias("r"))
    lower = upper.select(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "r")
    return upper.unionByName(lower).unionByName(diag)


def group_agg_topk(df: DataFrame, x: str, y: str, aggs: Iterable[str] = ("mean",), k: int = 50) -> DataFrame:
    """Group by x (nulls dropped) and aggregate y; the k largest groups per aggregate.

    Aggregates: mean, sum (0 when a group has no values), count (non-null y),
    median, min, max. Ranking is by value descending, nulls last, ties by x.
    All aggregates come from one grouped scan; Spark combines map-side first.
    """
    known = {
        "mean": F.avg, "sum": lambda v: F.coalesce(F.sum(v), F.lit(0.0)),
        "count": lambda v: F.count(v).cast("double"), "median": None, "min": F.min, "max": F.max,
    }
    aggs = list(aggs)
    for a in aggs:
        if a not in known:
            raise ValueError(f"unknown aggregate: {a}")
    xv = clean(x, df.schema[x].dataType)
    ydt = df.schema[y].dataType
    if not is_numeric(ydt) and any(a != "count" for a in aggs):
        raise ValueError(f"column {y} is not numeric")
    yv = as_double(y, ydt) if is_numeric(ydt) else clean(y, ydt)
    base = df.where(xv.isNotNull()).select(xv.cast("string").alias("x"), yv.alias("_y"))
    in_agg = [a for a in aggs if a != "median"]
    grouped = base.groupBy("x").agg(*[known[a](F.col("_y")).cast("double").alias(a) for a in in_agg]) \
        if in_agg else base.select("x").distinct()
    if "median" in aggs:
        grouped = grouped.join(grouped_median(base, "x", "_y"), "x")
    long = grouped.select("x", F.inline(F.array(*[F.struct(F.lit(a).alias("agg"), F.col(a).alias("y")) for a in aggs])))
    w = Window.partitionBy("agg").orderBy(F.col("y").desc_nulls_last(), F.col("x"))
    return long.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "agg", F.col("rank").cast("int").alias("rank"), "x", "y")


def first_numeric(df: DataFrame, exclude: Iterable[str], n: int, with_boolean: bool = True) -> list[T.StructField]:
    return [f for f in analysed_fields(df, exclude) if is_numeric(f.dataType, with_boolean)][:n]
