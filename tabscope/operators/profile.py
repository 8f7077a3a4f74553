"""Column profiles and summary statistics over whole tables.

Plans follow three rules so that they hold at any table size:

* the number of Spark jobs does not depend on the number of columns: counts,
  moments and extremes of all columns go into one wide aggregation;
* distinct counts and most-frequent values come from one grouped count of
  (column, value) pairs, which Spark pre-aggregates map-side, so a value that
  fills a third of the table costs no more than a rare one;
* "first values" use a per-column top-k window over the rows that can be among them,
  which an aggregation finds first, so no task sorts all its values.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import (
    analysed_fields,
    as_double,
    as_text,
    col,
    is_numeric,
    is_string,
    is_temporal,
    type_name,
)
from ..functions.dates import parse_date_text
from ..functions.numbers import pct, round_even
from ..session import materialize
from .correlation import correlation_pairs
from .quantiles import grouped_quantiles

_FIELD_SCHEMA = "position int, column string, dtype string"


def field_table(df: DataFrame, fields: Sequence[T.StructField]) -> DataFrame:
    """One row per analysed field: position (from 1), name and type name."""
    rows = [(i + 1, f.name, type_name(f.dataType)) for i, f in enumerate(fields)]
    return df.sparkSession.createDataFrame(rows, _FIELD_SCHEMA)


def _positions(fields: Sequence[T.StructField], value_of, first: int = 1, step: int = 1) -> F.Column:
    return F.inline(
        F.array(*[F.struct(F.lit(first + i * step).alias("position"), value_of(f).alias("value"))
                  for i, f in enumerate(fields)])
    )


def long_text(df: DataFrame, fields: Sequence[T.StructField], keep: Iterable[str] = ()) -> DataFrame:
    """The table unpivoted to (kept columns…, position, value as text); nulls kept."""
    return df.select(*[col(k) for k in keep], _positions(fields, lambda f: as_text(f.name, f.dataType)))


HEAD = 40
#: Parts of the columns whose values are counted by tasks of their own.
COLUMN_PARTS = 4


def value_counts(df: DataFrame, fields: Sequence[T.StructField]) -> DataFrame:
    """(position, head, digest, n) for every value of every field, null being one value.

    head is the value itself with a null digest; of a text longer than `HEAD` characters it is
    the beginning, and a 128-bit digest stands for the whole, so that long texts don't move.
    A task holds the different values that it meets, so each reads only some of the columns.
    """
    text = lambda f: as_text(f.name, f.dataType)
    parts = [df.select(_positions(fields[i::COLUMN_PARTS], text, i + 1, COLUMN_PARTS)) for i in range(min(COLUMN_PARTS, len(fields)))]
    long = reduce(DataFrame.union, parts) if parts else long_text(df, fields)
    return long.groupBy("position", F.substring("value", 1, HEAD).alias("head"), _digest().alias("digest")) \
        .agg(F.count(F.lit(1)).alias("n"))


def _digest() -> F.Column:
    return F.when(F.length("value") > HEAD, F.unhex(F.md5("value")))


def column_stats(df: DataFrame, fields: Sequence[T.StructField], with_top: bool = True) -> DataFrame:
    """Per field: rows, nulls, exact distinct non-null count and, `with_top`, the most frequent value.

    Ties for the most frequent value go to the smallest value in text order
    (code-point order for strings, time order for timestamps).
    """
    vc = value_counts(df, fields)
    stats = vc.groupBy("position").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("head").isNull(), F.col("n")).otherwise(F.lit(0))).alias("n_null"),
        F.count("head").alias("distinct_count"),
        F.min(F.when(F.col("head").isNotNull(),
                     F.struct((-F.col("n")).alias("neg"), "head", F.col("digest").isNotNull().alias("long")))).alias("top"),
    )
    if with_top and any(is_string(f.dataType) for f in fields):
        stats = materialize(stats)
        stats = _with_long_tops(df, fields, stats)
    else:
        stats = stats.withColumn("value", F.col("top.head"))
    meta = field_table(df, fields)
    return (
        meta.join(stats, "position", "left")
        .select(
            "position", "column", "dtype",
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce("n_null", F.lit(0)).cast("bigint").alias("n_null"),
            F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
            *([F.col("value").alias("top"), (-F.col("top.neg")).cast("bigint").alias("freq")] if with_top else []),
        )
    )


def _with_long_tops(df: DataFrame, fields: Sequence[T.StructField], stats: DataFrame) -> DataFrame:
    """`stats` with `value`, the whole most frequent value: where it is long, the smallest of the
    equally frequent texts with its beginning, fetched from the rows."""
    tops = stats.where("top.long").select("position", "top.head", (-F.col("top.neg")).alias("n")).orderBy("position").collect()
    if not tops:
        return stats.withColumn("value", F.col("top.head"))
    begins = F.substring("value", 1, HEAD) == F.element_at(F.array(*[F.lit(r["head"]) for r in tops]), F.col("position"))
    times = F.element_at(F.array(*[F.lit(r["n"]) for r in tops]), F.col("position"))
    texts = long_text(df, [fields[r["position"] - 1] for r in tops]).where(begins).withColumn("digest", _digest())
    most = texts.where("digest is not null").groupBy("position", "digest").agg(F.count("*").alias("n")).where(F.col("n") == times)
    whole = texts.join(most, ["position", "digest"], "left_semi").groupBy("position").agg(F.min("value").alias("whole"))
    whole = whole.withColumn("position", F.element_at(F.array(*[F.lit(r["position"]) for r in tops]), F.col("position")))
    return stats.join(whole, "position", "left").withColumn("value", F.coalesce("whole", "top.head"))


def early_values(df: DataFrame, fields: Sequence[T.StructField], order_by: str, k: int, groups: int = 256) -> DataFrame:
    """(_order, position, value): non-null values as text, each field's first k in `order_by` order and few others.

    Rows are dealt into `groups`. The first values of k groups are k values, so none after
    the last of these can be among the first k. All are kept where fewer groups have a value,
    and where `order_by` is neither a number nor a time.
    """
    long = long_text(df, fields, [order_by]).where(F.col("value").isNotNull()).withColumnRenamed(order_by, "_order")
    kind = df.schema[order_by].dataType
    if not (is_numeric(kind) or is_temporal(kind)):
        return long
    group = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))
    present = df.select(col(order_by).alias("_order"), group.alias("group"), _positions(fields, lambda f: as_text(f.name, f.dataType).isNotNull()))
    firsts = present.where("value").groupBy("position", "group").agg(F.min("_order").alias("first"))
    last = firsts.groupBy("position").agg(F.get(F.sort_array(F.collect_list("first")), F.lit(k - 1)).alias("last"))
    # one row for each column; rows without an order come first
    return long.join(F.broadcast(last), "position").where("_order is null or last is null or _order <= last").drop("last")


def first_values(df: DataFrame, fields: Sequence[T.StructField], order_by: str | None, k: int = 3) -> DataFrame:
    """(position, sample): each field's first k non-null values as text, in `order_by` order."""
    long = early_values(df, fields, order_by, k) if order_by else long_text(df, fields).where(F.col("value").isNotNull())
    order = F.col("_order") if order_by else F.col("value")
    ranked = long.withColumn("rn", F.row_number().over(Window.partitionBy("position").orderBy(order)))
    return (
        ranked.where(F.col("rn") <= k)
        .groupBy("position")
        .agg(F.sort_array(F.collect_list(F.struct("rn", "value"))).alias("s"))
        .select("position", F.transform("s", lambda x: x["value"]).alias("sample"))
    )


def column_profile(df: DataFrame, exclude: Iterable[str] = (), order_by: str | None = None) -> DataFrame:
    """Per analysed column: position, type, distinct non-null count, percent null and samples."""
    fields = analysed_fields(df, exclude)
    stats = column_stats(df, fields, with_top=False)
    samples = first_values(df, fields, order_by)
    return (
        stats.join(samples, "position", "left")
        .select(
            "column",
            F.col("position").cast("int").alias("position"),
            "dtype",
            "distinct_count",
            pct(F.col("n_null"), F.col("n_rows")).alias("null_pct"),
            F.coalesce("sample", F.array().cast("array<string>")).alias("sample"),
        )
    )


def numeric_fields(df: DataFrame, exclude: Iterable[str] = (), with_boolean: bool = True) -> list[T.StructField]:
    return [f for f in analysed_fields(df, exclude) if is_numeric(f.dataType, with_boolean)]


def numeric_summary(df: DataFrame, exclude: Iterable[str] = (), wide: DataFrame | None = None) -> DataFrame:
    """count, mean, sample std, median (4 dp) and unrounded min / max per numeric column."""
    if wide is None:
        wide = wide_stats(df, exclude, dates=False, pairs=False, cache=False)
    return numeric_from_wide(wide).select(
        "column", F.col("n").alias("count"), round_even(F.col("mean"), 4).alias("mean"),
        round_even(F.col("std"), 4).alias("std"), round_even(F.col("q")[1], 4).alias("median"), "min", "max")


def categorical_summary(df: DataFrame, exclude: Iterable[str] = (), stats: DataFrame | None = None) -> DataFrame:
    """count, distinct count, most frequent value and its count per non-numeric column."""
    fields = [f for f in analysed_fields(df, exclude) if not is_numeric(f.dataType)]
    stats = stats if stats is not None else column_stats(df, fields)
    names = [f.name for f in fields]
    return (
        stats.where(F.col("column").isin(names))
        .select(
            "column",
            (F.col("n_rows") - F.col("n_null")).alias("count"),
            F.col("distinct_count").alias("unique"),
            "top",
            "freq",
        )
    )


def describe_all(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """One row per column with count, unique/top/freq (non-numeric) or moments and quartiles."""
    fields = analysed_fields(df, exclude)
    num = [f for f in fields if is_numeric(f.dataType)]
    other = [f for f in fields if not is_numeric(f.dataType)]
    parts = []
    if num:
        wide = wide_stats(df, exclude, dates=False, pairs=False, cache=False)
        parts.append(numeric_from_wide(wide).select(
            "column", F.col("n").alias("count"),
            F.lit(None).cast("bigint").alias("unique"), F.lit(None).cast("string").alias("top"),
            F.lit(None).cast("bigint").alias("freq"),
            round_even(F.col("mean"), 4).alias("mean"), round_even(F.col("std"), 4).alias("std"), "min",
            round_even(F.col("q")[0], 4).alias("q25"), round_even(F.col("q")[1], 4).alias("q50"),
            round_even(F.col("q")[2], 4).alias("q75"), "max"))
    if other:
        cat = categorical_summary(df, exclude, column_stats(df, other))
        parts.append(
            cat.select(
                "column", "count", "unique", "top", "freq",
                *[F.lit(None).cast("double").alias(c) for c in
                  ("mean", "std", "min", "q25", "q50", "q75", "max")],
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def correlation_matrix(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    fields = numeric_fields(df, exclude, with_boolean=False)
    return correlation_pairs(df, fields)


def column_roles(df: DataFrame, exclude: Iterable[str] = (), stats: DataFrame | None = None,
                 date_share: float = 0.8, max_categories: int = 20, category_ratio: float = 0.05,
                 wide: DataFrame | None = None) -> DataFrame:
    """(column, position, role, date_pct): numeric, temporal, categorical or text.

    The first matching rule wins: numeric type; temporal type, or a string
    column where more than `date_share` of all rows are real dates in a known
    text form; few distinct values (≤ `max_categories`, or fewer than
    `category_ratio` of the rows); otherwise text.
    """
    fields = analysed_fields(df, exclude)
    stats = stats if stats is not None else column_stats(df, fields, with_top=False)
    strings = [f for f in fields if is_string(f.dataType)]
    if strings and wide is not None:
        stats = stats.join(wide.select(F.inline("dates")), "column", "left")
    elif strings:
        dates = df.agg(F.array(*[
            F.struct(F.lit(f.name).alias("column"),
                     F.count(parse_date_text(col(f.name))).alias("n_dates"))
            for f in strings]).alias("a")).select(F.inline("a"))
        stats = stats.join(dates, "column", "left")
    else:
        stats = stats.withColumn("n_dates", F.lit(None).cast("bigint"))
    kinds = {f.name: ("numeric" if is_numeric(f.dataType) else
                      "temporal" if is_temporal(f.dataType) else
                      "string" if is_string(f.dataType) else "other") for f in fields}
    kind = F.create_map(*[x for k, v in kinds.items() for x in (F.lit(k), F.lit(v))])[F.col("column")]
    share = F.col("n_dates") / F.greatest(F.col("n_rows"), F.lit(1))
    role = (
        F.when(kind == "numeric", "numeric")
        .when(kind == "temporal", "temporal")
        .when((kind == "string") & (share > date_share), "temporal")
        .when((F.col("distinct_count") <= max_categories)
              | (F.col("distinct_count") / F.greatest(F.col("n_rows"), F.lit(1)) < category_ratio),
              "categorical")
        .otherwise("text")
    )
    return stats.select(
        "column",
        F.col("position").cast("int").alias("position"),
        role.alias("role"),
        F.when(kind == "string", pct(F.col("n_dates"), F.col("n_rows"))).alias("date_pct"),
    )


_PROBS = (0.25, 0.5, 0.75)
_NUM = ("array<struct<position:int,column:string,is_bool:boolean,n:bigint,mean:double,std:double,min:double,"
        "max:double,q:array<double>,g1:double>>")
_PAIRS = "array<struct<col_a:string,col_b:string,n:bigint,r:double>>"


def number_stats(df: DataFrame, fields: Sequence[tuple[int, T.StructField]]) -> DataFrame:
    """Per (position, numeric field) count, moments, extremes and exact quartiles.

    The table is unpivoted to (position, value), so the plan does not grow with the
    number of columns; Spark adds the moments up before the shuffle.
    """
    meta = df.sparkSession.createDataFrame(
        [(pos, f.name, isinstance(f.dataType, T.BooleanType)) for pos, f in fields],
        "position int, column string, is_bool boolean")
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(pos).alias("position"), as_double(f.name, f.dataType).alias("value")) for pos, f in fields]))) \
        .where(F.col("value").isNotNull())
    moments = long.groupBy("position").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"), F.skewness("value").alias("g1"))
    quartiles = grouped_quantiles(long, "position", "value", _PROBS)
    return meta.join(moments, "position", "left").join(quartiles, "position", "left").select(
        "position", "column", "is_bool", F.coalesce("n", F.lit(0)).alias("n"), "mean", "std", "min", "max", "q", "g1")


def _as_array(rows: DataFrame | None, kind: str) -> F.Column:
    """All rows of a small table as one array of structs, for use in a one-row table."""
    if rows is None:
        return F.array().cast(kind)
    return rows.agg(F.sort_array(F.collect_list(F.struct(*rows.columns))).cast(kind).alias("a")).scalar()


def wide_stats(df: DataFrame, exclude: Iterable[str] = (), dates: bool = True, pairs: bool = True,
               patterns=None, cache: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    """Every per-column statistic the analyses need, as one row of arrays.

    `num`: per numeric column (booleans as 0/1) count, mean, sample std, min, max,
    exact quartiles (linear interpolation) and population skewness; `dates`: per
    text column the rows that are real dates; `pii`: per text column and
    pattern the matching values; `pairs`: per pair of non-boolean numeric
    columns the count and Pearson r. `columns` limits the numeric part.
    """
    fields = analysed_fields(df, exclude)
    num = [(i + 1, f) for i, f in enumerate(fields) if is_numeric(f.dataType)
           and (columns is None or f.name in columns)]
    strings = [(i + 1, f) for i, f in enumerate(fields) if is_string(f.dataType)]
    cols = [F.count(F.lit(1)).alias("n_rows")]
    if dates:
        ds = [F.struct(F.lit(f.name).alias("column"), F.count(parse_date_text(col(f.name))).alias("n_dates"))
              for _, f in strings]
        cols.append(F.array(*ds).alias("dates") if ds else
                    F.array().cast("array<struct<column:string,n_dates:bigint>>").alias("dates"))
    if patterns:
        from .pii import matches
        ps = [F.struct(F.lit(f.name).alias("column"), F.lit(t).alias("pii_type"), F.count(col(f.name)).alias("n_values"),
                       F.count_if(matches(col(f.name), t, p)).alias("n_match"))
              for _, f in strings for t, p, _ in patterns]
        cols.append(F.array(*ps).alias("pii") if ps else
                    F.array().cast("array<struct<column:string,pii_type:string,n_values:bigint,n_match:bigint>>")
                    .alias("pii"))
    out = df.agg(*cols).withColumn("num", _as_array(number_stats(df, num) if num else None, _NUM))
    if pairs:
        paired = [f for _, f in num if not isinstance(f.dataType, T.BooleanType)]
        out = out.withColumn("pairs", _as_array(correlation_pairs(df, paired) if len(paired) > 1 else None, _PAIRS))
    return out.cache() if cache else out


def numeric_from_wide(wide: DataFrame) -> DataFrame:
    return wide.select(F.inline("num"))
