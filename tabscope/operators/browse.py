"""Browsing a table: column selection, sorting with global ranks, pages and previews."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import clean, col
from ..session import materialize


def select_columns(df: DataFrame, chosen: Iterable[str]) -> DataFrame:
    """The chosen columns in table order; names are matched exactly, unknown ones ignored."""
    want = set(chosen)
    return df.select(*[col(c) for c in df.columns if c in want])


def global_rank(sorted_df: DataFrame) -> DataFrame:
    """Number the rows of a sorted DataFrame 1..n without funnelling them into one task.

    The sort range-partitions the rows; each row's rank is the number of rows in
    earlier partitions plus its index inside its own partition. The sorted rows
    are checkpointed first so both uses see one execution.
    """
    tagged = materialize(sorted_df.withColumn("_pid", F.spark_partition_id())
                         .withColumn("_mid", F.monotonically_increasing_id()))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
                           .alias("_before"))
    # one row per partition: a bounded broadcast
    ranked = tagged.join(F.broadcast(offsets), "_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return ranked.withColumn("rank", F.coalesce("_before", F.lit(0)) + local + 1).drop("_pid", "_mid", "_before")


def sort_rows(df: DataFrame, column: str, ascending: bool = True, order_by: str | None = None,
              keep: Iterable[str] | None = None) -> DataFrame:
    """All rows sorted on one column, nulls (and NaN) last either way, ties by `order_by`;
    `rank` numbers the result 1..n. An unknown column leaves the `order_by` order.
    Values are returned unchanged (a NaN stays NaN)."""
    keep = list(keep) if keep is not None else df.columns
    keys, extra = [], []
    if column in df.columns:
        extra = [clean(column, df.schema[column].dataType).alias("_k")]
        keys.append(F.col("_k").asc_nulls_last() if ascending else F.col("_k").desc_nulls_last())
    if order_by:
        keys.append(col(order_by).asc())
    sorted_df = df.select(*[col(c) for c in keep], *extra).orderBy(*keys)
    ranked = global_rank(sorted_df)
    return ranked.select(F.col("rank").cast("bigint").alias("rank"), *[col(c) for c in keep])


def clamp_page_size(per_page: int | None, default: int = 50, maximum: int = 200) -> int:
    if per_page is None:
        return default
    return max(1, min(maximum, int(per_page)))


# Pages ending beyond this many rows are cut from globally ranked rows instead of a
# per-task top-k (which would keep every row before the page in each task).
TOP_K_ROWS = 100_000


def paginate(df: DataFrame, page: int, per_page: int | None, order_by: str,
             keep: Iterable[str] | None = None) -> DataFrame:
    """One 1-based page in `order_by` order with `page_row`, `total_rows` and `total_pages`."""
    if page < 1:
        raise ValueError("page must be 1 or more")
    n = clamp_page_size(per_page)
    keep = list(keep) if keep is not None else df.columns
    total = df.count()
    pages = -(-total // n)
    first = (page - 1) * n
    if first + n <= TOP_K_ROWS:
        rows = df.select(*[col(c) for c in keep]).orderBy(col(order_by)).offset(first).limit(n)
        numbered = rows.select(F.row_number().over(Window.orderBy(col(order_by))).alias("page_row"),
                               *[col(c) for c in keep])
    else:
        ranked = global_rank(df.select(*[col(c) for c in keep]).orderBy(col(order_by)))
        numbered = ranked.where((F.col("rank") > first) & (F.col("rank") <= first + n)) \
            .select((F.col("rank") - first).alias("page_row"), *[col(c) for c in keep])
    return numbered.select(
        F.col("page_row").cast("int").alias("page_row"),
        *[col(c) for c in keep],
        F.lit(total).cast("bigint").alias("total_rows"),
        F.lit(pages).cast("bigint").alias("total_pages"),
    )


def head_rows(df: DataFrame, n: int, order_by: str) -> DataFrame:
    """The first n rows in `order_by` order: a top-k (each task keeps only its n
    smallest) for small n, a cut of globally ranked rows for large n."""
    if n <= TOP_K_ROWS:
        return df.orderBy(col(order_by)).limit(n)
    return global_rank(df.orderBy(col(order_by))).where(F.col("rank") <= n).drop("rank")


def raw_series(df: DataFrame, x: str, y: str, color: str | None, order_by: str, limit: int = 5000) -> DataFrame:
    """Builder series without aggregation: the first complete rows; x and color as text."""
    from .charts import raw_points
    from ..functions.columns import as_text
    pts = raw_points(df, x, y, color, order_by, limit)
    return pts.select(
        col(order_by).alias(order_by),
        as_text(x, df.schema[x].dataType).alias("x"),
        clean(y, df.schema[y].dataType).cast("double").alias("y"),
        (as_text(color, df.schema[color].dataType) if color else F.lit(None).cast("string")).alias("color"),
    )
