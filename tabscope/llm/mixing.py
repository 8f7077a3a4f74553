"""Choosing documents so that sources reach target weights, by hierarchical budgeting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

ORDER_BITS = 40


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], total: float, weights: Mapping[tuple, float] | None = None) -> DataFrame:
    """The `leaves` (a column for each level, capacity) with the budget that each one gets.

    `total` flows from the root down. Children share their parent's budget by weight; what a
    child cannot hold goes to its siblings, and only what no sibling can hold has already
    gone to the parent's siblings. `weights` maps paths, such as ("web", "en"), to weights;
    others weigh 1. Nulls are a child like any other.
    """
    levels = list(levels)
    budgets = None
    for depth in range(1, len(levels) + 1):
        path = levels[:depth]
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").alias("room")).withColumn("weight", _weight(path, weights or {}))
        if budgets is None:
            nodes = nodes.withColumn("parent_budget", F.lit(float(total)))
        else:
            nodes = _join(nodes, budgets.withColumnRenamed("budget", "parent_budget"), path[:-1])
        # Children fill up in the order of room by weight: those before the water line are full.
        family = Window.partitionBy(*path[:-1]) if depth > 1 else Window.partitionBy(F.lit(0))
        rising = family.orderBy(F.try_divide(F.col("room"), "weight").asc_nulls_last(), *path)
        before = rising.rowsBetween(Window.unboundedPreceding, -1)
        after = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        nodes = nodes.withColumn("filled", F.coalesce(F.sum("room").over(before), F.lit(0.0))).withColumn("open", F.sum("weight").over(after))
        level = F.coalesce(F.try_divide(F.col("parent_budget") - F.col("filled"), "open"), F.lit(0.0))
        nodes = nodes.withColumn("full", level * F.col("weight") >= F.col("room")).withColumn("level", level)
        line = F.min(F.when(~F.col("full"), F.struct("filled", "level"))).over(family)["level"]
        budgets = nodes.withColumn("line", line).select(
            *path, F.when(F.col("full"), F.col("room")).otherwise(F.col("line") * F.col("weight")).alias("budget"))
    return _join(leaves, budgets, levels)


def _weight(path: list[str], weights: Mapping[tuple, float]) -> Column:
    weight = F.lit(1.0)
    for names, value in weights.items():
        if len(names) == len(path):
            same = F.lit(True)
            for column, name in zip(path, names):
                same = same & F.col(column).eqNullSafe(F.lit(name))
            weight = F.when(same, F.lit(float(value))).otherwise(weight)
    return weight


def _join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """An inner join in which null keys are equal; `right` gives its other columns."""
    right = right.withColumnsRenamed({k: f"{k}_of_right" for k in keys})
    same = F.lit(True)
    for k in keys:
        same = same & left[k].eqNullSafe(right[f"{k}_of_right"])
    return left.join(right, same).drop(*(f"{k}_of_right" for k in keys))


def mix(docs: DataFrame, levels: Mapping[str, Column], tokens: Column, total: float | None = None, share: float = 0.5,
        weights: Mapping[tuple, float] | None = None, epochs: int = 1, seed: int = 23, bucket_tokens: int = 5_000_000) -> DataFrame:
    """All columns of the chosen rows of `docs`, with mix_tokens and mix_copies.

    `levels` names the tree's levels from the top and gives each one's value for a row;
    `tokens` is a row's length. The budget is `total` tokens, or `share` of all there are.
    A leaf that gets more than it has is read again, up to `epochs` times: mix_copies says
    how often a row is used. In its last epoch a leaf gives the rows of a seeded order whose
    tokens begin within the budget, so it passes its budget by less than one row.

    Nulls among level values are a value of their own. Rows without tokens are chosen as
    long as their place in the order is within the budget. Repeated rows each count. Columns
    of `docs` must not be named like a level with mix_ before it, nor like the ones added here.
    """
    names = [f"mix_{name}" for name in levels]
    rows = docs.withColumns({f"mix_{name}": value for name, value in levels.items()} | {"mix_tokens": F.coalesce(tokens, F.lit(0)).cast("long")})
    leaves = stored(rows.groupBy(*names).agg(F.sum("mix_tokens").cast("double").alias("held")), "token-leaves")
    held = int(leaves.agg(F.sum("held")).first()[0] or 0)
    budgets = leaf_budgets(leaves.withColumn("capacity", F.col("held") * epochs), names, float(total) if total is not None else share * held, weights)
    whole = F.coalesce(F.floor(F.try_divide(F.col("budget"), "held")), F.lit(0))
    budgets = stored(budgets.select(*names, whole.alias("mix_whole"), (F.col("budget") - whole * F.col("held")).alias("mix_rest")), "token-budgets")

    # Each epoch has its own order. It covers all columns, so that repeated ids do not fall together.
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "mix_whole", *docs.columns), 64 - ORDER_BITS)
    step = max(1, (1 << ORDER_BITS) // max(1, held // bucket_tokens + 1))
    rows = _join(rows, budgets, names).withColumn("mix_order", order).withColumn("mix_range", F.floor(F.col("mix_order") / step))

    # A leaf's order is cut into ranges of hashes: sums of ranges place each range, and only within one are rows sorted.
    parts = rows.groupBy(*names, "mix_range").agg(F.sum("mix_tokens").alias("size"))
    earlier = Window.partitionBy(*names).orderBy("mix_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(parts.select(*names, "mix_range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("mix_before")), "token-ranges")

    placed = _join(rows, parts, [*names, "mix_range"])
    within = Window.partitionBy(*names, "mix_range").orderBy("mix_order", *_sortable(docs)).rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("mix_before") + F.coalesce(F.sum("mix_tokens").over(within), F.lit(0))
    placed = placed.withColumn("mix_copies", (F.col("mix_whole") + (start < F.col("mix_rest")).cast("long")).cast("int"))
    return placed.where("mix_copies > 0").select(*docs.columns, "mix_tokens", "mix_copies")


def _sortable(docs: DataFrame) -> list[str]:
    return [name for name, kind in docs.dtypes if "map" not in kind and "variant" not in kind and name != "text"]
