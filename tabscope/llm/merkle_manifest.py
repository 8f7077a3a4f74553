"""A Merkle manifest of a dataset: one digest for the whole, and a proof for every row.

The rows of each group, in order, are the leaves of a tree in which every eight
consecutive nodes have a parent; the groups' roots are the leaves of one more tree above.
Trees are stored in blocks of a few levels, one row of a table for each block. Within a
block the nodes lie in van Emde Boas order: the upper half of the levels first, then every
subtree below it, each laid out the same way. Where a node lies is worked out from its
level and number alone, both when a block is built and when siblings are looked up. The
roots of blocks are the leaves of the blocks above.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from ..operators.browse import global_rank
from .common import stored

ARITY = 8
PATH = ArrayType(StructType().add("left", StringType()).add("right", StringType()))
PROOF = StructType().add("proof", StringType()).add("folded", StringType())


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values, in lowercase hex. Each is written as its UTF-8 length, a colon and its text; a null is `-`."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))
                             for text in texts]), 256)


def subtree_size(levels: int) -> int:
    """Nodes of a full tree that has `levels` levels of nodes."""
    return (ARITY**levels - 1) // (ARITY - 1)


def address(level: int, number: np.ndarray, levels: int) -> np.ndarray:
    """Where the nodes `number` of `level` (0 is the root) lie in a tree of `levels` levels of nodes."""
    if levels == 1:
        return number * 0
    upper = levels // 2
    if level < upper:
        return address(level, number, upper)
    lower = levels - upper
    below = ARITY ** (level - upper)
    return subtree_size(upper) + number // below * subtree_size(lower) + address(level - upper, number % below, lower)


def parent(children: str) -> str:
    """The digest above a run of nodes, from their hex digests joined."""
    return hashlib.sha256(children.encode()).hexdigest()


def build_block(leaves: list[str], levels: int) -> bytes:
    """The nodes of a block over `leaves`, of 32 bytes each; places without a node, and those after the last, stay empty."""
    nodes = np.zeros(subtree_size(levels + 1), "V32")
    last, row = 0, leaves
    for level in range(levels, -1, -1):
        places = address(level, np.arange(len(row)), levels + 1)
        nodes[places] = np.frombuffer(bytes.fromhex("".join(row)), "V32")
        last = max(last, int(places.max()))
        row = [parent("".join(row[i:i + ARITY])) for i in range(0, len(row), ARITY)]
    return nodes[:last + 1].tobytes()


def siblings(nodes: bytes, size: int, levels: int, number: int) -> list[tuple[str, str]]:
    """The digests left and right of leaf `number` and of each of its ancestors in a block over `size` leaves."""
    held, found = np.frombuffer(nodes, "V32"), []
    for level in range(levels, 0, -1):
        first = number - number % ARITY
        run = held[address(level, np.arange(first, min(first + ARITY, size)), levels + 1)].tobytes().hex()
        cut = 64 * (number - first)
        found.append((run[:cut], run[cut + 64:]))
        number, size = number // ARITY, -(-size // ARITY)
    return found


def fold(leaf: str, path: list[tuple[str, str]]) -> str:
    """The root that `leaf` leads to along the siblings in `path`."""
    for left, right in path:
        leaf = parent(left + leaf + right)
    return leaf


@dataclass
class Manifest:
    """`leaves`: tree, place (from 0), the columns that order it, digest. `blocks`: for each layer of blocks from
    the leaves up, tree, block, size (its leaves), levels, nodes. `top`: such layers of the tree over all groups,
    whose leaves are the groups in the order of `groups` (tree, place, digest). A block has up to `width` leaves."""
    leaves: DataFrame
    blocks: list[DataFrame]
    top: list[DataFrame]
    groups: DataFrame
    width: int


def manifest(rows: DataFrame, tree: str, order: str, digest: str, block_levels: int = 4) -> Manifest:
    """The manifest of `rows`: a tree for each value of the column `tree`, its leaves in the order of `order`.

    Nulls come first and make a group of their own. Rows with equal `order` stand in the order
    of their digests. An empty table has no trees. Columns besides these three are kept with
    the leaves, unless they are named tree, place or digest. A block of four levels has up to
    4,096 leaves and 150 KB.
    """
    others = [F.col(f"`{c}`") for c in rows.columns if c not in (tree, digest, "tree", "place", "digest")]
    # Sorting reads its input twice, so the digests are fixed before.
    named = stored(rows.select(F.col(tree).alias("tree"), F.col(digest).alias("digest"), *others), "row-digests")
    key = F.col("tree").asc_nulls_first()
    leaves = _placed(named.orderBy(key, F.col(f"`{order}`").asc_nulls_first(), "digest"), ["tree"])
    blocks, roots = _layers(leaves, block_levels)
    groups = _placed(roots.orderBy(key), [])
    top, _ = _layers(groups.select(F.lit(0).alias("tree"), "place", "count", "digest"), block_levels)
    return Manifest(leaves, blocks, top, groups, ARITY**block_levels)


def _placed(ordered: DataFrame, tree: list[str]) -> DataFrame:
    """Rows with their place in their tree and its number of leaves."""
    ranked = global_rank(ordered)
    starts = ranked.groupBy(*[F.col(c).alias("of") for c in tree]).agg(F.min("rank").alias("start"), F.count("*").alias("count"))
    joined = ranked.join(starts, F.col("tree").eqNullSafe(F.col("of")) if tree else F.lit(True)).drop("of")
    return stored(joined.withColumn("place", F.col("rank") - F.col("start")).drop("rank", "start"), "manifest-leaves")


@F.pandas_udf(BinaryType())
def _build(leaves: pd.Series, levels: pd.Series) -> pd.Series:
    return pd.Series([build_block(list(row), int(n)) for row, n in zip(leaves, levels)])


def _layers(leaves: DataFrame, block_levels: int) -> tuple[list[DataFrame], DataFrame]:
    """The blocks over `leaves` (tree, place, count, digest), layer by layer, and every tree's root (tree, digest)."""
    layers, tops, width = [], [], ARITY**block_levels
    nodes = leaves.select("tree", "place", "count", "digest")
    while not nodes.isEmpty():
        # Eight to the power of the levels covers all nodes; worked out in whole numbers.
        height = sum((F.col("count") > ARITY**n).cast("int") for n in range(block_levels))
        rows = nodes.groupBy("tree", F.expr(f"place div {width}").alias("block"), "count").agg(
            F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"].alias("row"))
        built = rows.select("tree", "block", "count", F.size("row").alias("size"), height.alias("levels"), _build("row", height).alias("nodes"))
        layers.append(stored(built, "manifest-blocks"))
        roots = layers[-1].withColumn("digest", F.lower(F.hex(F.substring("nodes", 1, 32))))
        tops.append(roots.where(F.col("count") <= width).select("tree", "digest"))
        nodes = roots.where(F.col("count") > width).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("count") / width).alias("count"), "digest")
    found = tops[0] if tops else nodes.select("tree", "digest")
    for more in tops[1:]:
        found = found.unionByName(more)
    return layers, found


@F.pandas_udf(ArrayType(PATH))
def _paths(nodes: pd.Series, size: pd.Series, levels: pd.Series, above: pd.Series) -> pd.Series:
    out = []
    for block, n, height, rest in zip(nodes, size, levels, above):
        rest = [(step["left"], step["right"]) for step in rest]
        out.append([[{"left": a, "right": b} for a, b in siblings(block, n, height, i) + rest] for i in range(n)])
    return pd.Series(out)


def _block_paths(layers: list[DataFrame], width: int, roots: DataFrame) -> DataFrame:
    """The lowest layer with `above`: the siblings from each block's root up to the root of all. `roots` has them for each tree."""
    known = None
    for layer in reversed(layers):
        ends = layer.where(F.col("count") <= width).join(roots, F.col("tree").eqNullSafe(F.col("of"))).drop("of")
        if known is not None:
            ends = ends.unionByName(layer.join(known, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))).drop("of", "at"))
        known = ends.select(F.col("tree").alias("of"), F.posexplode(_paths("nodes", "size", "levels", "above")).alias("number", "above"), "block").select(
            "of", (F.col("block") * width + F.col("number")).alias("at"), "above")
    return ends


@F.pandas_udf(ArrayType(PROOF))
def _prove(nodes: pd.Series, size: pd.Series, levels: pd.Series, above: pd.Series, places: pd.Series, claims: pd.Series) -> pd.Series:
    out = []
    for block, n, height, rest, numbers, leaves in zip(nodes, size, levels, above, places, claims):
        rest, found = [(step["left"], step["right"]) for step in rest], []
        for number, leaf in zip(numbers, leaves):
            path = siblings(block, n, height, int(number)) + rest
            found.append({"proof": parent("".join(left + right for left, right in path)), "folded": fold(leaf, path)})
        out.append(found)
    return pd.Series(out)


def proofs(made: Manifest, rows: DataFrame, claim: str) -> DataFrame:
    """`rows`, leaves of `made` by tree and place, with subroot, root, proof_sha256, folded_root and verified.

    The column `claim` holds the digest that a row has now. folded_root is where it leads
    along the row's siblings in the manifest; `verified` tells whether that is the root of
    all. proof_sha256 is the digest of those siblings from the leaf up, from left to right.
    """
    if not made.blocks:
        return rows.select("*", *[F.lit(None).cast("string").alias(c) for c in ("subroot", "root", "proof_sha256", "folded_root")],
                           F.lit(None).cast("boolean").alias("verified"))
    none = F.array().cast(PATH).alias("above")
    over = _block_paths(made.top, made.width, made.top[-1].select(F.col("tree").alias("of"), none))
    steps = over.select("block", F.posexplode(_paths("nodes", "size", "levels", "above")).alias("number", "above")).select(
        (F.col("block") * made.width + F.col("number")).alias("at"), "above")
    groups = stored(made.groups.join(steps, F.col("place") == F.col("at")).select(F.col("tree").alias("of"), F.col("digest").alias("subroot"), "above"), "manifest-groups")
    blocks = stored(_block_paths(made.blocks, made.width, groups.select("of", "above")), "manifest-paths")
    root = made.top[-1].select(F.lower(F.hex(F.substring("nodes", 1, 32))).alias("root"))

    claims = rows.select("tree", F.expr(f"place div {made.width}").alias("in"), F.struct((F.col("place") % made.width).alias("number"), F.struct("*").alias("row")).alias("leaf"))
    claims = claims.groupBy(F.col("tree").alias("of"), "in").agg(F.collect_list("leaf").alias("leaves"))
    found = blocks.join(claims, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in")))
    proved = _prove("nodes", "size", "levels", "above", F.col("leaves.number"), F.col("leaves.row")[claim])
    each = found.select(F.explode(F.arrays_zip(F.col("leaves.row").alias("row"), proved.alias("made"))).alias("x")).select("x.row.*", "x.made.*")
    each = each.join(groups.select("of", "subroot"), F.col("tree").eqNullSafe(F.col("of"))).drop("of").join(F.broadcast(root))
    return each.withColumnsRenamed({"proof": "proof_sha256", "folded": "folded_root"}).withColumn("verified", F.col("folded_root") == F.col("root"))
