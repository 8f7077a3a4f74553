"""The prefix trie of conversations: how many begin alike, and what shared turns would save.

A turn's id is the MD5 digest of its role and text, so a conversation is a key of 16 bytes a
turn. Keys go in order to parts of a bounded size. Each part grows an adaptive radix tree:
nodes hold the bytes on which no key differs, and change their layout as children are
added. Bytes within an id are only steps on the way; at the end of each id stands a node of
the trie. Neighbouring parts share the nodes on which the one's last and the other's first
key agree. Only those are added up afterwards.
"""

from __future__ import annotations

import hashlib
from bisect import bisect
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

WIDTH = 16


def common_bytes(one: bytes, two: bytes) -> int:
    """How many bytes the two have in common at their beginning."""
    size = min(len(one), len(two))
    differ = int.from_bytes(one[:size], "big") ^ int.from_bytes(two[:size], "big")
    return size - (differ.bit_length() + 7) // 8


class RadixNode:
    """A node of an adaptive radix tree. `path` are the bytes that lead to it, `row` is the first key below it.

    Up to 16 children stand in order beside their first bytes; up to 48 are found through a
    table of 256 places; more stand in such a table themselves.
    """
    __slots__ = ("path", "row", "ends", "bytes", "below")

    def __init__(self, path: bytes, row: int, ends: bool):
        self.path, self.row, self.ends, self.bytes, self.below = path, row, ends, bytearray(), []

    def place(self, byte: int) -> int:
        """Where the child that begins with `byte` stands; -1 for none."""
        if self.bytes is None:
            return byte if self.below[byte] else -1
        if len(self.bytes) < 256:
            return self.bytes.find(byte)
        return self.bytes[byte] - 1

    def add(self, child: RadixNode) -> None:
        byte = child.path[0]
        if self.bytes is not None and len(self.below) == 16:
            table = bytearray(256)
            for place, known in enumerate(self.bytes):
                table[known] = place + 1
            self.bytes = table
        elif self.bytes is not None and len(self.below) == 48:
            self.bytes, self.below = None, [self.below[place - 1] if place else None for place in self.bytes]
        if self.bytes is None:
            self.below[byte] = child
        elif len(self.bytes) < 256:
            place = bisect(self.bytes, byte)
            self.bytes.insert(place, byte)
            self.below.insert(place, child)
        else:
            self.below.append(child)
            self.bytes[byte] = len(self.below)

    def insert(self, key: bytes, row: int) -> None:
        """Add a key below this node, the root. Keys come in order."""
        node, at = self, 0
        while at < len(key):
            place = node.place(key[at])
            if place < 0:
                node.add(RadixNode(key[at:], row, True))
                return
            child = node.below[place]
            same = common_bytes(child.path, key[at:at + len(child.path)])
            if same < len(child.path):
                upper = RadixNode(child.path[:same], child.row, False)
                child.path = child.path[same:]
                upper.add(child)
                node.below[place] = child = upper
            node, at = child, at + same
        node.ends = True


def part_nodes(keys: list[bytes], sizes: list, counts: list[int], ids: list, before: bytes | None, after: bytes | None) -> Iterator[dict]:
    """The trie's nodes over one part's keys, which are distinct and in order.

    `sizes` are the bytes of each key's texts, `counts` and `ids` its conversations and the
    smallest of them. `before` and `after` are the keys next to this part. `key` names the
    nodes that other parts have too; their figures add up to those of the whole trie.
    """
    root = RadixNode(b"", 0, False)
    for row, key in enumerate(keys):
        root.insert(key, row)
    order, todo = [], [(root, -1, 0, -1)]
    while todo:
        node, start, end, above = todo.pop()
        order.append((node, start, end, above))
        todo.extend((child, end, end + len(child.path), len(order) - 1) for child in node.below if child)

    begun = common_bytes(before, keys[0]) // WIDTH if before is not None else -1
    going = common_bytes(after, keys[-1]) // WIDTH if after is not None else -1
    twice = [0] * (begun + 2)
    for depth in range(begun, 0, -1):
        twice[depth] = twice[depth + 1] + int(sizes[0][depth - 1])
    twice[0] = twice[1] if begun > 0 else 0

    # conversations, smallest id, last row, nodes of the next depth, leaves, bytes of all conversations, bytes of all nodes
    sums = [[0, None, node.row, 0, 0, 0, 0] for node, *_ in order]
    found: list[list[tuple]] = [[] for _ in order]
    for i in range(len(order) - 1, -1, -1):
        node, start, end, above = order[i]
        own = sums[i]
        if node.ends:
            own[0] += counts[node.row]
            own[1] = ids[node.row] if own[1] is None else min(own[1], ids[node.row])
        for depth in range(end // WIDTH, start // WIDTH, -1):
            size = int(sizes[node.row][depth - 1]) if depth else 0
            own[4] = own[4] or 1
            own[5], own[6] = own[5] + own[0] * size, own[6] + size
            first, last = node.row == 0 and depth <= begun, own[2] == len(keys) - 1 and depth <= going
            children, leaves, once = own[3], own[4], own[6]
            if first:
                children, leaves, once = children - (depth < begun), leaves - (begun * WIDTH == len(before)), once - twice[depth]
            found[i].append((depth, first or last, children, leaves, own[5] - once, node.ends and depth * WIDTH == end))
            own[3] = 1
        if above >= 0:
            upper = sums[above]
            upper[0] += own[0]
            upper[1] = own[1] if upper[1] is None else min(upper[1], own[1])
            upper[2] = max(upper[2], own[2])
            for k in range(3, 7):
                upper[k] += own[k]

    name = lambda row, depth: hashlib.md5(keys[row][:depth * WIDTH]).digest()
    lowest: list[tuple] = []
    for i, (node, _, _, above) in enumerate(order):
        # The last node of the trie on the way here: its smallest conversation and whether other parts have it.
        parent = lowest[above] if above >= 0 else (None, False)
        for depth, shared, children, leaves, saved, ends in reversed(found[i]):
            yield {"key": name(node.row, depth) if shared else None, "parent_key": name(node.row, depth - 1) if parent[1] else None,
                   "conv_id": sums[i][1], "depth": depth, "parent_conv_id": None if parent[1] else parent[0], "n_convs": sums[i][0],
                   "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "row": node.row if ends else None}
            parent = (sums[i][1], shared)
        lowest.append(parent)


def _ended(names: DataFrame) -> DataFrame:
    """name, n, conv_id (the smallest) and ends_sha256 for each name of `names` (name, conv_id)."""
    kind = names.schema["conv_id"].dataType.simpleString()

    def join(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["conv_id"].astype(str)
            yield frame.assign(ids=texts).groupby("name", sort=False).agg(conv_id=("conv_id", "first"), n=("ids", "size"), ids=("ids", ",".join)).reset_index()

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, made = None, None
        for frame in frames:
            out = []
            for row in frame.itertuples():
                if row.name != name:
                    if made:
                        out.append((name, first, n, made.hexdigest()))
                    name, first, n, made = row.name, row.conv_id, 0, hashlib.sha256()
                made.update(("," * (n > 0) + row.ids).encode())
                n += row.n
            yield pd.DataFrame(out, columns=["name", "conv_id", "n", "ends_sha256"])
        if made:
            yield pd.DataFrame([(name, first, n, made.hexdigest())], columns=["name", "conv_id", "n", "ends_sha256"])

    # The ids of a very common conversation are joined by many tasks; only the digest needs them one after the other.
    ids = names.repartitionByRange("name", "conv_id").sortWithinPartitions("name", "conv_id").mapInPandas(join, f"name string, conv_id {kind}, n long, ids string")
    return ids.repartition("name").sortWithinPartitions("name", "conv_id").mapInPandas(digest, f"name string, conv_id {kind}, n long, ends_sha256 string")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, part_rows: int = 50_000) -> DataFrame:
    """One row for every distinct beginning of the conversations in `turns` (conv_id, turn, role, text).

    conv_id is the smallest conversation that begins so, parent_conv_id the one of the same
    beginning without its last turn (null for depth 0), n_convs their number, n_children and
    n_leaves the beginnings one turn longer and those that none continues, saved_tokens the
    UTF-8 bytes of text that need not be repeated from here on if shared turns are kept once,
    ends_sha256 the digest of the ids (joined by commas, in order) that end here.

    Turns are ordered by `turn`, nulls first, then by their digest; a null role or text is an
    empty one. Rows without conv_id belong to no conversation. `conversations` (conv_id) may
    name some without turns, which only the first node holds. Repeated ids are one conversation.
    Other columns are ignored; without conversations there are no nodes.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    named = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    each = turns.where("conv_id is not null").select("conv_id", F.struct("turn", named.alias("id"), F.octet_length(text).alias("size")).alias("x"))
    if conversations is not None:
        each = each.unionByName(conversations.where("conv_id is not null").select("conv_id", F.lit(None).cast(each.schema["x"].dataType).alias("x")))
    whole = each.groupBy("conv_id").agg(F.sort_array(F.collect_list("x")).alias("x"))
    whole = whole.select("conv_id", F.array_join("x.id", "").alias("ids"), F.col("x.size").alias("sizes")).withColumn("name", F.md5("ids"))
    whole = stored(whole, "conversations")

    ended = _ended(whole.select("name", "conv_id"))
    distinct = whole.groupBy("name").agg(F.first("ids").alias("ids"), F.first("sizes").alias("sizes"))
    distinct = stored(distinct.join(ended, "name").select(F.unhex("ids").alias("key"), "sizes", "conv_id", "n", "ends_sha256"), "distinct-conversations")
    # As much as `part_rows` conversations of ten turns.
    turns_in_all = distinct.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    parts = distinct.repartitionByRange(1 + turns_in_all // (10 * part_rows), "key").withColumn("part", F.spark_partition_id())
    parts = stored(parts, "conversation-parts")
    ends = parts.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    in_order = Window.orderBy("part")  # one row a part
    ends = ends.select("part", F.struct(F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after")).alias("next"))

    columns = ["key", "parent_key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    shape = f"key binary, parent_key binary, conv_id {kind}, depth long, parent_conv_id {kind}, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"

    def grow(rows: pd.DataFrame, beside: pd.DataFrame) -> pd.DataFrame:
        rows, beside = rows.sort_values("key"), beside["next"].iloc[0]
        made = part_nodes(rows["key"].tolist(), rows["sizes"].tolist(), rows["n"].tolist(), rows["conv_id"].tolist(), beside["before"], beside["after"])
        digests = rows["ends_sha256"].tolist()
        return pd.DataFrame([node | {"ends_sha256": None if node["row"] is None else digests[node["row"]]} for node in made], columns=columns, dtype=object)

    nodes = stored(parts.groupBy("part").cogroup(ends.groupBy("part")).applyInPandas(grow, shape), "trie-nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = nodes.where("key is not null").groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.min("parent_conv_id").alias("parent_conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"))
    shared = stored(shared, "shared-nodes")
    every = nodes.where("key is null").unionByName(shared)
    above = shared.select(F.col("key").alias("of"), F.col("conv_id").alias("upper"))
    return every.join(above, F.col("parent_key") == F.col("of"), "left").select(
        "conv_id", "depth", F.coalesce("upper", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
