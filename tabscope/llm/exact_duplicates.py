"""Exact duplicate documents: owners of equal texts, found in Patricia tries."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import lower_ascii


class PatriciaTrie:
    """Full byte strings in a compressed radix trie; a string's terminal holds its smallest rank, count and label."""

    def __init__(self) -> None:
        self.root: dict[bytes, list] = {}
        self.held_bytes = 0

    def insert(self, key: bytes, rank: int, count: int = 1, label: str = "") -> None:
        """An edge is [bytes, children, terminal], found by its first byte; b"" leads to an end."""
        node, at = self.root, 0
        while True:
            first = key[at : at + 1]
            edge = node.get(first)
            if edge is None:
                node[first] = [key[at:], {}, [rank, count, label]]
                self.held_bytes += len(key) - at + 200
                return
            if not key.startswith(edge[0], at):
                same = _common(edge[0], key, at)
                edge = node[first] = [edge[0][:same], {edge[0][same : same + 1]: [edge[0][same:], *edge[1:]]}, None]
            at += len(edge[0])
            if at == len(key):
                held = edge[2]
                edge[2] = [rank, count, label] if held is None else [min(held[0], rank), held[1] + count, label]
                return
            node = edge[1]

    def items(self) -> Iterator[tuple[bytes, int, int, str]]:
        """(string, smallest rank, count, label) of every terminal."""
        todo = [(b"", edge) for edge in self.root.values()]
        while todo:
            before, (part, children, held) = todo.pop()
            key = before + part
            if held is not None:
                yield key, *held
            todo.extend((key, edge) for edge in children.values())


def _common(label: bytes, key: bytes, at: int) -> int:
    """Length of the prefix that `label` shares with `key` from `at` on, by halving."""
    low, high = 0, min(len(label), len(key) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if key.startswith(label[:middle], at):
            low = middle
        else:
            high = middle - 1
    return low


_OWNERS = pa.schema([("body", pa.binary()), ("rank", pa.int64()), ("copies", pa.int64()), ("text_sha256", pa.string())])
_SHAPE = "body binary, rank long, copies long, text_sha256 string"


def _batch_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct texts of each batch of rows."""
    for batch in batches:
        trie = PatriciaTrie()
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            trie.insert(*row)
        yield _terminals(trie)


def _owners(trie_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The distinct texts of a partition sorted by hash. Once the trie is over `trie_bytes`, what it
    holds of finished hashes is complete and leaves."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, last = PatriciaTrie(), None
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if trie.held_bytes > trie_bytes and row[3] != last:
                    yield _terminals(trie)
                    trie = PatriciaTrie()
                trie.insert(*row)
                last = row[3]
        yield _terminals(trie)
    return merge


def _terminals(trie: PatriciaTrie) -> pa.RecordBatch:
    columns = list(zip(*trie.items())) or [()] * len(_OWNERS)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _OWNERS)], schema=_OWNERS)


def exact_duplicates(docs: DataFrame, keep: str = "smallest", trie_bytes: int = 64_000_000) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 for every row of `docs` (doc_id, text).

    Texts are equal when they are the same bytes after A-Z are put in lower case; a null
    text counts as empty. Of equal texts the row with the smallest id stays, or with the
    largest if `keep` is "largest". A row with a null id stays only among rows without ids,
    where keep_id is null and all of them stay. Rows that repeat an id and a text count as
    copies and stay or go together. Other columns are ignored; ids are integers.

    Rows enter tries where they are read, so that a text with very many copies is sent on
    once for each batch of rows, and meet again in the trie of their (length, hash)
    partition. Spark's external sort spills what waits; a trie over `trie_bytes` hands on
    its finished part before it takes more.
    """
    sign = -1 if keep == "largest" else 1
    nowhere = (1 << 63) - 1
    body = lower_ascii(F.coalesce("text", F.lit("")))
    keyed = docs.select("doc_id", body.alias("text")).select(
        "doc_id", F.encode("text", "UTF-8").alias("body"), F.coalesce(F.col("doc_id") * sign, F.lit(nowhere)).alias("rank"),
        F.lit(1).cast("long").alias("copies"), F.sha2("text", 256).alias("text_sha256"))
    length = F.octet_length("body")
    local = keyed.select(*_OWNERS.names).mapInArrow(_batch_owners, _SHAPE)
    owners = local.repartition(length, "text_sha256").sortWithinPartitions(length, "text_sha256").mapInArrow(_owners(trie_bytes), _SHAPE)
    owners = owners.where("copies > 1").select(length.alias("length"), "text_sha256", "copies",
                                               F.when(F.col("rank") != nowhere, F.col("rank") * sign).alias("keep_id"))
    rows = keyed.select("doc_id", length.alias("length"), "text_sha256").join(owners, ["length", "text_sha256"], "left")
    single = F.col("copies").isNull()
    rows = rows.withColumn("keep_id", F.when(single, F.col("doc_id")).otherwise(F.col("keep_id")))
    return rows.select("doc_id", "keep_id", F.when(single, 1).otherwise(F.col("copies")).cast("long").alias("group_size"),
                       F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
