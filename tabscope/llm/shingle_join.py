"""Similarity join of documents by PartEnum signatures over their word shingles.

Two sets with a given Jaccard similarity have sizes close to each other and differ in few
elements. So sets are joined by bands of size, and for each band the largest possible
number of differences is known. The shingles' hash values are divided into partitions, in
groups of three. Of every group, each two partitions make one signature: what the set holds
in them. As the differences cannot touch all of these, two similar sets share a signature.
No pair is lost; sets that share a signature by chance are told apart afterwards.

Signatures without any shingle would be shared by many sets. A set leaves them out if it has
fewer of them than similar sets surely share; otherwise it is partitioned anew under each.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored
from .components import components
from .near_duplicates import MIX, _blocks, _grouped, _links, _set_links, shingle_set

#: Sizes in a band differ by this factor at most. Wider bands need more partitions, narrower ones put more sets into two bands.
BAND = 1.5


@cache
def band_start(band: int, percent: int) -> int:
    """The smallest set size of a band. A set's similar partners are in its own band or the next."""
    if band == 0:
        return 1
    last = band_start(band - 1, percent)
    return max(last * 100 // percent, int(last * BAND)) + 1


@cache
def partition_groups(band: int, percent: int) -> tuple[int, int]:
    """How many groups of partitions a band has, and how many signatures two similar sets surely share.

    No groups where similar sets have no difference at all.
    """
    smallest, largest = band_start(band, percent), band_start(band + 1, percent) - 1
    differences = (largest + largest * 100 // percent) * (100 - percent) // (100 + percent)
    if not differences:
        return 0, 0
    fewest = differences // 2 + 1
    # More groups than needed leave room for signatures without a shingle. In small bands no number gives enough.
    for groups in itertools.chain(range(fewest, 2 * fewest), [fewest]):
        # A first difference in a group spoils two of its signatures, one more the third.
        shared = 3 * groups - 2 * differences if differences <= groups else 2 * groups - differences
        empty = 3 * groups * (1 - 2 / (3 * groups)) ** smallest
        if shared > empty + 3 * math.sqrt(empty):
            break
    return groups, shared


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def _signatures(runs: np.ndarray, groups: int, shared: int, seed: int) -> list[np.ndarray]:
    """The signatures of a set under one division of the hash values, which `seed` names."""
    spread = _mixed(runs ^ np.uint64(seed))
    sums = np.zeros(3 * groups, np.uint64)
    np.add.at(sums, ((spread >> np.uint64(32)) * np.uint64(3 * groups) >> np.uint64(32)).astype(np.intp), runs)
    one, two = sums, np.roll(sums.reshape(-1, 3), 1, axis=1).ravel()
    places = _mixed(_mixed(one + np.arange(3 * groups, dtype=np.uint64)) + two + np.uint64(seed))
    empty = (one == 0) & (two == 0)
    out = [places[~empty]]
    if empty.sum() >= shared:
        for place in places[empty].tolist():
            out += _signatures(runs, groups, shared, place)
    return out


def signatures(runs: np.ndarray, percent: int) -> np.ndarray:
    """The signatures of a set of hashes, in its own band and in the one below if a partner may be there."""
    if not len(runs):
        return np.empty(0, np.uint64)
    band = 0
    while band_start(band + 1, percent) <= len(runs):
        band += 1
    out = [np.empty(0, np.uint64)]
    for own in (band, band - 1):
        if own == band or own >= 0 and (band_start(band, percent) - 1) * 100 >= percent * len(runs):
            groups, shared = partition_groups(own, percent)
            if groups:
                out += _signatures(runs, groups, shared, own + 1)
    return np.unique(np.concatenate(out))


def parities(runs: np.ndarray) -> np.ndarray:
    """Whether the number of hashes in each of 4 or more places a hash is odd, as bits. They differ in no more places than the sets do."""
    size = max(64, 1 << (4 * len(runs) - 1).bit_length())
    return np.packbits((np.bincount((_mixed(runs) % np.uint64(size)).astype(np.intp), minlength=size) & 1).astype(np.uint8), bitorder="little")


def _folded(bits: np.ndarray, size: int) -> np.ndarray:
    """Parities over `size` bytes. As the places are a remainder, halves add up."""
    while len(bits) > size:
        bits = bits[:len(bits) // 2] ^ bits[len(bits) // 2:]
    return bits


def shared_places(chunks: Iterable[tuple[np.ndarray, np.ndarray]], held_rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows (places, nodes) of `chunks` whose place holds two or more nodes; a row may come twice.

    Of a place that fills up while chunks arrive, one node stays in memory.
    """
    places, nodes, told = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, bool)
    waiting, count = [], 0
    for chunk in itertools.chain(chunks, [None]):
        if chunk is not None:
            waiting.append(chunk)
            count += len(chunk[0])
            if count < max(held_rows, len(places)):
                continue
        places = np.concatenate([places, *[p for p, _ in waiting]])
        nodes = np.concatenate([nodes, *[n for _, n in waiting]])
        order = np.lexsort((nodes, places))
        places, nodes, told = places[order], nodes[order], np.concatenate([told, np.zeros(count, bool)])[order]
        waiting, count = [], 0
        if not len(places):
            continue
        first = np.append(True, places[1:] != places[:-1])
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(places)) - 1
        several = nodes[starts] != nodes[ends]
        new = np.repeat(several, ends - starts + 1) & ~told
        yield places[new], nodes[new]
        told = np.logical_or.reduceat(told, starts) | several
        places, nodes = places[starts], nodes[starts]


def shingle_join(docs: DataFrame, words: int = 5, similarity: float = 0.8, group_shingles: int = 4_000_000) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of `docs` (doc_id, text).

    Two documents are linked when the Jaccard similarity of their sets of `words`-word
    shingles is `similarity` (in whole percent) or more; every such link counts.
    component_id is the smallest doc_id that links reach. A text of fewer words is one
    shingle; a null text, or one without words, has none and stays alone. A row with a null id
    belongs to its component but never names it. Rows that repeat an id are compared each for
    itself. Other columns are ignored.

    Groups of over `group_shingles` shingles are compared block by block.
    """
    percent = round(similarity * 100)
    rows = stored(_sets(docs, words), "shingle-sets")
    sets = stored(rows.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("row").alias("node"), F.min("doc_id").alias("first_id"), F.min("n_shingles").alias("n")), "distinct-sets")
    near = components(_close_sets(docs, rows, words, percent, group_shingles))
    maybe = sets.join(near.withColumnRenamed("node", "set_a"), "set_a").select("node", "root")
    roots = components(_set_links(docs, rows, sets, maybe, words, similarity, group_shingles))
    owned = sets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = owned.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = owned.join(names, "root").select("set_a", "set_b", "component_id")
    out = rows.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
    return out.select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def _name(runs: np.ndarray) -> int:
    return int(runs.sum(dtype=np.uint64).astype(np.int64))


def _sets(docs: DataFrame, words: int) -> DataFrame:
    kind = docs.schema["doc_id"].dataType.simpleString()
    made = pa.schema([("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("bits", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), words) for text in batch.column("text")]
            new = pa.RecordBatch.from_pylist([{"n_shingles": len(runs), "set_a": _name(runs), "set_b": _name(_mixed(runs)), "bits": parities(runs).tobytes()}
                                              for runs in sets], schema=made)
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), *new.columns], ["row", "doc_id", *made.names])

    numbered = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    return numbered.mapInArrow(read, f"row long, doc_id {kind}, n_shingles long, set_a long, set_b long, bits binary")


def _signature_groups(docs: DataFrame, words: int, percent: int, buckets: int) -> DataFrame:
    """(place, node) for every signature that two or more sets share.

    Signatures travel packed, as arrays for each bucket of their values; a row for each would be twice as large.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {_name(runs): runs for runs in (shingle_set(text.as_py(), words) for text in batch.column("text"))}
            each = [signatures(runs, percent) for runs in sets.values()]
            places = np.concatenate([np.empty(0, np.uint64), *each])
            nodes = np.repeat(np.fromiter(sets, np.int64, len(sets)), [len(places) for places in each])
            bucket = ((places >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            found, starts = np.unique(bucket[order], return_index=True)
            parts = zip(np.split(places[order], starts[1:]), np.split(nodes[order], starts[1:]))
            packed = [(p.tobytes(), n.tobytes()) for p, n in parts] if len(found) else []
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), *[pa.array(column, pa.binary()) for column in (zip(*packed) if packed else ([], []))]],
                                             ["bucket", "places", "nodes"])

    def meet(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for frame in frames for row in zip(frame["bucket"], frame["places"], frame["nodes"]))
        for _, group in itertools.groupby(rows, key=lambda row: row[0]):
            for places, nodes in shared_places(((np.frombuffer(p, np.uint64), np.frombuffer(n, np.int64)) for _, p, n in group), 4_000_000):
                yield pd.DataFrame({"place": places.view(np.int64), "node": nodes})

    packed = docs.select("text").mapInArrow(sign, "bucket long, places binary, nodes binary")
    return packed.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInPandas(meet, "place long, node long").distinct()


def _close_sets(docs: DataFrame, rows: DataFrame, words: int, percent: int, group_shingles: int) -> DataFrame:
    """Links (a, b) between sets (by set_a) that share a signature and whose parities leave them room to be similar."""
    # A set has a signature for about every second shingle; a bucket is to hold a million of them.
    buckets = 1 + (rows.agg(F.sum("n_shingles")).first()[0] or 0) // 2_000_000
    members = stored(_signature_groups(docs, words, percent, buckets), "signature-groups")
    # Very similar sets meet at many places; one of those with the same members is enough.
    halves = [F.shiftrightunsigned("node", 32), F.col("node").bitwiseAND(0xFFFFFFFF)]
    who = members.groupBy("place").agg(F.count("*").alias("size"), *[F.sum(half).alias(f"half{i}") for i, half in enumerate(halves)])
    places = who.groupBy("size", "half0", "half1").agg(F.min("place").alias("place")).select("place")
    sets = rows.where("n_shingles > 0").groupBy(F.col("set_a").alias("node")).agg(F.min("n_shingles").alias("n"), F.min("bits").alias("bits"))
    members = stored(members.join(places, "place").join(sets, "node"), "signature-groups")
    sizes = members.groupBy("place").agg(F.ceil(F.sum("n") / group_shingles).alias("blocks"))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def close(group: list[np.ndarray]):
            size = min(map(len, group[5]))
            bits = np.stack([_folded(np.frombuffer(b, np.uint8), size) for b in group[5]]).view(np.uint64)
            n = group[4]
            return lambda one, rest: ((100 + percent) * np.bitwise_count(bits[rest] ^ bits[one]).sum(axis=1, dtype=np.int64)
                                      <= (100 - percent) * (n[rest] + n[one]))
        yield from _links(frames, close)

    cut = _blocks(members.join(sizes, "place"), F.col("blocks")).select("place", "block_a", "block_b", "node", "n", "bits")
    return _grouped(cut).mapInPandas(compare, "a long, b long").distinct()
