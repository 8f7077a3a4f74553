"""Near-duplicate documents by a chosen-path set similarity join.

Every document is the set of its word shingles. A tree branches the documents by minwise
tokens of their sets, so that similar sets tend to follow the same path; the members of a
small node are compared with one another. A large node branches on several tokens at once,
so that a similar pair stays together in one of its branches or another at any depth.
Independent trees are repeated until a pair at the threshold shares a node with the
probability asked for.

Sketches of the sets decide which documents may belong together. Only those are then
compared on their full shingle sets, and only such links count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import sorted_groups, stored, words_of
from .components import components

SKETCH = 128
MIX = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(20240229)
_FACTORS = _random.integers(0, 2**32, (SKETCH, 1), dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, (SKETCH, 1), dtype=np.uint32)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of `words` words. A text of fewer words is one run."""
    tokens = words_of(text)
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))
    size = min(words, len(tokens))
    runs = np.full(len(tokens) - size + 1, size, np.uint64)
    for i in range(size):
        runs = (runs ^ hashes[i : i + len(runs)]) * MIX
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def sketch(runs: np.ndarray) -> np.ndarray:
    """The minwise tokens of a set under `SKETCH` hash functions, as 16 bits each."""
    tokens, least = (runs >> np.uint64(32)).astype(np.uint32), np.full(SKETCH, 2**32 - 1, np.uint32)
    for i in range(0, len(tokens), 2048):
        least = np.minimum(least, (tokens[i : i + 2048] * _FACTORS + _SHIFTS).min(axis=1))
    return (least * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.uint16)


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8, recall: float = 0.9999,
                    depth: int = 4, node_rows: int = 20_000, group_shingles: int = 4_000_000) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of `docs` (doc_id, text).

    Two documents are linked when their shingle sets have a Jaccard similarity of at least
    `similarity`; component_id is the smallest doc_id that links reach, and the document
    with that id is kept. Equal sets are linked. A null text, or one without words, has no
    shingles and stays alone. A row with a null id belongs to its component but never names
    it. Rows that repeat an id are compared each for itself. Other columns are ignored.

    `recall` is the chance that a pair right at the threshold meets in some tree, at any size
    of the corpus. Nodes over `node_rows` rows branch further while that saves comparisons;
    others (very many near copies, or texts that share most of their words) are compared
    block by block, as are groups of over `group_shingles` shingles.
    """
    rows = stored(_sets(docs, words), "shingle-sets")
    sets = rows.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("row").alias("node"), F.min("doc_id").alias("first_id"), F.min("n_shingles").alias("n"),
        F.min(F.struct("row", "sketch"))["sketch"].alias("sketch"))
    sets = stored(sets, "distinct-sets")
    fan = math.ceil(2 / similarity)
    maybe = components(_sketch_links(sets, similarity, _trees(similarity, recall, depth, fan), depth, fan, node_rows))
    links = _set_links(docs, rows, sets, maybe, words, similarity, group_shingles)
    roots = components(links)
    owned = sets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = owned.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = owned.join(names, "root").select("set_a", "set_b", "component_id")
    alone = F.col("n_shingles") == 0
    out = rows.drop("sketch").join(named, ["set_a", "set_b"], "left")
    out = out.withColumn("component_id", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")))
    return out.select("doc_id", "n_shingles", "component_id",
                      F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def _sets(docs: DataFrame, words: int) -> DataFrame:
    kind = docs.schema["doc_id"].dataType.simpleString()
    made = pa.schema([("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("sketch", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column("text"):
                runs = shingle_set(text.as_py(), words)
                turned = (runs ^ (runs >> np.uint64(31))) * MIX
                out.append({"n_shingles": len(runs), "set_a": int(runs.sum(dtype=np.uint64).astype(np.int64)),
                            "set_b": int(turned.sum(dtype=np.uint64).astype(np.int64)), "sketch": sketch(runs).tobytes()})
            new = pa.RecordBatch.from_pylist(out, schema=made)
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), *new.columns], ["row", "doc_id", *made.names])

    numbered = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    return numbered.mapInArrow(read, f"row long, doc_id {kind}, n_shingles long, set_a long, set_b long, sketch binary")


def _trees(similarity: float, recall: float, depth: int, fan: int) -> int:
    """How many trees it takes for a pair at `similarity` to meet with the chance `recall`, however deep they go.

    Sketches of such a pair agree in a varying number of positions. For each number, a tree
    keeps the pair together over the first `depth` levels, and then in one of `fan` branches
    or another at every further level.
    """
    same = np.arange(SKETCH + 1)
    chance = np.array([math.comb(SKETCH, n) * similarity**n * (1 - similarity) ** (SKETCH - n) for n in same.tolist()])
    agree, parted = same / SKETCH, np.zeros(SKETCH + 1)
    for _ in range(1000):
        parted = (1 - agree + agree * parted) ** fan
    apart = 1 - np.array([math.comb(n, depth) for n in same.tolist()]) / math.comb(SKETCH, depth) * (1 - parted)
    if chance[apart == 1].sum() > 1 - recall:
        raise ValueError(f"sketches of {SKETCH} tokens cannot find pairs at similarity {similarity} with recall {recall}")
    trees = 1
    while (chance * apart**trees).sum() > 1 - recall:
        trees += 1
    return trees


def _sketch_links(sets: DataFrame, similarity: float, trees: int, depth: int, fan: int, node_rows: int) -> DataFrame:
    """Links (a, b) between documents whose sketches are close enough to check."""
    choose = np.random.default_rng(7)
    paths = np.stack([choose.permutation(SKETCH)[:depth] for _ in range(trees)])

    def begin(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                tokens = np.frombuffer(b"".join(frame["sketch"]), np.uint16).reshape(-1, SKETCH)
                keys = np.repeat(np.arange(trees, dtype=np.uint64)[None, :], len(frame), axis=0)
                for level in range(depth):
                    keys = _branch(keys, tokens[:, paths[:, level]])
                yield pd.DataFrame({"place": keys.view(np.int64).ravel(), "node": np.repeat(frame["node"].to_numpy(), trees)})

    def deeper(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                tokens = np.frombuffer(b"".join(frame["sketch"]), np.uint16).reshape(-1, SKETCH)
                above = frame["place"].to_numpy().view(np.uint64)
                # Every place has sketch positions of its own to branch on; an odd step keeps them apart.
                first, step = (above >> np.uint64(57)).astype(int), (above >> np.uint64(50)).astype(int) % SKETCH | 1
                for branch in range(fan):
                    chosen = tokens[np.arange(len(frame)), (first + branch * step) % SKETCH]
                    places = _branch(above ^ np.uint64(branch << 16), chosen)
                    yield pd.DataFrame({"above": frame["place"], "place": places.view(np.int64), "node": frame["node"]})

    placed = stored(sets.select("node", "sketch").mapInPandas(begin, "place long, node long"), "tree-nodes")
    sizes = placed.groupBy("place").agg(F.count("*").alias("size")).where("size > 1")
    placed = stored(placed.join(sizes, "place").select("place", "node", "size"), "tree-nodes")
    ready = placed.where(F.col("size") <= node_rows)
    while not (large := placed.where(F.col("size") > node_rows)).isEmpty():
        below = large.select("place", "node").join(sets.select("node", "sketch"), "node")
        below = stored(below.mapInPandas(deeper, "above long, place long, node long"), "tree-nodes")
        sizes = stored(below.groupBy("above", "place").agg(F.count("*").alias("size")), "node-sizes")
        # Branches are worth it if they halve the pairs to compare, so this ends. One row for each large node.
        pairs = sizes.groupBy("above").agg(F.sum(F.col("size").cast("double") ** 2).alias("after"), (F.sum("size") / fan).alias("rows"))
        branched = F.broadcast(stored(pairs.where(2 * F.col("after") <= F.col("rows") ** 2).select("above"), "branched"))
        whole = large.join(branched, F.col("place") == F.col("above"), "left_anti")
        placed = below.join(branched, "above", "left_semi").join(sizes.where("size > 1").drop("above"), "place")
        placed = stored(placed.select("place", "node", "size"), "tree-nodes")
        ready = ready.unionByName(whole).unionByName(placed.where(F.col("size") <= node_rows))

    # Five standard deviations below the threshold: a pair at the threshold passes but for one in two million.
    enough = math.floor(SKETCH * similarity - 5 * math.sqrt(SKETCH * similarity * (1 - similarity)))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def close(group: list[np.ndarray]) -> Callable[[int, np.ndarray], np.ndarray]:
            tokens = np.frombuffer(b"".join(group[4]), np.uint16).reshape(-1, SKETCH)
            return lambda one, rest: (tokens[rest] == tokens[one]).sum(axis=1) >= enough
        yield from _links(frames, close)

    members = _blocks(ready, F.ceil(F.col("size") / node_rows))
    members = members.join(sets.select("node", "sketch"), "node").select("place", "block_a", "block_b", "node", "sketch")
    return _grouped(members).mapInPandas(compare, "a long, b long").distinct()


def _branch(keys: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    keys = (keys ^ tokens.astype(np.uint64)) * MIX
    return keys ^ (keys >> np.uint64(32))


def _blocks(members: DataFrame, blocks: Column) -> DataFrame:
    """Members of a place cut into blocks; each pair of blocks meets once, under (block_a, block_b)."""
    cut = members.withColumn("blocks", blocks.cast("int"))
    cut = cut.withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return cut.withColumn("block_a", F.least("own", "other")).withColumn("block_b", F.greatest("own", "other"))


def _grouped(members: DataFrame) -> DataFrame:
    keys = ["place", "block_a", "block_b"]
    return members.repartition(*keys).sortWithinPartitions(*keys, "node")


def _links(frames: Iterator[pd.DataFrame], measure: Callable) -> Iterator[pd.DataFrame]:
    """For each group, links (a, b) that join what chains of similar members connect."""
    found_a, found_b = [], []
    for group in sorted_groups(frames, 3):
        nodes = group[3]
        if len(nodes) < 2:
            continue
        similar, left = measure(group), np.arange(len(nodes))
        while len(left) > 1:
            first, left = left[0], left[1:]
            queue = [first]
            while queue and len(left):
                near = similar(queue.pop(), left)
                reached, left = left[near], left[~near]
                queue.extend(reached.tolist())
                found_a.append(nodes[reached])
                found_b.append(np.full(len(reached), nodes[first]))
        if len(found_a) > 5000:
            yield pd.DataFrame({"a": np.concatenate(found_a), "b": np.concatenate(found_b)})
            found_a, found_b = [], []
    if found_a:
        yield pd.DataFrame({"a": np.concatenate(found_a), "b": np.concatenate(found_b)})


def _set_links(docs: DataFrame, rows: DataFrame, sets: DataFrame, maybe: DataFrame, words: int,
               similarity: float, group_shingles: int) -> DataFrame:
    """Links (a, b) between documents whose full shingle sets are similar enough."""
    percent = round(similarity * 100)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def close(group: list[np.ndarray]) -> Callable[[int, np.ndarray], np.ndarray]:
            each = [shingle_set(text, words) for text in group[4]]
            sizes = np.array([len(x) for x in each])
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            distinct, codes = np.unique(np.concatenate(each), return_inverse=True)
            marked = np.zeros(len(distinct), bool)

            def similar(one: int, rest: np.ndarray) -> np.ndarray:
                own = codes[starts[one] : starts[one] + sizes[one]]
                marked[own] = True
                common = np.add.reduceat(marked[codes], starts, dtype=np.int64)[rest]
                marked[own] = False
                return 100 * common >= percent * (sizes[one] + sizes[rest] - common)
            return similar
        yield from _links(frames, close)

    groups = maybe.join(sets.select("node", "n"), "node")
    totals = groups.groupBy("root").agg(F.sum("n").alias("size"))
    members = _blocks(groups.join(totals, "root").select(F.col("root").alias("place"), "node", "size"),
                      F.ceil(F.col("size") / group_shingles))
    # The ids grow with the corpus, so they are never broadcast to the texts.
    texts = docs.select(F.xxhash64("doc_id", "text").alias("node"), "text").join(maybe.select("node").hint("merge"), "node", "left_semi")
    members = members.join(texts.dropDuplicates(["node"]), "node").select("place", "block_a", "block_b", "node", "text")
    return _grouped(members).mapInPandas(compare, "a long, b long").distinct()
