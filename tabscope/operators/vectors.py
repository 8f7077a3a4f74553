"""Vector layout and search over catalog embeddings.

* `cosine_cells` partitions unit vectors into c = ceil(sqrt(n)) cells by
  spherical k-means (Lloyd iterations to a fixed point): each centroid is the
  normalised mean of its members and every vector sits in its nearest cell.
* `exact_search` finds the exact top-k by cosine without comparing every query
  with every entry: a cell's members are at most its radius (an angle) from
  its centroid, so no member can beat cos(max(0, θ(query, centroid) − radius)).
  Phase one probes each query's most promising cells; phase two probes only
  the cells whose bound can still beat the k-th best found.
* `approx_search` stops after phase one (probe-limited, approximate).

Centroids are model parameters (c × d numbers, c growing as sqrt(n)); they go
to executors as a broadcast variable and are applied to Arrow batches with
NumPy. Entries are only joined to queries by cell id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPS = 1e-9


def dot(a, b) -> F.Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def norm(a) -> F.Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def unit_vectors(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """(id, u) for rows whose vector is complete and non-zero; u is unit length, in double."""
    from pyspark.ml.feature import Normalizer
    from pyspark.ml.functions import array_to_vector, vector_to_array
    usable = F.forall(vec_col, lambda x: x.isNotNull()) & F.exists(vec_col, lambda x: x != 0)
    rows = df.where(usable).select(id_col, array_to_vector(F.col(vec_col).cast("array<double>")).alias("_v"))
    # an array expression would work out the length again for every element
    return Normalizer(p=2.0, inputCol="_v", outputCol="_u").transform(rows).select(id_col, vector_to_array("_u").alias("u"))


def _slices(batches: Iterator[pd.DataFrame], rows: int = 1024) -> Iterator[pd.DataFrame]:
    """The batches in short frames, so that a row of numbers for each cell doesn't fill a task's memory."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start:start + rows]


def assign(units: DataFrame, centers: np.ndarray) -> DataFrame:
    """Adds `cell` (0-based, ties to the lower index) and `sim` (cosine with its centroid).

    The centroid matrix goes to the executors once as a broadcast variable; each
    Arrow batch of vectors is scored against it with one matrix product.
    """
    sc = units.sparkSession.sparkContext
    bc = sc.broadcast(np.ascontiguousarray(centers, dtype=float))
    id_col = units.columns[0]
    base = units.select(id_col, "u")
    schema = T.StructType(base.schema.fields + [T.StructField("cell", T.IntegerType()),
                                                T.StructField("sim", T.DoubleType())])

    def score(batches):
        c = bc.value
        for pdf in _slices(batches):
            x = np.stack(pdf["u"].to_numpy())
            sims = x @ c.T
            best = np.argmax(sims, axis=1)
            pdf = pdf.copy()
            pdf["cell"] = best.astype("int32")
            pdf["sim"] = sims[np.arange(len(best)), best]
            yield pdf

    return base.mapInPandas(score, schema=schema)


def _cell_sums(assigned: DataFrame) -> tuple[dict[int, np.ndarray], float]:
    """Sum of member vectors per cell (one row per cell, collected), and the sum of all `sim`."""
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer
    rows = assigned.groupBy("cell").agg(Summarizer.sum(array_to_vector("u")).alias("s"),
                                        F.sum("sim").alias("near")).collect()
    return {r["cell"]: np.asarray(r["s"].toArray()) for r in rows}, math.fsum(r["near"] for r in rows)


def _normalise(v: np.ndarray) -> np.ndarray:
    n = np.linalg.norm(v)
    return v / n if n > 0 else v


def _sample_kmeans(x: np.ndarray, c: int, iters: int = 50) -> np.ndarray:
    """Spherical k-means on a small in-memory sample (the starting centroids)."""
    centers = x[np.linspace(0, len(x) - 1, c).astype(int)].copy()
    for _ in range(iters):
        cell = np.argmax(x @ centers.T, axis=1)
        new = centers.copy()
        for i in range(c):
            m = x[cell == i].sum(axis=0)
            if np.linalg.norm(m) > 0:
                new[i] = m / np.linalg.norm(m)
        if np.allclose(new, centers):
            break
        centers = new
    return centers


def _first_centers(units: DataFrame, n: int, c: int, seed: int, sample_rows: int) -> np.ndarray:
    frac = min(1.0, 2.0 * sample_rows / max(n, 1))
    sample = units.sample(fraction=frac, seed=seed).limit(sample_rows).select("u").collect()
    if len(sample) < c:
        sample = units.orderBy(F.xxhash64(F.col(units.columns[0]), F.lit(seed))).limit(c).select("u").collect()
    return _sample_kmeans(np.array([np.asarray(r["u"], dtype=float) for r in sample]), c)


def _share_equal(assigned: DataFrame, centers: np.ndarray, empty: list[int]) -> DataFrame:
    """Each of the `empty` cells gets one vector and the centroid of a cell whose vectors are all equal."""
    id_col, sizes = assigned.columns[0], {r["cell"]: r["n"] for r in assigned.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect()}
    shares: dict[int, int] = {}
    moves = []
    for cell in empty:
        giver = max(sizes, key=lambda given: sizes[given] - shares.get(given, 0))
        shares[giver] = shares.get(giver, 0) + 1
        moves.append((giver, shares[giver], cell))
        centers[cell] = centers[giver]
    place = F.row_number().over(Window.partitionBy("cell").orderBy(id_col))
    first = assigned.select(id_col, "cell", place.alias("place")).where(F.col("place") <= max(shares.values()))
    # one row for each empty cell
    given = first.join(F.broadcast(assigned.sparkSession.createDataFrame(moves, "cell int, place int, new int")), ["cell", "place"]).select(id_col, "new")
    return assigned.join(F.broadcast(given), id_col, "left").withColumn("cell", F.coalesce("new", "cell")).drop("new")


def cosine_cells(units: DataFrame, n_cells: int | None = None, seed: int = 7,
                 sample_rows: int = 20_000, start: np.ndarray | None = None):
    """Spherical k-means to a fixed point. Returns (assigned DataFrame, centers array).

    Starting centroids come from k-means on a bounded random sample (at most
    `sample_rows` vectors); Lloyd steps over all vectors then run to the fixed
    point — assign each vector to its nearest centroid, move each centroid to
    the normalised sum of its members — until the centroids stop moving. An
    empty cell is re-seeded with the vector farthest from its own centroid; if every
    vector equals its centroid, cells of equal vectors share them. Each step is one
    Spark job; only the c centroids come back. Steps bring the vectors closer to
    their centroids, so they end; a layout that stops getting closer and still moves
    is an error. `start` are the centroids of an earlier layout, to go on from.
    """
    units = units.cache()
    n = units.count()
    if n == 0:  # nothing to lay out
        empty = units.withColumn("cell", F.lit(None).cast("int")).withColumn("sim", F.lit(None).cast("double"))
        return empty, np.zeros((0, 0))
    c = max(1, min(n_cells or math.ceil(math.sqrt(n)), n))
    centers = _first_centers(units, n, c, seed, sample_rows) if start is None or not len(start) else start[:c]
    if len(centers) < c:  # the vectors that the earlier layout serves worst
        far = assign(units, centers).orderBy("sim", units.columns[0]).limit(c - len(centers)).select("u").collect()
        centers = np.vstack([centers, *[np.asarray(row["u"], dtype=float) for row in far]])
    # Every task sends a sum for each cell in every step, so more tasks than cores only move more.
    units = units.coalesce(units.sparkSession.sparkContext.defaultParallelism)
    closest, idle = -math.inf, 0
    while True:
        assigned = assign(units, centers)
        sums, near = _cell_sums(assigned)
        empty = [i for i in range(c) if i not in sums]
        new = np.array([_normalise(sums[i]) if i in sums else centers[i] for i in range(c)])
        if empty:
            far = assigned.where(F.col("sim") < 1 - 1e-12).orderBy(F.col("sim").asc(), F.col(units.columns[0])) \
                .limit(len(empty)).select("u").collect()
            for i, r in zip(empty, far):
                new[i] = _normalise(np.asarray(r["u"]))
        if np.allclose(new, centers, rtol=0, atol=1e-10):
            return (_share_equal(assigned, centers, empty) if empty else assigned), centers  # not `new`: a vector between two cells could change sides again
        closest, idle = (near, 0) if near > closest else (closest, idle + 1)
        if idle == 100:
            raise RuntimeError(f"the {c} cells of {n} vectors do not settle")
        centers = new


def cell_sizes(assigned: DataFrame, n_cells: int) -> list[int]:
    """Members per cell (one row per cell, collected)."""
    size = [0] * n_cells
    for r in assigned.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect():
        size[r["cell"]] = r["n"]
    return size


def cell_radii(assigned: DataFrame, n_cells: int) -> list[float]:
    """Largest angle between a cell's centroid and any member (per cell, collected)."""
    rows = assigned.groupBy("cell").agg(F.min("sim").alias("m")).collect()
    radius = [0.0] * n_cells
    for r in rows:
        radius[r["cell"]] = math.acos(max(-1.0, min(1.0, r["m"]))) + 1e-7
    return radius


def _top_k(pairs: DataFrame) -> DataFrame:
    w = Window.partitionBy("search_id").orderBy(F.col("similarity").desc(), "entry_id")
    return pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.col("k"))


def cell_bounds(queries: DataFrame, centers: np.ndarray, radius: list[float], probes: int,
                sizes: list[int] | None = None) -> DataFrame:
    """Per query: `bounds`, the best cosine any member of each cell could reach
    (cos(max(0, angle to centroid − cell radius))); `order`, all cells by bound;
    and `probe`, the first `probes` cells of that order, extended until they hold
    at least k members when the cell `sizes` are given."""
    sc = queries.sparkSession.sparkContext
    bc = sc.broadcast((np.ascontiguousarray(centers, dtype=float), np.asarray(radius, dtype=float),
                       np.asarray(sizes if sizes is not None else [], dtype=np.int64)))
    schema = "search_id bigint, k int, qu array<double>, bounds array<double>, order array<int>, probe array<int>"

    def score(batches):
        c, r, size = bc.value
        for pdf in _slices(batches):
            q = np.stack(pdf["qu"].to_numpy())
            theta = np.arccos(np.clip(q @ c.T, -1.0, 1.0))
            bounds = np.where(theta <= r, 1.0, np.cos(np.maximum(theta - r, 0.0)))
            order = np.argsort(-bounds, axis=1, kind="stable").astype("int32")
            probe = []
            for row, k in zip(order, pdf["k"].to_numpy()):
                n = probes
                if len(size):
                    covered = np.cumsum(size[row])
                    n = max(n, int(np.searchsorted(covered, k)) + 1)
                probe.append(row[:n])
            yield pdf.assign(bounds=list(bounds), order=list(order), probe=probe)

    return queries.select("search_id", F.col("k").cast("int").alias("k"), "qu").mapInPandas(score, schema=schema)


def probes_for_recall(queries: DataFrame, cells: DataFrame, centers: np.ndarray, radius: list[float],
                      target: float = 0.98) -> tuple[int, float]:
    """The fewest probed cells giving mean recall ≥ `target` on `queries` (a sample),
    and that recall. An exact hit is found by a probe-limited search exactly when
    its cell is among the probed ones, so one exact search prices every count."""
    if len(centers) == 0:
        return 1, 1.0
    exact = search(queries, cells, centers, radius, probes=3, exact=True)
    order = cell_bounds(queries, centers, radius, 1).select("search_id", "order")
    hits = exact.join(cells.select("entry_id", "cell"), "entry_id").join(order, "search_id") \
        .select("search_id", (F.array_position("order", F.col("cell")) - 1).alias("pos")).collect()
    if not hits:
        return 1, 1.0
    per_query: dict[int, list[int]] = {}
    for h in hits:
        per_query.setdefault(h["search_id"], []).append(h["pos"])
    n_cells = len(centers)
    for p in range(1, n_cells + 1):
        recall = float(np.mean([np.mean(np.asarray(v) < p) for v in per_query.values()]))
        if recall >= target:
            return p, recall
    return n_cells, 1.0


SCORED = "search_id bigint, k int, entry_id string, similarity double"
PART_MEMBERS = 20_000
CHUNK_QUERIES = 32_768


def score_in_cells(probed: DataFrame, members: DataFrame, sizes: list[int], n_queries: int) -> DataFrame:
    """The best k members, at least `least` near, of the cells that each query probes.

    `probed`: search_id, k, qu, least, cells. `members`: entry_id, cell, u. Members are
    dealt into parts in the order of their cells, and a query goes to a part once, however
    many of its cells it probes there. So vectors move in proportion to parts and not to
    cells. Large cells reach over several parts, and many queries meet a part in chunks.
    """
    ends = np.cumsum(sizes)
    rows = max(1, min(PART_MEMBERS, math.ceil(ends[-1] / 16)))
    starts = ends - sizes
    chunks = max(1, math.ceil(n_queries / CHUNK_QUERIES))
    start, size, first, last = (F.lit(x.astype("int64")) for x in (starts, np.maximum(sizes, 1), starts // rows, np.maximum(ends - 1, starts) // rows))
    place = F.get(start, F.col("cell")) + F.pmod(F.xxhash64("entry_id"), F.get(size, F.col("cell")))
    m = members.withColumn("part", F.floor(place / rows)).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    parts = F.array_distinct(F.flatten(F.transform("cells", lambda c: F.sequence(F.get(first, c), F.get(last, c)))))
    q = probed.withColumn("part", F.explode(parts)).withColumn("chunk", F.pmod(F.xxhash64("search_id"), F.lit(chunks)).cast("int")).withColumn(
        "cells", F.filter("cells", lambda c: (F.get(first, c) <= F.col("part")) & (F.get(last, c) >= F.col("part"))))

    def best(qp: pd.DataFrame, mp: pd.DataFrame) -> pd.DataFrame:
        names = "search_id", "k", "entry_id", "similarity"
        if not len(qp) or not len(mp):
            return pd.DataFrame([], columns=names, dtype=object)
        mp = mp.sort_values("cell")
        ids, units, (cells, begins) = mp["entry_id"].to_numpy(), np.stack(mp["u"].to_numpy()), np.unique(mp["cell"], return_index=True)
        spans = dict(zip(cells, map(slice, begins, [*begins[1:], len(ids)])))
        order = np.argsort(np.argsort(ids))
        found = [_nearest(some, ids, order, units, spans) for some in _slices(iter([qp]), 256)]
        return pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*found)))))

    return q.groupBy("part", "chunk").cogroup(m.groupBy("part", "chunk")).applyInPandas(best, schema=SCORED)


def _nearest(queries: pd.DataFrame, ids: np.ndarray, order: np.ndarray, units: np.ndarray, spans: dict[int, slice]) -> tuple[np.ndarray, ...]:
    """search_id, k, entry_id and similarity of the best k of the members (`ids`, their `order`, `units`) for each query, among the `spans` of the cells that it probes."""
    asked, k, least = np.stack(queries["qu"].to_numpy()), queries["k"].to_numpy(), queries["least"].to_numpy()
    near = np.full((len(asked), len(ids)), -9.0)
    cells = np.concatenate(queries["cells"].to_numpy())
    who = np.repeat(np.arange(len(asked)), queries["cells"].map(len))
    for cell in np.unique(cells):
        if cell in spans:
            rows = who[cells == cell]
            near[rows, spans[cell]] = asked[rows] @ units[spans[cell]].T
    if least.min() < -1 and k.max() < len(ids):
        least = np.maximum(least, np.partition(near, -k.max(), axis=1)[:, -k.max()] - EPS)
    row, member = np.nonzero(near >= np.maximum(least, -2)[:, None])
    # equal vectors may differ in the last digits of their products
    similarity = np.round(near[row, member], 12)
    by_rank = np.lexsort((order[member], -similarity, row))
    row, member, similarity = row[by_rank], member[by_rank], similarity[by_rank]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k[row]
    row, member = row[kept], member[kept]
    return queries["search_id"].to_numpy()[row], k[row], ids[member], similarity[kept]


def search(queries: DataFrame, cells: DataFrame, centers: np.ndarray, radius: list[float],
           probes: int = 3, exact: bool = True, sizes: list[int] | None = None) -> DataFrame:
    """(search_id, rank, entry_id, similarity) — top k by cosine per query.

    `queries`: search_id, k, qu (unit vector). `cells`: entry_id, cell, u.
    With exact=True the result equals a brute-force search: after probing the
    best cells, every other cell whose bound reaches the k-th best similarity
    found is probed too.
    """
    if len(centers) == 0:  # no usable vectors: no results
        return queries.sparkSession.createDataFrame([], "search_id bigint, rank int, entry_id string, similarity double")
    bounded = cell_bounds(queries, centers, radius, probes, sizes)
    members, held, n_queries = cells.select("entry_id", "cell", "u"), sizes or cell_sizes(cells, len(centers)), queries.count()
    first_cells = bounded.select("search_id", "k", "qu", F.lit(-2.0).alias("least"), F.col("probe").alias("cells"))
    first = _top_k(score_in_cells(first_cells, members, held, n_queries))
    if not exact or probes >= len(centers):  # approximate, or every cell was already probed
        return first.select("search_id", "rank", "entry_id", "similarity")
    first = first.cache()
    kth = first.groupBy("search_id").agg(
        F.when(F.count(F.lit(1)) >= F.first("k"), F.min("similarity") - EPS).otherwise(F.lit(-2.0)).alias("kth"))
    rest = bounded.join(kth, "search_id", "left").withColumn("least", F.coalesce("kth", F.lit(-2.0))).select(
        "search_id", "k", "qu", "least",
        F.filter(F.sequence(F.lit(0), F.size("bounds") - 1),
                 lambda i: (F.get("bounds", i) >= F.col("least")) & ~F.array_contains("probe", i)).alias("cells"))
    both = first.select("search_id", "k", "entry_id", "similarity").unionByName(score_in_cells(rest, members, held, n_queries))
    return _top_k(both).select("search_id", "rank", "entry_id", "similarity")
