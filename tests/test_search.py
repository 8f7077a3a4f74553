import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tabscope.operators import textsearch, vectors
from tabscope.plans.catalog import refresh_layout


def test_text_search_matches_brute_force(spark):
    # made-up catalog entries for the test
    base = dt.datetime(2025, 1, 1)
    entries = [
        ("e1", "Dataset: sales.csv. 10 rows", "sales.csv", base + dt.timedelta(days=1)),
        ("e2", "Dataset: Café 100% data", "cafe.csv", base + dt.timedelta(days=2)),
        ("e3", None, "under_score.csv", base + dt.timedelta(days=3)),
        ("e4", "ÉCOLE notes", "x.tsv", base + dt.timedelta(days=3)),
        ("e5", "another SALES table", "s2.csv", base),
    ]
    cat = spark.createDataFrame(entries, "entry_id string, description string, filename string, created_at timestamp_ntz")
    queries = [(1, "sales", None), (2, "100%", 5), (3, "_", None), (4, "", 2), (5, "école", None),
               (6, "zzz", None), (7, " table", 1), (8, "s", 10)]
    q = spark.createDataFrame(queries, "search_id bigint, query_text string, k int")
    got = {}
    for r in textsearch.text_search(q, cat).collect():
        got.setdefault(r["search_id"], []).append((r["rank"], r["entry_id"]))
    for sid, text, k in queries:
        k = k or 10
        hits = [e for e in entries if text.lower() in (e[1] or "").lower() or text.lower() in e[2].lower()]
        hits.sort(key=lambda e: (-e[3].timestamp(), e[0]))
        want = [(i + 1, e[0]) for i, e in enumerate(hits[:k])]
        assert sorted(got.get(sid, [])) == want, text


def test_common_letters_read_the_newest_blocks_only(spark):
    # made-up entries, the newest first in the alphabet of numbers
    base = dt.datetime(2025, 1, 1)
    rows = [(f"e{i:03d}", "rare" if i in (0, 250) else None, f"f{i % 7}.csv", base - dt.timedelta(hours=i // 3)) for i in range(300)]
    cat = spark.createDataFrame(rows, "entry_id string, description string, filename string, created_at timestamp_ntz")
    index = textsearch.text_index(cat, first_block=20)
    assert [r["count"] for r in index.entries.groupBy("block").count().orderBy("block").collect()] == [20, 40, 80, 160]
    queries = [(1, "f", 5), (2, "RARE", 9), (3, "", 70), (4, "f3", None), (5, "f3", 300), (6, "q", 3), (7, None, 3)]
    q = spark.createDataFrame(queries, "search_id bigint, query_text string, k int")
    found = {}
    for r in textsearch.text_search(q, cat, index=index).orderBy("search_id", "rank").collect():
        found.setdefault(r.search_id, []).append(r.entry_id)
    for search, text, k in queries:
        hits = [] if text is None else [name for name, about, file, _ in rows if text.lower() in (about or "") or text.lower() in file]
        assert found.get(search, []) == hits[:k or 10]
    # a query of one letter is answered although older blocks cannot be read
    newest = textsearch.TextIndex(index.entries, index.postings.where("block = 0 or raise_error('read') is null"), index.grams)
    assert textsearch.text_search(q.where("search_id = 1"), cat, index=newest).count() == 5


def test_exact_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(6, 16))
    vecs = np.vstack([c + 0.3 * rng.normal(size=(40, 16)) for c in centers])
    vecs[5] = vecs[4]  # a repeated vector
    ids = [f"id{i:03d}" for i in range(len(vecs))]
    cat = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in zip(ids, vecs)],
                                "entry_id string, embedding array<float>")
    units = vectors.unit_vectors(cat, "entry_id", "embedding")
    assigned, cents = vectors.cosine_cells(units)
    radius = vectors.cell_radii(assigned, len(cents))
    qs = rng.normal(size=(12, 16))
    qdf = spark.createDataFrame([(j, [float(x) for x in v], 7) for j, v in enumerate(qs)],
                                "search_id bigint, query_vec array<float>, k int")
    qu = vectors.unit_vectors(qdf, "search_id", "query_vec").withColumnRenamed("u", "qu").join(
        qdf.select("search_id", "k"), "search_id")
    got = {}
    for r in vectors.search(qu, assigned, cents, radius, probes=1, exact=True).collect():
        got.setdefault(r["search_id"], []).append((r["rank"], r["entry_id"]))
    f32 = vecs.astype(np.float32).astype(np.float64)
    un = f32 / np.linalg.norm(f32, axis=1, keepdims=True)
    for j, qv in enumerate(qs):
        q32 = qv.astype(np.float32).astype(np.float64)
        sims = un @ (q32 / np.linalg.norm(q32))
        order = sorted(range(len(ids)), key=lambda i: (-round(sims[i], 12), ids[i]))[:7]
        assert [e for _, e in sorted(got[j])] == [ids[i] for i in order]


def test_cells_are_a_fixed_point(spark):
    rng = np.random.default_rng(5)
    vecs = rng.normal(size=(90, 8))
    cat = spark.createDataFrame([(f"v{i}", [float(x) for x in v]) for i, v in enumerate(vecs)],
                                "entry_id string, embedding array<float>")
    units = vectors.unit_vectors(cat, "entry_id", "embedding")
    assigned, cents = vectors.cosine_cells(units)
    rows = assigned.select("entry_id", "cell", "u").collect()
    assert len(cents) == 10 and len({r["cell"] for r in rows}) == 10
    u = np.array([r["u"] for r in rows])
    cell = np.array([r["cell"] for r in rows])
    for c in range(len(cents)):
        m = u[cell == c].sum(axis=0)
        assert np.allclose(m / np.linalg.norm(m), cents[c], atol=1e-6)
    sims = u @ np.array(cents).T
    own = sims[np.arange(len(u)), cell]
    assert np.all(own >= sims.max(axis=1) - 1e-6)


def test_cells_settle_however_many_steps_it_takes(spark):
    # vectors crowded at one end of an arc: the cells spread out slowly
    angle = np.linspace(0, 1, 900) ** 3 * 3
    rows = [(f"v{i:03d}", [float(np.cos(a)), float(np.sin(a))]) for i, a in enumerate(angle)]
    units = spark.createDataFrame(rows, "entry_id string, u array<double>").coalesce(1)
    assigned, cents = vectors.cosine_cells(units)
    u, cell = map(np.array, zip(*[(r["u"], r["cell"]) for r in assigned.collect()]))
    means = np.array([u[cell == c].sum(axis=0) for c in range(len(cents))])
    means /= np.linalg.norm(means, axis=1, keepdims=True)
    sims = u @ means.T
    assert np.all(sims[np.arange(len(u)), cell] >= sims.max(axis=1) - 1e-12)


def test_equal_vectors_share_cells(spark):
    units = spark.createDataFrame([(f"v{i}", [0.6, 0.8]) for i in range(9)], "entry_id string, u array<double>")
    assigned, centers = vectors.cosine_cells(units)
    assert sorted(vectors.cell_sizes(assigned, 3)) == [1, 1, 7] and np.allclose(centers, [0.6, 0.8])


def test_probe_count_reaches_the_recall_target(spark):
    rng = np.random.default_rng(11)
    centers = rng.normal(size=(8, 12))
    vecs = np.vstack([c + 0.6 * rng.normal(size=(30, 12)) for c in centers])
    cat = spark.createDataFrame([(f"e{i:03d}", [float(x) for x in v]) for i, v in enumerate(vecs)],
                                "entry_id string, embedding array<float>")
    units = vectors.unit_vectors(cat, "entry_id", "embedding")
    assigned, cents = vectors.cosine_cells(units)
    radius = vectors.cell_radii(assigned, len(cents))
    sizes = vectors.cell_sizes(assigned, len(cents))
    qs = rng.normal(size=(25, 12))
    qdf = spark.createDataFrame([(j, [float(x) for x in v], 10) for j, v in enumerate(qs)],
                                "search_id bigint, query_vec array<float>, k int")
    qu = vectors.unit_vectors(qdf, "search_id", "query_vec").withColumnRenamed("u", "qu").join(
        qdf.select("search_id", "k"), "search_id")
    probes, recall = vectors.probes_for_recall(qu, assigned, cents, radius, target=0.95)
    exact = {(r["search_id"], r["entry_id"]) for r in vectors.search(qu, assigned, cents, radius).collect()}
    approx = {(r["search_id"], r["entry_id"]) for r in
              vectors.search(qu, assigned, cents, radius, probes=probes, exact=False, sizes=sizes).collect()}
    assert len(approx) == len(exact) == 250
    assert len(exact & approx) / len(exact) >= 0.95 and recall >= 0.95


def test_catalog_without_usable_vectors_gives_no_vector_results(spark):
    cat = spark.createDataFrame([("a", None), ("b", [0.0, 0.0])], "entry_id string, embedding array<float>")
    units = vectors.unit_vectors(cat, "entry_id", "embedding")
    assigned, cents = vectors.cosine_cells(units)
    qdf = spark.createDataFrame([(1, [1.0, 0.0], 5)], "search_id bigint, query_vec array<float>, k int")
    qu = vectors.unit_vectors(qdf, "search_id", "query_vec").withColumnRenamed("u", "qu").join(
        qdf.select("search_id", "k"), "search_id")
    assert vectors.search(qu, assigned, cents, []).count() == 0


def test_layout_goes_on_with_new_entries(spark, tmp_path):
    rng = np.random.default_rng(12)
    groups = rng.normal(size=(9, 8))
    rows = [(f"e{i:03d}", [float(x) for x in groups[i % 5 if i < 60 else i % 9] + 0.3 * rng.normal(size=8)]) for i in range(130)]
    units = vectors.unit_vectors(spark.createDataFrame(rows, "entry_id string, embedding array<float>"), "entry_id", "embedding").cache()
    root, old = str(tmp_path / "layout"), units.where("entry_id < 'e060'")
    assert refresh_layout(old, root).where("old_cell is null and moved is null").count() == 60
    again = refresh_layout(old, root).collect()
    assert all(r.old_cell == r.new_cell and r.moved is False for r in again)
    found = {r.entry_id: r for r in refresh_layout(units, root).collect()}
    assert {name: r.old_cell for name, r in found.items()} == {name: None for name, _ in rows} | {r.entry_id: r.new_cell for r in again}
    cells = {}
    for r in found.values():
        cells.setdefault(r.old_cell, []).append(r.new_cell)
    successor = {old: min(set(new), key=lambda cell: (-new.count(cell), cell)) for old, new in cells.items()}
    assert all(r.moved == (None if r.old_cell is None else r.new_cell != successor[r.old_cell]) for r in found.values())
    assert {r.new_cell for r in found.values()} == set(range(1, 13))
    unit = {r.entry_id: np.array(r.u) for r in units.collect()}
    centers = {cell: sum(unit[name] for name, r in found.items() if r.new_cell == cell) for cell in range(1, 13)}
    centers = {cell: total / np.linalg.norm(total) for cell, total in centers.items()}
    assert all(unit[name] @ centers[r.new_cell] >= max(unit[name] @ center for center in centers.values()) - 1e-6 for name, r in found.items())


def test_postings_hold_every_ngram_and_are_made_by_many_tasks(spark):
    texts = ["", "a", "äß", "aaa b", "naïve 😀 crêpe", "x" * 40]
    rows = [(f"e{i}", text, "f", i) for i, text in enumerate(texts)]
    catalog = spark.createDataFrame(rows, "entry_id string, description string, filename string, created_at int")
    postings = textsearch.text_index(catalog).postings
    expected = {(f"e{i}", whole[at : at + n]) for i, text in enumerate(texts) for whole in [f"{text}\0f"]
                for n in range(4) for at in range(len(whole) - n + 1)}
    assert sorted((r.entry_id, r.gram) for r in postings.collect()) == sorted(expected)
    assert postings.select(F.spark_partition_id()).distinct().count() > 1


def test_large_cells_and_many_queries_are_divided(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PART_MEMBERS", 5)
    monkeypatch.setattr(vectors, "CHUNK_QUERIES", 3)
    rng = np.random.default_rng(8)
    units, asked = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (rng.normal(size=(60, 4)), rng.normal(size=(10, 4))))
    cell = [0] * 40 + [1] * 3 + [3] * 17
    members = spark.createDataFrame([(f"e{i:02d}", cell[i], u.tolist()) for i, u in enumerate(units)], "entry_id string, cell int, u array<double>")
    queries = spark.createDataFrame([(i, 4, u.tolist(), -2.0, [0, 2, 3]) for i, u in enumerate(asked)],
                                    "search_id long, k int, qu array<double>, least double, cells array<int>")
    found = {}
    for r in vectors.score_in_cells(queries, members, [40, 3, 0, 17], 10).collect():
        found.setdefault(r.search_id, []).append((-r.similarity, r.entry_id))
    for i, u in enumerate(asked):
        near = sorted((-round(float(u @ v), 12), f"e{j:02d}") for j, v in enumerate(units) if cell[j] != 1)[:4]
        assert [name for _, name in sorted(found[i])[:4]] == [name for _, name in near]


def test_layout_steps_use_no_more_tasks_than_cores(spark):
    units = spark.range(200).repartition(60).selectExpr("string(id) entry_id", "array(cos(id), sin(id)) u")
    assert vectors.cosine_cells(units)[0].rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
