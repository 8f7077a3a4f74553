"""Duplicate operators against brute force, on made-up texts."""

import hashlib
import random

import numpy as np

from tabscope.llm.exact_duplicates import exact_duplicates
from tabscope.llm.near_duplicates import near_duplicates
from tabscope.llm.shingle_join import band_start, partition_groups, shared_places, shingle_join, signatures

SHAPE = "doc_id long, text string, component_id string"


def _texts():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        words = rng.choices(vocabulary, k=rng.choice([3, 40, 120, 400]))
        for _ in range(rng.randint(1, 8)):
            texts.append(" ".join(words))
            words = [rng.choice(vocabulary) if rng.random() < 0.02 else w for w in words]
    texts += [None, "", " \t\n", "One", "one", "one two", "É x", "é x", texts[0].upper(), "long " * 30_000]
    return dict(enumerate(texts))


def _shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _components(texts, size, percent=80):
    sets, root = {i: _shingles(t, size) for i, t in texts.items()}, {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for i in texts:
            for j in texts:
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and root[i] > root[j]:
                    root[i], changed = root[j], True
    return sets, root


def test_near_duplicates_equal_brute_force(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], SHAPE)
    sets, root = _components(texts, 5)
    # Tiny limits make large nodes branch and groups split into blocks; the result is the same.
    for limits in ({}, {"node_rows": 3, "group_shingles": 300}):
        found = {r.doc_id: r for r in near_duplicates(docs, **limits).collect()}
        assert {i: r.component_id for i, r in found.items()} == root
        assert all(r.n_shingles == len(sets[i]) and r.kept == (root[i] == i) for i, r in found.items())


def test_near_duplicates_meet_in_large_nodes(spark):
    # Made-up texts: all share many of their 200 words, and each has one partner at a similarity of 178 / 222.
    for shared in (150, 60):
        rows = []
        for pair in range(300):
            both = [f"all{i}" for i in range(shared)] + [f"p{pair}x{i}" for i in range(178 - shared)]
            rows += [(2 * pair + side, " ".join(both + [f"p{pair}s{side}x{i}" for i in range(22)]), "") for side in (0, 1)]
        found = near_duplicates(spark.createDataFrame(rows, SHAPE), words=1, depth=1, node_rows=2 if shared == 60 else 50).collect()
        assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(600)}


def test_near_duplicates_odd_rows(spark):
    same = "a b c d e f g"
    docs = spark.createDataFrame([(None, same, ""), (4, same, ""), (4, same, ""), (9, same, ""), (7, None, "")], SHAPE)
    found = sorted(near_duplicates(docs).collect(), key=str)
    assert sorted((str(r.doc_id), r.component_id, r.kept) for r in found) == [
        ("4", 4, True), ("4", 4, True), ("7", 7, True), ("9", 4, False), ("None", 4, False)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_exact_duplicates_equal_brute_force(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], SHAPE)
    groups = {}
    for i, text in texts.items():
        groups.setdefault((text or "").encode().lower(), []).append(i)
    for keep, choose in (("smallest", min), ("largest", max)):
        found = {r.doc_id: r for r in exact_duplicates(docs, keep, trie_bytes=1000).collect()}
        assert len(found) == len(texts)
        for body, ids in groups.items():
            for i in ids:
                r = found[i]
                assert (r.keep_id, r.group_size, r.kept) == (choose(ids), len(ids), i == choose(ids))
                assert r.text_sha256 == hashlib.sha256(body).hexdigest()


def test_exact_duplicates_without_ids(spark):
    docs = spark.createDataFrame([(None, "a", ""), (3, "a", ""), (None, "b", ""), (None, "b", "")], SHAPE)
    found = sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in exact_duplicates(docs).collect())
    assert found == [("3", "3", 2, True), ("None", "3", 2, False), ("None", "None", 2, True), ("None", "None", 2, True)]
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(4)
    fresh = lambda n: rng.integers(0, 2**64, n, dtype=np.uint64)
    for percent in (80, 85):
        for size in [6, 7, 8, 12, 19, 45, 130, 400] * 60:
            lost, new = rng.integers(0, size // 5 + 1, 2)
            if 100 * (size - lost) < percent * (size + new) or not lost + new:
                continue
            one = fresh(size)
            two = np.concatenate([one[lost:], fresh(new)])
            assert len(np.intersect1d(signatures(np.unique(one), percent), signatures(np.unique(two), percent)))
    assert all(partition_groups(band, 85) for band in range(40)) and band_start(40, 85) > 1_000_000


def test_shared_places_with_little_memory():
    rng = np.random.default_rng(5)
    chunks = [(rng.integers(0, 300, 40).astype(np.uint64), rng.integers(0, 9, 40)) for _ in range(20)]
    pairs = {(p, n) for places, nodes in chunks for p, n in zip(places.tolist(), nodes.tolist())}
    expected = {(p, n) for p, n in pairs if any((p, m) in pairs for m in range(9) if m != n)}
    for held in (1, 100, 10**6):
        assert {row for p, n in shared_places(chunks, held) for row in zip(p.tolist(), n.tolist())} == expected


def test_shingle_join_equals_brute_force(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], SHAPE)
    for words, limit in ((4, 4_000_000), (1, 300)):
        sets, root = _components(texts, words, 85)
        found = {r.doc_id: r for r in shingle_join(docs, words, 0.85, limit).collect()}
        assert {i: r.component_id for i, r in found.items()} == root
        assert all(r.n_shingles == len(sets[i]) for i, r in found.items())


def test_shingle_join_odd_rows(spark):
    same = "a b c d e f g"
    docs = spark.createDataFrame([(None, same, ""), (4, same, ""), (4, same + " h", ""), (7, None, ""), (8, "  ", "")], SHAPE)
    found = sorted(((str(r.doc_id), r.n_shingles, r.component_id) for r in shingle_join(docs, 1).collect()))
    assert found == [("4", 7, 4), ("4", 8, 4), ("7", 0, 7), ("8", 0, 8), ("None", 7, 4)]
    assert shingle_join(docs.limit(0)).count() == 0
