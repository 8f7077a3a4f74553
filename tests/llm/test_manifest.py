"""The Merkle manifest against trees that are built one by one, on made-up rows."""

import hashlib

from pyspark.sql import functions as F

from tabscope.llm.merkle_manifest import address, manifest, proofs, row_digest, subtree_size


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(leaves):
    """The root of a tree and each leaf's siblings from the bottom up."""
    paths, row, at = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(row) > 1:
        for leaf, place in enumerate(at):
            first = place - place % 8
            paths[leaf].append(("".join(row[first:place]), "".join(row[place + 1:first + 8])))
            at[leaf] = place // 8
        row = [_hash("".join(row[i:i + 8])) for i in range(0, len(row), 8)]
    return row[0], paths


def _expected(groups):
    """(leaf number in its group) -> subroot, root, proof, for groups of digests in order."""
    trees = [_tree(leaves) for leaves in groups]
    root, above = _tree([subroot for subroot, _ in trees])
    return {leaf: (subroot, root, path + rest) for leaves, (subroot, paths), rest in zip(groups, trees, above) for leaf, path in zip(leaves, paths)}


def test_addresses_fill_a_tree_and_keep_subtrees_together():
    import numpy as np
    for levels in (1, 2, 3, 4, 5):
        places = np.concatenate([address(level, np.arange(8**level), levels) for level in range(levels)])
        assert sorted(places) == list(range(subtree_size(levels)))
    below = [address(2, np.array([3]), 4)[0], *address(3, np.arange(24, 32), 4)]
    assert below == list(range(below[0], below[0] + 9))


def test_proofs_equal_brute_force(spark):
    sizes = {None: 1, "a": 8, "b": 9, "c": 700, "z": 3, "é": 65}
    rows = [(i, tree, _hash(f"{tree}{i}")) for tree, n in sizes.items() for i in range(n)]
    expected = _expected([[d for _, t, d in rows if t == tree] for tree in sizes])
    docs = spark.createDataFrame(rows, "id long, tree string, made string").repartition(5)
    claim = F.when(F.col("id") % 3 == 1, F.sha2("made", 256)).otherwise(F.col("made"))
    for levels in (4, 1, 2):
        made = manifest(docs.withColumn("now", claim), "tree", "id", "made", block_levels=levels)
        found = proofs(made, made.leaves, "now").collect()
        assert len(found) == len(rows)
        for r in found:
            subroot, root, path = expected[r.digest]
            assert (r.subroot, r.root, r.proof_sha256) == (subroot, root, _hash("".join(a + b for a, b in path)))
            leaf = r.now
            for left, right in path:
                leaf = _hash(left + leaf + right)
            assert r.folded_root == leaf and r.verified == (r.id % 3 != 1) == (leaf == root)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "x", "k"), (1, None, "k"), (1, None, "k"), (2, "é:", None)], "id long, text string, place string")
    first = docs.where("id = 2").select(row_digest(F.col("id"), F.col("text"), F.col("place"))).first()[0]
    assert first == _hash("1:23:é:-")
    rows = docs.withColumn("made", row_digest(F.col("id"), F.col("text")))
    made = manifest(rows, "text", "id", "made")
    found = proofs(made, made.leaves, "digest").collect()
    assert len(found) == 4 and all(r.verified for r in found) and len({r.root for r in found}) == 1
    empty = manifest(rows.limit(0), "text", "id", "made")
    assert proofs(empty, empty.leaves, "digest").count() == 0
