"""The prefix trie of conversations against brute force, on made-up chat turns."""

import hashlib
import random

from tabscope.llm.conversation_trie import RadixNode, common_bytes, prefix_nodes

SHAPE = "conv_id long, turn long, role string, text string"


def _expected(conversations):
    """Rows of every distinct beginning, from {conv_id: [(role, text), ...]}."""
    members = {}
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(name)
    rows = set()
    for node, names in members.items():
        below = [other for other in members if other[:len(node)] == node]
        childless = [x for x in below if not any(len(y) == len(x) + 1 and y[:-1] == x for y in below)]
        ends = ",".join(str(n) for n in sorted(names) if len(conversations[n]) == len(node))
        rows.add((min(names), len(node), min(members[node[:-1]]) if node else None, len(names), sum(len(x) == len(node) + 1 for x in below),
                  len(childless), sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_radix_tree_keeps_all_keys():
    rng = random.Random(3)
    keys = sorted({bytes(rng.choices(range(256), k=2)) + bytes(rng.choices(range(3), k=rng.choice([0, 2, 40]))) for _ in range(3000)})
    root = RadixNode(b"", 0, False)
    for row, key in enumerate(keys):
        root.insert(key, row)
    found, todo = [], [(root, b"")]
    while todo:
        node, key = todo.pop()
        found += [key] * node.ends
        todo += [(child, key + child.path) for child in node.below if child]
    assert sorted(found) == keys
    assert common_bytes(b"\x00\x00a", b"\x00\x00b") == 2 and common_bytes(b"", b"a") == 0 and common_bytes(b"ab", b"abc") == 2


def test_prefix_nodes_equal_brute_force(spark):
    rng = random.Random(6)
    turns = [("user", "hi"), ("assistant", "hi"), ("user", ""), ("user", "é" * 9)]
    conversations = {i: rng.choices(turns, k=rng.choice([0, 1, 2, 3, 5])) for i in range(60)}
    conversations |= {100 + i: [turns[0], ("assistant", f"answer {i}")] for i in range(70)} | {200: turns * 30, 201: turns * 30, 202: turns * 31}
    rows = [(name, place, *turn) for name, each in conversations.items() for place, turn in enumerate(each)]
    ids = spark.createDataFrame([(name,) for name in conversations], "conv_id long")
    for part_rows in (50_000, 3):
        found = prefix_nodes(spark.createDataFrame(rows, SHAPE), ids, part_rows).collect()
        assert len(found) == len(set(found)) and {tuple(r) for r in found} == _expected(conversations)


def test_odd_rows(spark):
    rows = [(5, 1, "b", None), (5, None, None, "a"), (6, 3, "", "a"), (6, 3, "b", ""), (None, 1, "x", "y")]
    found = {tuple(r)[:5] for r in prefix_nodes(spark.createDataFrame(rows[:3], SHAPE)).collect()}
    assert found == {(5, 0, None, 2, 1), (5, 1, 5, 2, 1), (5, 2, 5, 1, 0)}
    assert sum(r.n_convs for r in prefix_nodes(spark.createDataFrame(rows, SHAPE)).collect() if r.depth == 0) == 2
    assert prefix_nodes(spark.createDataFrame([], SHAPE)).count() == 0
