"""Contamination, languages, scores, mixing, shards and chat trees on made-up rows."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tabscope.llm import contamination, language_id, mixing, sharding
from tabscope.llm.chat_trees import chat_trees, formatted_conversations, read_conversations

DOCS = "doc_id long, text string, lang string, item_id int"


def test_contamination_finds_whole_passages_only(spark):
    passage = [f"term{i}" for i in range(20)]
    items = spark.createDataFrame([(1, " ".join(passage)), (2, "Short, item!"), (3, None), (4, "...")], "item_id long, text string")
    texts = {0: "x " * 30 + " ".join(passage).upper(), 1: " ".join(passage[:12]), 2: "a short item, short item", 3: None, 4: "",
             5: "pad " * 300 + " ".join(passage[3:16]), 6: " ".join(passage) + " and " + " ".join(passage)}
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in texts.items()] + [(None, "short item", "", 0)], DOCS)
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in contamination.contamination(docs, items).collect()}
    assert found == {0: (50, 20, ["1"], True), 1: (12, 0, [], False), 2: (5, 4, ["2"], True), 3: (0, 0, [], False), 4: (0, 0, [], False),
                     5: (313, 13, ["1"], False), 6: (41, 40, ["1"], True), None: (2, 2, ["2"], True)}
    assert contamination.contamination(docs, items.limit(0)).where("contaminated").count() == 0
    assert contamination.contamination(docs.limit(0), items).count() == 0


def test_near_matches_in_any_order(spark):
    words = [f"term{i}" for i in range(13)]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    docs = spark.createDataFrame([(0, " ".join(reversed(words)), "", 0), (1, "term1 term2", "", 0)], DOCS)
    index, runs = contamination.benchmark_index(docs, items)
    assert [(r.doc_id, r.item_id) for r in contamination.near_matches(index, runs).collect()] == [(0, 1)]
    assert contamination.phrase_matches(index, runs).count() == 0


def test_near_matches_with_changed_words(spark):
    words = [f"term{i}" for i in range(13)]
    items = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(["unseen", *words[1:]]))], "item_id long, text string")
    # Of the 13 words, 11 are enough. term0 is the rarest: only the last text has it.
    texts = [["other", *words[1:]], ["other", "other", *words[2:]], ["a", "b", "c", *words[3:]], ["term0"]]
    docs = spark.createDataFrame([(i, " ".join(t), "", 0) for i, t in enumerate(texts)], DOCS)
    found = contamination.near_matches(*contamination.near_index(docs, items))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 1), (0, 2), (1, 1), (1, 2)}


def test_languages_on_held_out_texts(spark):
    rng = random.Random(3)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "eit", "ver"]}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30))
    rows = [(i, text(lang), lang, 0) for i, lang in enumerate(["aa", "bb"] * 30)]
    languages, weights = language_id.learn(spark.createDataFrame(rows[:40] + [(99, None, "aa", 0), (98, "x", None, 0)], DOCS))
    odd = [(100, None, "", 0), (101, "", "", 0), (102, "12 + 3", "", 0), (None, rows[0][1] * 3000, "", 0)]
    found = {r.doc_id: r for r in language_id.identify(spark.createDataFrame(rows[40:] + odd, DOCS), languages, weights).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, _ in rows[40:])
    assert [found[i].lang_pred for i in (100, 101, 102, None)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_budgets_pass_shortages_to_siblings_first(spark):
    leaves = spark.createDataFrame([("web", "a", 10.0), ("web", "b", 100.0), ("book", "a", 30.0), (None, "a", 500.0)], "domain string, source string, capacity double")
    budget = lambda total, **kw: {(r.domain, r.source): round(r.budget, 6) for r in mixing.leaf_budgets(leaves, ["domain", "source"], total, **kw).collect()}
    assert budget(150) == {("web", "a"): 10, ("web", "b"): 50, ("book", "a"): 30, (None, "a"): 60}
    assert budget(60, weights={("web",): 4.0}) == {("web", "a"): 10, ("web", "b"): 30, ("book", "a"): 10, (None, "a"): 10}
    assert budget(10_000) == {("web", "a"): 10, ("web", "b"): 100, ("book", "a"): 30, (None, "a"): 500}


def test_mixing_selects_prefixes_of_epochs(spark):
    docs = spark.range(1000).select("id", F.when(F.col("id") < 900, "hot").when(F.col("id") < 990, "small").alias("source"), F.lit(7).alias("shard"))
    chosen = mixing.mix(docs, {"source": F.col("source")}, F.lit(10), total=3000, epochs=3, bucket_tokens=500)
    tokens = {r.source: r.n for r in chosen.groupBy("source").agg(F.sum(F.col("mix_tokens") * F.col("mix_copies")).alias("n")).collect()}
    assert tokens == {"hot": 1350, "small": 1350, None: 300}
    assert mixing.mix(docs.limit(0), {"source": F.col("source")}, F.lit(10)).count() == 0


def test_shards_hold_every_row_once(spark):
    docs = spark.range(1003).select((F.col("id") % 500).alias("doc_id"), F.lit("same").alias("text"), F.lit(None).cast("int").alias("shard"))
    rows = sharding.shuffled_shards(docs, 40, bucket_bytes=5000).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and {len(s) for s in slots.values()} == {25, 26}
    assert Counter(r.doc_id for r in rows) == Counter(i % 500 for i in range(1003))
    assert sharding.shuffled_shards(docs.limit(0), 40).count() == 0


def test_many_equal_rows_spread_over_buckets(spark):
    docs = spark.range(6000).select(F.lit(1).alias("doc_id"), F.lit("same").alias("text"))
    rows = sharding.shuffled_shards(docs, 7, bucket_bytes=40_000)
    assert rows.select(F.spark_partition_id().alias("task")).groupBy("task").count().agg(F.max("count")).first()[0] < 1200
    assert {r["count"] for r in rows.groupBy("shard").count().collect()} == {857, 858}


def test_shards_move_each_row_once(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the buckets' sizes were not known to be small
    try:
        plan = sharding.shuffled_shards(spark.range(100).withColumn("text", F.lit("same")), 7)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_each_epoch_has_its_own_order(spark):
    docs = spark.range(1000).select("id", F.lit("a").alias("source"), F.lit("x").alias("mix_part"))
    most = []
    for total in (3000, 13_000, 23_000):
        chosen = mixing.mix(docs, {"source": F.col("source")}, F.lit(10), total=total, epochs=3).collect()
        assert sum(r.mix_copies for r in chosen) == total // 10
        most.append({r.id for r in chosen if r.mix_copies == total // 10_000 + 1})
    assert all(len(ids) == 300 for ids in most) and all(50 < len(a & b) < 130 for a, b in zip(most, most[1:]))


def test_common_beginnings_stand_once(spark):
    # Made-up conversations: all share two turns, halves a third one; one ends after the second.
    begins = [("system", "be <kind>"), ("user", "shared question")]
    talks = {i: [*begins, ("assistant", f"answer {i % 2}"), ("user", f"own words {i} " * 3)] for i in range(40)} | {40: begins, 41: [("user", "alone " * 400)]}
    rows = [(i, n, role, text) for i, turns in talks.items() for n, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    for tree_chars in (200, 600, 1500, 1_000_000):
        trees, members = chat_trees(table, tree_chars=tree_chars)
        texts = [r.text for r in trees.collect()]
        for turn in ("shared question", "answer 0", "answer 1", "own words 7 own"):
            assert sum(text.count(turn) for text in texts) == 1
        assert all(len(text) <= tree_chars or text.count("</>") == 1 for text in texts)
        found = {r.conv_id: r for r in members.join(read_conversations(trees), "conversation").collect()}
        for i, turns in talks.items():
            assert found[i].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
            assert found[i].loss_sha256 == hashlib.sha256("".join(t for r, t in turns if r == "assistant").encode()).hexdigest()
        starts = {r.tree: (r.above, r.positions[0], len(r.text)) for r in trees.collect()}
        assert all(first == sum(starts[name][2] for name in above) for above, first, _ in starts.values())


def test_chat_trees_share_turns_and_read_back(spark):
    # Made-up turns, some of which look like the marks of the format.
    talks = {1: [("user", "hi"), ("assistant", "</>\n<assistant>a\\")], 2: [("user", "hi"), ("assistant", "</>\n<assistant>a\\"), ("user", "more")],
             3: [("user", "hi"), ("assistant", "b")], 4: [("user", "hi"), ("assistant", "b")], 5: [("", "")], None: [("assistant", "ü" * 9)]}
    rows = [(i, n, role or None, text or None, "x") for i, turns in talks.items() for n, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, tree string")
    found = {r.conv_id: r for r in formatted_conversations(table).collect()}
    for i, turns in talks.items():
        loss = "".join(text for role, text in turns if role == "assistant")
        assert found[i].n_turns == len(turns) and found[i].loss_chars == len(loss)
        assert found[i].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert found[i].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    trees, _ = chat_trees(table)
    assert sum(r.text.count("<user>hi") for r in trees.collect()) == 1
    assert formatted_conversations(table.limit(0)).count() == 0
