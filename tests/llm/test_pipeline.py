"""The corpus pipeline on a made-up folder of tables."""

import random
import tempfile

import corpus_pipeline


def test_pipeline_drops_what_its_stages_reject(spark):
    rng = random.Random(1)
    text = lambda: " ".join(rng.choices([f"word{a}{b}" for a in "abcdefgh" for b in "klmnopqr"], k=60))
    passage, clean = text(), [text() for _ in range(30)]
    rows = [(i, t, "en", f"src{i % 3}", len(t)) for i, t in enumerate(clean)]
    rows += [(100, clean[0] + " more", "en", "src1", 0), (101, passage, "en", "src1", 0), (102, "12 ---", "en", "src1", 0), (103, None, None, None, None)]
    folder = tempfile.mkdtemp()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    out = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in out.collect()}
    assert out.columns == [*docs.columns, "shard", "slot"]
    assert kept < set(range(30)) and 23 <= len(kept) <= 27


def test_language_stage_labels_documents_without_a_language(spark):
    # Made-up languages of one word each.
    rows = [(i, "kato miru " * 9, "aa") for i in range(5)] + [(i, "schung eitver " * 9, "bb") for i in range(5, 10)]
    rows += [(10, "kato miru kato", None), (11, "eitver schung", None), (12, "12 + 3", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = corpus_pipeline.known_language(spark, docs, "")
    assert found.columns == docs.columns
    assert {r.doc_id: r.lang for r in found.collect()} == {i: "aa" if i < 5 or i == 10 else "bb" for i in range(12)}


def test_stages_judge_rows_without_ids_or_with_repeated_ones(spark):
    passage, other, third = (" ".join(f"{word}{i}" for i in range(30)) for word in ("term", "word", "part"))
    folder = tempfile.mkdtemp()
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    found = lambda stage, rows: sorted(((r.doc_id, r.text) for r in stage(spark, frame(rows), folder).collect()), key=str)
    assert found(corpus_pipeline.without_benchmark, [(None, passage), (None, other), (1, passage), (1, third)]) == [(1, third), (None, other)]
    assert found(corpus_pipeline.one_of_each_group, [(None, other), (2, other), (2, other), (2, third), (1, passage), (None, passage)]) == [
        (1, passage), (2, third), (2, other)]


def test_columns_with_the_stages_own_names_pass_through(spark):
    text = lambda word: " ".join(f"{word}{i}" for i in range(40))
    folder = tempfile.mkdtemp()
    spark.createDataFrame([(1, text("passage"))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    names = ["lang_pred", "row_key", "mix_tokens", "mix_copies", "others", "score", "a.b"]
    docs = spark.createDataFrame([(i, text(word), "en", "web", *([i] * len(names))) for i, word in enumerate(["one", "two", "six"])],
                                 ["doc_id", "text", "lang", "source", *names])
    for stage in (corpus_pipeline.known_language, corpus_pipeline.one_of_each_group, corpus_pipeline.without_benchmark, corpus_pipeline.mixed_sources):
        found = stage(spark, docs, folder)
        rows = found.collect()
        assert found.columns == docs.columns and rows and all(set(row[4:]) == {row.doc_id} for row in rows)
