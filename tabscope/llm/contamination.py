"""Benchmark passages in training documents, found by a positional inverted index.

Everything here is DataFrame work. The index holds the positions of chosen terms of the
training texts, each with the words around it. A benchmark passage is looked up by its
rarest term: its posting list gives the places where the passage would have to start, and
the passage's other terms are matched at their own distances from there. Where some words
may be missing, a passage is looked up by as many more of its rarest terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import lower_ascii, stored

BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BROADCAST_BYTES = 32_000_000


def words(text: Column) -> Column:
    """The runs of digits, letters a-z and characters beyond ASCII, after A-Z are put in lower case."""
    return F.array_remove(F.split(F.coalesce(lower_ascii(text), F.lit("")), BREAK), "")


def small_side(df: DataFrame, size: Column) -> DataFrame:
    """`df` with a broadcast hint if its rows, of `size` bytes each, take up to BROADCAST_BYTES together."""
    total = df.agg(F.sum(size + 64)).first()[0] or 0
    return F.broadcast(df) if total <= BROADCAST_BYTES else df


def passages(items: DataFrame, length: int) -> DataFrame:
    """item_id and words of every run of `length` words of `items` (item_id, text); a shorter text is one run."""
    split = items.select("item_id", words(F.col("text")).alias("words")).where("size(words) > 0")
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1))),
                       lambda at: F.slice("words", at, length))
    return split.select("item_id", F.explode(runs).alias("words")).distinct()


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each of `terms` (term) occurs in the texts of `docs`."""
    found = docs.select(F.explode(words(F.col("text"))).alias("term"))
    return found.join(small_side(terms, F.octet_length("term")), "term").groupBy("term").agg(F.count("*").alias("n"))


def postings(docs: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """The index: term, doc_id, position and the words up to `reach` before and after it (around, from position `first`)."""
    split = docs.select("doc_id", words(F.col("text")).alias("words"))
    found = split.select("doc_id", "words", F.posexplode("words").alias("position", "term"))
    found = found.join(small_side(terms, F.octet_length("term")), "term")
    first = F.greatest(F.col("position") - reach, F.lit(0))
    return found.select("term", "doc_id", "position", first.alias("first"),
                        F.slice("words", first + 1, F.col("position") - first + reach + 1).alias("around"))


def with_rarest(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """Each passage with its rarest term and that term's place in it; passages with a term that no document has go."""
    placed = runs.select("item_id", "words", F.posexplode("words").alias("offset", "term"))
    ranked = placed.join(counts, "term", "left").groupBy("item_id", "words").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term", "offset")).alias("rarest"))
    return ranked.select("item_id", "words", "rarest.n", "rarest.term", "rarest.offset").where("n > 0")


def phrase_matches(index: DataFrame, runs: DataFrame) -> DataFrame:
    """doc_id, item_id, start and length of every exact occurrence of `runs` (see `with_rarest`)."""
    start = F.col("position") - F.col("offset")
    there = F.slice("around", start - F.col("first") + 1, F.size("words")) == F.col("words")
    return index.join(runs, "term").where(start >= F.col("first")).where(there).select(
        "doc_id", "item_id", start.alias("start"), F.size("words").alias("length"))


def with_rare(runs: DataFrame, counts: DataFrame, share: float) -> DataFrame:
    """Each passage with so many of its rarest distinct terms that one is left wherever `share` of them are.

    One row for each such term that some document has.
    """
    placed = runs.select("item_id", "words", F.explode(F.array_distinct("words")).alias("term"))
    ranked = placed.join(counts, "term", "left").groupBy("item_id", "words").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term"))).alias("terms"))
    missing = F.size("terms") - F.ceil(share * F.size("terms"))
    chosen = ranked.select("item_id", "words", F.explode(F.slice("terms", F.lit(1), (missing + 1).cast("int"))).alias("rare"))
    return chosen.select("item_id", "words", "rare.n", "rare.term").where("n > 0")


def near_matches(index: DataFrame, runs: DataFrame, share: float = 0.8) -> DataFrame:
    """doc_id, item_id and position of every looked-up term that has at least `share` of its passage's
    distinct words around it, in any order. `near_index` looks up enough terms to find every such place."""
    common = F.size(F.array_intersect("around", "words"))
    return index.join(runs, "term").where(common >= share * F.size(F.array_distinct("words"))).select(
        "doc_id", "item_id", "position").distinct()


def counted_passages(docs: DataFrame, items: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """The stored passages of `items`, and how often `docs` have their terms."""
    runs = stored(passages(items, length), "passages")
    return runs, stored(term_counts(docs, runs.select(F.explode("words").alias("term")).distinct()), "term-counts")


def near_index(docs: DataFrame, items: DataFrame, length: int = 13, share: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """The stored postings and passages with which `near_matches` finds all places that have `share` of a passage's words."""
    runs = stored(with_rare(*counted_passages(docs, items, length), share), "passages")
    return stored(postings(docs, runs.select("term").distinct(), length - 1), "postings"), runs


def benchmark_index(docs: DataFrame, items: DataFrame, length: int = 13) -> tuple[DataFrame, DataFrame]:
    """The stored postings that exact matches of `items` need, and their passages with the rarest terms."""
    runs = stored(with_rarest(*counted_passages(docs, items, length)), "passages")
    return stored(postings(docs, runs.select("term").distinct(), length - 1), "postings"), runs


def contamination(docs: DataFrame, items: DataFrame, length: int = 13, share: float = 0.05) -> DataFrame:
    """doc_id, n_words, n_hit, n_items, item_ids and contaminated for every row of `docs` (doc_id, text).

    A word is hit if it lies in an occurrence of `length` consecutive words of a row of
    `items` (item_id, text), or of all its words if it has fewer. item_ids are the items
    that occur, sorted as text. A document is contaminated if it has hit words and they
    are at least `share` of its words. Texts that are null or without words have and
    match nothing. Documents that repeat an id are judged together by all their hits; a
    null id is an id like any other. Other columns are ignored.
    """
    index, runs = benchmark_index(docs, items, length)
    found = stored(phrase_matches(index, runs), "matches")
    # Words under several occurrences count once: each occurrence adds what lies past the furthest end before it.
    before = Window.partitionBy("doc_id").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    spans = found.select("doc_id", "start", "length").distinct().withColumn("reached", F.coalesce(F.max(end).over(before), F.lit(0)))
    hits = spans.groupBy("doc_id").agg(F.sum(F.greatest(end - F.greatest("start", "reached"), F.lit(0))).alias("n_hit"))
    names = found.select("doc_id", F.col("item_id").cast("string").alias("item")).distinct().groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.array_sort(F.collect_list("item")).alias("item_ids"))
    marks = hits.join(names, hits["doc_id"].eqNullSafe(names["doc_id"])).select(hits["doc_id"].alias("hit_id"), "n_hit", "n_items", "item_ids")
    out = docs.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    out = out.join(marks, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left")
    hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return out.select("doc_id", "n_words", hit.alias("n_hit"), F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
                      F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                      ((hit > 0) & (hit >= share * F.col("n_words"))).alias("contaminated"))
