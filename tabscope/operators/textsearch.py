"""Literal, case-insensitive substring search of catalog text, newest entries first.

Entries are indexed by their character n-grams (n = 0..3), in blocks by age: the first
block holds the newest entries, and every further one twice as many as the one before. A
search looks up its rarest n-gram (any entry with the query's text has it), checks the
full text of those entries, and goes on to the next block only while it lacks results. So
a common letter costs one small block, whatever the size of the catalog. The empty text is
an n-gram of every entry, which makes the empty query a search like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .browse import global_rank

_SEP = "\u0000"
FIRST_BLOCK = 1024


@dataclass
class TextIndex:
    """entries (block, entry_id, created_at, description, filename), postings (block, gram, entry_id)
    and grams (gram, n_entries) of one catalog."""
    entries: DataFrame
    postings: DataFrame
    grams: DataFrame


def searchable_text() -> F.Column:
    return F.concat_ws(_SEP, F.lower(F.coalesce("description", F.lit(""))), F.lower("filename"))


def _grams(text, n):
    """The distinct `n`-grams of `text`. Letters are joined from arrays: cutting each n-gram out of the text would walk it from its start every time."""
    letters = F.split(text, "")
    found = letters
    for size in range(2, n + 1):
        count = F.greatest(F.length(text) - size + 1, F.lit(0))
        found = F.zip_with(F.slice(found, F.lit(1), count), F.slice(letters, F.lit(size), count), lambda start, letter: F.concat(start, letter))
    return F.when(F.length(text) >= n, F.array_distinct(found)).otherwise(F.array().cast("array<string>"))


def text_index(catalog: DataFrame, max_n: int = 3, first_block: int = FIRST_BLOCK) -> TextIndex:
    """The index of `catalog` (entry_id, description, filename, created_at)."""
    newest = catalog.select("entry_id", "created_at", "description", "filename").orderBy(F.desc("created_at"), "entry_id")
    block = F.floor(F.log2((F.col("rank") - 1) / first_block + 1)).cast("int")
    entries = global_rank(newest).select(block.alias("block"), "entry_id", "created_at", "description", "filename")
    text = searchable_text()
    # the empty text, also of an entry without any
    grams = F.array_distinct(F.flatten(F.array(F.array(F.lit("")), *[_grams(text, n) for n in range(1, max_n + 1)])))
    # Sorted entries may stand in very few partitions, and their n-grams are far more than the entries.
    postings = entries.repartition(entries.sparkSession.sparkContext.defaultParallelism * 4, "entry_id").select("block", "entry_id", F.explode(grams).alias("gram"))
    return TextIndex(entries, postings, postings.groupBy("gram").agg(F.count("*").alias("n_entries")))


def matches(q) -> F.Column:
    """The entry's description or filename contains `q` (both lower-cased); a null
    description matches only through the filename."""
    return F.coalesce(F.lower(F.col("description")).contains(q), F.lit(False)) | F.lower(F.col("filename")).contains(q)


def text_search(searches: DataFrame, catalog: DataFrame, default_k: int = 10,
                max_n: int = 3, index: TextIndex | None = None) -> DataFrame:
    """(search_id, rank, entry_id, created_at) for each search; k per search or `default_k`.

    `searches` has search_id, query_text and k; `catalog` has entry_id,
    description, filename and created_at. `index` is a prebuilt `text_index`
    of the same catalog (built here when not given). Equal texts are searched once.
    """
    index = index or text_index(catalog, max_n)
    asked = searches.select("search_id", F.lower("query_text").alias("q"), F.coalesce(F.col("k"), F.lit(default_k)).alias("k"))
    texts = asked.groupBy("q").agg(F.max("k").alias("wanted"))
    grams = texts.select("q", "wanted", F.explode(
        F.when(F.length("q") >= max_n, _grams(F.col("q"), max_n)).otherwise(F.array("q"))).alias("gram"))
    # a text with an n-gram that no entry has finds nothing
    known = grams.join(index.grams, "gram", "left").groupBy("q", "wanted").agg(
        F.min(F.struct(F.coalesce("n_entries", F.lit(0)).alias("n_entries"), "gram")).alias("rarest"))
    left = materialize(known.where("rarest.n_entries > 0").select("q", "wanted", "rarest.gram"))

    newest = Window.partitionBy("q").orderBy(F.desc("created_at"), "entry_id")
    found, block = None, 0
    last = index.entries.agg(F.max("block")).first()[0]
    while last is not None and block <= last:
        here = F.col("block") == block
        hits = left.join(index.postings.where(here).drop("block"), "gram").join(index.entries.where(here), "entry_id").where(matches(F.col("q")))
        hits = hits.withColumn("place", F.row_number().over(newest)).where("place <= wanted").select("q", "entry_id", "created_at")
        if block < last:
            hits = materialize(hits)
            counts = hits.groupBy("q").agg(F.count("*").alias("n"))
            left = left.join(counts, "q", "left").select("q", (F.col("wanted") - F.coalesce("n", F.lit(0))).alias("wanted"), "gram")
            left = materialize(left.where("wanted > 0"))
        found = hits if found is None else found.unionByName(hits)
        if block < last and left.isEmpty():
            break
        block += 1
    if found is None:
        found = index.entries.select(F.lit("").alias("q"), "entry_id", "created_at")
    ranked = found.withColumn("rank", F.row_number().over(newest))
    return asked.join(ranked, "q").where("rank <= k").select("search_id", F.col("rank").cast("int").alias("rank"), "entry_id", "created_at")
