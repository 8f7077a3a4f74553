"""A training corpus from raw documents, in five stages.

Every stage takes the documents that the one before kept and returns documents; `run`
writes each stage's result as Parquet and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.functions.columns import col
from tabscope.llm import contamination, jobs, language_id, mixing, near_duplicates, sharding
from tabscope.llm.common import stored
from tabscope.session import table_path


READ = ["doc_id", "text", "lang", "source"]


def apart(docs: DataFrame) -> DataFrame:
    """`docs` with the columns that no stage reads in one named `others`, by their places, so that no name of theirs can clash."""
    others = [col(name).alias(f"c{i}") for i, name in enumerate(docs.columns) if name not in READ]
    return docs.select(*[name for name in docs.columns if name in READ], F.struct(F.lit(0).alias("none"), *others).alias("others"))


def as_before(docs: DataFrame) -> list[Column]:
    """The columns of `docs`, taken from what `apart` made of them."""
    return [F.col(name) if name in READ else F.col(f"others.c{i}").alias(name) for i, name in enumerate(docs.columns)]


def with_keys(docs: DataFrame) -> DataFrame:
    """`docs` stored with a `row_key` of its own for each row, as ids may be missing or repeat. Keys are in the order of the ids."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("row"))
    return stored(apart(docs).withColumn("row_key", key), "keyed-documents", "zstd")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter, and those whose language stays unclear; set lang where it is missing."""
    languages, weights = language_id.learn(docs)
    # The whole row takes the place of the id, so every row is judged for itself.
    rows = apart(docs)
    found = language_id.identify(rows.select(F.struct(*rows.columns).alias("doc_id"), "text"), languages, weights)
    clear = found.where(f"lang_pred != '{language_id.UNKNOWN}' and score >= 0.5").select("doc_id.*", "lang_pred")
    return clear.withColumn("lang", F.coalesce("lang", "lang_pred")).select(as_before(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    keyed = with_keys(docs)
    found = near_duplicates.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    return keyed.join(found.where("not kept").select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").select(as_before(docs))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    keyed = with_keys(docs)
    found = contamination.contamination(keyed.select(F.col("row_key").alias("doc_id"), "text"), spark.read.parquet(table_path(sf_dir, "benchmark")))
    return keyed.join(found.where("contaminated").select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").select(as_before(docs))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose four fifths of the tokens so that languages and sources come as close to equal weights as they can."""
    return mixing.mix(apart(docs), jobs.mix_levels(), jobs.text_words(), share=0.8).select(as_before(docs))


def shuffled_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its shard and its place there, in one random order of all."""
    return sharding.shuffled_shards(docs, 40)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("mixing", mixed_sources),
    ("shards", shuffled_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sharded corpus made of the `documents` table in `sf_dir`."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
