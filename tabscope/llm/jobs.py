"""The corpus operators on a folder of tables: functions of (spark, tables_dir).

They read `documents` (doc_id, text, lang, source) and `benchmark` (item_id, text). Files of
tokenizers come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_job_dir, table_path
from . import contamination, exact_duplicates, language_id, merkle_manifest, mixing, near_duplicates, sharding, shingle_join, text_model, token_counts, token_files
from .common import lower_ascii


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _fold(folds: int) -> Column:
    """A row's fold, from the CRC-32 of its id's text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), words=4, similarity=0.8)


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal texts; the latest document stays."""
    return exact_duplicates.exact_duplicates(_table(spark, tables_dir, "documents"), keep="largest")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under a unigram model of 32,000 pieces."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.token_counts(_table(spark, tables_dir, "documents"), path)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with a digest of the items' ids."""
    found = contamination.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    digest = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", F.coalesce(_fold(3) == 1, F.lit(False)))
    languages, weights = language_id.learn(docs.where("not held_out"))
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    return language_id.identify(docs, languages, weights).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in random order over 40 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffled_shards(_table(spark, tables_dir, "documents"), 40).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under models of six sevenths of them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(_fold(7) == 2, F.lit(False))
    return text_model.score_texts(docs, docs.where(~held_out)).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def mix_levels() -> dict[str, Column]:
    """Domain (the source's name without its number), language and source."""
    return {"domain": F.regexp_replace("source", r"\d+$", ""), "language": F.col("lang"), "source": F.col("source")}


def text_words() -> Column:
    """Words between white space."""
    return F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), ""))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that bring languages and sources to equal weights, in half of all tokens."""
    chosen = mixing.mix(_table(spark, tables_dir, "documents"), mix_levels(), text_words(), share=0.5, epochs=4)
    return chosen.select("doc_id", "lang", "source", F.col("mix_tokens").alias("n_tokens"), F.col("mix_copies").alias("copies"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents, written to bit-packed files and read back."""
    folder = new_job_dir(spark, "token-files")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(_table(spark, tables_dir, "documents"), path, folder)
    return token_files.read_tokens(spark, folder, with_ids=False)


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A proof for every document against the root of all, where a third of the texts has been put in lower case since."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    now = F.when(changed, merkle_manifest.row_digest(*fields[:-1], lower_ascii(F.col("text")))).otherwise(F.col("leaf"))
    docs = _table(spark, tables_dir, "documents").withColumn("leaf", merkle_manifest.row_digest(*fields))
    made = merkle_manifest.manifest(docs.select("doc_id", "lang", "leaf", now.alias("now")), "lang", "doc_id", "leaf")
    return merkle_manifest.proofs(made, made.leaves, "now").select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root", "verified")


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by 85% of their four-word shingles, no link left out."""
    return shingle_join.shingle_join(_table(spark, tables_dir, "documents"), words=4, similarity=0.85)
