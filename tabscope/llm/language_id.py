"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 16
GRAMS = 4
UNKNOWN = "und"
PIECE = 1_000_000
GAP = bytes(GRAMS - 1)


def _slots(text: bytes) -> Iterator[np.ndarray]:
    """For each length up to GRAMS, the slot of the byte n-gram that begins at each position."""
    letters = np.frombuffer(text, np.uint8).astype(np.uint32)
    hashed = np.zeros(len(letters), np.uint32)
    for size in range(1, min(GRAMS, len(letters)) + 1):
        ended = len(letters) - size + 1
        hashed = (hashed[:ended] ^ letters[size - 1 :]) * np.uint32(0x85EBCA6B) + np.uint32(size)
        yield (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x9E3779B1) >> np.uint32(16)


def _batches(texts: Iterable[str | None]) -> Iterator[tuple[list[int], list[int], bytes]]:
    """Lower-case texts joined into byte strings of about PIECE bytes: rows, where each begins, bytes.

    Gaps keep n-grams from reaching into the next text. A longer text comes in several pieces.
    """
    rows, starts, parts, size = [], [], [], 0
    for row, text in enumerate(texts):
        whole = (text or "").lower().encode()
        for at in range(0, len(whole), PIECE):
            part = whole[at : at + PIECE] + GAP
            rows.append(row)
            starts.append(size)
            parts.append(part)
            size += len(part)
            if size >= PIECE:
                yield rows, starts, b"".join(parts)
                rows, starts, parts, size = [], [], [], 0
    if rows:
        yield rows, starts, b"".join(parts)


def learn(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and their log probabilities of each slot (SLOTS rows), from the rows of `docs`
    (text, lang) that have both.

    Tasks count n-grams over all their rows; Spark adds up at most SLOTS counts for each language.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                held = counts.setdefault(lang, np.zeros(SLOTS, np.int64))
                for _, _, joined in _batches(texts):
                    for slots in _slots(joined):
                        held += np.bincount(slots, minlength=SLOTS)
        for lang, held in counts.items():
            slots = np.flatnonzero(held)
            yield pd.DataFrame({"lang": lang, "slot": slots, "n": held[slots]})

    labelled = docs.select("text", "lang").where("text is not null and lang is not null")
    sums = labelled.mapInPandas(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique())
    counts = np.ones((SLOTS, len(languages)))
    if languages:
        counts[sums["slot"].to_numpy(int), np.searchsorted(languages, sums["lang"])] += sums["n"].to_numpy(float)
    return languages, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def scores(texts: Iterable[str | None], weights: np.ndarray) -> np.ndarray:
    """Log likelihood of each text under each language."""
    texts = list(texts)
    total = np.zeros((len(texts), weights.shape[1]))
    for rows, starts, joined in _batches(texts):
        each = np.zeros((len(joined), weights.shape[1]), np.float32)
        for slots in _slots(joined):
            each[: len(slots)] += weights[slots]
        np.add.at(total, rows, np.add.reduceat(each, starts, axis=0, dtype=np.float64))
    return total


def identify(docs: DataFrame, languages: list[str], weights: np.ndarray) -> DataFrame:
    """doc_id, lang_pred and score for every row of `docs` (doc_id, text).

    score is the probability of lang_pred among the languages, all equally likely before.
    A text that is null or has no letter, and any text if no language was learned, gets
    `und` with score 0. Of equally likely languages the first in alphabetical order wins.
    Only the text counts; ids may be null or repeat, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = np.asarray(batch.column("letters").to_pylist(), bool)
            named, sure = np.full(len(letters), UNKNOWN, object), np.zeros(len(letters))
            if languages and len(letters):
                likely = scores((t.as_py() for t in batch.column("text")), shared.value)
                likely = np.exp(likely - likely.max(axis=1, keepdims=True))
                best = likely.argmax(axis=1)
                named[letters] = np.array(languages, object)[best[letters]]
                sure[letters] = (likely.max(axis=1) / likely.sum(axis=1))[letters]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(named, pa.string()), pa.array(sure)],
                                             ["doc_id", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", letters.alias("letters")).mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
