"""Number of unigram-model tokens of each text, without building the tokens."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
CACHED_WORDS = 400_000


def vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece file that stand for text, with log probabilities, in id order.

    Control, unknown, byte and unused pieces are left out: `<s>` in a text is spelled out.

    Files of unigram models carry them. Other files list pieces by frequency; there, the
    piece of rank r gets the log probability of Zipf's law, up to a constant: -ln(r + 1).
    """
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    processor = SentencePieceProcessor(model_file=path)
    unigram = model.trainer_spec.model_type == model.trainer_spec.UNIGRAM
    return [(processor.id_to_piece(i), processor.get_score(i) if unigram else -math.log(i + 1))
            for i in range(processor.get_piece_size())
            if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) or processor.is_unused(i))]


class TokenCounter:
    """Best-path token counts under (piece, log probability) pairs.

    White space is as in sentencepiece: a space starts a word and becomes its first
    character, and a text that starts with none gets one. A character that no single-character piece
    covers costs 10 more than the rarest piece and counts as its UTF-8 bytes. Of paths with
    equal scores, the one whose last piece is longer wins.
    """

    def __init__(self, pieces: list[tuple[str, float]]) -> None:
        self.unknown = min(score for _, score in pieces) - 10
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece:
                self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Dynamic programme over the ends of all matches, which come longest first."""
        size = len(word)
        best, count = [-math.inf] * (size + 1), [0] * (size + 1)
        best[0], filled = 0.0, 0

        def fill(end: int) -> None:
            # The last character as an unknown one, where no piece covers it alone.
            score = best[end - 1] + self.unknown
            if not single[end] and score > best[end]:
                best[end], count[end] = score, count[end - 1] + len(word[end - 1].encode())

        single = bytearray(size + 1)
        for last, (length, score) in self.matches.iter(word):
            end = last + 1
            while filled < last:
                filled += 1
                fill(filled)
            total = best[end - length] + score
            if total > best[end]:
                best[end], count[end] = total, count[end - length] + 1
            if length == 1:
                single[end] = 1
        while filled < size:
            filled += 1
            fill(filled)
        return count[size]

    def text(self, text: str | None) -> int:
        if not text:
            return 0
        known, total = self.known, 0
        words = text.replace(SPACE, " ").split(" ")
        for word in words[1:] if not words[0] else words:
            found = known.get(word)
            if found is None:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                found = self.word(SPACE + word)
                if len(word) < 64:
                    known[word] = found
            total += found
        return total


_counters: dict[tuple[str, float], TokenCounter] = {}


def _counter(path: str) -> TokenCounter:
    """One counter for each vocabulary file and worker process, with the words it has met."""
    key = (path, os.path.getmtime(path))
    if key not in _counters:
        _counters[key] = TokenCounter(vocabulary(path))
    return _counters[key]


def token_counts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """doc_id, n_tokens, n_chars and n_bytes for every row of `docs` (doc_id, text).

    A null or empty text has 0 tokens. Ids may be null or repeat; other columns are
    ignored. Every machine needs the vocabulary file at `vocabulary_path`.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary_path)
        for batch in batches:
            tokens = pa.array([counter.text(text.as_py()) for text in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), tokens, batch.column(2), batch.column(3)],
                                             ["doc_id", "n_tokens", "n_chars", "n_bytes"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "text", F.length(text).cast("long").alias("n_chars"), F.octet_length(text).cast("long").alias("n_bytes"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_tokens long, n_chars long, n_bytes long")
