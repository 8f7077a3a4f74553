"""Token ids of texts in bit-packed files with random access.

A file set is a folder with `blocks` and `parts`, both Parquet. A row of `blocks` holds the
ids of some consecutive texts, each id in the fewest bits that hold the vocabulary, with the
place of its first id within its part. `parts` tells where each part begins, so any range of
ids is found by its offsets and unpacked on its own.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

BLOCK_TOKENS = 1 << 16
CACHED_WORDS = 800_000


def pack(ids: np.ndarray, width: int) -> bytes:
    """The lowest `width` bits of each id (of 32 bits), one after the other, lowest bit first."""
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    return np.packbits(bits, bitorder="little").tobytes()


def unpack(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """The ids from place `start` to before `stop`, read from their own bytes only."""
    first = start * width // 8
    bits = np.unpackbits(np.frombuffer(packed, np.uint8)[first : -(-stop * width // 8)], bitorder="little")
    skip = start * width - first * 8
    whole = np.packbits(bits[skip : skip + (stop - start) * width].reshape(-1, width), axis=1, bitorder="little")
    ids = np.zeros((stop - start, 4), np.uint8)
    ids[:, : whole.shape[1]] = whole
    return ids.view("<u4")[:, 0]


#: How byte-level tokenizers split a text, and the characters for which libraries agree on its classes.
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_OTHER = re.compile(r"[^\n -~\u00a1-\u024f]")
_TIGHT_SPACE = re.compile(r"(?<=\S) (?=\S)")


class _ByteLetters(dict):
    """For each character, the letters by which byte-level vocabularies write its bytes."""

    plain = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = self.plain.pre_tokenize_str(chr(code))[0][0]
        return self[code]


class Encoder:
    """Ids of whole texts as little-endian 32-bit integers, as the tokenizer gives them without extra tokens.

    A byte-level tokenizer always cuts before a single space between other characters, and
    encodes the parts that its pattern finds each for itself. Such a tokenizer gets a part
    once, and the ids of parts and of the pieces between spaces are kept for later texts.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.width = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        parts = json.loads(self.tokenizer.to_str())
        before = parts["pre_tokenizer"] or {}
        self.added = [token["content"] for token in parts["added_tokens"]]
        self.cuts = (before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before["add_prefix_space"] and not parts["normalizer"]
                     and not any(" " in token["content"] or token["lstrip"] or token["rstrip"] or token["single_word"] for token in parts["added_tokens"]))
        self.model, self.letters = self.tokenizer.model, _ByteLetters()
        self.pieces: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        if not self.cuts:
            return self._whole(text)
        known = self.pieces
        if len(known) > CACHED_WORDS:
            known.clear()
        first, *pieces = text.split(" ")
        new = set(pieces).difference(known)
        # Only pieces that pass all tests are kept, so the others are always found here.
        tested = [first, *new]
        if _OTHER.search(" ".join(tested)) or any(token in piece for token in self.added for piece in tested):
            return self._whole(text)
        if any(not piece or piece[0].isspace() or piece[-1].isspace() for piece in tested):
            first, *pieces = _TIGHT_SPACE.split(text)
            return self._parts(first) + b"".join(self._parts(" " + piece) for piece in pieces)
        for piece in new:
            known[piece] = self._part(" " + piece) if piece.isalpha() else self._parts(" " + piece)
        return self._parts(first) + b"".join(map(known.__getitem__, pieces))

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _parts(self, piece: str) -> bytes:
        found, known = [], self.parts
        if len(known) > CACHED_WORDS:
            known.clear()
        for part in _SPLIT.findall(piece):
            if part not in known:
                known[part] = self._part(part)
            found.append(known[part])
        return b"".join(found)

    def _part(self, part: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(part.translate(self.letters))]).tobytes()


_encoders: dict[str, Encoder] = {}


def _encoder(path: str) -> Encoder:
    """One encoder for each tokenizer file and worker process."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def write_tokens(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0) -> None:
    """Write the ids of every text of `docs` (doc_id, text), each followed by `end_id`, to the new `folder`.

    Texts are in ascending doc_id order, rows without an id first; a null text is its end
    alone. Rows that repeat an id are in the order of their texts. Other columns are left
    out. Every machine needs the tokenizer file; the folder is any that Spark can write.
    """
    shape = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("last", pa.int64()), ("width", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                       ("lengths", pa.list_(pa.int64())), ("packed", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer_path), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        first, doc_ids, ids, size = 0, [], [], 0

        def block() -> pa.RecordBatch:
            packed = pack(np.frombuffer(b"".join(ids), "<u4"), encoder.width)
            row = {"part": part, "first": first, "last": first + size, "width": encoder.width, "doc_ids": doc_ids, "lengths": [len(x) // 4 for x in ids], "packed": packed}
            return pa.RecordBatch.from_pylist([row], schema=shape)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                doc_ids.append(doc_id)
                ids.append(encoder(text.as_py()) + end)
                size += len(ids[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield block()
                    first, doc_ids, ids, size = first + size, [], [], 0
        if ids:
            yield block()

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    blocks = ordered.mapInArrow(encode, "part int, first long, last long, width int, doc_ids array<long>, lengths array<long>, packed binary")
    blocks.write.parquet(f"{folder}/blocks")
    spark = docs.sparkSession
    sizes = _blocks(spark, folder).groupBy("part").agg(F.sum(_size()).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("begins")).write.parquet(f"{folder}/parts")


def _size() -> Column:
    return F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)


def _blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("part int, first long, last long, width int, doc_ids array<long>, lengths array<long>, packed binary").parquet(f"{folder}/blocks")


def read_tokens(spark: SparkSession, folder: str, start: int = 0, stop: int | None = None, with_ids: bool = True) -> DataFrame:
    """doc_id, start, n_tokens, ids_crc32 and, `with_ids`, ids of the texts that begin at places `start` to before `stop`.

    start counts the ids of all texts before; ids_crc32 is the checksum of the ids as
    little-endian 32-bit integers. Blocks outside the range are not unpacked.
    """
    parts = spark.read.schema("part int, begins long").parquet(f"{folder}/parts")
    blocks = _blocks(spark, folder)
    # Parts follow one another, so two places name all that are needed; Parquet skips the other blocks.
    place = F.struct("part", "begins")
    low, high = parts.agg(F.max(F.when(F.col("begins") <= start, place)), F.max(place if stop is None else F.when(F.col("begins") < stop, place))).first()
    if low is not None:
        blocks = blocks.where((F.col("part") > low.part) | ((F.col("part") == low.part) & (F.col("last") > start - low.begins)))
    if stop is not None:
        blocks = blocks.where((F.col("part") < high.part) | ((F.col("part") == high.part) & (F.col("first") < stop - high.begins)) if high else F.lit(False))
    blocks = blocks.join(parts, "part").withColumn("at", F.col("begins") + F.col("first"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                at, width, doc_ids, lengths, packed = (column[row].as_py() for column in batch.columns)
                ends = np.cumsum(lengths)
                kept = [i for i in range(len(lengths)) if start <= at + ends[i] - lengths[i] and (stop is None or at + ends[i] - lengths[i] < stop)]
                if kept:
                    ids = unpack(packed, width, int(ends[kept[0]] - lengths[kept[0]]), int(ends[kept[-1]]))
                    each = np.split(ids, np.cumsum([lengths[i] for i in kept])[:-1])
                    columns = {
                        "doc_id": pa.array([doc_ids[i] for i in kept], pa.int64()),
                        "start": pa.array([int(at + ends[i] - lengths[i]) for i in kept], pa.int64()),
                        "n_tokens": pa.array([lengths[i] for i in kept], pa.int64()),
                        "ids_crc32": pa.array([zlib.crc32(x.tobytes()) for x in each], pa.int64()),
                    }
                    if with_ids:
                        cuts = np.concatenate([[0], np.cumsum([len(x) for x in each])]).astype(np.int32)
                        columns["ids"] = pa.ListArray.from_arrays(cuts, ids.astype(np.int64))
                    yield pa.RecordBatch.from_pydict(columns)

    shape = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    return blocks.select("at", "width", "doc_ids", "lengths", "packed").mapInArrow(decode, shape)
