"""Reading one CSV file of any size with all tasks, line ends inside quoted values included.

Spark hands the file out in blocks of whole lines, but a line may end inside a quoted value,
and only what stands before a block tells whether it does. So every block is first read as
if it began outside a quoted value and as if it began inside one. One row for each block then
suffices to find how each of them really begins. Blocks are taken apart by Python's `csv`
module; a record that reaches over the end of a block is put together from its pieces.
"""

from __future__ import annotations

import csv
import itertools
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import col
from ..session import materialize

_REST = re.compile(r'[^"]*+(?:""[^"]*+)*+"')
PIECES = "block long, row long, fields array<string>, piece string"


def _quoted(sep: str) -> re.Pattern:
    """A quoted value from its opening quote, which stands at the start of a field, to its closing quote or the end."""
    return re.compile(r'(?:\A|[\n%s])"[^"]*+(?:""[^"]*+)*+("|\Z)' % re.escape(sep))


def ends_inside(text: str, inside: bool, quoted: re.Pattern) -> bool:
    """Whether `text`, whole lines, ends inside a quoted value if it begins `inside` one or not."""
    if inside:
        rest = _REST.match(text)
        if not rest:
            return True
        # What follows a closing quote belongs to its field, further quotes too.
        text = "." + text[rest.end():]
    closing = '"'
    for value in quoted.finditer(text):
        closing = value[1]
    return not closing


def read_large_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """`record` (from 1, in file order) and the columns that the header names, as text.

    Values may hold separators, line ends and, doubled, quotes; nothing is trimmed. Records end
    with LF or CR LF. Empty lines are no records. Missing fields are null, fields beyond the
    header are left out, and a repeated or empty name gets its place added. A quoted value that
    never ends reaches to the end of the file. An empty file has no columns but `record`.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_block_start").alias("block"), "value")
    quoted = _quoted(sep)

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = (part for frame in frames for part in frame.groupby("block", sort=False))
        for block, group in itertools.groupby(parts, key=lambda part: part[0]):
            outside, within, ended = False, True, False
            for _, part in group:
                lines, first = part["value"].tolist(), 0
                outside = ends_inside("\n".join(lines), outside, quoted)
                while not ended and first < len(lines):
                    within = ends_inside(lines[first], within, quoted)
                    ended, first = not within, first + 1
                if first < len(lines):
                    within = ends_inside("\n".join(lines[first:]), within, quoted)
            yield pd.DataFrame([(block, outside, within, ended)])

    # One row for each block of the file.
    blocks, inside, owner = [], False, None
    for row in sorted(lines.mapInPandas(scan, "block long, outside boolean, within boolean, ended boolean").collect()):
        blocks.append((row.block, inside, owner))
        goes_on = row.within if inside else row.outside
        if goes_on and (not inside or row.ended):  # another record has begun here
            owner = row.block
        inside = goes_on
    begins = {block: within for block, within, _ in blocks}

    def take_apart(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(sys.maxsize)
        each = ((block, value) for frame in frames for block, value in zip(frame["block"], frame["value"]))
        out = []
        for block, group in itertools.groupby(each, key=lambda line: line[0]):
            for row in _records((value + "\n" for _, value in group), begins[block], quoted, sep):
                out.append((block, *row))
                if len(out) == 5000:
                    yield pd.DataFrame(out)
                    out = []
        if out:
            yield pd.DataFrame(out)

    def join_pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(sys.maxsize)
        for frame in frames:
            yield frame.assign(fields=[next(csv.reader([line + "\n" for line in text.removesuffix("\n").split("\n")], delimiter=sep)) for text in frame["text"]])[["block", "row", "fields"]]

    found = materialize(lines.mapInPandas(take_apart, PIECES))
    owners = spark.createDataFrame(blocks, "at long, within boolean, owner long").select("at", "owner")
    # The piece at the start of a block belongs to the record that an earlier block began.
    cut = found.where("piece is not null").join(owners, F.col("block") == F.col("at"))
    cut = cut.withColumn("owner", F.when(F.col("row") < 0, F.col("owner")).otherwise(F.col("block")))
    joined = cut.groupBy(F.col("owner").alias("block")).agg(F.max(F.when(F.col("block") == F.col("owner"), F.col("row"))).alias("row"),
                                                           F.array_join(F.sort_array(F.collect_list(F.struct("block", "row", "piece")))["piece"], "").alias("text"))
    records = materialize(found.where("piece is null").select("block", "row", "fields").unionByName(
        joined.mapInPandas(join_pieces, "block long, row long, fields array<string>")))

    first = records.orderBy("block", "row").select("fields").first()
    header = [name.removeprefix("﻿") if place == 0 else name for place, name in enumerate(first.fields)] if first else []
    names = [name if name and name != "record" and name not in header[:place] else f"{name}_{place + 1}" for place, name in enumerate(header)]
    counts = records.groupBy("block").agg(F.count(F.lit(1)).alias("n"))
    before = counts.select(F.col("block").alias("at"), (F.sum("n").over(Window.orderBy("block")) - F.col("n")).alias("before"))
    numbered = records.join(F.broadcast(before), F.col("block") == F.col("at")).withColumn("record", F.col("before") + F.col("row"))
    return numbered.where("record > 0").select("record", *[F.get("fields", F.lit(place)).alias(name) for place, name in enumerate(names)])


def _records(lines: Iterator[str], inside: bool, quoted: re.Pattern, sep: str) -> Iterator[tuple]:
    """(row, fields, None) for the records that a block holds whole; (row, None, piece) for those that reach over its ends.

    The piece at the block's start has row -1.
    """
    if inside:
        piece = []
        for line in lines:
            piece.append(line)
            inside = ends_inside(line, True, quoted)
            if not inside:
                break
        yield -1, None, "".join(piece)
    held: list[str] = []

    def feed() -> Iterator[str]:
        for line in lines:
            held.append(line)
            yield line

    row, last = 0, None
    for fields in csv.reader(feed(), delimiter=sep):
        if last:
            yield row, last, None
            row += 1
        last, text = fields, held[:]
        held.clear()
    if last:
        # Only the last record can be unfinished.
        unfinished = ends_inside("".join(text), False, quoted)
        yield (row, None, "".join(text)) if unfinished else (row, last, None)
