"""Pieces that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_job_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """`df` written as Parquet to a fresh folder that all executors share, and read back. For whole texts, zstd takes less disk."""
    path = new_job_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """`text` with A-Z in lower case and every other character as it is."""
    return F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, UPPER, LOWER)).otherwise(F.lower(text))


def words_of(text: str | None) -> list[bytes]:
    """The words between ASCII white space, with A-Z in lower case; none for a null text."""
    return (text or "").encode().lower().split()


def sorted_groups(frames: Iterator[pd.DataFrame], keys: int = 1) -> Iterator[list[np.ndarray]]:
    """The column arrays of each run of rows that agree in the first `keys` columns."""
    held: list[list[np.ndarray]] = []
    for frame in frames:
        columns = [frame[c].to_numpy() for c in frame]
        change = np.zeros(max(len(frame) - 1, 0), dtype=bool)
        for column in columns[:keys]:
            change |= column[1:] != column[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), len(frame)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if start == end:
                continue
            if held and any(held[-1][k][-1] != columns[k][start] for k in range(keys)):
                yield _joined(held)
                held = []
            held.append([column[start:end] for column in columns])
    if held:
        yield _joined(held)


def _joined(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
    return parts[0] if len(parts) == 1 else [np.concatenate(column) for column in zip(*parts)]
