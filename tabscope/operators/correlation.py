"""Pearson correlation of every pair of columns in one pass.

Each batch of rows gives one matrix of co-moments by matrix products; Spark adds
the matrices up pair by pair. The plan is the same for three columns and for
three hundred.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import as_double

_CO_MOMENTS = ("a int, b int, n bigint, mean_a double, mean_b double, "
               "square_a double, square_b double, product double")


def co_moments(x: np.ndarray) -> pd.DataFrame:
    """Per pair of columns a < b, over the rows where both have a value (NaN is none):
    their number, both means, and the sums of squared and multiplied deviations."""
    width = x.shape[1]
    n = np.zeros((width, width), dtype=np.int64)
    mean, square, product = (np.zeros((width, width)) for _ in range(3))
    # columns with values in the same rows share one product; [i, j] is column i where j has a value
    patterns, which = np.unique(~np.isnan(x), axis=1, return_inverse=True)
    for p in range(patterns.shape[1]):
        rows, same = x[patterns[:, p]], np.flatnonzero(which.ravel() == p)
        if not len(rows):
            continue
        here = ~np.isnan(rows)
        count = here.sum(axis=0)
        # deviations from the first value keep the squares of a constant column at exactly 0
        first = np.where(count > 0, rows[here.argmax(axis=0), np.arange(width)], 0.0)
        off = np.where(here, rows - first, 0.0)
        middle = off.sum(axis=0) / np.maximum(count, 1)
        off = np.where(here, off - middle, 0.0)
        n[:, same] = count[:, None]
        mean[:, same] = (first + middle)[:, None]
        square[:, same] = (off ** 2).sum(axis=0)[:, None]
        product[:, same] = off.T @ off[:, same]
    a, b = np.triu_indices(width, 1)
    out = pd.DataFrame({"a": a, "b": b, "n": n[a, b], "mean_a": mean[a, b], "mean_b": mean[b, a],
                        "square_a": square[a, b], "square_b": square[b, a], "product": product[a, b]})
    return out[out["n"] > 0]


def correlation_pairs(df: DataFrame, fields: Sequence[T.StructField]) -> DataFrame:
    """(col_a, col_b, n, r) for every pair a before b, over rows where both have a value;
    r is null for fewer than two rows or a column that is constant there."""
    spark = df.sparkSession
    names = [f.name for f in fields]
    pairs = spark.createDataFrame([(i, j, names[i], names[j]) for i in range(len(names)) for j in range(i + 1, len(names))],
                                  "a int, b int, col_a string, col_b string")
    if len(names) < 2:
        return pairs.select("col_a", "col_b", F.lit(0).cast("bigint").alias("n"), F.lit(None).cast("double").alias("r"))
    values = [as_double(f.name, f.dataType) for f in fields]
    # values near 0 keep the sums below precise
    means = df.agg(*[F.avg(v).alias(f"m{i}") for i, v in enumerate(values)]).first()
    centred = df.select(*[(v - F.lit(float(m or 0.0))).alias(f"c{i}") for i, (v, m) in enumerate(zip(values, means))])

    def matrices(batches):
        for rows in batches:
            if len(rows):
                yield co_moments(rows.to_numpy(dtype=float))

    def spread(side: str) -> F.Column:
        """The sum of squared deviations over all batches; null when it is 0."""
        mean, square = F.col(f"mean_{side}"), F.sum(f"square_{side}")
        constant = (square == 0) & (F.min(mean) == F.max(mean))
        return F.when(~constant, square + F.sum(F.col("n") * mean * mean) - F.pow(F.sum(F.col("n") * mean), F.lit(2)) / F.sum("n"))

    together = F.sum("product") + F.sum(F.col("n") * F.col("mean_a") * F.col("mean_b")) \
        - F.sum(F.col("n") * F.col("mean_a")) * F.sum(F.col("n") * F.col("mean_b")) / F.sum("n")
    merged = centred.mapInPandas(matrices, _CO_MOMENTS).groupBy("a", "b").agg(
        F.sum("n").alias("n"), F.try_divide(together, F.sqrt(spread("a")) * F.sqrt(spread("b"))).alias("r"))
    return pairs.join(merged, ["a", "b"], "left").select("col_a", "col_b", F.coalesce("n", F.lit(0)).alias("n"), "r")
