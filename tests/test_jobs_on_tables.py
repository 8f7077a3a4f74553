"""Properties of whole jobs on the test tables (sf0.01)."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabscope.plans import catalog, roster


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_vector_cells_are_a_fixed_point(spark, tables):
    cells = {r["entry_id"]: r["cell"] for r in catalog.vector_cells(spark, tables).collect()}
    cat = spark.read.parquet(os.path.join(tables, "catalog.parquet")).select("entry_id", "embedding").collect()
    usable = {r["entry_id"]: np.asarray(r["embedding"], dtype=float) for r in cat
              if r["embedding"] is not None and np.linalg.norm(r["embedding"]) > 0}
    assert set(cells) == set(usable)
    c = math.ceil(math.sqrt(len(usable)))
    assert sorted(set(cells.values())) == list(range(1, c + 1))
    ids = sorted(usable)
    u = np.array([usable[i] / np.linalg.norm(usable[i]) for i in ids])
    lab = np.array([cells[i] for i in ids])
    cents = np.array([u[lab == k].sum(axis=0) / np.linalg.norm(u[lab == k].sum(axis=0)) for k in range(1, c + 1)])
    sims = u @ cents.T
    assert np.all(sims[np.arange(len(ids)), lab - 1] >= sims.max(axis=1) - 1e-6)


def test_approximate_summaries_stay_within_their_error(spark, tables):
    df = spark.read.parquet(os.path.join(tables, "roster.parquet"))
    approx = {r["column"]: r for r in roster.approx_numeric_summary(spark, tables).collect()}
    exact = {r["column"]: r for r in roster.numeric_summary(spark, tables).collect()}
    for col, a in approx.items():
        assert (a["count"], a["mean"], a["std"], a["min"], a["max"]) == \
            (exact[col]["count"], exact[col]["mean"], exact[col]["std"], exact[col]["min"], exact[col]["max"])
        dt = df.schema[col].dataType.simpleString()
        v = F.col(col).cast("int").cast("double") if dt == "boolean" else \
            F.when(~F.isnan(F.col(col).cast("double")), F.col(col).cast("double"))
        vals = sorted(x[0] for x in df.select(v).collect() if x[0] is not None)
        n = len(vals)
        for p, q in ((0.25, a["q25"]), (0.5, a["q50"]), (0.75, a["q75"])):
            lo, hi = np.searchsorted(vals, q, "left"), np.searchsorted(vals, q, "right")
            assert lo <= p * n + 0.01 * n and hi >= p * n - 0.01 * n, (col, p)
    prof = {r["column"]: r for r in roster.column_profile(spark, tables).collect()}
    for r in roster.approx_column_profile(spark, tables).collect():
        exact_n = prof[r["column"]]["distinct_count"]
        assert r["null_pct"] == prof[r["column"]]["null_pct"]
        assert r["approx_distinct"] == exact_n if exact_n <= 20 else abs(r["approx_distinct"] - exact_n) <= 0.05 * exact_n
