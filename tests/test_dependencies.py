import os

from tabscope.operators.dependencies import column_dependencies
from tabscope.session import state_root


def stored_bytes(folder):
    return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)


def test_values_that_occur_once_are_not_kept_for_every_pair_of_columns(spark):
    columns = 8
    df = spark.range(20_000).selectExpr("id % 10 AS few", *[f"concat('{i}-', id) AS c{i}" for i in range(columns)])
    column_dependencies(df.limit(10)).collect()
    folder = (spark.sparkContext.getCheckpointDir() or state_root(spark)).removeprefix("file:")
    before = stored_bytes(folder)
    found = {(r.determinant, r.dependent): r for r in column_dependencies(df).collect()}
    assert stored_bytes(folder) - before < 1_000_000
    assert found["c0", "c1"][2:] == (20_000, 20_000, 20_000, 1.0, 1 / 20_000)
    assert found["few", "c1"][2:] == (20_000, 10, 10, 10 / 20_000, 1 / 20_000)
    assert found["c1", "few"][2:] == (20_000, 20_000, 20_000, 1.0, 0.1)


def test_missing_values_are_dependents_but_no_determinants(spark):
    rows = [("a", "x"), ("a", None), ("a", None), ("b", "x"), (None, "x"), (None, "x"), (None, "y")]
    df = spark.createDataFrame([(*row, None) for row in rows], "k string, v string, nothing double")
    found = {(r.determinant, r.dependent): r[2:] for r in column_dependencies(df).collect()}
    assert found["k", "v"] == (4, 2, 3, 0.75, 0.5)
    assert found["v", "k"] == (5, 2, 3, 0.6, 0.6)
    assert found["k", "nothing"] == (4, 2, 4, 1.0, 1.0)
    assert found["nothing", "k"] == (0, 0, 0, None, None)
