from tabscope.operators import consistency


def test_spellings(spark):
    rows = spark.createDataFrame([("Sales", "x"), ("sales ", "X"), ("Sales", None), (" SALES", "y"), ("", "y"), (" ", "y"), ("one", "sales")], "a string, b string")
    found = {(r.column, r.value): (r.folded, r.n_rows) for r in consistency.spellings(rows).collect()}
    assert found == {("a", "Sales"): ("sales", 2), ("a", "sales "): ("sales", 1), ("a", " SALES"): ("sales", 1),
                     ("a", ""): ("", 1), ("a", " "): ("", 1), ("b", "x"): ("x", 1), ("b", "X"): ("x", 1)}


def test_conflicts(spark):
    nan = float("nan")
    rows = spark.createDataFrame([("a", 1, 5, 1.0, None), ("a", 2, 9, 2.0, "x"), ("a", 3, 9, 2.0, "x"), ("b", 4, 1, nan, "x"), ("b", 5, 0, nan, "x")],
                                 "code string, no int, at int, pay double, note string")
    found = sorted(tuple(r) for r in consistency.conflicts(rows, "code", "no", "at").collect())
    assert found == [("a", "note", 3, 2, 3), ("a", "pay", 3, 2, 3)]


def test_missing_numbers_agree(spark):
    rows = spark.createDataFrame([("a", 1, 1, float("nan")), ("a", 2, 2, None)], "code string, no int, at int, pay double")
    assert consistency.conflicts(rows, "code", "no", "at").count() == 0
