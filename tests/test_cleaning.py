import datetime as dt

from pyspark.sql import functions as F

from tabscope.operators import cleaning


def test_clean_table(spark):
    # made-up entries for the test
    nan = float("nan")
    rows = spark.createDataFrame([
        (1, "Sales", "2020-02-29", "7,250.5", nan), (2, "Sales", "2020-02-29", "7,250.5", None), (3, " sales ", " 3/4/2021 ", "1e2", 2.0),
        (4, "SALES", "2021-02-29", "12,34", 3.0), (5, "NA", "NA", None, 4.0), (6, "Sales", "2020-01-02T10:11:12", "high", -1.0), (7, " NA", "2017", "7o", 5.0)],
        "no long, dept string, hired string, score string, pay double")
    clean, unread = cleaning.clean_table(rows, "no", ["dept"], ["hired"], ["score"])
    assert {tuple(r) for r in clean.collect()} == {
        (1, "Sales", dt.date(2020, 2, 29), 7250.5, None), (3, "Sales", dt.date(2021, 3, 4), 100.0, 2.0), (4, "Sales", None, None, 3.0),
        (5, None, None, None, 4.0), (6, "Sales", dt.date(2020, 1, 2), None, -1.0), (7, None, None, None, 5.0)}
    assert {tuple(r) for r in unread.collect()} == {
        (4, "hired", "2021-02-29"), (4, "score", "12,34"), (6, "score", "high"), (7, "hired", "2017"), (7, "score", "7o")}
    assert cleaning.clean_table(rows.where(F.lit(False)), "no", ["dept"], ["hired"], ["score"])[0].count() == 0
