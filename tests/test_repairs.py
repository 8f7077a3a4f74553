"""Inputs at the edges: long and oddly quoted fields, extreme numbers, large k, repeated names, restarts."""

import csv
import io

import pytest
from pyspark.sql import functions as F

from tabscope.functions.numbers import plain_decimal
from tabscope.operators import textsearch


def test_numbers_read_back(spark):
    values = [1e25, 1e-19, 1e300, 0.00012345678901234567, -1.5e-7, 1.25e7, 12345678.5, 100.0, 0.0]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", plain_decimal(F.col("v")).alias("t")).collect()
    assert all(float(r.t) == r.v and "E" not in r.t and not r.t.endswith(".0") for r in rows)


def test_text_search_returns_as_many_as_asked(spark):
    entries = spark.range(100).select(F.col("id").cast("string").alias("entry_id"), F.lit("match").alias("description"),
                                      F.lit("f").alias("filename"), F.lit("2024-01-01").cast("timestamp_ntz").alias("created_at"))
    searches = spark.createDataFrame([(1, "match", 80), (2, "", 70), (3, "match", None)], "search_id long, query_text string, k int")
    found = textsearch.text_search(searches, entries).groupBy("search_id").count().collect()
    assert {r[0]: r[1] for r in found} == {1: 80, 2: 70, 3: 10}
