"""One CSV file read in many blocks, against Python's csv module. The rows are made up for the test."""

import csv
import io
import random

from tabscope.sources.large_csv import read_large_csv


def _expected(text):
    rows = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
    return [(i + 1, *(row + [None] * 9)[:len(rows[0])]) for i, row in enumerate(rows[1:])]


def test_blocks_never_change_a_record(spark, tmp_path):
    rng = random.Random(2)
    pieces = ["a", "é", '""', ",", "\n", "\r\n", "\r", " ", '"",""', "\n\n", "x" * 30]
    quoted = lambda: '"' + "".join(rng.choices(pieces, k=rng.randint(0, 12))) + '"'
    plain = lambda: rng.choice(["", "7", 'say "hi"', "it's", '"5" wide', " "])
    rows = ["id,text,more"] + [f"{i},{rng.choice([quoted, plain])()},{rng.choice([quoted, plain])()}" for i in range(400)]
    text = "\n".join(rows[:200]) + "\n\n" + "\r\n".join(rows[200:] + ["1", "1,2,3,4", '9,"' + "long\n" * 300 + '",""']) + "\n"
    path = str(tmp_path / "large.csv")
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("128m", "700", "90"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found = read_large_csv(spark, path)
            assert found.columns == ["record", "id", "text", "more"]
            assert sorted(map(tuple, found.collect())) == _expected(text)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_odd_files(spark, tmp_path):
    for i, (text, columns, rows) in enumerate([
            ("", ["record"], []), ("a,b", ["record", "a", "b"], []), ("﻿a,a,,record\n1,2,3,4", ["record", "a", "a_2", "_3", "record_4"], [(1, "1", "2", "3", "4")])]):
        path = tmp_path / f"{i}.csv"
        path.write_text(text, encoding="utf-8")
        found = read_large_csv(spark, str(path))
        assert found.columns == columns and [tuple(r) for r in found.collect()] == rows
