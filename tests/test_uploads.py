import csv
import io

from pyspark.sql import functions as F

# Made-up upload files for the test, with awkward CSV on purpose.
FILES = [
    (1, "plain.csv", b"a,b,c\n1,2,3\n4,5,6\n"),
    (2, "quoted.CSV", b'name,note\r\n"Smith, J","said ""hi"""\r\n"multi\r\nline",x\r\n\r\nlast,\n'),
    (3, "tabs.tsv", "﻿h1\th2\nété\t\"a\tb\"\nshort\n".encode("utf-8")),
    (4, "latin.csv", b"k,v\ncaf\xe9,1\n"),
    (5, "ragged.csv", b"x,y\n1\n1,2,3\n,NA\n"),
    (6, "header_only.csv", b"only,header\n"),
    (7, "notes.txt", b"a,b\n1,2\n"),
    (8, "empty.csv", b""),
    (9, "Upper.TSV", b"p,q\n1,2\n"),
    (10, "noext", b"a\n1\n"),
]


def uploads_df(spark):
    rows = [(fid, "s", name, len(data), bytearray(data)) for fid, name, data in FILES]
    return spark.createDataFrame(rows, "file_id bigint, session_id string, filename string, size_bytes bigint, "
                                       "content binary").withColumn("uploaded_at", F.current_timestamp())


def python_records(name, data):
    ext = name.rsplit(".", 1)[1].lower()
    text = data.decode("utf-8", "replace")
    if text.startswith("﻿"):
        text = text[1:]
    rows = list(csv.reader(io.StringIO(text, newline=""), delimiter="\t" if ext == "tsv" else ","))
    return [r for r in rows if r != []]


def test_csv_file_read_and_typed(spark, tmp_path):
    from tabscope.sources.csv_files import infer_and_cast, read_delimited
    p = tmp_path / "people.TSV"
    # made-up rows for the test: a quoted tab, a null token and a padded number
    p.write_text('id\tname\tscore\tok\tpad\n1\t"a\tb"\t1.5\tTrue\t 1\n2\tNA\t2e3\tfalse\t2\n3\tc\tn/a\tFALSE\t3\n')
    df = read_delimited(spark, str(p))
    out = infer_and_cast(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["bigint", "string", "double", "boolean", "string"]
    rows = out.orderBy("id").collect()
    assert rows[0]["name"] == "a\tb" and rows[1]["name"] is None and rows[2]["score"] is None
    assert rows[1]["score"] == 2000.0 and rows[0]["ok"] is True and rows[2]["ok"] is False
    import pytest
    with pytest.raises(ValueError):
        read_delimited(spark, str(tmp_path / "x.txt"))


def test_file_order_key_keeps_file_order(spark, tmp_path):
    from tabscope.operators import profile
    from tabscope.sources.csv_files import ORDER_KEY, read_delimited
    p = tmp_path / "big.csv"
    p.write_text("v\n" + "\n".join(str(9999 - i) for i in range(5000)) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_delimited(spark, str(p), multi_line=False, order_key=True)
        assert df.rdd.getNumPartitions() > 1
        prof = profile.column_profile(df, exclude=[ORDER_KEY], order_by=ORDER_KEY).first()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert prof["sample"] == ["9999", "9998", "9997"]
