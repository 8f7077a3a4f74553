import csv
import io

from pyspark.sql import functions as F

from tabscope.operators import browse, replies
from tabscope.sources.csv_files import csv_records


def test_paging_clamps_and_counts(employees):
    rows = browse.paginate(employees, page=4, per_page=3, order_by="row_no").collect()
    assert [r["row_no"] for r in rows] == [9] and rows[0]["total_pages"] == 4
    one = browse.paginate(employees, page=1, per_page=0, order_by="row_no").collect()
    assert len(one) == 1 and one[0]["total_pages"] == 10


def test_sort_ranks_are_global_and_nulls_last(spark):
    vals = [(i, None if i % 7 == 0 else float(i % 5)) for i in range(60)]
    df = spark.createDataFrame(vals, "row_no bigint, v double").repartition(5)
    rows = browse.sort_rows(df, "v", ascending=False, order_by="row_no").orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 61))
    expect = sorted(vals, key=lambda t: (t[1] is None, -(t[1] or 0), t[0]))
    assert [r["row_no"] for r in rows] == [t[0] for t in expect]


# made-up model replies for the test
REPLIES = [
    (1, '{"answer": "ok", "code": "SELECT 1"}', True, "ok", "SELECT 1"),
    (2, '```json\n{"answer": 42}\n```', True, "42", None),
    (3, 'Here you go: {"answer": "x {y}", "chart": {"t": 1}} thanks', True, "x {y}", None),
    (4, "{'answer': 'single quotes'}", False, "{'answer': 'single quotes'}", None),
    (5, '  plain prose  ', False, "plain prose", None),
    (6, None, False, None, None),
    (7, '[1, 2]', False, "[1, 2]", None),
]


def test_reply_extraction(spark):
    df = spark.createDataFrame([(r[0], r[1]) for r in REPLIES], "reply_id bigint, reply string")
    got = {r["reply_id"]: r for r in replies.extract_replies(df).collect()}
    for rid, _, parsed, answer, code in REPLIES:
        assert (got[rid]["parsed"], got[rid]["answer"], got[rid]["code"]) == (parsed, answer, code)
    assert got[3]["chart"] == '{"t":1}'


def test_only_single_read_queries_run(spark, employees):
    codes = spark.createDataFrame([("SELECT COUNT(*) FROM data",), ("DELETE FROM data",),
                                   ("select 1; drop table data",), ("WITH t AS (SELECT 1 AS a) SELECT a FROM t",),
                                   ("SELECT nope FROM data",), ('SELECT MAX("age") FROM data',)], "code string")
    res = {r["code"]: r for r in replies.run_queries(spark, employees, codes).collect()}
    assert res["SELECT COUNT(*) FROM data"]["status"] == "ok" and res["SELECT COUNT(*) FROM data"]["scalar"] == "10"
    assert res["DELETE FROM data"]["status"] == "rejected"
    assert res["select 1; drop table data"]["status"] == "rejected"
    assert res["WITH t AS (SELECT 1 AS a) SELECT a FROM t"]["status"] == "ok"
    assert res["SELECT nope FROM data"]["status"] == "error"
    assert res['SELECT MAX("age") FROM data']["scalar"] == "45"  # a quoted name, not a text literal
    assert spark.table("data").count() == 10


def test_csv_export_round_trips(spark):
    rows = [(1, 'He said "hi"', 50000.0), (2, "", None), (3, None, 97694.79), (4, "a,b\nc", float("nan"))]
    df = spark.createDataFrame(rows, "id bigint, s string, x double")
    recs = [r["record"] for r in csv_records(df, ["id", "s", "x"], "id").orderBy("record_no").collect()]
    assert recs[0] == '"id","s","x"'
    assert recs[2] == '"2","",' and recs[3] == '"3",,"97694.79"' and recs[1].endswith('"50000"')
    parsed = list(csv.reader(io.StringIO("\n".join(recs))))
    assert parsed[4] == ["4", "a,b\nc", "NaN"]


def python_extract(text):
    """Plain-Python statement of the extraction rules, for comparison."""
    import json
    import re
    if text is None:
        return (False, None, None)
    t = text.strip()
    body = re.sub(r"\s*```$", "", re.sub(r"^```(?:json)?\s*", "", t)).strip()
    obj = None
    for cand in (body, (re.search(r"\{.*\}", body, re.S) or [None])[0]):
        if cand is None:
            continue
        try:
            v = json.loads(cand)
        except ValueError:
            continue
        if isinstance(v, dict):
            obj = v
            break
    if obj is None:
        return (False, t, None)
    answer = obj.get("answer", t)
    code = obj.get("code") if isinstance(obj.get("code"), str) else None
    return (True, answer if isinstance(answer, str) else json.dumps(answer), code)


def test_extraction_matches_plain_python_on_logged_replies(spark, data_root):
    import os
    for sf in ("sf0.01", "odd"):
        df = spark.read.parquet(os.path.join(data_root, sf, "chat_replies.parquet"))
        src = {r["reply_id"]: r["reply"] for r in df.select("reply_id", "reply").collect()}
        for r in replies.extract_replies(df).collect():
            assert (r["parsed"], r["answer"], r["code"]) == python_extract(src[r["reply_id"]]), r["reply_id"]


def test_deep_pages_use_global_ranks(spark, monkeypatch):
    df = spark.createDataFrame([(i, i * 2) for i in range(95)], "row_no bigint, v bigint").repartition(4)
    near = browse.paginate(df, page=4, per_page=20, order_by="row_no").collect()
    monkeypatch.setattr(browse, "TOP_K_ROWS", 0)
    deep = browse.paginate(df, page=4, per_page=20, order_by="row_no").collect()
    assert sorted(near) == sorted(deep) and [r["row_no"] for r in sorted(deep)] == list(range(60, 80))
    assert browse.head_rows(df, 7, "row_no").count() == 7
