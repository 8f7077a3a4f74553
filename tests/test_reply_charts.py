import json

from tabscope.operators import reply_charts


def test_chart_data_of_replies(spark):
    # made-up proposals and rows for the test
    charts = [{"type": "bar", "x": "dept", "y": "pay", "title": "t"}, {"x": "dept", "y": "pay"}, {"type": "pie", "x": "dept", "y": ""},
              {"x": "Dept"}, {"x": "pay", "y": 5}, [1], {"type": "", "x": "pay", "y": "dept"}, {"y": "pay"}, None]
    replies = spark.createDataFrame([(i, c and json.dumps(c)) for i, c in enumerate(charts)], "reply_id long, chart string")
    found = reply_charts.proposals(replies, ["dept", "pay"])
    assert {r.reply_id: (r.chart_id, r.reason) for r in found.collect()} == {
        0: (0, None), 1: (0, None), 2: (2, None), 3: (None, "x is not a column"), 4: (None, "y is not a column"),
        5: (None, "not an object"), 6: (6, None), 7: (None, "no x")}
    rows = spark.createDataFrame([("a", 1.0), ("a", 4.0), ("a", float("nan")), ("b", None), (None, 3.0), ("c", 1.0)], "dept string, pay double")
    assert {tuple(r) for r in reply_charts.chart_data(rows, found).collect()} == {
        (0, "bar", "dept", "pay", "a", 2, 2.5, 1.0, 2.5, 4.0), (0, "bar", "dept", "pay", "c", 1, 1.0, 1.0, 1.0, 1.0),
        (2, "pie", "dept", None, "a", 3, None, None, None, None), (2, "pie", "dept", None, "b", 1, None, None, None, None),
        (2, "pie", "dept", None, "c", 1, None, None, None, None),
        (6, "bar", "pay", "dept", "1", 2, None, None, None, None), (6, "bar", "pay", "dept", "4", 1, None, None, None, None)}
