import math
from tabscope.plans.dashboards import refresh


def table(spark):
    # made-up staff rows for the test
    rows = [(i, ["Ops", "Sales", "ops ", None][i % 4], float(20 + (i * 7) % 45), 1000.0 + (i * 37) % 500,
             i % 3 == 0, None if i % 11 == 0 else float(i % 9)) for i in range(200)]
    return spark.createDataFrame(rows, "row_no bigint, dept string, age double, pay double, remote boolean, score double")


def by_widget(rows):
    out = {}
    for r in rows:
        out.setdefault(r["widget_id"], []).append(r)
    return out


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12))


def test_dashboards_may_share_widget_ids(spark, tmp_path):
    df = spark.createDataFrame([(0, "a", 1.0), (1, "b", 3.0)], "row_no bigint, dept string, pay double")
    widget = dict(id="w", chartType="bar", x="dept", color=None, agg="sum", title="")
    rows = [widget | {"dash_id": "one", "y": "pay"}, widget | {"dash_id": "two", "y": "row_no"}, widget | {"dash_id": "three", "y": "nothing"}]
    found = refresh(df, rows, "row_no", str(tmp_path / "out")).collect()
    assert sorted((r.dash_id, r.widget_id, r.x, r.y) for r in found) == [
        ("one", "w", "a", 1.0), ("one", "w", "b", 3.0), ("two", "w", "a", 0.0), ("two", "w", "b", 1.0)]
    status = spark.read.parquet(str(tmp_path / "out" / "status")).collect()
    assert {(r.dash_id, r.widget_id, r.status) for r in status} == {("one", "w", "ok"), ("two", "w", "ok"), ("three", "w", "error")}


def test_chart_data_takes_few_files_however_many_dashboards(spark, tmp_path):
    df = spark.createDataFrame([(i, f"k{i}", float(i)) for i in range(20)], "row_no bigint, dept string, pay double")
    rows = [dict(dash_id=f"dashboard{i}", id="w", chartType="bar", x="dept", y="pay", color=None, agg="sum", title="") for i in range(300)]
    assert refresh(df, rows, "row_no", str(tmp_path / "out")).count() == 6000
    assert len(list((tmp_path / "out" / "chart_data").rglob("*.parquet"))) < 300
