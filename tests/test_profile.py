import math

from pyspark.sql import functions as F

from tabscope.operators import charts, insights, profile

EX = ("row_no",)


def by(rows, key):
    return {r[key]: r for r in rows}


def test_roles_on_employees(employees):
    roles = by(profile.column_roles(employees, EX).collect(), "column")
    assert roles["age"]["role"] == "numeric"
    assert roles["department"]["role"] == "categorical"
    assert roles["name"]["role"] == "categorical"  # ten distinct values is at most twenty


def test_numeric_summary_on_employees(employees):
    s = by(profile.numeric_summary(employees, EX).collect(), "column")
    assert s["age"]["mean"] == 32.1
    assert s["age"]["std"] == 6.0452 and s["age"]["median"] == 31.0
    assert (s["age"]["min"], s["age"]["max"]) == (25.0, 45.0)
    assert s["salary"]["mean"] == 70400.0 and s["salary"]["std"] == 12589.237
    assert s["salary"]["median"] == 71000.0


def test_categorical_top_breaks_ties_by_smallest(employees):
    s = by(profile.categorical_summary(employees, EX).collect(), "column")
    assert s["department"]["top"] == "Engineering" and s["department"]["freq"] == 4
    assert s["name"]["top"] == "Alice" and s["name"]["freq"] == 1


def test_group_mean_ties_ordered_by_key(employees):
    rows = charts.group_agg_topk(employees, "department", "salary", ["mean"], k=50).orderBy("rank").collect()
    assert [r["x"] for r in rows] == ["Engineering", "Marketing", "Sales"]
    assert rows[0]["y"] == 77500.0
    assert math.isclose(rows[1]["y"], 65666.6667, abs_tol=1e-4) and rows[1]["y"] == rows[2]["y"]


def test_outlier_and_correlation_cards(employees):
    out = by(insights.outliers(employees, EX).collect(), "column")
    assert set(out) == {"age"}
    a = out["age"]
    assert (a["q1"], a["q3"], a["lower"], a["upper"]) == (28.25, 34.5, 18.875, 43.875)
    assert a["n_outliers"] == 1 and a["pct"] == 10.0 and a["severity"] == "warning"
    corr = insights.correlations(employees, EX).collect()
    assert [(r["col_a"], r["col_b"], r["r"]) for r in corr] == [("age", "salary", 0.948)]


def test_report_order(employees):
    rows = insights.insight_report(employees, EX, "row_no").orderBy("rank").collect()
    assert [r["type"] for r in rows] == ["outlier", "correlation", "overview"]


def test_suggested_charts(employees):
    roles = profile.column_roles(employees, EX)
    ids = [r["id"] for r in charts.suggest_charts(employees, roles).orderBy("rank").collect()]
    assert ids == ["hist_age", "scatter_age_salary", "bar_name_age", "box_comparison"]


def test_dirty_table_rules(spark):
    nan = float("nan")
    rows = [(1, "EUR", 1.0, None, True), (2, "EUR", nan, None, None), (3, "EUR", None, None, False),
            (3, "EUR", None, None, False), (4, None, 2.0, None, True), (5, "EUR", 3.0, None, True),
            (6, "EUR", None, None, True), (7, "EUR", 4.0, None, None), (8, "EUR", 5.0, None, True),
            (9, "EUR", None, None, True)]
    df = spark.createDataFrame(rows, "id bigint, const string, sparse double, all_null double, flag boolean")
    stats = profile.column_stats(df, df.schema.fields)
    s = by(stats.collect(), "column")
    assert s["sparse"]["n_null"] == 5  # NaN counts as null: exactly half, not more
    assert [r["column"] for r in insights.sparse(stats).collect()] == ["all_null"]
    assert [r["column"] for r in insights.constant(stats).collect()] == ["const"]
    m = insights.missing(stats).first()
    assert m["worst_column"] == "all_null" and m["worst_pct"] == 100.0 and m["severity"] == "warning"
    d = insights.duplicates(df).first()
    assert d["n_duplicates"] == 1 and d["pct"] == 10.0
    prof = by(profile.column_profile(df, order_by="id").collect(), "column")
    assert prof["flag"]["null_pct"] == 20.0 and prof["sparse"]["distinct_count"] == 5


def test_empty_table_gives_one_warning(spark):
    df = spark.createDataFrame([], "a bigint, b string")
    rows = insights.insight_report(df).collect()
    assert [(r["type"], r["severity"]) for r in rows] == [("overview", "warning")]


def test_skew_threshold_and_minimum_count(spark):
    vals = [1.0] * 17 + [2.0, 3.0, 100.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = insights.skew(df).collect()
    assert len(rows) == 1 and rows[0]["direction"] == "right"
    small = spark.createDataFrame([(v,) for v in vals[1:]], "x double")  # 19 values: not examined
    assert insights.skew(small).count() == 0


def test_correlation_of_constant_column_is_undefined(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    r = profile.correlation_matrix(df).first()
    assert r["r"] is None and r["n"] == 3
    heat = {(x["col_a"], x["col_b"]): x["r"] for x in charts.correlation_heatmap(df, df.schema.fields).collect()}
    assert heat[("b", "b")] == 0.0 and heat[("a", "a")] == 1.0 and heat[("a", "b")] == 0.0


def test_histogram_counts_sum_to_values(spark):
    df = spark.createDataFrame([(float(v),) for v in range(101)] + [(None,)], "v double")
    rows = charts.histogram(df, "v").collect()
    assert len(rows) == 20 and sum(r["count"] for r in rows) == 101
    assert rows[-1]["hi"] == 100.0
    const = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    assert [(r["bin"], r["lo"], r["hi"], r["count"]) for r in charts.histogram(const, "v").collect()] == [(1, 3.0, 3.0, 2)]


def test_results_do_not_depend_on_partitioning(employees):
    a = sorted(profile.numeric_summary(employees, EX).collect())
    b = sorted(profile.numeric_summary(employees.repartition(7), EX).collect())
    assert a == b


def test_quartiles_equal_those_of_all_values_in_one_group(spark):
    import random
    from pyspark.sql import functions as F
    random.seed(4)
    vals = [(float(random.randint(0, 50)) if i % 4 else 7.0, random.gauss(0, 3), None) for i in range(30000)]
    df = spark.createDataFrame(vals, "a double, b double, c double")
    wide = profile.wide_stats(df, dates=False, pairs=False, cache=False)
    got = {r["column"]: r["q"] for r in profile.numeric_from_wide(wide).collect()}
    want = df.agg(*[F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(c) for c in "abc"]).first()
    assert got == want.asDict()


def test_correlations_equal_a_pair_by_pair_calculation(spark):
    import random
    from pyspark.sql import functions as F
    random.seed(5)
    rows = []
    for i in range(3000):
        x = random.gauss(1e9, 2)
        half = i % 2 == 0
        rows.append((x, x + random.gauss(0, 1) if i % 3 else None, 0.1, (0.3 if half else random.random()), 1.0 if half else None,
                     float(i) if half else None, None if half else float(i)))
    df = spark.createDataFrame(rows, "a double, b double, same double, c double, one double, even double, odd double").repartition(5)
    got = {(r["col_a"], r["col_b"]): (r["n"], r["r"]) for r in profile.correlation_matrix(df).collect()}
    names = df.columns
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    assert set(got) == set(pairs)
    for a, b in pairs:
        both = df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(a, b).toPandas()
        n, r = got[a, b]
        assert n == len(both)
        if n < 2 or both[a].nunique() == 1 or both[b].nunique() == 1:
            assert r is None, (a, b)
        else:
            assert abs(r - (both - both.mean()).corr().iloc[0, 1]) < 1e-9, (a, b)


def test_two_hundred_numeric_columns(spark):
    df = spark.range(500).selectExpr("id AS row_no", *[f"(id * {i + 3}) % {101 + i} * 1.0D AS n{i}" for i in range(200)])
    wide = profile.wide_stats(df, ["row_no"], dates=False).select("num", "pairs").first()
    assert len(wide["num"]) == 200 and len(wide["pairs"]) == 199 * 100


def test_grouped_median_by_sorting_matches_aggregate(spark):
    from tabscope.operators.quantiles import grouped_median
    rows = [("hot", float(i % 97)) for i in range(3000)] + [("b", 1.0), ("b", 4.0), ("c", None), (None, 2.0)] + \
           [("d", float(v)) for v in (5, 1, 3)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r["g"]: r["median"] for r in grouped_median(df, "g", "v").collect()}
    want = {r["g"]: r["m"] for r in df.groupBy("g").agg(F.median("v").alias("m")).collect()}
    assert got == want


def test_group_medians(employees):
    rows = charts.group_agg_topk(employees, "department", "salary", ["median", "mean"]).where("agg = 'median'").collect()
    assert sorted((r["x"], r["y"]) for r in rows) == [("Engineering", 77500.0), ("Marketing", 55000.0), ("Sales", 65000.0)]


def test_user_rules_follow_built_ins_and_failures_are_skipped(employees):
    from pyspark.sql import functions as F

    def broken(df):
        return df.select(F.col("no_such_column"))

    def young(df):
        return df.where(F.col("age") < 27).select(
            F.lit("custom").alias("type"), F.lit("info").alias("severity"), F.col("name").alias("column"),
            F.lit("Young staff").alias("title"), F.lit("under 27").alias("detail"))

    rows = insights.insight_report(employees, EX, "row_no", custom_rules=[("broken", broken), ("young", young)]) \
        .orderBy("rank").collect()
    assert [r["type"] for r in rows] == ["outlier", "correlation", "overview", "custom", "custom"]
    assert sorted(r["column"] for r in rows[3:]) == ["Bob", "Ivy"]

    def bad(df, roles):
        raise RuntimeError("suggester failed")

    def extra(df, roles):
        return roles.where("role = 'categorical'").limit(1).select(
            F.lit("pie_x").alias("id"), F.lit("pie").alias("type"), F.col("column").alias("x"))

    ids = [r["id"] for r in charts.suggest_charts(employees, profile.column_roles(employees, EX),
                                                  custom=[("bad", bad), ("extra", extra)]).orderBy("rank").collect()]
    assert ids == ["hist_age", "scatter_age_salary", "bar_name_age", "box_comparison", "pie_x"]


def test_long_texts_are_counted_whole(spark):
    same = "the same beginning of forty characters, "
    notes = [same + "b", same + "a", same + "b", same + "a", same, None, "zz", same + "c", "é" * 60]
    words = ["x", "x", "long " * 20, "long " * 20, "long " * 20, None, None, "y", "long " * 20 + "er"]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(zip(notes, words, range(9)))], "row_no int, notes string, words string, n int")
    found = by(profile.categorical_summary(table, EX).collect(), "column")
    assert tuple(found["notes"]) == ("notes", 8, 6, same + "a", 2)
    assert tuple(found["words"]) == ("words", 7, 4, "long " * 20, 3)
    assert [r.distinct_count for r in profile.column_profile(table, EX).collect()] == [6, 4, 9]


def test_first_values_sort_few_rows(spark):
    df = spark.range(0, 20_000, 1, 4).selectExpr(
        "20000 - id AS row_no", "string(id) AS a", "if(id % 3 = 0, id, null) AS b", "if(id = 5, 'x', null) AS c", "string(null) AS d")
    fields = df.schema.fields[1:]
    assert profile.early_values(df, fields, "row_no", 3).count() < 200
    found = {r["position"]: r["sample"] for r in profile.first_values(df, fields, "row_no").collect()}
    assert found == {1: ["19999", "19998", "19997"], 2: ["19998", "19995", "19992"], 3: ["x"]}


def test_first_values_keep_repeated_and_missing_orders(spark):
    df = spark.createDataFrame([(2, "c"), (None, "a"), (1, "b"), (1, "b"), (3, "d")] * 2, "row_no long, v string")
    assert profile.first_values(df, df.schema.fields[1:], "row_no", 7).first()["sample"] == ["a", "a", "b", "b", "b", "b", "c"]


def test_a_task_counts_values_of_some_columns(spark):
    df = spark.range(0, 50, 1, 2).selectExpr(*[f"id % {i + 2} AS c{i}" for i in range(9)])
    counts = profile.value_counts(df, df.schema.fields)
    found = {}
    for r in counts.collect():
        found.setdefault(r["position"], {})[r["head"]] = r["n"]
    assert found == {i + 1: {str(v): len(range(v, 50, i + 2)) for v in range(i + 2)} for i in range(9)}
    assert "Union" in counts._jdf.queryExecution().executedPlan().toString()
