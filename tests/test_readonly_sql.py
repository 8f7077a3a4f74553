"""Which proposed queries may run. The harmful ones are made up for the test."""

import os

import pytest

from tabscope.operators import replies
from tabscope.operators.readonly_sql import NotReadOnly, read_only_query
from tabscope.plans.catalog import describe_table

REFLECT = "reflect('java.lang.System', 'setProperty', 'tabscope.test', 'changed')"
HARMFUL = [
    "SELECT TRANSFORM(id) USING 'cat' AS x FROM data",
    "SELECT TRANSFORM(id) USING 'touch {folder}/made' AS x FROM data",
    f"SELECT {REFLECT}",
    f"SELECT java_method{REFLECT[7:]} FROM data",
    f"SELECT try_{REFLECT}",
    f"SELECT 1 FROM range(length({REFLECT}))",
    f"SELECT * FROM data LIMIT length({REFLECT})",
    f"SELECT * FROM data WHERE EXISTS (SELECT {REFLECT})",
    f"SELECT * FROM data WHERE id IN (SELECT {REFLECT})",
    f"SELECT sum(id) OVER w FROM data WINDOW w AS (ORDER BY {REFLECT})",
    f"SELECT sum(id) FILTER (WHERE {REFLECT} = 'x') FROM data",
    f"SELECT * FROM VALUES ({REFLECT}) AS t(x)",
    f"SELECT * FROM data LATERAL VIEW explode(array({REFLECT})) AS x",
    f"WITH t AS (SELECT {REFLECT} AS x) SELECT 1",
    "SELECT IDENTIFIER('ref' || 'lect')('java.lang.System', 'setProperty', 'tabscope.test', 'changed')",
    "SELECT system.builtin.reflect('java.lang.System', 'setProperty', 'tabscope.test', 'changed')",
    "SELECT * FROM IDENTIFIER('other')",
    "SELECT * FROM text.`/etc/passwd`",
    "SELECT * FROM other",
    "SELECT * FROM (WITH other AS (SELECT 1) SELECT * FROM other) JOIN other",
    "WITH a AS (SELECT * FROM b), b AS (SELECT 1) SELECT * FROM a",
    "SELECT xpath('<a/>', 'a')",
    "SELECT input_file_name() FROM data",
    "WITH t AS (SELECT 1 AS id) INSERT INTO other SELECT id FROM t",
    "SELECT 1; DROP VIEW data",
    "DROP VIEW data",
    "INSERT INTO other VALUES (1)",
    "EXECUTE IMMEDIATE 'DROP VIEW data'",
    "-- why\nSELECT 1",
    "",
]
HARMLESS = {
    "SELECT count(*) FROM data; -- done": 1,
    "  with t AS (SELECT id % 2 AS k, count(*) AS n FROM Data GROUP BY ROLLUP(id % 2) HAVING n > 0) SELECT * FROM t ORDER BY k LIMIT 2": 2,
    "WITH RECURSIVE r AS (SELECT 1 AS n UNION ALL SELECT n + 1 FROM r WHERE n < 4) SELECT * FROM r": 4,
    "SELECT *, row_number() OVER w, extract(year FROM date '2020-01-01'), id BETWEEN 1 AND 2 FROM data WINDOW w AS (ORDER BY id)": 5,
    "SELECT id FROM data UNION SELECT 9 EXCEPT SELECT 0": 5,
    "SELECT a.id FROM data a JOIN data b ON a.id = b.id WHERE a.id IN (SELECT max(id) FROM data)": 1,
    "SELECT x, filter(array(1, 2), y -> y > 1), CASE WHEN x > 1 THEN 'a' END, x::string FROM data LATERAL VIEW explode(array(id, 7)) AS x": 10,
    "SELECT ';' FROM VALUES (1), (2) AS t(x)": 2,
}


def test_only_queries_that_read_the_table_run(spark, tmp_path):
    spark.range(5).createOrReplaceTempView("data")
    spark.range(3).createOrReplaceTempView("other")
    system = spark._jvm.java.lang.System
    for text in HARMFUL:
        with pytest.raises(NotReadOnly):
            read_only_query(spark, text.format(folder=tmp_path), "data").collect()
    assert system.getProperty("tabscope.test") is None and os.listdir(tmp_path) == []
    for text, rows in HARMLESS.items():
        assert read_only_query(spark, text, "data").count() == rows, text


def test_outcomes_of_many_queries(spark):
    texts = [f"SELECT id + {i} AS x FROM data WHERE id < {i}" for i in range(5)] + [
        "SELECT nothing FROM data", "SELECT no_such_function(1)", "SELECT FROM WHERE", "SELECT 1 / 0", f"SELECT {REFLECT}", None]
    codes = spark.createDataFrame([(t,) for t in texts * 2], "code string")
    found = {r.code: r for r in replies.run_queries(spark, spark.range(5), codes, max_rows=3, batch=4).collect()}
    assert [found[t].n_rows for t in texts[:5]] == [0, 1, 2, 3, 3] and found[texts[1]].scalar == "1"
    assert [found[t].status for t in texts[5:10]] == ["error"] * 4 + ["rejected"] and len(found) == 10
    assert replies.run_queries(spark, spark.range(5), codes.limit(0)).count() == 0


def test_descriptions_write_numbers_with_a_fraction(spark):
    df = spark.createDataFrame([(18, True, 0.5), (70, False, 1e9)], "age bigint, remote boolean, pay double")
    text = describe_table(df, "people").first().description
    assert "range 18.0-70.0, mean 44.0" in text and "range 0.0-1.0, mean 0.5" in text and "range 0.5-1000000000.0" in text
