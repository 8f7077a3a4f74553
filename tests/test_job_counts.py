"""The number of Spark jobs an analysis runs does not grow with the number of columns."""

import uuid

from tabscope.operators import insights, profile


def jobs_of(spark, action):
    sc = spark.sparkContext
    group = uuid.uuid4().hex
    sc.setJobGroup(group, "count jobs")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))


def table(spark, width):
    cols = [e for i in range(width) for e in (f"(id % {7 + i}) * 1.5 AS n{i}", f"CAST(id % {3 + i} AS STRING) AS s{i}")]
    return spark.range(300).selectExpr("id AS row_no", *cols)


def test_job_count_is_independent_of_width(spark):
    counts = []
    for width in (3, 12):
        df = table(spark, width)
        counts.append((
            jobs_of(spark, lambda: profile.column_profile(df, ["row_no"], "row_no").collect()),
            jobs_of(spark, lambda: profile.numeric_summary(df, ["row_no"]).collect()),
            jobs_of(spark, lambda: insights.insight_report(df, ["row_no"], "row_no").collect()),
        ))
    assert counts[0] == counts[1] and all(n > 0 for n in counts[0]), counts
