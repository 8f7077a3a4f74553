"""Exact quantiles against sorted lists."""

import math
import random

from tabscope.operators.quantiles import grouped_median, grouped_quantiles

PROBS = (0.0, 0.25, 0.5, 0.9, 1.0)


def _quantile(values, p):
    place = p * (len(values) - 1)
    low, high = values[math.floor(place)], values[math.ceil(place)]
    return low if low == high else (math.ceil(place) - place) * low + (place - math.floor(place)) * high


def test_quantiles_equal_sorted_lists(spark):
    rng = random.Random(8)
    groups = {
        "whole": [rng.randint(-40, 90) for _ in range(900)], "close": [1e6 + rng.random() for _ in range(500)],
        "tiny": [rng.random() * 10.0 ** rng.randint(-200, -3) for _ in range(400)], "wide": [rng.choice([-1, 1]) * 10.0 ** rng.uniform(-5, 300) for _ in range(500)],
        "hot": [5.0] * 800 + [5.0000001, 4.9], "one": [3.5], "two": [-0.0, 7.25], None: [float(i) for i in range(9)], "endless": [float("-inf"), 1.0, 2.0, float("inf"), float("inf")],
    }
    rows = [(key, float(v)) for key, values in groups.items() for v in values] + [("one", None), ("two", float("nan")), ("none", None)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(7)
    for bin_rows in (100_000, 1):
        found = {r.g: r.q for r in grouped_quantiles(df, "g", "x", PROBS, bin_rows).collect()}
        assert found == {key: [_quantile(sorted(values), p) for p in PROBS] for key, values in groups.items()}
    medians = {r.g: r.median for r in grouped_median(df, "g", "x").collect()}
    assert medians["none"] is None and medians["two"] == 3.625 and len(medians) == 10
    assert grouped_quantiles(df.limit(0), "g", "x", PROBS).count() == 0
