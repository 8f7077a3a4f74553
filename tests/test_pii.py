from tabscope.operators import pii

CASES = [
    ("alice@example.com", "***@***.***"),
    ("555-123-4567", "***-***-****"),
    ("123-45-6789", "***-**-****"),
    ("4111 1111 1111 1111", "***-***-**** 1111"),
    ("10.0.0.1", "***.***.***.***"),
    ("192.168.100.200", "***-***-****"),
    ("Customer#000000001", "Customer#***-***-****"),
    ("2024-01-05", "2024-01-05"),
    (None, None),
]


def test_masks_in_default_order(spark):
    # made-up contact values for the test
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES)], "id int, v string")
    out = pii.redact(df, {"v": list(pii.PII_TYPES)}).orderBy("id").collect()
    assert [r["v"] for r in out] == [m for _, m in CASES]


def test_unknown_columns_and_types_are_skipped(spark):
    df = spark.createDataFrame([("a@b.co", "x")], "email string, other string")
    out = pii.redact(df, {"email": ["passport"], "nope": ["email"]}).first()
    assert out["email"] == "a@b.co"


def test_detection_threshold_is_strict(spark):
    # exactly 10% of values hold an e-mail address: not flagged; 20%: flagged
    ten = [("x@y.org",)] + [("plain",)] * 9
    assert pii.detect(spark.createDataFrame(ten, "c string")).count() == 0
    twenty = [("x@y.org",)] * 2 + [("plain",)] * 8
    r = pii.detect(spark.createDataFrame(twenty, "c string")).first()
    assert (r["pii_type"], r["n_match"], r["n_values"], r["match_pct"]) == ("email", 2, 10, 20.0)
