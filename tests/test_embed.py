"""Text vectors on tables and on streams."""

import math

from pyspark.sql import functions as F
from tabscope.plans.catalog import upload_entries


def test_new_uploads_get_vectors_of_the_callers_model(spark):
    uploads = spark.createDataFrame([(1, "s", "a.csv", 8, bytearray(b"x,y\n1,2\n"))], "file_id long, session_id string, filename string, size_bytes long, content binary")
    entries, _ = upload_entries(uploads.withColumn("uploaded_at", F.localtimestamp()), model=lambda texts: [[1.0, float(len(t))] for t in texts])
    entry = entries.first()
    assert entry.embedding == [1.0, len(entry.description)]
