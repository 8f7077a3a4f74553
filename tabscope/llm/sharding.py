"""Random shards by a two-pass external shuffle, as DataFrame work."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored


def shuffled_shards(docs: DataFrame, shards: int, seed: int = 17, bucket_bytes: int = 32_000_000) -> DataFrame:
    """All columns of `docs`, with shard (0 to `shards` - 1) and slot (the place in the shard, from 0).

    The rows end up in one random order, cut into shards whose row counts differ by at
    most one. The first pass scatters rows by a seeded hash over buckets of about
    `bucket_bytes` and stores them; the second makes a Fisher-Yates shuffle of each bucket,
    one bucket a task. Bucket sizes are known before, so every row finds its shard without
    another pass.

    A task that runs again after a loss draws the same order. Nulls and repeated
    rows are kept as they are. Columns named shard or slot are replaced. A table with fewer
    rows than shards leaves some of them empty.
    """
    docs = docs.drop("shard", "slot")
    columns = docs.columns
    row = F.struct(*(docs[c] for c in columns))
    text = F.octet_length(F.to_json(row)) if "text" not in columns else F.coalesce(F.octet_length("text"), F.lit(0))
    total = docs.agg(F.count("*").alias("n"), F.sum(text + 64).alias("size")).first()
    buckets = max(1, math.ceil((total["size"] or 0) / bucket_bytes))

    # The row's number spreads equal rows too. Stored rows keep their bucket when a task runs again.
    number = F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    scattered = stored(docs.select(F.pmod(number, F.lit(buckets)).cast("int").alias("bucket"), row.alias("row")), "scattered-rows", "zstd")
    sizes = scattered.groupBy("bucket").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = sizes.select("bucket", before.alias("before"))

    # Sorted rows: a task that runs again draws the same order.
    filled = scattered.repartitionById(buckets, F.col("bucket")).groupBy("bucket").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    # One row for each bucket, 12 bytes of it. Any other join would move all rows a second time.
    mixed = filled.join(F.broadcast(sizes), "bucket").select("before", F.shuffle("rows", seed).alias("rows"))
    placed = mixed.select("before", F.posexplode("rows").alias("at", "row")).select((F.col("before") + F.col("at")).alias("place"), "row.*")

    # Shard s begins at floor(s * n / shards).
    n = max(total["n"], 1)
    shard = F.floor(((F.col("place") + 1) * shards - 1) / n)
    return placed.withColumn("shard", shard.cast("int")).withColumn(
        "slot", F.col("place") - F.floor(F.col("shard").cast("long") * n / shards)).drop("place")
