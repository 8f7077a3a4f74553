"""Reading the named Parquet tables of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import table_path


def spread(df: DataFrame) -> DataFrame:
    """Use every core on inputs that arrive in fewer splits than there are cores.

    A table stored as one row group is read by one task, which leaves the
    per-row work (regular expressions, date parsing, file splitting) on one
    core; such an input is redistributed round-robin. Large tables arrive in
    many splits and are returned unchanged, so this never adds a shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str, spread_out: bool = True) -> DataFrame:
    """`{tables_dir}/{name}.parquet` as a DataFrame, spread over the cores if it is one
    split (unless `spread_out` is false, for many small queries over the same table)."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return spread(df) if spread_out else df
