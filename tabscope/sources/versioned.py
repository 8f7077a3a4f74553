"""A Parquet table kept as numbered versions, for replace-in-one-commit rewrites.

`<root>/v000001/`, `<root>/v000002/`, …; the current version is the highest
one whose write committed (it holds `_SUCCESS`). Appends go into the current
version; a rewrite becomes a new version numbered after every existing
folder (committed or not), so nothing is ever overwritten or deleted and
readers never see half a version.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _version_dirs(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    """(number, committed) of every version folder under `root`."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        m = re.fullmatch(r"v(\d{6})", st.getPath().getName())
        if m:
            out.append((int(m.group(1)), bool(fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))))
    return sorted(out)


def versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers, ascending."""
    return [v for v, ok in _version_dirs(spark, root) if ok]


def current_path(spark: SparkSession, root: str) -> str | None:
    v = versions(spark, root)
    return f"{root}/v{v[-1]:06d}" if v else None


def read_current(spark: SparkSession, root: str, schema: StructType | str | None = None) -> DataFrame:
    """The current version. A table written in folders has no file while it is empty, so it needs its `schema`."""
    path = current_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def write_version(df: DataFrame, root: str, *folders: str) -> str:
    """Write `df` as a new version, in `folders` by these columns; it becomes current when its write commits."""
    existing = _version_dirs(df.sparkSession, root)
    path = f"{root}/v{(existing[-1][0] + 1) if existing else 1:06d}"
    df.write.mode("errorifexists").partitionBy(*folders).parquet(path)
    return path


def append(df: DataFrame, root: str) -> None:
    path = current_path(df.sparkSession, root)
    if path is None:
        write_version(df, root)
    else:
        df.write.mode("append").parquet(path)
