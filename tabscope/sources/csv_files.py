"""CSV files on disk: reading CSV / TSV with a header, and exporting a table as CSV text
in which a null (nothing) differs from an empty string ("")."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import col
from ..functions.numbers import plain_decimal
from ..operators.browse import global_rank


ORDER_KEY = "_file_order"


def read_delimited(spark: SparkSession, path: str, multi_line: bool = True, order_key: bool = False) -> DataFrame:
    """A .csv or .tsv file (any case) as string columns named by its header.

    Tab-separated for .tsv, comma otherwise; quoted fields may hold separators,
    doubled quotes and (with `multi_line`) line ends. Multi-line files cannot be
    split across tasks, so pass multi_line=False for large single-line files.
    With `order_key`, a `_file_order` column (file path, split start, position in
    the split) sorts rows in file order even when the file is read in splits;
    pass it as `order_by` and leave it out of the analysis.
    """
    ext = path.rsplit(".", 1)[-1].lower() if "." in path else ""
    if ext not in ("csv", "tsv"):
        raise ValueError(f"not a CSV or TSV file: {path}")
    df = (spark.read.option("header", True).option("sep", "\t" if ext == "tsv" else ",")
          .option("quote", '"').option("escape", '"').option("multiLine", multi_line)
          .option("encoding", "UTF-8").csv(path))
    if order_key:
        df = df.withColumn(ORDER_KEY, F.struct(F.col("_metadata.file_path").alias("path"),
                                               F.col("_metadata.file_block_start").alias("start"),
                                               F.monotonically_increasing_id().alias("pos")))
    return df


def _field(name: str, dt: T.DataType) -> F.Column:
    c = col(name)
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        text = plain_decimal(c.cast("double"))
    elif isinstance(dt, T.BooleanType):
        text = F.when(c, "true").when(~c, "false")
    else:
        text = c.cast("string")
    return F.when(text.isNotNull(), F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')))


def csv_records(df: DataFrame, columns: Sequence[str], order_by: str) -> DataFrame:
    """(record_no, record): record 0 is the quoted header, then one record per row in
    `order_by` order. Nulls are empty fields, every other value is quoted."""
    spark = df.sparkSession
    header = ",".join('"' + c.replace('"', '""') + '"' for c in columns)
    fields = [F.coalesce(_field(c, df.schema[c].dataType), F.lit("")) for c in columns]
    body = df.select(col(order_by).alias("_o"), F.concat_ws(",", *fields).alias("record")).orderBy("_o")
    ranked = global_rank(body).select(F.col("rank").cast("bigint").alias("record_no"), "record")
    head = spark.createDataFrame([(0, header)], "record_no bigint, record string")
    return head.unionByName(ranked)


def export_csv(records: DataFrame, path: str) -> None:
    """Write the records as text part files, header first, in record order."""
    records.orderBy("record_no").select("record").write.mode("errorifexists").text(path)


def infer_and_cast(df: DataFrame) -> DataFrame:
    """Null tokens become nulls and each text column gets the narrowest type its
    values fit: bigint, double, boolean, else string (a column without values is
    double). The type test is one aggregation over all columns; values are never
    trimmed, so ' 1' stays text."""
    from ..operators.upload_profile import BOOL_VALUES, FLOAT_RE, INT_RE, inferred_type
    from .uploads import null_token

    names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name != ORDER_KEY]
    if not names:
        return df
    vals = {n: F.when(~F.coalesce(null_token(col(n)), F.lit(False)), col(n)) for n in names}
    row = df.agg(*[F.struct(
        F.count(v).alias("n"),
        F.count_if(v.isNotNull() & ~v.rlike(INT_RE)).alias("ni"),
        F.count_if(v.isNotNull() & ~v.rlike(FLOAT_RE)).alias("nf"),
        F.count_if(v.isNotNull() & ~v.isin(*BOOL_VALUES)).alias("nb")).alias(f"c{i}")
        for i, v in enumerate(vals.values())]).first()
    spark = df.sparkSession
    kinds = spark.createDataFrame(
        [(n, row[f"c{i}"]["n"], row[f"c{i}"]["ni"], row[f"c{i}"]["nf"], row[f"c{i}"]["nb"]) for i, n in enumerate(names)],
        "name string, n bigint, ni bigint, nf bigint, nb bigint").select(
        "name", inferred_type(F.col("n"), F.col("ni"), F.col("nf"), F.col("nb")).alias("t")).collect()
    types = {r["name"]: r["t"] for r in kinds}

    def typed(n):
        v, t = vals[n], types[n]
        if t == "boolean":
            return F.lower(v) == F.lit("true")
        if t == "string":
            return v
        return v.cast(t)
    return df.select(*[typed(f.name).alias(f.name) if f.name in types else col(f.name) for f in df.schema.fields])
