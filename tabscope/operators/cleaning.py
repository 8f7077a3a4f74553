"""A typed copy of a table whose text columns were filled in by hand."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import clean, col, is_string
from ..functions.dates import parse_date_text
from ..functions.text import trim_unicode
from ..sources.uploads import null_token
from .upload_profile import FLOAT_RE

_GROUPED_NUMBER = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?$"


def read_date(text: Column) -> Column:
    """The date that a text names, without its time of day; null if it names none."""
    return parse_date_text(trim_unicode(text)).cast("date")


def read_number(text: Column) -> Column:
    """The number that a text holds, with or without commas between thousands; null if it holds none."""
    trimmed = trim_unicode(text)
    plain = F.when(trimmed.rlike(_GROUPED_NUMBER), F.replace(trimmed, F.lit(","), F.lit(""))).otherwise(trimmed)
    return F.when(plain.rlike(FLOAT_RE), plain.try_cast("double"))


def without_repeats(df: DataFrame, order_by: str) -> DataFrame:
    """Of rows equal in every column but `order_by`, the one with the smallest; NaN becomes null."""
    others = [clean(f.name, f.dataType).alias(f.name) for f in df.schema.fields if f.name != order_by]
    names = [n for n in df.columns if n != order_by]
    rows = df.select(col(order_by), *others).groupBy(*map(col, names)).agg(F.min(col(order_by)).alias(order_by))
    return rows.select(*map(col, df.columns))


def _with_common_spelling(df: DataFrame, name: str) -> DataFrame:
    """`name` in the commonest of the spellings that differ only in case, the smallest on a tie."""
    counts = df.where(col(name).isNotNull()).groupBy(col(name).alias("_value")).agg(F.count("*").alias("_n"))
    common = counts.groupBy(F.lower("_value").alias("_folded")).agg(
        F.min(F.struct(-F.col("_n"), F.col("_value").alias("value")))["value"].alias("_common"))
    joined = df.join(common, F.lower(col(name)) == F.col("_folded"), "left")
    return joined.select(*[F.col("_common").alias(name) if n == name else col(n) for n in df.columns])


def clean_table(df: DataFrame, order_by: str, labels: Iterable[str], dates: Iterable[str],
                numbers: Iterable[str]) -> tuple[DataFrame, DataFrame]:
    """The cleaned rows, and (`order_by`, column, value) for texts that could not be read.

    Repeated rows go. `labels` lose outer white space and take their commonest spelling,
    null tokens and NaN become null, `dates` become dates and `numbers` doubles.
    """
    labels, readers = list(labels), {n: read_date for n in dates} | {n: read_number for n in numbers}
    rows = without_repeats(df, order_by)

    def tidy(name: str) -> Column:
        text = trim_unicode(col(name)) if name in labels else col(name)
        return F.when(~null_token(text), text).alias(name)

    rows = rows.select(*[tidy(f.name) if is_string(f.dataType) else col(f.name) for f in df.schema.fields])
    for name in labels:
        rows = _with_common_spelling(rows, name)
    texts = F.array(*[F.struct(F.lit(n).alias("column"), col(n).alias("value"), read(col(n)).isNull().alias("unread"))
                      for n, read in readers.items()])
    unread = rows.select(col(order_by), F.inline(texts)).where("value is not null and unread").drop("unread")
    return rows.select(*[readers[n](col(n)).alias(n) if n in readers else col(n) for n in df.columns]), unread
