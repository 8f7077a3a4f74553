"""Name quoting, type classes and null normalisation for arbitrary schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)
FRACTIONAL = (T.DoubleType, T.FloatType, T.DecimalType)
TEMPORAL = (T.TimestampType, T.TimestampNTZType, T.DateType)


def quote(name: str) -> str:
    """Backtick-quote a column name so dots, spaces and backticks are literal."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def type_name(dt: T.DataType) -> str:
    return dt.simpleString()


def is_numeric(dt: T.DataType, with_boolean: bool = True) -> bool:
    """Numeric role: integers, fractions and (optionally) booleans as 0/1."""
    if isinstance(dt, INTEGRAL + FRACTIONAL):
        return True
    return with_boolean and isinstance(dt, T.BooleanType)


def is_string(dt: T.DataType) -> bool:
    return isinstance(dt, T.StringType)


def is_temporal(dt: T.DataType) -> bool:
    return isinstance(dt, TEMPORAL)


def analysed_fields(df: DataFrame, exclude: Iterable[str] = ()) -> list[T.StructField]:
    """The fields an analysis looks at: all but the excluded ones, in table order."""
    skip = set(exclude)
    return [f for f in df.schema.fields if f.name not in skip]


def clean(name: str, dt: T.DataType) -> Column:
    """The column with floating NaN turned into null (NaN is a missing value)."""
    c = col(name)
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def as_double(name: str, dt: T.DataType) -> Column:
    """Numeric value as double, NaN as null, booleans as 1.0 / 0.0."""
    c = col(name)
    if isinstance(dt, T.BooleanType):
        return c.cast("int").cast("double")
    return clean(name, dt).cast("double")


def as_text(name: str, dt: T.DataType) -> Column:
    """A value as text for exact comparison and display; NaN and null give null.

    Doubles keep their full precision, and -0.0 is written as 0.0 so that equal
    numbers give equal text.
    """
    c = clean(name, dt)
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c.cast("double"))
        return c.cast("string")
    if isinstance(dt, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")
