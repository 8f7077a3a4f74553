"""Recognising calendar dates written as text.

A value counts as a date when, exactly as stored, it has one of the accepted
shapes and names a real calendar date (or date-time). The shape test comes
first because the lenient parser alone accepts values such as '2017'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text forms: (shape regex, Spark datetime pattern).
DATE_FORMATS: tuple[tuple[str, str], ...] = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd'T'HH:mm:ss"),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "yyyy/M/d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^(?i:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) [0-9]{1,2}, [0-9]{4}$", "MMM d, yyyy"),
)


def parse_date_text(c: Column, formats=DATE_FORMATS) -> Column:
    """The text parsed to a timestamp_ntz, or null when it is not a real date in a known form."""
    branches = None
    for shape, pattern in formats:
        parsed = F.try_to_timestamp(c, F.lit(pattern)).cast("timestamp_ntz")
        branches = (F.when(c.rlike(shape), parsed) if branches is None
                    else branches.when(c.rlike(shape), parsed))
    return branches
