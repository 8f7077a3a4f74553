"""Strict JSON parsing on top of Spark's variant parser.

Spark's `parse_json` reads the first complete JSON value and ignores whatever
follows it (`{"a": 1} trailing` parses). A text is one JSON value and nothing
more exactly when it also parses wrapped as a one-element array `[text]` and
as an object member `{"v": text}`: inside a wrapper the parser must see a
separator or the wrapper's closing bracket after the value, so trailing text
either breaks a wrapper or adds a second array element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_strict(text: Column) -> Column:
    """The text as a variant when it is exactly one valid JSON value, else null."""
    v = F.try_parse_json(text)
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when(v.isNotNull() & F.coalesce(one, F.lit(False)) & member, v)
