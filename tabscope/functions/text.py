"""Unicode-aware trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as white space.
_WS = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def trim_unicode(c: Column) -> Column:
    """Strip leading and trailing Unicode white space (not just ASCII spaces)."""
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")
