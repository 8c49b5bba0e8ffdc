"""Lenient casts: unreadable text becomes NULL instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def text_to_double(text: Column | str) -> Column:
    """Decimal text (surrounding white space trimmed) as double; anything else NULL."""
    t = F.regexp_replace(F.col(text) if isinstance(text, str) else text, r"^\s+|\s+$", "")
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
