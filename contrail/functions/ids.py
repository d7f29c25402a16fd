"""Identifier parsing for text read from delivered CSV files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and decimal digits, surrounded by spaces only.
DECIMAL_INTEGER = r"^ *[+-]?[0-9]+ *\z"


def parse_int64(c: Column | str) -> Column:
    """Decimal text as a 64-bit integer, else null.

    Spaces around the number and leading zeros are allowed ('  007 ' is 7);
    'x', '1.5', '1e6', 'N/A' and numbers beyond the 64-bit range give null.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(DECIMAL_INTEGER), F.btrim(c, F.lit(" ")).try_cast("bigint"))
