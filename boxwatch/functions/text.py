"""String expressions for serial log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing spaces, tabs, carriage returns and newlines.
_EDGE_WS = r"^[ \t\r\n]+|[ \t\r\n]+$"
# A finite plain decimal: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_ws(col: Column) -> Column:
    """The line without leading and trailing white space (Spark's ``trim`` strips spaces only)."""
    return F.regexp_replace(col, _EDGE_WS, "")


def finite_decimal(text: Column) -> Column:
    """``text`` as a double when it is a finite plain decimal number, else null.

    ``try_cast`` alone would also accept ``nan``, ``inf`` and suffixes like
    ``1d``; the pattern rules those out and the range test drops overflow.
    """
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    value = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)
