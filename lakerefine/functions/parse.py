"""Strict parsing of order dates and amounts, null on bad input (ANSI-safe)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakerefine.functions.timeseries import utc_date
from lakerefine.schemas import AMOUNT_TYPE

# Exactly yyyy-MM-dd with ASCII digits.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Optional sign, digits, optional fraction.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def parse_date(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """Date from ``yyyy-MM-dd`` text naming a real day, else null.

    A timestamp column is cut to its UTC date instead; a date stays as it is.
    """
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(dtype, T.TimestampType):
        return utc_date(col)
    if isinstance(dtype, (T.TimestampNTZType, T.DateType)):
        return F.to_date(col)
    return F.when(col.rlike(ISO_DATE_PATTERN), F.try_to_date(col, "yyyy-MM-dd"))


def cast_amount(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """decimal(10,2) rounded half away from zero; bad text or overflow is null."""
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(dtype, T.NumericType):
        return col.try_cast(AMOUNT_TYPE)
    return F.when(col.rlike(PLAIN_DECIMAL_PATTERN), col.try_cast(AMOUNT_TYPE))
