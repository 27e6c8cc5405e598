"""Date parsing and calendar fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted date texts: month/day/year with one- or two-digit month and day, or ISO.
US_DATE_PATTERN = "M/d/yyyy"
ISO_DATE_PATTERN = "yyyy-MM-dd"


def parse_date(col: Column | str, data_type: T.DataType | None = None) -> Column:
    """A date from ``M/d/yyyy`` or ``yyyy-MM-dd`` text naming a real day, else null.

    Columns that are already dates pass through; timestamps are truncated.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(data_type, T.DateType):
        return c
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(c)
    text = c.cast("string")
    # The parser alone would take 001/2/2023 for a date.
    return F.coalesce(F.when(text.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(text, US_DATE_PATTERN)),
                      F.try_to_date(text, ISO_DATE_PATTERN))


def calendar_features(col: Column | str) -> dict[str, Column]:
    """Year, month, day of month and weekday (Monday 0 to Sunday 6)."""
    c = F.col(col) if isinstance(col, str) else col
    return {
        "year": F.year(c),
        "month": F.month(c),
        "day": F.dayofmonth(c),
        "weekday": F.weekday(c),
    }
