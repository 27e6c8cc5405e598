"""Broadcasts that are only used for tables of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few words each that every executor can hold: some tens of megabytes.
BROADCAST_ROWS = 200_000


def is_small(stored: DataFrame, most_rows: int = BROADCAST_ROWS) -> bool:
    """Whether a stored table has at most `most_rows` rows."""
    return stored.limit(most_rows + 1).count() <= most_rows


def broadcast_if_small(stored: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Marks a stored table for broadcasting if it has at most `most_rows` rows; a larger one is left to a shuffle join."""
    return F.broadcast(stored) if is_small(stored, most_rows) else stored
