"""Money values as exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from booksmith.schemas import MONEY


def to_money(col: Column | str) -> Column:
    """Cast a number or numeric text to decimal(18,2); malformed values become null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(MONEY)


def parse_money(col: Column | str) -> Column:
    """Displayed money such as ``-$1,234.50``: drop ``$`` and ``,``, keep the sign."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.translate(c, "$,", "")).try_cast(MONEY)


def split_amount(signed: Column | str) -> tuple[Column, Column]:
    """The signed value as money and its magnitude, the ledger's two amount columns."""
    s = to_money(signed)
    return s, F.abs(s)
