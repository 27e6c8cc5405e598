"""Text cleaning and category labels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_text(col: Column | str, tokens: Iterable[str] = ("NaN", "nan")) -> Column:
    """Null text, or text that is exactly one of ``tokens``, becomes ""."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull() | c.isin(*tokens), F.lit("")).otherwise(c)


def combine_label(category: Column | str, subcategory: Column | str, sep: str = ":") -> Column:
    """``category:subcategory``; a missing part gives a missing label."""
    a = F.col(category) if isinstance(category, str) else category
    b = F.col(subcategory) if isinstance(subcategory, str) else subcategory
    return F.concat(a, F.lit(sep), b)


def split_label(label: Column | str, sep: str = ":") -> tuple[Column, Column]:
    """Both halves of a label split at the first separator."""
    c = F.col(label) if isinstance(label, str) else label
    first = F.substring_index(c, sep, 1)
    rest = F.when(F.locate(sep, c) > 0, c.substr(F.locate(sep, c) + len(sep), F.lit(1 << 30))) \
        .otherwise(F.lit(None).cast("string"))
    return first, rest
