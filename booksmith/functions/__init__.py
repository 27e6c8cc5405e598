"""Column expressions shared by the operators; all are built-in Spark functions."""

from booksmith.functions.dates import calendar_features, parse_date
from booksmith.functions.money import parse_money, to_money
from booksmith.functions.text import blank_text, combine_label, split_label

__all__ = [
    "blank_text",
    "calendar_features",
    "combine_label",
    "parse_date",
    "parse_money",
    "split_label",
    "to_money",
]
