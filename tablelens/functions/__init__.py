"""Column expressions: text cleaning, list fields, lenient parsing and exact rounding."""

from tablelens.functions.numbers import (
    floor_div,
    floor_to_multiple,
    exact_decimal,
    round_half_even,
    round_ratio_half_even,
    exact_mean,
)
from tablelens.functions.text import (
    STRIP_CHARACTERS,
    list_first,
    list_length,
    strip_whitespace,
)
from tablelens.functions.dates import parse_partial_date, parse_whole_number

__all__ = [
    "STRIP_CHARACTERS",
    "exact_decimal",
    "exact_mean",
    "floor_div",
    "floor_to_multiple",
    "list_first",
    "list_length",
    "parse_partial_date",
    "parse_whole_number",
    "round_half_even",
    "round_ratio_half_even",
    "strip_whitespace",
]
