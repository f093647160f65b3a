"""Column helpers shared by the operators."""

from ledgerlens.functions.columns import (
    clean_description,
    fractional_days,
    id_to_text,
    is_bad_number,
    month_start,
    parse_timestamp,
    round_half_away,
    squish,
    title_case,
    title_text,
    to_double,
)

__all__ = [
    "clean_description",
    "fractional_days",
    "id_to_text",
    "is_bad_number",
    "month_start",
    "parse_timestamp",
    "round_half_away",
    "squish",
    "title_case",
    "title_text",
    "to_double",
]
