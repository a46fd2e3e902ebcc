"""Column expressions shared by the loaders and analyses."""

from carelake.functions.lines import (
    calendar_date,
    date_part,
    field_count,
    is_digits,
    line_field,
    month_index,
    present_field,
    strict_int,
    year_month,
)

__all__ = [
    "calendar_date", "date_part", "field_count", "is_digits", "line_field", "month_index",
    "present_field", "strict_int", "year_month",
]
