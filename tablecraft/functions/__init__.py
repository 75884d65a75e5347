"""Column functions. Each returns a Spark ``Column``; none runs Python per row."""
from tablecraft.functions.numbers import (
    celsius_to_fahrenheit,
    is_valid_count_text,
    nan_to_null,
    percent,
    whole_number,
)
from tablecraft.functions.text import part_from_right, recode_values, recode_yes_no, split_first

__all__ = [
    "celsius_to_fahrenheit",
    "is_valid_count_text",
    "nan_to_null",
    "part_from_right",
    "percent",
    "recode_values",
    "recode_yes_no",
    "split_first",
    "whole_number",
]
