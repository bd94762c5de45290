"""Column functions: built-in Spark expressions composed for the lakehouse's cleaning rules."""

from lakehold.functions.columns import (
    MDY_FORMAT,
    hint_int,
    hint_int_rescued,
    parse_mdy_utc,
    pseudonymize,
    title_case,
    try_cast,
    utc_date,
    whole_number_text,
)

__all__ = [
    "MDY_FORMAT",
    "hint_int",
    "hint_int_rescued",
    "parse_mdy_utc",
    "pseudonymize",
    "title_case",
    "try_cast",
    "utc_date",
    "whole_number_text",
]
