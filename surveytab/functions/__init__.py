"""Scalar expressions: stub text, number parsing, DK tests, rounding and text formats."""

from surveytab.functions.expressions import (
    DEFAULT_DK_CODES,
    SYSTEM_VARIABLES,
    TITLE_PHRASES,
    clean_title,
    col_of,
    dk_test,
    double_text,
    format_cell,
    is_numeric_type,
    normalize_code,
    number_value,
    parse_number,
    percent,
    percent_text,
    round_half_even,
    sheet_name,
    stub_text,
    unique_sheet_name,
)

__all__ = [
    "DEFAULT_DK_CODES", "SYSTEM_VARIABLES", "TITLE_PHRASES", "clean_title", "col_of", "dk_test",
    "double_text", "format_cell", "is_numeric_type", "normalize_code", "number_value",
    "parse_number", "percent", "percent_text", "round_half_even", "sheet_name", "stub_text",
    "unique_sheet_name",
]
