"""Column expressions for cleaning, rates and display text."""

from starmart.functions.scalar import (
    MEASURE_PATTERN,
    MONTH_FIRST_PATTERN,
    YEAR_FIRST_PATTERN,
    as_double,
    fill_label,
    format_count,
    format_percent,
    is_bad_measure,
    is_null_token,
    is_numeric_text,
    measure_value,
    parse_observation_date,
    percent_or_null,
    percent_or_zero,
    quarter,
    truncate_toward_zero,
    utc_day,
    within,
)

__all__ = [
    "MEASURE_PATTERN", "MONTH_FIRST_PATTERN", "YEAR_FIRST_PATTERN", "as_double", "fill_label",
    "format_count", "format_percent", "is_bad_measure", "is_null_token", "is_numeric_text",
    "measure_value", "parse_observation_date", "percent_or_null", "percent_or_zero", "quarter",
    "truncate_toward_zero", "utc_day", "within",
]
