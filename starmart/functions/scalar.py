"""Column expressions used by the cleaning step and the reports.

Every function returns a built-in Spark expression, so it runs inside
whole-stage code generation with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schema import MEASURE_TYPE, NULL_TOKENS

# A measure is an optional minus sign, digits, then optionally a point and up
# to four digits.
MEASURE_PATTERN = r"^-?[0-9]+(\.[0-9]{1,4})?\z"

# Accepted observation dates: M/d/yyyy, or yyyy-MM-dd, each optionally followed
# by a time H:mm or H:mm:ss after a blank ('T' is also allowed after yyyy-MM-dd).
# The time of day is checked by the pattern itself (hours 0-23, minutes and
# seconds 0-59); the calendar day is checked by a strict date parser.
_TIME = r"([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?"
MONTH_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( " + _TIME + r")?\z"
YEAR_FIRST_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]" + _TIME + r")?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_token(c: str | Column) -> Column:
    """True for SQL NULL and for the text tokens a CSV reader reads as missing."""
    c = _col(c)
    return c.isNull() | c.isin(list(NULL_TOKENS))


def is_numeric_text(c: str | Column) -> Column:
    """True when the text is a measure the load accepts and its column can hold."""
    c = _col(c)
    # Only longer texts can have more digits than the column holds.
    fits = (F.length(c) <= MEASURE_TYPE.precision - MEASURE_TYPE.scale) | c.try_cast(MEASURE_TYPE).isNotNull()
    return c.rlike(MEASURE_PATTERN) & fits


def is_bad_measure(c: str | Column) -> Column:
    """True for measure text that is neither missing nor a number: it rejects the file."""
    c = _col(c)
    return ~is_null_token(c) & ~is_numeric_text(c)


def measure_value(c: str | Column, data_type: T.DataType = MEASURE_TYPE) -> Column:
    """Measure text as a decimal; missing values become 0, anything else null."""
    c = _col(c)
    return (F.when(is_null_token(c), F.lit(0).cast(data_type))
            .when(c.rlike(MEASURE_PATTERN), c.try_cast(data_type)))


def fill_label(c: str | Column, value: str) -> Column:
    """Replace a missing label (null or null token) by ``value``; other text is kept as is."""
    c = _col(c)
    return F.when(is_null_token(c), F.lit(value)).otherwise(c)


def parse_observation_date(c: str | Column) -> Column:
    """Calendar day of an observation date text, or null when the line must be dropped.

    The whole text must have one accepted form: no surrounding blanks,
    four-digit years only, a real calendar day and, when present, a real time of
    day. The time is validated and then discarded. A cast reads the day several
    times faster than a date pattern does.
    """
    c = _col(c)
    day = F.substring_index(c, " ", 1)
    year_first = F.concat_ws("-", F.substring_index(day, "/", -1), F.substring_index(day, "/", 1),
                             F.substring_index(F.substring_index(day, "/", 2), "/", -1))
    return (F.when(c.rlike(MONTH_FIRST_PATTERN), year_first.try_cast("date"))
            .when(c.rlike(YEAR_FIRST_PATTERN), F.substring(c, 1, 10).try_cast("date")))


def utc_day(c: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))


def quarter(c: str | Column) -> Column:
    """Calendar quarter 1 to 4 of a date."""
    return ((F.month(_col(c)) - 1) / 3 + 1).cast("int")


def as_double(c: str | Column) -> Column:
    return _col(c).cast("double")


def percent_or_null(num: str | Column, den: str | Column) -> Column:
    """100 * num / den in 64-bit floating point; null when den is 0 (a SQL NULLIF rate)."""
    den_d = as_double(den)
    return F.when(den_d != 0, as_double(num) / den_d * 100.0)


def percent_or_zero(num: str | Column, den: str | Column) -> Column:
    """100 * num / den in floating point when den is positive, else 0.0."""
    den_d = as_double(den)
    return F.when(den_d > 0, as_double(num) / den_d * 100.0).otherwise(F.lit(0.0))


def truncate_toward_zero(c: str | Column) -> Column:
    """Whole part of a decimal, truncated toward zero."""
    c = _col(c)
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c))


def format_count(c: str | Column) -> Column:
    """Whole number with ',' thousands separators, truncated toward zero: '1,234,567', '-12'."""
    return F.format_number(truncate_toward_zero(c), 0)


def format_percent(c: str | Column, digits: int = 2) -> Column:
    """A rate with a fixed number of decimals, correctly rounded from the double, then '%'."""
    return F.concat(F.regexp_replace(F.format_number(_col(c), digits), ",", ""), F.lit("%"))


def within(a: str | Column, b: str | Column, tolerance: float = 1) -> Column:
    """True when the absolute difference is strictly below the tolerance."""
    return F.abs(_col(a) - _col(b)) < F.lit(tolerance)
