"""Column names, types and constants shared by every job.

The feed is a CSV of observation counts by place and date. It is loaded into a
three-table star: a location dimension, a date dimension and a fact table with
one row per clean feed line.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Measure columns of the feed and of the fact table, in load order.
MEASURES = ("confirmed", "deaths", "recovered")
FACT_MEASURES = MEASURES + ("suspected",)

# Exact type of stored measures and of their sums.
MEASURE_TYPE = T.DecimalType(18, 4)
SUM_TYPE = T.DecimalType(28, 4)
WIDE_SUM_TYPE = T.DecimalType(38, 4)

# Text values a CSV reader maps to a missing value; compared exactly and
# case-sensitively (the empty field first, then the spelled-out tokens).
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Observation date value that marks a line as not an observation.
SENTINEL_DATE = "0"

# Labels written for missing place names.
UNKNOWN_PROVINCE = "Unknown"
MISSING_COUNTRY = ""

# Label of the remainder slice in the deaths donut.
REMAINDER_LABEL = "Autres"

# Volume floor of the fatality ranking: a country needs strictly more confirmed.
FATALITY_FLOOR = 50000

# Header names of the delivered CSV files, mapped to the column names used here.
FEED_HEADER = {
    "ObservationDate": "observation_date",
    "Province/State": "province_state",
    "Country/Region": "country_region",
    "Confirmed": "confirmed",
    "Deaths": "deaths",
    "Recovered": "recovered",
    "Note": "feed_note",
}

FEED_TEXT_COLUMNS = (
    "observation_date", "province_state", "country_region",
    "confirmed", "deaths", "recovered", "feed_note",
)

FEED_ROWS_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_number", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in FEED_TEXT_COLUMNS]
)

FEED_FILES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("nominal_date", T.DateType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("delivery_attempt", T.IntegerType()),
])

CLEAN_FEED_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("last_update", T.DateType()),
    T.StructField("province_state", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("confirmed", MEASURE_TYPE),
    T.StructField("deaths", MEASURE_TYPE),
    T.StructField("recovered", MEASURE_TYPE),
    T.StructField("suspected", MEASURE_TYPE),
    T.StructField("feed_note", T.StringType()),
])

LOCATION_DIM_SCHEMA = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("province_state", T.StringType()),
    T.StructField("country_region", T.StringType()),
])

DATE_DIM_SCHEMA = T.StructType([
    T.StructField("date_id", T.LongType()),
    T.StructField("full_date", T.DateType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
])

FACT_SCHEMA = T.StructType(
    [T.StructField("location_id", T.LongType()), T.StructField("date_id", T.LongType())]
    + [T.StructField(m, MEASURE_TYPE) for m in FACT_MEASURES]
)

STAR_SCHEMAS = {
    "location_dim": LOCATION_DIM_SCHEMA,
    "date_dim": DATE_DIM_SCHEMA,
    "observation_fact": FACT_SCHEMA,
}

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("observation_date", T.StringType()),
])

# Quarantine reasons, in order of precedence.
REJECTED_FILE = "rejected_file"
SENTINEL = "sentinel_date"
MISSING_DATE = "missing_date"
BAD_DATE = "bad_date"
QUARANTINE_REASONS = (REJECTED_FILE, SENTINEL, MISSING_DATE, BAD_DATE)
