"""Insert-if-absent dimension maintenance and surrogate key lookup.

A dimension is looked up by its natural key. New members (natural keys the
dimension lacks) get integer keys above the dimension's current maximum,
numbered in natural-key order, so the same feed and dimension state always
give the same keys. Existing members are never updated. Numbering uses the
distributed ``number_rows``; the current maximum is a scalar subquery.

Comparison is exact: case, blanks and Unicode form distinguish members.
Cleaning never leaves a null in a natural key (missing labels become
'Unknown' or ''), so plain equality joins are used.

Clean rows may have a column ``turn``. New members are then numbered by the first
turn that has them, as if the turns had been loaded one after another.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import quarter
from starmart.operators.clean import CLEAN_FEED_SQL
from starmart.operators.ranking import number_rows


@dataclass(frozen=True)
class Dimension:
    name: str
    key: str
    attributes: tuple[str, ...]
    lookup: tuple[str, ...]


LOCATION = Dimension("location_dim", "location_id", ("province_state", "country_region"),
                     ("province_state", "country_region"))
DATE = Dimension("date_dim", "date_id", ("full_date", "day", "month", "year", "quarter"), ("full_date",))

# Order in which new members are numbered.
LOCATION_ORDER = ("country_region", "province_state")
DATE_ORDER = ("full_date",)


def _turn(rows: DataFrame) -> list[str]:
    return ["turn"] if "turn" in rows.columns else []


def place_candidates(clean: DataFrame) -> DataFrame:
    """The (province_state, country_region) pairs of clean feed rows."""
    return clean.select("province_state", F.col("country").alias("country_region"), *_turn(clean))


def date_candidates(clean: DataFrame) -> DataFrame:
    return clean.select(F.col("last_update").alias("full_date"), *_turn(clean))


def new_members(candidates: DataFrame, dim_df: DataFrame, dim: Dimension) -> DataFrame:
    """Distinct natural keys of ``candidates`` with no member in ``dim_df``."""
    keys = list(dim.lookup)
    found = (candidates.groupBy(*keys).agg(F.min("turn").alias("turn")) if _turn(candidates)
             else candidates.select(*keys).distinct())
    return found.join(dim_df.select(*keys), keys, "left_anti")


def date_parts(df: DataFrame, col: str = "full_date") -> DataFrame:
    """Add day of month, month, year and calendar quarter of a date column."""
    c = F.col(col)
    return df.select("*", F.dayofmonth(c).alias("day"), F.month(c).alias("month"),
                     F.year(c).alias("year"), quarter(c).alias("quarter"))


def assign_keys(new: DataFrame, dim_df: DataFrame, dim: Dimension, order) -> DataFrame:
    """Give each new member a key: current maximum + its position in ``order``."""
    top = dim_df.select(F.coalesce(F.max(dim.key), F.lit(0)).cast("long")).scalar()
    numbered = number_rows(new, [F.col(c).asc() for c in (*_turn(new), *order)], name="_seq")
    return numbered.select((top + F.col("_seq")).cast("long").alias(dim.key), *dim.attributes)


def new_location_members(clean: DataFrame, location_dim: DataFrame) -> DataFrame:
    """Place pairs of the clean feed the location dimension lacks, keyed after its maximum."""
    new = new_members(place_candidates(clean), location_dim, LOCATION)
    return assign_keys(new, location_dim, LOCATION, LOCATION_ORDER)


def new_date_members(clean: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Dates of the clean feed the date dimension lacks, with calendar parts, keyed after its maximum."""
    new = date_parts(new_members(date_candidates(clean), date_dim, DATE))
    return assign_keys(new, date_dim, DATE, DATE_ORDER)


def lookup_keys(clean: DataFrame, location_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Clean rows with the location_id and date_id the dimensions hold; null on a miss.

    Both dimensions are small next to the feed: Spark broadcasts them when
    their measured size is under the broadcast threshold and otherwise uses a
    sort-merge join, which adaptive execution splits when a place is hot.
    """
    loc = location_dim.select("location_id", "province_state", F.col("country_region").alias("country"))
    dates = date_dim.select("date_id", F.col("full_date").alias("last_update"))
    return (clean.join(loc, ["province_state", "country"], "left")
            .join(dates, ["last_update"], "left"))


# Reference SQL (DuckDB) over views named feed_rows, location_dim and date_dim.
NEW_LOCATION_MEMBERS_SQL = f"""SELECT DISTINCT c.province_state, c.country AS country_region FROM ({CLEAN_FEED_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM location_dim l
                  WHERE l.province_state = c.province_state AND l.country_region = c.country)"""

NEW_DATE_MEMBERS_SQL = f"""SELECT full_date, CAST(day(full_date) AS INTEGER) AS day, CAST(month(full_date) AS INTEGER) AS month,
  CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter
FROM (SELECT DISTINCT last_update AS full_date FROM ({CLEAN_FEED_SQL}))
WHERE full_date NOT IN (SELECT full_date FROM date_dim)"""

FACT_KEY_LOOKUP_SQL = f"""SELECT c.source_file, c.line_number, l.location_id, d.date_id FROM ({CLEAN_FEED_SQL}) c
LEFT JOIN location_dim l ON l.province_state = c.province_state AND l.country_region = c.country
LEFT JOIN date_dim d ON d.full_date = c.last_update"""
