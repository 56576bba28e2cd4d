"""From a country's totals back to the facts and the feed lines behind them.

The reports say how much a country has; these rows say where it came from. The
facts of one country are a small part of a stored star, so the scan is narrowed
to the id ranges of the country's places. Stored facts are clustered by place,
and Parquet's statistics then let Spark skip the files and row groups of others.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart import schema as S
from starmart.operators.clean import CLEAN_FEED_SQL
from starmart.sources.warehouse import Warehouse


def id_ranges(members: DataFrame, key: str = "location_id", most: int = 16) -> list[tuple[int, int]]:
    """At most ``most`` ranges that together hold every id of ``members``, cut at the widest gaps."""
    ids = members.select(F.col(key).alias("id")).filter(F.col("id").isNotNull())
    ids = ids.withColumn("next", F.lead("id").over(Window.orderBy("id")))
    # Decimals, since the distance of two ids can exceed 64 bits.
    gap = F.col("next").cast("decimal(20,0)") - F.col("id").cast("decimal(20,0)")
    ends = ids.filter(F.col("next").isNull() | (gap > 1)).orderBy(gap.desc_nulls_first()).limit(most).collect()
    ends = sorted((tuple(r) for r in ends), key=lambda r: r[0])
    if not ends:
        return []
    starts = [ids.agg(F.min("id")).first()[0], *(following for _, following in ends[:-1])]
    return [(start, end) for start, (end, _) in zip(starts, ends)]


def within(ranges: list[tuple[int, int]], key: str = "location_id") -> Column:
    return reduce(or_, (F.col(key).between(*r) for r in ranges), F.lit(False))


def country_facts(wh: Warehouse, country: str) -> DataFrame:
    """Every fact of one country: its place, day and measures, and the feed line that brought it.

    ``source_file`` and ``line_number`` are null for facts that were in the star
    before its first load, and ``full_date`` for those without a date member. A
    country without a place has no rows. The country's places are found first,
    the facts are read when the result is.
    """
    places = wh.table("location_dim").filter(F.col("country_region") == F.lit(country))
    facts = wh.batches("observation_fact").filter(within(id_ranges(places)))
    dates = wh.table("date_dim").select("date_id", "full_date")
    return (facts.join(places, "location_id").join(dates, "date_id", "left")
            .select("country_region", "province_state", "full_date", *S.MEASURES, "source_file", "line_number"))


# Reference SQL (DuckDB): the given facts of the country, and its lines of the clean feed.
TRACE_COUNTRY_FACTS_SQL = f"""SELECT l.country_region, l.province_state, d.full_date, f.confirmed, f.deaths, f.recovered,
  CAST(NULL AS VARCHAR) AS source_file, CAST(NULL AS BIGINT) AS line_number
FROM observation_fact f JOIN location_dim l ON f.location_id = l.location_id LEFT JOIN date_dim d ON f.date_id = d.date_id
WHERE l.country_region = 'Valdoria'
UNION ALL SELECT country, province_state, last_update, confirmed, deaths, recovered, source_file, line_number
FROM ({CLEAN_FEED_SQL}) WHERE country = 'Valdoria'"""
