"""Reports over the star: trends, rankings, shares, rates, profiles and display cards.

Countries are exact ``country_region`` values: case, blanks and Unicode form
tell countries apart, and '' is a country. Provinces fold into their country.
Rankings sort by the figure descending and break ties by name ascending in
binary (code point) order; ranks run 1, 2, 3... without gaps.

Every report starts from the per-key fact sums of ``starmart.operators.star``,
so the fact table is scanned once per report and never shuffled row by row.
Grand totals are scalar subqueries, computed once and used as constants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart import schema as S
from starmart.functions import format_count, format_percent, percent_or_null, percent_or_zero
from starmart.operators.ranking import desc_then_name, number_rows, top_k, top_k_per_group
from starmart.operators.star import (
    Star,
    country_totals,
    resum,
    totals_by_both,
    totals_by_date_attrs,
    totals_by_location_attrs,
)


def _total(df: DataFrame, col: str):
    """Scalar subquery: the sum of ``col`` over all rows of ``df``."""
    return df.select(F.sum(col)).scalar()


def daily_confirmed(star: Star) -> DataFrame:
    """Worldwide confirmed per observed day; days without facts are absent."""
    t = totals_by_date_attrs(star, ["full_date"], ["confirmed"])
    return t.select("full_date", F.col("confirmed").alias("total_confirmed")).orderBy("full_date")


def _ranked_measure(star: Star, measure: str, out: str, k: int | None) -> DataFrame:
    t = country_totals(star, [measure]).select("country_region", F.col(measure).alias(out))
    order = desc_then_name(out)
    ranked = top_k(t, order, k) if k else number_rows(t, order)
    return ranked.select("rank", "country_region", out)


def top_confirmed(star: Star, k: int = 10) -> DataFrame:
    """The k countries with the most confirmed cases."""
    return _ranked_measure(star, "confirmed", "total_confirmed", k)


def top_recovered(star: Star, k: int = 10) -> DataFrame:
    """The k countries with the most recoveries."""
    return _ranked_measure(star, "recovered", "total_recovered", k)


def deaths_by_country(star: Star) -> DataFrame:
    """Every country's deaths, highest first, ranked."""
    return _ranked_measure(star, "deaths", "total_deaths", None)


def deaths_share(star: Star, n: int = 5, label: str = S.REMAINDER_LABEL) -> DataFrame:
    """Top n countries by deaths, then one remainder row, each with its share of all deaths.

    The remainder row ranks right after the shown countries even when it is the
    largest slice; it is 0 when every country is shown, and no rows at all come
    out when no fact joins a location.
    """
    totals = country_totals(star, ["deaths"]).select("country_region", F.col("deaths").alias("total_deaths"))
    grand = _total(totals, "total_deaths")
    top = top_k(totals, desc_then_name("total_deaths"), n).select("rank", "country_region", "total_deaths")
    rest = (top.agg(F.count(F.lit(1)).alias("shown"), F.sum("total_deaths").alias("top_sum"))
            .filter(F.col("shown") > 0)
            .select((F.col("shown") + 1).cast("int").alias("rank"),
                    F.lit(label).alias("country_region"),
                    (grand - F.coalesce(F.col("top_sum"), F.lit(0))).cast(S.SUM_TYPE).alias("total_deaths")))
    slices = top.unionByName(rest)
    return slices.select(
        "rank", "country_region", "total_deaths",
        percent_or_null("total_deaths", grand).alias("share_pct"),
        (F.col("rank") == 1).alias("is_leader"))


def fatality_rate_all_countries(star: Star) -> DataFrame:
    """Deaths per 100 confirmed for every country; null on a zero confirmed sum."""
    t = country_totals(star, ["confirmed", "deaths"])
    return t.select("country_region", F.col("confirmed").alias("total_confirmed"),
                    F.col("deaths").alias("total_deaths"),
                    percent_or_null("deaths", "confirmed").alias("fatality_pct"))


def countries_above_floor(star: Star, floor: float = S.FATALITY_FLOOR) -> DataFrame:
    """Countries whose confirmed sum is strictly above ``floor``."""
    t = country_totals(star, ["confirmed"])
    return (t.filter(F.col("confirmed") > F.lit(floor))
            .select("country_region", F.col("confirmed").alias("total_confirmed")))


def top_fatality_rate(star: Star, floor: float = S.FATALITY_FLOOR, k: int = 10) -> DataFrame:
    """The k highest deaths-per-100-confirmed among countries strictly above the floor."""
    t = country_totals(star, ["confirmed", "deaths"]).filter(F.col("confirmed") > F.lit(floor))
    rates = t.select("country_region", percent_or_null("deaths", "confirmed").alias("fatality_pct"))
    return top_k(rates, desc_then_name("fatality_pct"), k).select("rank", "country_region", "fatality_pct")


def recovery_rate_by_country(star: Star) -> DataFrame:
    """Recoveries per 100 confirmed for every country; 0.0 unless confirmed is positive."""
    t = country_totals(star, ["confirmed", "recovered"])
    return t.select("country_region", F.col("confirmed").alias("total_confirmed"),
                    F.col("recovered").alias("total_recovered"),
                    percent_or_zero("recovered", "confirmed").alias("recovery_pct"))


def country_confirmed_share(star: Star) -> DataFrame:
    """Each country's share of all confirmed cases."""
    t = country_totals(star, ["confirmed"]).select("country_region", F.col("confirmed").alias("total_confirmed"))
    grand = _total(t, "total_confirmed")
    return t.select("country_region", "total_confirmed",
                    percent_or_null("total_confirmed", grand).alias("share_pct"))


def country_summary(star: Star) -> DataFrame:
    """One row per country with its totals, both rates, both ranks and its share of deaths."""
    t = country_totals(star)
    grand_deaths = _total(t, "deaths")
    base = t.select(
        "country_region", "confirmed", "deaths", "recovered",
        percent_or_null("deaths", "confirmed").alias("fatality_pct"),
        percent_or_zero("recovered", "confirmed").alias("recovery_pct"),
        percent_or_null("deaths", grand_deaths).alias("death_share_pct"))
    by_confirmed = number_rows(base.select("country_region", "confirmed"),
                               desc_then_name("confirmed"), "confirmed_rank")
    by_deaths = number_rows(base.select("country_region", "deaths"), desc_then_name("deaths"), "deaths_rank")
    return (base.join(by_confirmed.select("country_region", "confirmed_rank"), "country_region")
            .join(by_deaths.select("country_region", "deaths_rank"), "country_region")
            .select("country_region", "confirmed", "deaths", "recovered", "fatality_pct",
                    "recovery_pct", "confirmed_rank", "deaths_rank", "death_share_pct"))


def country_list(star: Star) -> DataFrame:
    """Distinct countries of the location dimension in binary order, numbered from 1."""
    countries = star.location_dim.select("country_region").distinct()
    return number_rows(countries, [F.col("country_region").asc_nulls_first()]).select("rank", "country_region")


def member_at_position(star: Star, position: int) -> DataFrame:
    """The country list row at a 1-based position; no rows when out of range."""
    return country_list(star).filter(F.col("rank") == F.lit(position))


def _profiles(star: Star, location_dim: DataFrame) -> DataFrame:
    t = totals_by_location_attrs(Star(location_dim, star.date_dim, star.observation_fact, star.location_sums),
                                 ["country_region"])
    return t.select("country_region", "confirmed", "deaths", "recovered",
                    percent_or_zero("recovered", "confirmed").alias("recovery_pct"))


def country_profile(star: Star, country: str) -> DataFrame:
    """One country's three totals and recovery rate; no rows when no fact matches."""
    return _profiles(star, star.location_dim.filter(F.col("country_region") == F.lit(country)))


def country_profiles_all(star: Star) -> DataFrame:
    """The country profile of every country with facts."""
    return _profiles(star, star.location_dim)


def _card(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("rank").alias("position"),
        F.upper("country_region").alias("country_region"),
        *[format_count(m).alias(m) for m in S.MEASURES],
        format_percent("recovery_pct", 2).alias("recovery_pct"))


def country_card(star: Star, position: int) -> DataFrame:
    """Display text of the profile at a list position, as the terminal lookup prints it."""
    chosen = member_at_position(star, position)
    dim = star.location_dim.join(chosen.select("country_region"), "country_region", "left_semi")
    return _card(_profiles(star, dim).join(chosen, "country_region"))


def country_cards_all(star: Star) -> DataFrame:
    """Display cards for every list position whose country has facts."""
    return _card(country_profiles_all(star).join(country_list(star), "country_region"))


def global_kpis(star: Star) -> DataFrame:
    """Worldwide sums over every fact row (no join); nulls when there are no facts."""
    rows = star.location_sums if star.location_sums is not None else star.observation_fact
    return rows.agg(*[F.sum(m).cast(S.SUM_TYPE).alias(m) for m in S.MEASURES])


def stored_country_days(star: Star) -> DataFrame:
    """A stored star's sums by country and day; facts without a place or date member count under null."""
    named = (star.pair_sums.join(star.location_dim.select("location_id", "country_region"), "location_id", "left")
             .join(star.date_dim.select("date_id", "full_date"), "date_id", "left"))
    return resum(named, ["country_region", "full_date"])


def province_totals(star: Star) -> DataFrame:
    """Totals per (country, province) member with facts."""
    t = totals_by_location_attrs(star, ["country_region", "province_state"])
    return t.select("country_region", "province_state", "fact_rows", *S.MEASURES)


def country_daily_series(star: Star) -> DataFrame:
    """Per country and day sums; facts need both members."""
    t = totals_by_both(star, ["country_region"], ["full_date"])
    return t.select("country_region", "full_date", *S.MEASURES)


def running_confirmed_by_country(star: Star) -> DataFrame:
    """Cumulative confirmed per country over its observed days."""
    daily = totals_by_both(star, ["country_region"], ["full_date"], ["confirmed"])
    w = (Window.partitionBy("country_region").orderBy("full_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("country_region", "full_date", F.col("confirmed").alias("daily_confirmed"),
                        F.sum("confirmed").over(w).cast(S.WIDE_SUM_TYPE).alias("running_confirmed"))


def totals_by_month(star: Star) -> DataFrame:
    t = totals_by_date_attrs(star, ["year", "month"])
    return t.select("year", "month", "fact_rows", *S.MEASURES)


def totals_by_quarter(star: Star) -> DataFrame:
    t = totals_by_date_attrs(star, ["year", "quarter"])
    return t.select("year", "quarter", "fact_rows", *S.MEASURES)


def top_countries_by_quarter(star: Star, k: int = 3) -> DataFrame:
    """The k countries with the most confirmed in each calendar quarter."""
    t = totals_by_both(star, ["country_region"], ["year", "quarter"], ["confirmed"])
    t = t.select("year", "quarter", "country_region", F.col("confirmed").alias("total_confirmed"))
    ranked = top_k_per_group(t, ["year", "quarter"], desc_then_name("total_confirmed"), k)
    return ranked.select("year", "quarter", "rank", "country_region", "total_confirmed")


def country_weekly_confirmed(star: Star) -> DataFrame:
    """Confirmed per country and calendar week (weeks start on Monday), with the week before.

    previous_confirmed is the total of the calendar week just before, null when
    that week has no facts; change is the difference, null likewise. Facts need
    both members. The weekly table is small (countries x weeks), so the
    week-before lookup is a join of it with itself shifted by seven days.
    """
    daily = totals_by_both(star, ["country_region"], ["full_date"], ["confirmed"])
    weekly = (daily.groupBy("country_region", F.to_date(F.date_trunc("week", "full_date")).alias("week_start"))
              .agg(F.sum("confirmed").cast(S.SUM_TYPE).alias("confirmed")))
    before = weekly.select("country_region", F.date_add("week_start", 7).alias("week_start"),
                           F.col("confirmed").alias("previous_confirmed"))
    out = weekly.join(before, ["country_region", "week_start"], "left")
    return out.select("country_region", "week_start", "confirmed", "previous_confirmed",
                      (F.col("confirmed") - F.col("previous_confirmed")).cast(S.WIDE_SUM_TYPE).alias("change"))


def province_confirmed_share(star: Star) -> DataFrame:
    """Each province's share of its country's confirmed total; null when the country's total is 0."""
    t = totals_by_location_attrs(star, ["country_region", "province_state"], ["confirmed"])
    country_total = F.sum("confirmed").over(Window.partitionBy("country_region"))
    return t.select("country_region", "province_state", "confirmed",
                    percent_or_null("confirmed", country_total).alias("share_pct"))


# The star tables are queried by name; the country is a bound parameter.
BOUND_COUNTRY_QUERY = """
SELECT CAST(:country AS STRING) AS country_region,
       CAST(SUM(f.confirmed) AS DECIMAL(28,4)) AS total_confirmed,
       CAST(SUM(f.deaths) AS DECIMAL(28,4)) AS total_deaths,
       CAST(SUM(f.recovered) AS DECIMAL(28,4)) AS total_recovered
FROM observation_fact f
JOIN location_dim l ON f.location_id = l.location_id
WHERE l.country_region = :country
"""


def bound_country_query(spark: SparkSession, star: Star, country: str) -> DataFrame:
    """One row of a country's sums from SQL with the country bound, never spliced in."""
    star.register()
    return spark.sql(BOUND_COUNTRY_QUERY, args={"country": country})


def query_star(spark: SparkSession, star: Star, statement: str, args: dict) -> DataFrame:
    """The rows of any reading SQL statement over the star's three tables.

    Parameters stand in the statement as ``:name`` and are bound as values, so
    their text never becomes part of the SQL.
    """
    star.register()
    return spark.sql(statement, args=args)


MONTHS_ABOVE_FLOOR = """SELECT l.country_region, d.year, d.month, count(*) AS fact_rows,
  CAST(sum(f.confirmed) AS DECIMAL(28,4)) AS confirmed
FROM observation_fact f JOIN location_dim l ON f.location_id = l.location_id JOIN date_dim d ON f.date_id = d.date_id
WHERE d.full_date BETWEEN :from_day AND :to_day AND l.country_region <> :left_out
GROUP BY l.country_region, d.year, d.month HAVING sum(f.confirmed) > :floor"""


def current_country_totals(star: Star) -> DataFrame:
    """Each country's latest totals, for a feed whose measures are running totals.

    Of every location only its latest observed day counts, and there the largest
    value of each measure, so that repeated facts change nothing.
    """
    days = (star.observation_fact.groupBy("location_id", "date_id").agg(*[F.max(m).alias(m) for m in S.MEASURES])
            .join(star.date_dim.select("date_id", "full_date"), "date_id"))
    latest = (days.groupBy("location_id", "full_date").agg(*[F.max(m).alias(m) for m in S.MEASURES])
              .groupBy("location_id").agg(F.max(F.struct("full_date", *S.MEASURES)).alias("last"))
              .select("location_id", "last.*"))
    return (latest.join(star.location_dim.select("location_id", "country_region"), "location_id")
            .groupBy("country_region").agg(F.max("full_date").alias("as_of"),
                                           *[F.sum(m).cast(S.SUM_TYPE).alias(m) for m in S.MEASURES]))


# Reference SQL (DuckDB) over views named after the star tables.
_FACT_LOC = "observation_fact f JOIN location_dim l ON f.location_id = l.location_id"
_FACT_DATE = "observation_fact f JOIN date_dim d ON f.date_id = d.date_id"
_FACT_BOTH = _FACT_LOC + " JOIN date_dim d ON f.date_id = d.date_id"


def _d28(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(28,4))"


def _ranked_sql(measure: str, out: str, k: int | None) -> str:
    limit = f" QUALIFY rank <= {k}" if k else ""
    return (f"SELECT CAST(row_number() OVER (ORDER BY {out} DESC, country_region) AS INTEGER) AS rank, "
            f"country_region, {out} FROM (SELECT l.country_region, {_d28(f'SUM(f.{measure})')} AS {out} "
            f"FROM {_FACT_LOC} GROUP BY l.country_region){limit}")


COUNTRY_TOTALS_SQL = (f"SELECT l.country_region, count(*) AS fact_rows, {_d28('SUM(f.confirmed)')} AS confirmed, "
                      f"{_d28('SUM(f.deaths)')} AS deaths, {_d28('SUM(f.recovered)')} AS recovered "
                      f"FROM {_FACT_LOC} GROUP BY l.country_region")

DAILY_CONFIRMED_SQL = (f"SELECT d.full_date, {_d28('SUM(f.confirmed)')} AS total_confirmed "
                       f"FROM {_FACT_DATE} GROUP BY d.full_date")
TOP_CONFIRMED_SQL = _ranked_sql("confirmed", "total_confirmed", 10)
TOP_RECOVERED_SQL = _ranked_sql("recovered", "total_recovered", 10)
DEATHS_BY_COUNTRY_SQL = _ranked_sql("deaths", "total_deaths", None)

DEATHS_SHARE_SQL = f"""WITH r AS ({DEATHS_BY_COUNTRY_SQL}),
s AS (SELECT rank, country_region, total_deaths FROM r WHERE rank <= 5
      UNION ALL
      SELECT CAST(least(count(*), 5) + 1 AS INTEGER), 'Autres',
             {_d28("coalesce(SUM(total_deaths) FILTER (WHERE rank > 5), 0)")}
      FROM r HAVING count(*) > 0)
SELECT rank, country_region, total_deaths,
  CAST(total_deaths AS DOUBLE) / nullif(CAST((SELECT SUM(total_deaths) FROM r) AS DOUBLE), 0) * 100 AS share_pct,
  rank = 1 AS is_leader
FROM s"""

TOP_FATALITY_RATE_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY fatality_pct DESC, country_region) AS INTEGER) AS rank,
  country_region, fatality_pct FROM (
  SELECT l.country_region, CAST(SUM(f.deaths) AS DOUBLE) / nullif(CAST(SUM(f.confirmed) AS DOUBLE), 0) * 100 AS fatality_pct
  FROM {_FACT_LOC} GROUP BY l.country_region HAVING SUM(f.confirmed) > 50000) QUALIFY rank <= 10"""

COUNTRY_LIST_SQL = """SELECT CAST(row_number() OVER (ORDER BY country_region) AS INTEGER) AS rank, country_region
FROM (SELECT DISTINCT country_region FROM location_dim)"""

MEMBER_AT_POSITION_SQL = f"SELECT * FROM ({COUNTRY_LIST_SQL}) WHERE rank = 1"

_PROFILE_COLUMNS = ("country_region, confirmed, deaths, recovered, "
                    "CASE WHEN confirmed > 0 THEN CAST(recovered AS DOUBLE) / CAST(confirmed AS DOUBLE) * 100 "
                    "ELSE 0.0 END AS recovery_pct")

COUNTRY_PROFILES_ALL_SQL = f"SELECT {_PROFILE_COLUMNS} FROM ({COUNTRY_TOTALS_SQL})"
COUNTRY_PROFILE_SQL = f"SELECT * FROM ({COUNTRY_PROFILES_ALL_SQL}) WHERE country_region = 'Valdoria'"

_CARD_SQL = """SELECT CAST(rank AS INTEGER) AS position, upper(country_region) AS country_region,
  format('{:,}', CAST(trunc(confirmed) AS HUGEINT)) AS confirmed,
  format('{:,}', CAST(trunc(deaths) AS HUGEINT)) AS deaths,
  format('{:,}', CAST(trunc(recovered) AS HUGEINT)) AS recovered,
  printf('%.2f', recovery_pct) || '%' AS recovery_pct"""

COUNTRY_CARDS_ALL_SQL = (f"{_CARD_SQL} FROM ({COUNTRY_PROFILES_ALL_SQL}) p "
                         f"JOIN ({COUNTRY_LIST_SQL}) c USING (country_region)")
COUNTRY_CARD_SQL = f"SELECT * FROM ({COUNTRY_CARDS_ALL_SQL}) WHERE position = 1"

GLOBAL_KPIS_SQL = (f"SELECT {_d28('SUM(confirmed)')} AS confirmed, {_d28('SUM(deaths)')} AS deaths, "
                   f"{_d28('SUM(recovered)')} AS recovered FROM observation_fact")

BOUND_COUNTRY_QUERY_SQL = (f"SELECT 'Valdoria' AS country_region, {_d28('SUM(f.confirmed)')} AS total_confirmed, "
                           f"{_d28('SUM(f.deaths)')} AS total_deaths, {_d28('SUM(f.recovered)')} AS total_recovered "
                           f"FROM {_FACT_LOC} WHERE l.country_region = 'Valdoria'")

COUNTRY_SUMMARY_SQL = f"""WITH t AS ({COUNTRY_TOTALS_SQL})
SELECT country_region, confirmed, deaths, recovered,
  CAST(deaths AS DOUBLE) / nullif(CAST(confirmed AS DOUBLE), 0) * 100 AS fatality_pct,
  CASE WHEN confirmed > 0 THEN CAST(recovered AS DOUBLE) / CAST(confirmed AS DOUBLE) * 100 ELSE 0.0 END AS recovery_pct,
  CAST(row_number() OVER (ORDER BY confirmed DESC, country_region) AS INTEGER) AS confirmed_rank,
  CAST(row_number() OVER (ORDER BY deaths DESC, country_region) AS INTEGER) AS deaths_rank,
  CAST(deaths AS DOUBLE) / nullif(CAST((SELECT SUM(deaths) FROM t) AS DOUBLE), 0) * 100 AS death_share_pct
FROM t"""

FATALITY_RATE_ALL_COUNTRIES_SQL = f"""SELECT country_region, confirmed AS total_confirmed, deaths AS total_deaths,
  CAST(deaths AS DOUBLE) / nullif(CAST(confirmed AS DOUBLE), 0) * 100 AS fatality_pct FROM ({COUNTRY_TOTALS_SQL})"""

RECOVERY_RATE_BY_COUNTRY_SQL = f"""SELECT country_region, confirmed AS total_confirmed, recovered AS total_recovered,
  CASE WHEN confirmed > 0 THEN CAST(recovered AS DOUBLE) / CAST(confirmed AS DOUBLE) * 100 ELSE 0.0 END AS recovery_pct
FROM ({COUNTRY_TOTALS_SQL})"""

COUNTRIES_ABOVE_FLOOR_SQL = (f"SELECT country_region, confirmed AS total_confirmed FROM ({COUNTRY_TOTALS_SQL}) "
                             f"WHERE confirmed > 50000")

COUNTRY_CONFIRMED_SHARE_SQL = f"""WITH t AS ({COUNTRY_TOTALS_SQL})
SELECT country_region, confirmed AS total_confirmed,
  CAST(confirmed AS DOUBLE) / nullif(CAST((SELECT SUM(confirmed) FROM t) AS DOUBLE), 0) * 100 AS share_pct FROM t"""

PROVINCE_TOTALS_SQL = (f"SELECT l.country_region, l.province_state, count(*) AS fact_rows, "
                       f"{_d28('SUM(f.confirmed)')} AS confirmed, {_d28('SUM(f.deaths)')} AS deaths, "
                       f"{_d28('SUM(f.recovered)')} AS recovered FROM {_FACT_LOC} "
                       f"GROUP BY l.country_region, l.province_state")

COUNTRY_DAILY_SERIES_SQL = (f"SELECT l.country_region, d.full_date, {_d28('SUM(f.confirmed)')} AS confirmed, "
                            f"{_d28('SUM(f.deaths)')} AS deaths, {_d28('SUM(f.recovered)')} AS recovered "
                            f"FROM {_FACT_BOTH} GROUP BY l.country_region, d.full_date")

RUNNING_CONFIRMED_BY_COUNTRY_SQL = f"""SELECT country_region, full_date, daily_confirmed,
  CAST(SUM(daily_confirmed) OVER (PARTITION BY country_region ORDER BY full_date
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS running_confirmed
FROM (SELECT l.country_region, d.full_date, {_d28('SUM(f.confirmed)')} AS daily_confirmed
      FROM {_FACT_BOTH} GROUP BY l.country_region, d.full_date)"""


def _calendar_sql(part: str) -> str:
    return (f"SELECT d.year, d.{part}, count(*) AS fact_rows, {_d28('SUM(f.confirmed)')} AS confirmed, "
            f"{_d28('SUM(f.deaths)')} AS deaths, {_d28('SUM(f.recovered)')} AS recovered "
            f"FROM {_FACT_DATE} GROUP BY d.year, d.{part}")


TOTALS_BY_MONTH_SQL = _calendar_sql("month")
TOTALS_BY_QUARTER_SQL = _calendar_sql("quarter")

TOP_COUNTRIES_BY_QUARTER_SQL = f"""SELECT year, quarter,
  CAST(row_number() OVER (PARTITION BY year, quarter ORDER BY total_confirmed DESC, country_region) AS INTEGER) AS rank,
  country_region, total_confirmed
FROM (SELECT d.year, d.quarter, l.country_region, {_d28('SUM(f.confirmed)')} AS total_confirmed
      FROM {_FACT_BOTH} GROUP BY d.year, d.quarter, l.country_region) QUALIFY rank <= 3"""

COUNTRY_WEEKLY_CONFIRMED_SQL = f"""WITH weekly AS (
  SELECT l.country_region, CAST(date_trunc('week', d.full_date) AS DATE) AS week_start,
         {_d28('SUM(f.confirmed)')} AS confirmed
  FROM {_FACT_BOTH} GROUP BY l.country_region, CAST(date_trunc('week', d.full_date) AS DATE))
SELECT w.country_region, w.week_start, w.confirmed, p.confirmed AS previous_confirmed,
  CAST(w.confirmed - p.confirmed AS DECIMAL(38,4)) AS change
FROM weekly w LEFT JOIN weekly p ON p.country_region = w.country_region AND p.week_start = w.week_start - INTERVAL 7 DAY"""

PROVINCE_CONFIRMED_SHARE_SQL = f"""SELECT country_region, province_state, confirmed,
  CAST(confirmed AS DOUBLE) / nullif(CAST(SUM(confirmed) OVER (PARTITION BY country_region) AS DOUBLE), 0) * 100 AS share_pct
FROM ({PROVINCE_TOTALS_SQL})"""

MONTHS_ABOVE_FLOOR_SQL = """SELECT l.country_region, d.year, d.month, count(*) AS fact_rows,
  CAST(sum(f.confirmed) AS DECIMAL(28,4)) AS confirmed
FROM observation_fact f JOIN location_dim l ON f.location_id = l.location_id JOIN date_dim d ON f.date_id = d.date_id
WHERE d.full_date BETWEEN DATE '2020-03-15' AND DATE '2020-05-10' AND l.country_region <> 'Côte d''Ambrelle'
GROUP BY ALL HAVING sum(f.confirmed) > 1000.5"""

CURRENT_COUNTRY_TOTALS_SQL = f"""WITH last AS (
  SELECT l.country_region, f.location_id, d.full_date, max(f.confirmed) AS confirmed, max(f.deaths) AS deaths,
    max(f.recovered) AS recovered FROM {_FACT_BOTH} GROUP BY l.country_region, f.location_id, d.full_date
  QUALIFY d.full_date = max(d.full_date) OVER (PARTITION BY f.location_id))
SELECT country_region, max(full_date) AS as_of, {_d28("sum(confirmed)")} AS confirmed, {_d28("sum(deaths)")} AS deaths,
  {_d28("sum(recovered)")} AS recovered FROM last GROUP BY country_region"""
