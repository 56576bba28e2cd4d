"""Forecast of each country's daily confirmed counts, and a test of it on days it hasn't seen.

A country's level is the median of its last six weeks, each day first raised by
the growth since then. The growth is shared: the log-linear trend of the weekly
totals of all countries, since a single country's days vary too much to show
one. The median keeps a country that seldom reports near zero and ignores
single outliers.

Facts are summed by country and day once; that small table is checkpointed
and everything else is computed from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schema as S
from starmart.operators.star import Star, totals_by_both
from starmart.session import ensure_checkpoint_dir

WEEKS = 6  # of history behind a forecast


def _daily(star: Star) -> DataFrame:
    ensure_checkpoint_dir(star.observation_fact.sparkSession)
    daily = totals_by_both(star, ["country_region"], ["full_date"], ["confirmed"])
    return daily.where("full_date IS NOT NULL").select("country_region", "full_date", "confirmed").checkpoint()


def _forecast(daily: DataFrame, last_day: dt.date, horizon: int) -> DataFrame:
    """(country_region, full_date, days_ahead, forecast, history_days, last_observed) of the days after ``last_day``.

    Only rows up to ``last_day`` are used. A day without a row counts as zero.
    """
    ago = F.datediff(F.lit(last_day), "full_date")
    history = daily.where(ago >= 0).withColumn("ago", ago)
    countries = history.groupBy("country_region").agg(
        F.count(F.lit(1)).cast("int").alias("history_days"), F.max("full_date").alias("last_observed"))
    days = min(7 * WEEKS, (history.agg(F.max("ago")).first()[0] or 0) + 1)
    weeks = (history.where(F.col("ago") < days // 7 * 7).groupBy(F.floor(F.col("ago") / 7).alias("week"))
             .agg(F.sum("confirmed").cast("double").alias("total")))
    slope = weeks.agg(F.regr_slope(F.log(F.greatest("total", F.lit(1.0))), -7.0 * F.col("week"))).first()[0] or 0.0
    window = countries.select("country_region", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ago"))
    raised = F.coalesce(F.col("confirmed").cast("double"), F.lit(0.0)) * F.exp(F.lit(slope) * F.col("ago"))
    level = (window.join(history, ["country_region", "ago"], "left")
             .groupBy("country_region").agg(F.median(raised).alias("level")))
    ahead = countries.join(level, "country_region").withColumn("days_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return ahead.select("country_region", F.date_add(F.lit(last_day), F.col("days_ahead")).alias("full_date"), "days_ahead",
                        (F.col("level") * F.exp(F.lit(slope) * F.col("days_ahead"))).alias("forecast"),
                        "history_days", "last_observed")


def _last_day(daily: DataFrame) -> dt.date:
    """The latest day of any country; for an empty star, whose forecasts have no rows, any day will do."""
    return daily.agg(F.max("full_date")).first()[0] or dt.date(1970, 1, 31)


def forecast_confirmed_by_country(star: Star, horizon: int = 7) -> DataFrame:
    """Each country's expected confirmed on the ``horizon`` days after the last observed day of all."""
    daily = _daily(star)
    return _forecast(daily, _last_day(daily), horizon).select(
        "country_region", F.col("full_date").alias("forecast_date"), "days_ahead",
        F.col("forecast").alias("forecast_confirmed"), "history_days", "last_observed")


def backtest_forecast(star: Star, horizon: int = 14) -> DataFrame:
    """Forecasts of the last ``horizon`` days from earlier days alone, with what was observed.

    ``baseline`` is the simplest forecast to beat: the country's value on the
    same weekday of the last week before. Countries without a day before the
    held-out ones have no row.
    """
    daily = _daily(star)
    split = _last_day(daily) - dt.timedelta(days=horizon)
    ahead = _forecast(daily, split, horizon).withColumn(
        "week_before", F.date_sub("full_date", (7 * F.ceil(F.col("days_ahead") / 7)).cast("int")))

    def observed(name: str, day: str) -> DataFrame:
        return daily.select("country_region", F.col("full_date").alias(day), F.col("confirmed").alias(name))

    zero = F.lit(0)
    return (ahead.join(observed("actual", "full_date"), ["country_region", "full_date"], "left")
            .join(observed("baseline", "week_before"), ["country_region", "week_before"], "left")
            .select("country_region", "full_date", *[F.coalesce(c, zero).cast(S.SUM_TYPE).alias(c) for c in ("actual", "baseline")],
                    "forecast"))


# Reference SQL (DuckDB) for what was observed on the held-out days, and the baseline.
BACKTEST_OBSERVED_SQL = """WITH daily AS (
  SELECT country_region, full_date, sum(confirmed) AS v FROM observation_fact
  JOIN location_dim USING (location_id) JOIN date_dim USING (date_id) GROUP BY ALL),
last_day AS (SELECT max(full_date) AS t FROM daily),
held AS (SELECT country_region, CAST(t - CAST(i AS INTEGER) AS DATE) AS full_date, t - 14 AS split
  FROM (SELECT DISTINCT country_region FROM daily, last_day WHERE full_date <= t - 14), last_day, range(14) r(i))
SELECT country_region, full_date,
  CAST(coalesce((SELECT v FROM daily d WHERE d.country_region = h.country_region AND d.full_date = h.full_date), 0) AS DECIMAL(28,4)) AS actual,
  CAST(coalesce((SELECT v FROM daily d WHERE d.country_region = h.country_region AND d.full_date BETWEEN h.split - 6 AND h.split
    AND dayofweek(d.full_date) = dayofweek(h.full_date)), 0) AS DECIMAL(28,4)) AS baseline
FROM held h"""
