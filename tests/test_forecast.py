"""The forecast on days it hasn't seen, and totals of days whose late lines are still to come."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators import forecast as FC
from starmart.operators.star import empty_star
from starmart.plans import feed_reports as FR
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_last_week(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    tested = jobs.backtest_forecast(spark, folder).persist()
    assert_same_rows(tested.drop("forecast"), *duckdb_rows(folder, FC.BACKTEST_OBSERVED_SQL))
    missed = tested.agg(F.sum(F.abs(F.col("forecast") - F.col("actual"))), F.sum(F.abs(F.col("baseline") - F.col("actual"))),
                        F.count_if(F.col("forecast").isNull() | F.isnan("forecast") | (F.col("forecast") == float("inf")))).first()
    assert missed[0] <= float(missed[1]) and missed[2] == 0
    tested.unpersist()


def test_held_out_days_change_no_forecast(spark, data_root):
    star = jobs.star(spark, f"{data_root}/sf0.001")
    last = star.date_dim.agg(F.max("full_date")).first()[0]
    late = star.date_dim.where(F.col("full_date").between(last - dt.timedelta(days=13), last - dt.timedelta(days=1))).select("date_id")
    without = replace(star, observation_fact=star.observation_fact.join(late, "date_id", "left_anti"))
    one, two = ({(r["country_region"], r["full_date"]): r["forecast"] for r in FC.backtest_forecast(s).collect()} for s in (star, without))
    assert one == pytest.approx(two) and len({day for _, day in two}) == 14


def test_empty_star_has_no_forecast(spark):
    assert FC.backtest_forecast(empty_star(spark)).count() == 0 == FC.forecast_confirmed_by_country(empty_star(spark)).count()


def test_late_lines_complete_young_days(spark):
    day = lambda n: dt.date(2020, 6, n)
    files = spark.createDataFrame([(f"p/{n}", day(n)) for n in range(1, 5)] + [("p/4", day(9))], "source_file string, nominal_date date")
    # Made-up counts: half of each day's total comes on the day, half a day later.
    lines = [(f"p/{n + late}", day(n), 10) for n in range(1, 5) for late in (0, 1) if n + late < 5]
    lines += [("unlisted", day(1), 99), ("p/4", day(1), 99), ("p/1", dt.date(2020, 5, 31), 99), ("p/1", day(2), 4)]
    clean = spark.createDataFrame(lines, "source_file string, last_update date, confirmed int").withColumn(
        "confirmed", F.col("confirmed").cast("decimal(18,4)"))
    got = {r["full_date"].day: (r["age"], float(r["reported"]), r["expected"]) for r in FR.nowcast_daily_confirmed(clean, files, 2).collect()}
    grown = (20 + 24 + 20) / (10 + 14 + 10)
    assert got == {1: (3, 20, 20), 2: (2, 24, 24), 3: (1, 20, 20), 4: (0, 10, pytest.approx(10 * grown))}
    # Day 1 to 4 leave no day old enough for a fourth step.
    assert all(r["expected"] is None for r in FR.nowcast_daily_confirmed(clean.where("confirmed < 99"), files, 4).collect())
