"""Texts at the edge of what the feed accepts. All values are made up for these tests."""

from pyspark.sql import functions as F

from starmart.functions import is_bad_measure, measure_value, parse_observation_date
from starmart.functions.scalar import utc_day
from starmart.sources.feed_csv import read_feed_csv


def test_final_line_breaks_and_long_numbers(spark):
    df = spark.createDataFrame([("12",), ("12\n",), ("12345678901234567890",)], "m string")
    assert [tuple(r) for r in df.select(is_bad_measure("m"), measure_value("m").cast("int")).collect()] == [
        (False, 12), (True, None), (True, None)]
    dates = spark.createDataFrame([("2020-06-01",), ("2020-06-01\n",), ("6/1/2020\n",)], "d string")
    assert [r[0] is not None for r in dates.select(parse_observation_date("d")).collect()] == [True, False, False]


def test_days_are_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        day = spark.range(1).select(utc_day(F.timestamp_seconds(F.lit(1590969600))).cast("string")).first()[0]
        assert day == "2020-06-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_wide_files_and_plain_names(spark, tmp_path):
    folder = tmp_path / "d x+y"
    folder.mkdir()
    names = [f"extra{i}" for i in range(97)] + ["Confirmed", "Country/Region", "ObservationDate"]
    (folder / "a b.csv").write_text(",".join(names) + "\n" + ",".join(["0"] * 97 + ["5", "Valdoria", "06/01/2020"]) + "\n")
    row = read_feed_csv(spark, str(tmp_path)).first()
    assert (row["source_file"], row["confirmed"], row["country_region"]) == ("d x+y/a b.csv", "5", "Valdoria")


def test_days_are_read_without_a_date_pattern(spark):
    days = spark.createDataFrame([("2/29/2020",), ("2/29/2021 10:00",), ("2020-02-29T10:00",), ("2021-02-29",), ("12/31/0000",)], "d string")
    parsed = days.select(parse_observation_date("d").cast("string"))
    assert "gettimestamp" not in parsed._jdf.queryExecution().optimizedPlan().toString()
    assert [r[0] for r in parsed.collect()] == ["2020-02-29", None, "2020-02-29", None, "0000-12-31"]
