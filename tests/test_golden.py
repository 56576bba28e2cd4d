"""Small feeds built here, with the answers worked out by hand.

The place names, counts and file names are made up for the tests.
"""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart import schema as S
from starmart.operators import clean as C
from starmart.plans import load as L
from starmart.plans import reports as R

DIRTY_FEED = [
    ("06/01/2020", "North", "Aland", "40000", "2000", "10000"),
    ("06/02/2020", "North", "Aland", "50000", "2500", "20000"),
    ("06/01/2020", "", "Aland", "10000", "500", ""),
    ("06/01/2020", "", "Borea", "50000", "4000", "25000"),
    ("06/02/2020", "North", "Corvia", "50001", "1000", "0"),
    ("06/02/2020", "NA", "Dorne", "300", "30", "100"),
    ("06/02/2020", "NA", "Dorne", "300", "30", "100"),
    ("06/30/2020", "", "Elba, South", "600", "60", "900"),
    ("07/01/2020", "", "Fenn", "", "", ""),
    ("07/01/2020", "", "Gant", "10.75", "1.5", "2.25"),
    ("0", "", "Aland", "999", "99", "9"),
    ("not-a-date", "", "Hale", "888", "88", "8"),
    (None, "", "Hale", "777", "77", "7"),
    ("02/30/2020", "", "Hale", "666", "66", "6"),
]

SECOND_BATCH = [
    ("07/01/2020", "North", "Aland", "5", "1", "2"),
    ("12/31/2020", "South", "Aland", "7", "0", "3"),
    ("12/31/2020", "", "", "9", "0", "0"),
]


def feed(spark, rows, source_file="made_up/made_up_20200701_p000_00001.csv", note=None):
    data = [(source_file, i + 2, *r, note) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, S.FEED_ROWS_SCHEMA)


def loaded(spark, *feeds):
    wh = L.fresh_warehouse(spark, tempfile.mkdtemp(prefix="golden-") + "/wh")
    for f in feeds:
        L.load_feed(wh, f)
    return wh


@pytest.fixture(scope="module")
def star(spark):
    return loaded(spark, feed(spark, DIRTY_FEED)).star()


def names(df):
    return [r["country_region"] for r in df.orderBy("rank").collect()]


def test_dirty_feed_loads_ten_facts_eight_places_four_days(spark):
    wh = loaded(spark, feed(spark, DIRTY_FEED))
    assert wh.table("observation_fact").count() == 10
    assert wh.table("location_dim").count() == 8
    assert wh.table("date_dim").count() == 4
    assert "Hale" not in {r[0] for r in wh.table("location_dim").select("country_region").collect()}


def test_daily_confirmed(star):
    got = {r[0]: r[1] for r in R.daily_confirmed(star).collect()}
    assert got == {dt.date(2020, 6, 1): Decimal("100000"), dt.date(2020, 6, 2): Decimal("100601"),
                   dt.date(2020, 6, 30): Decimal("600"), dt.date(2020, 7, 1): Decimal("10.75")}


def test_quarters_of_the_days(star):
    got = {r["full_date"]: r["quarter"] for r in star.date_dim.collect()}
    assert got[dt.date(2020, 6, 30)] == 2 and got[dt.date(2020, 7, 1)] == 3


def test_rankings(star):
    assert names(R.top_confirmed(star)) == ["Aland", "Corvia", "Borea", "Dorne", "Elba, South", "Gant", "Fenn"]
    assert names(R.deaths_by_country(star)) == ["Aland", "Borea", "Corvia", "Dorne", "Elba, South", "Gant", "Fenn"]
    assert names(R.top_recovered(star)) == ["Aland", "Borea", "Elba, South", "Dorne", "Gant", "Corvia", "Fenn"]
    assert names(R.top_fatality_rate(star)) == ["Aland", "Corvia"]


def test_deaths_share_with_remainder(star):
    rows = R.deaths_share(star).orderBy("rank").collect()
    assert [r["country_region"] for r in rows] == ["Aland", "Borea", "Corvia", "Dorne", "Elba, South", "Autres"]
    assert rows[-1]["total_deaths"] == Decimal("1.5")
    assert [round(r["share_pct"], 1) for r in rows] == [49.4, 39.5, 9.9, 0.6, 0.6, 0.0]
    assert [r["is_leader"] for r in rows] == [True] + [False] * 5
    assert sum(r["total_deaths"] for r in rows) == Decimal("10121.5")


def test_country_list_and_cards(star):
    assert names(R.country_list(star)) == ["Aland", "Borea", "Corvia", "Dorne", "Elba, South", "Fenn", "Gant"]
    first = R.country_card(star, 1).collect()
    assert [tuple(r) for r in first] == [(1, "ALAND", "100,000", "5,000", "30,000", "30.00%")]
    last = R.country_card(star, 7).collect()
    assert [tuple(r) for r in last] == [(7, "GANT", "10", "1", "2", "20.93%")]
    assert R.country_card(star, 0).count() == 0 and R.country_card(star, 8).count() == 0


def test_profiles_and_both_zero_rules(star):
    profiles = {r["country_region"]: r for r in R.country_profiles_all(star).collect()}
    assert profiles["Elba, South"]["recovery_pct"] == pytest.approx(150.0)
    assert profiles["Fenn"]["recovery_pct"] == 0.0
    rates = {r["country_region"]: r["fatality_pct"] for r in R.fatality_rate_all_countries(star).collect()}
    assert rates["Fenn"] is None
    assert R.country_profile(star, "Hale").count() == 0
    assert R.country_profile(star, "Aland").first()["recovery_pct"] == pytest.approx(30.0)


def test_global_kpis(star):
    assert tuple(R.global_kpis(star).first()) == (Decimal("201211.75"), Decimal("10121.5"), Decimal("56102.25"))


def test_floor_is_strict(star):
    assert {r[0] for r in R.countries_above_floor(star).collect()} == {"Aland", "Corvia"}


def test_second_batch_keeps_old_keys_and_adds_new_members(spark):
    first = feed(spark, DIRTY_FEED)
    wh = loaded(spark, first, feed(spark, SECOND_BATCH, source_file="made_up/made_up_20201231_p000_00002.csv"))
    loc = {(r["province_state"], r["country_region"]): r["location_id"] for r in wh.table("location_dim").collect()}
    assert len(loc) == 10 and wh.table("date_dim").count() == 5
    assert wh.table("observation_fact").count() == 13
    assert max(v for k, v in loc.items() if k not in {("Unknown", ""), ("South", "Aland")}) == 8
    assert loc[("Unknown", "")] == 9 and loc[("South", "Aland")] == 10
    total = wh.table("observation_fact").agg(F.sum("confirmed")).first()[0]
    assert total == Decimal("201232.75")


def test_loading_the_same_file_again_adds_nothing(spark):
    f = feed(spark, DIRTY_FEED)
    wh = loaded(spark, f)
    assert L.load_feed(wh, f) is None
    assert wh.table("observation_fact").count() == 10


def test_null_tokens_as_province_and_measure(spark):
    rows = [("06/01/2020", t, "Aland", t, "1", "2") for t in S.NULL_TOKENS] + [("06/01/2020", None, "Aland", None, "1", "2")]
    got = C.clean_feed(feed(spark, rows)).collect()
    assert len(got) == len(rows)
    assert {r["province_state"] for r in got} == {"Unknown"} and {r["confirmed"] for r in got} == {Decimal(0)}


def test_accepted_and_rejected_date_forms(spark):
    accepted = ["6/1/2020", "06/01/2020", "2020-06-01", "2020-06-01 23:59:59", "2020-06-01T10:00:00",
                "6/1/2020 9:05", "2020-06-01 7:30"]
    rejected = ["2020", "6/1/20", " 06/01/2020", "06/01/2020 ", "01.06.2020", "02/30/2020", "2020-06-01 24:00",
                "2020-6-1", "06/01/2020T10:00:00", "0000-00-00"]
    df = spark.createDataFrame([(v,) for v in accepted + rejected], "observation_date string")
    got = dict(C.parse_observation_dates(df).collect())
    assert {got[v] for v in accepted} == {dt.date(2020, 6, 1)}
    assert all(got[v] is None for v in rejected)


def test_non_numeric_measure_rejects_the_whole_file(spark):
    bad = feed(spark, [("06/01/2020", "", "Aland", "abc", "1", "2"), ("06/01/2020", "", "Aland", "5", "1", "2")],
               source_file="made_up/bad.csv")
    good = feed(spark, [("06/01/2020", "", "Borea", "1,234", "1", "2")], source_file="made_up/good.csv")
    both = bad.unionByName(good)
    assert C.clean_feed(both).count() == 0
    reasons = {r["reason"] for r in C.quarantine_feed_rows(both).collect()}
    assert reasons == {"rejected_file"}
    fine = feed(spark, [("06/01/2020", "", "Borea", "-12.5", "1", "2")], source_file="made_up/fine.csv")
    assert C.clean_feed(both.unionByName(fine)).count() == 1


def test_rate_keeps_double_precision(spark):
    rows = [("06/01/2020", "", "Aland", "16777217", "1", "16777216")]
    s = loaded(spark, feed(spark, rows)).star()
    assert R.country_profile(s, "Aland").first()["recovery_pct"] == pytest.approx(16777216 / 16777217 * 100, rel=1e-15)


def test_negative_confirmed_gives_zero_recovery(spark):
    s = loaded(spark, feed(spark, [("06/01/2020", "", "Aland", "-5", "0", "3")])).star()
    assert R.country_profile(s, "Aland").first()["recovery_pct"] == 0.0


def test_three_countries_and_a_country_named_like_the_remainder(spark):
    rows = [("06/01/2020", "", c, "10", d, "1") for c, d in (("Aland", "5"), ("Autres", "3"), ("Borea", "1"))]
    s = loaded(spark, feed(spark, rows)).star()
    got = R.deaths_share(s).orderBy("rank").collect()
    assert [r["country_region"] for r in got] == ["Aland", "Autres", "Borea", "Autres"]
    assert got[-1]["rank"] == 4 and got[-1]["total_deaths"] == 0


def test_apostrophe_country_by_profile_and_bound_parameter(spark):
    name = "Cote d'Ivoire"
    s = loaded(spark, feed(spark, [("06/01/2020", "", name, "10", "1", "2")])).star()
    assert R.country_profile(s, name).count() == 1
    row = R.bound_country_query(spark, s, name).first()
    assert row["country_region"] == name and row["total_confirmed"] == Decimal(10)
    sneaky = "x' OR '1'='1"
    assert R.bound_country_query(spark, s, sneaky).first()["total_confirmed"] is None


def test_staged_csv_round_trip_keeps_text(spark):
    from starmart.sources.staging import read_staged_feed, write_staged_feed
    # Made-up notes with quotes, commas, padding and non-ASCII letters.
    rows = [("06/01/2020", "  padded  ", 'Quote "x", y', "1.2345", "0", "0"),
            ("06/01/2020", "Été", "", "1", "0", "0")]
    src = feed(spark, rows, note='note, "quoted"')
    clean = C.clean_feed(src)
    path = tempfile.mkdtemp(prefix="staged-") + "/staged"
    write_staged_feed(clean, path)
    back = read_staged_feed(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, clean.collect()))
    assert {r["country"] for r in back.collect()} == {'Quote "x", y', ""}
