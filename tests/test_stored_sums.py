"""Facts stored by month with kept sums: what corrections rewrite, and what reports read."""

from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import corrections as K, load as L, reports as R
from starmart.sources.warehouse import SUMS, Warehouse


def rows(df):
    return sorted(map(repr, df.collect()))


def stored(spark, data_root, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "star"))
    wh.adopt(jobs.star(spark, f"{data_root}/sf0.001"))
    return wh


def month_files(wh):
    """The files of every month that readers see."""
    found = {}
    for name in wh.batches("observation_fact").inputFiles():
        batch = name.split("load_id=")[1].split("/")[0]
        found.setdefault(batch[-7:], set()).add(name)
    return found


def test_reload_leaves_other_months_alone(spark, data_root, tmp_path):
    wh = stored(spark, data_root, tmp_path)
    before, facts = month_files(wh), rows(wh.table("observation_fact"))
    assert facts == rows(jobs.star(spark, f"{data_root}/sf0.001").observation_fact)
    star = K.reload_days(wh, wh.star(), jobs.clean(spark, f"{data_root}/sf0.001"), "2020-04-10", "2020-04-12")
    after = month_files(wh)
    assert set(before) == set(after) and len(before) >= 5
    assert {month for month in before if before[month] != after[month]} == {"2020-04"}
    assert wh.has_sums() and rows(star.pair_sums.drop("fact_rows")) == rows(
        star.observation_fact.groupBy("location_id", "date_id").agg(*[
            F.sum(m).cast("decimal(28,4)").alias(m) for m in ("confirmed", "deaths", "recovered")]))


def test_reports_read_the_sums_alone(spark, data_root, tmp_path):
    wh = stored(spark, data_root, tmp_path)
    L.load_feed(wh, jobs.feed_rows(spark, f"{data_root}/sf0.001"))
    K.merge_place_variants(wh)
    star = wh.star()
    plain = type(star)(star.location_dim, star.date_dim, star.observation_fact)
    for report in (R.daily_confirmed, R.top_confirmed, R.deaths_share, R.top_fatality_rate, R.global_kpis, R.country_daily_series):
        found = report(star)
        assert rows(found) == rows(report(plain))
        assert not [name for name in found.inputFiles() if "observation_fact" in name]


def test_batches_without_sums_send_reports_to_the_facts(spark, data_root, tmp_path):
    wh = stored(spark, data_root, tmp_path)
    wh.write("observation_fact", wh.batches("observation_fact").drop("load_id").limit(3), "older")
    wh.commit("older", "facts")
    assert not wh.has_sums() and wh.star().pair_sums is None and "older" not in wh.committed_ids(SUMS)
