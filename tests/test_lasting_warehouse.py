"""A warehouse that later runs find again: refreshed twice, merged, and loaded anew."""

import tempfile

from starmart import jobs
from starmart.plans import corrections as K, load as L
from starmart.sources.warehouse import FACTS, Warehouse


def rows(df):
    return sorted(map(repr, df.collect()))


def test_refresh_again_and_merge_change_nothing(spark, data_root):
    folder = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="lasting-") + "/star"
    given, feed = jobs.star(spark, folder), jobs.feed_rows(spark, folder)
    L.refresh_warehouse(Warehouse(spark, root), given, feed)
    before = {name: rows(Warehouse(spark, root).table(name)) for name in ("location_dim", "date_dim", "observation_fact")}
    assert len(before["observation_fact"]) == given.observation_fact.count() + jobs.clean(spark, folder).count()
    reader = Warehouse(spark, root).table("observation_fact")
    Warehouse(spark, root).compact()
    L.refresh_warehouse(Warehouse(spark, root), given, feed)
    after = Warehouse(spark, root)
    assert len(after.committed_ids(FACTS)) == 1
    assert {name: rows(after.table(name)) for name in before} == before
    assert rows(reader) == before["observation_fact"]


def test_reloading_days_twice_is_reloading_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    root, days = tempfile.mkdtemp(prefix="reload-"), ("2020-05-01", "2020-06-15")
    once = K.reload_days(Warehouse(spark, f"{root}/1"), jobs.star(spark, folder), jobs.clean(spark, folder), *days)
    twice = K.reload_days(Warehouse(spark, f"{root}/2"), once, jobs.clean(spark, folder), *days)
    for name in ("location_dim", "date_dim", "observation_fact"):
        assert rows(once.table(name)) == rows(twice.table(name))


def test_bound_text_stays_a_value(spark, data_root):
    found = jobs.query_star(spark, f"{data_root}/sf0.001", "SELECT count(*) AS n FROM location_dim WHERE country_region = :c",
                            {"c": "x' OR '1' = '1"})
    assert found.first()["n"] == 0
