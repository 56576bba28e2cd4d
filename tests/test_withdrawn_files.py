"""Files taken back out of a stored star, and stars merged into it."""

from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.star import Star
from starmart.plans import corrections as K, load as L
from starmart.plans.merging import merge_stars, merged_members
from starmart.sources.warehouse import Warehouse


def rows(df):
    return sorted(map(repr, df.collect()))


def test_withdrawn_files_load_again(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    feed, wh = jobs.feed_rows(spark, folder), Warehouse(spark, str(tmp_path / "star"))
    wh.adopt(jobs.star(spark, folder))
    L.load_feed(wh, feed)
    tables = ("observation_fact", "file_ledger", "quarantine")
    state = lambda: {name: rows(wh.batches(name).drop("load_id")) for name in tables}
    loaded = state()
    K.withdraw_files(wh, spark.createDataFrame([("never loaded",)], "source_file string"))
    assert state() == loaded
    wh.compact()
    names = feed.where(F.col("source_file").startswith("northgate/")).select("source_file").distinct()
    K.withdraw_files(wh, names)
    less = state()
    assert less == {name: [r for r in found if "northgate/" not in r] for name, found in loaded.items()} != loaded
    assert wh.has_sums() and wh.star().pair_sums.agg(F.sum("fact_rows")).first()[0] == len(less["observation_fact"])
    K.withdraw_files(wh, names)
    assert state() == less
    L.load_feed(wh, feed)
    assert state() == loaded


def test_merge_matches_names_and_keeps_orphans_apart(spark, tmp_path):
    def star(places, facts):
        dates = spark.createDataFrame([(1, "2020-01-01"), (2, "2020-02-01")], "date_id long, day string").select(
            "date_id", F.to_date("day").alias("full_date"), F.lit(1).alias("day"), F.lit(1).alias("month"),
            F.lit(2020).alias("year"), F.lit(1).alias("quarter"))
        counts = spark.createDataFrame(facts, "location_id long, date_id long, n int")
        return Star(spark.createDataFrame(places, "location_id long, province_state string, country_region string"), dates,
                    counts.select("location_id", "date_id", *[F.col("n").cast("decimal(18,4)").alias(m)
                                                              for m in ("confirmed", "deaths", "recovered", "suspected")]))

    wh = Warehouse(spark, str(tmp_path / "star"))
    wh.adopt(star([(1, "a", "X"), (2, "b", "X")], [(1, 1, 1), (9, 1, 100)]))  # id 9 has no member and must never get one
    more = {"one": star([(1, "b", "X"), (2, "c", "X")], [(1, 1, 2), (2, 2, 4), (2, 2, 4), (7, 1, 200)]),
            "two": star([(1, "c", "X"), (2, "C", "X")], [(1, 1, 8), (9, 9, 300)])}
    merge_stars(wh, {"one": more["one"]})
    merge_stars(wh, more)
    wh.compact()
    before = rows(wh.table("observation_fact"))
    merge_stars(wh, more)
    assert rows(wh.table("observation_fact")) == before and len(before) == 8
    found = {r["province_state"]: r for r in merged_members(wh).collect()}
    assert {p: (r["held_by"], r["fact_rows"], int(r["confirmed"])) for p, r in found.items()} == {
        "a": (1, 1, 1), "b": (2, 1, 2), "c": (2, 3, 16), "C": (1, 0, 0)}
    ids = [found[p]["location_id"] for p in "abcC"]
    assert ids[:2] == [1, 2] and min(ids[2:]) > 9 and len(set(ids)) == 4
