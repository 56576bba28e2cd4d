"""Steps whose cost must follow the size of the feed, not the number of its files or Spark's estimates."""

import re

import pytest

from starmart import schema as S
from starmart.operators import clean as cleaning
from starmart.operators.clean import clean_feed
from starmart.operators.dimensions import date_candidates
from starmart.plans.feed_reports import repeated_feed_lines
from starmart.plans.load import load_in_waves, loaded_rows
from starmart.sources.feed_csv import read_feed_csv
from starmart.sources.staging import read_staged_feed, write_staged_feed
from starmart.sources.warehouse import FACTS, Warehouse


@pytest.fixture
def no_guessed_broadcast(spark):
    """As with a large feed: Spark broadcasts only what the code tells it to."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def feed(spark, files=3, lines=4):
    """Feed lines made up for the tests; file 0 has a measure that is no number, and all lines come twice."""
    rows = [(f"p/f{f}.csv", n, f"2020-01-{1 + n:02d}", f"place {f}", "Land", "x" if f == 0 else str(n), "1", "0", "a\nnote")
            for f in range(files) for n in range(1, lines + 1)]
    return spark.createDataFrame(rows * 2, S.FEED_ROWS_SCHEMA)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rejected_files_leave_without_a_shuffle_of_the_feed(spark, no_guessed_broadcast):
    clean = clean_feed(feed(spark), notes=False)
    assert "SortMergeJoin" not in plan(date_candidates(clean).distinct())
    assert clean.count() == 8


def test_only_files_with_copies_are_shuffled_to_remove_them(spark, monkeypatch):
    lines = feed(spark, files=4).distinct()
    again = lines.filter("source_file = 'p/f2.csv' AND line_number = 3")
    shuffled, distinct = [], cleaning.distinct_lines
    monkeypatch.setattr(cleaning, "distinct_lines", lambda df: shuffled.append(df) or distinct(df))
    assert sorted(clean_feed(lines.unionByName(again)).collect()) == sorted(clean_feed(lines).collect())
    assert [{r["source_file"] for r in df.collect()} for df in shuffled] == [{"p/f2.csv"}, set()]


def test_repeated_lines_are_found_with_one_shuffle(spark):
    rows = feed(spark, files=1, lines=3)
    moved = rows.withColumn("line_number", rows["line_number"] + 10)
    found = repeated_feed_lines(rows.unionByName(moved))
    assert plan(found).count("Exchange") == 1
    assert sorted(tuple(r) for r in found.collect()) == [("p/f0.csv", n, 2) for n in (1, 2, 3)]


def test_staged_feed_is_compressed_and_reads_back(spark, tmp_path):
    clean = clean_feed(feed(spark))
    write_staged_feed(clean, f"{tmp_path}/staged")
    assert list(tmp_path.glob("staged/*.csv.gz")) and not list(tmp_path.glob("staged/*.csv"))
    assert sorted(read_staged_feed(spark, f"{tmp_path}/staged").collect()) == sorted(clean.collect())


def test_many_waves_load_in_few_passes_with_the_same_keys(spark, tmp_path):
    rows = feed(spark, files=7)
    stars = []
    for name, runs in {"one": [{}], "stopped": [{"stop_after": 2}, {"lines_per_pass": 1}]}.items():
        wh = Warehouse(spark, f"{tmp_path}/{name}")
        assert sum(load_in_waves(wh, rows, files_per_wave=1, **run) for run in runs) == 7
        assert len(wh.committed_ids(FACTS)) == (1 if name == "one" else 6)
        stars.append([sorted(wh.table(t).collect()) for t in ("location_dim", "date_dim", "observation_fact")]
                     + [sorted(wh.file_ledger().drop("load_id").collect())])
    assert stars[0] == stars[1]


def test_csv_lines_are_placed_without_a_shuffle_of_the_text(spark, tmp_path, no_guessed_broadcast):
    (tmp_path / "a.csv").write_text("Confirmed,Note\n1,one\n2,two\n")
    (tmp_path / "b.csv").write_text("Note,Confirmed\nthree,3\n")
    rows = read_feed_csv(spark, str(tmp_path))
    assert "SortMergeJoin" not in plan(rows)
    assert plan(rows).count("FileScan text") <= 4  # to place lines and to read records, each for whole and for torn ones
    assert sorted(tuple(r) for r in rows.select("source_file", "confirmed", "feed_note").collect()) == [
        ("a.csv", "1", "one"), ("a.csv", "2", "two"), ("b.csv", "3", "three")]


def test_facts_of_one_load_are_not_dealt_out_by_load(spark, tmp_path, no_guessed_broadcast):
    wh = Warehouse(spark, f"{tmp_path}/star")
    load_in_waves(wh, feed(spark), files_per_wave=3)
    loads = spark.createDataFrame([(wh.committed_ids(FACTS)[0],)], "load_id string")
    rows = loaded_rows(wh, loads)
    assert not re.search(r"hashpartitioning\(load_id", plan(rows))
    assert rows.count() == 8
