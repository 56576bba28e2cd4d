"""CSV files whose fields span lines, against Python's own CSV reader, in splits of many sizes."""

import csv
import random

import pytest

from starmart import schema as S
from starmart.operators.star import empty_star
from starmart.plans.load import load_csv_files
from starmart.sources.feed_csv import read_feed_csv
from starmart.sources.warehouse import Warehouse

# Made-up notes with line feeds, quotes and commas, as providers may type them.
NOTES = ["", "plain", "two\nlines", '"', '""\n"', "a,b\n\n\nc", "\n", 'said "no"\n', "é\r\n日本", "x" * 300, "line\n" * 40]
HEADER = list(S.FEED_HEADER)


@pytest.fixture
def files(tmp_path):
    """Three made-up files with their columns in different orders, one with further columns and CRLF line ends."""
    rng, want = random.Random(4), {}
    for n, (name, end) in enumerate([("a/one.csv", "\n"), ("b/two +%.csv", "\r\n"), ("empty.csv", "\n")]):
        names = rng.sample(HEADER + (["More, \nof it", "Last"] if n == 1 else []), len(HEADER) + 2 * (n == 1))
        (tmp_path / name).parent.mkdir(exist_ok=True)
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as f:
            writer = csv.DictWriter(f, names, lineterminator=end, restval="more\n\"x\"")
            writer.writeheader()
            for i in range(0 if n == 2 else 120):
                row = dict(zip(HEADER, ["06/01/2020", rng.choice(["", "North"]), "Land, of \"Q\"", str(i), "1", "", rng.choice(NOTES)]))
                row = {h: row[h] for h in HEADER}
                writer.writerow(row)
                want.setdefault(name, []).append([v or None for v in row.values()])
    return str(tmp_path), want


def test_records_survive_any_batch(spark, files):
    root, want = files
    for size in (1, 2, 7):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
        try:
            rows = sorted(read_feed_csv(spark, root).collect(), key=lambda r: (r["source_file"], r["line_number"]))
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        for name, records in want.items():
            assert [[r[S.FEED_HEADER[h]] for h in HEADER] for r in rows if r["source_file"] == name] == records


@pytest.mark.parametrize("split", ["128m", "700b", "250b"])
def test_records_survive_any_split(spark, files, split):
    root, want = files
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", "1b")
    try:
        read = read_feed_csv(spark, root)
        rows = sorted(read.collect(), key=lambda r: (r["source_file"], r["line_number"]))
        if split != "128m":  # each file is read by several tasks
            assert spark.read.option("recursiveFileLookup", "true").text(root).rdd.getNumPartitions() > 20
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    found = {}
    for r in rows:
        found.setdefault(r["source_file"], []).append([r[S.FEED_HEADER[h]] for h in HEADER])
    assert found == want
    assert len({(r["source_file"], r["line_number"]) for r in rows}) == len(rows)


def test_load_keeps_notes_and_loads_once(spark, files, tmp_path_factory):
    root, want = files
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("star")), base=empty_star(spark))
    loaded = load_csv_files(wh, root).collect()
    assert sorted((r["source_file"], int(r["confirmed"]), r["feed_note"] or "") for r in loaded) == sorted(
        (name, int(row[3]), row[6] or "") for name, rows in want.items() for row in rows)
    assert {(r["province_state"], r["country_region"]) for r in loaded} == {("Unknown", 'Land, of "Q"'), ("North", 'Land, of "Q"')}
    assert load_csv_files(wh, root).collect() == []
    assert wh.table("observation_fact").count() == len(loaded)
