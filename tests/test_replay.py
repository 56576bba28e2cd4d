"""The one-pass daily replay against one load per day, on deliveries built here.

File names, places and counts are made up for the test.
"""

import datetime as dt
import tempfile

from starmart import schema as S
from starmart.operators.star import Star
from starmart.plans import load as L
from starmart.sources.warehouse import Warehouse

LINES = {
    "p/a_20200601.csv": [("05/31/2020", "North", "Aland", "5", "1", "2"), ("05/30/2020", "", "Borea", "3", "0", "1")],
    "p/b_20200602.csv": [("06/01/2020", "North", "Aland", "7", "0", "3"), ("06/01/2020", "", "Corvia", "2", "0", "0")],
    "p/c_20200602.csv": [("06/01/2020", "", "Borea", "1", "0", "0"), ("0", "", "Dorne", "1", "0", "0")],
    "p/d_20200603.csv": [("06/02/2020", "", "Elba", "abc", "0", "0"), ("06/02/2020", "", "Elba", "4", "0", "0")],
    "p/e_unlisted.csv": [("06/03/2020", "South", "Aland", "9", "0", "0"), ("06/03/2020", "", "Fenn", "1", "1", "1")],
}
DELIVERIES = [
    ("p/a_20200601.csv", "p", dt.date(2020, 6, 1), dt.datetime(2020, 6, 1, 9), 1),
    ("p/b_20200602.csv", "p", dt.date(2020, 6, 2), dt.datetime(2020, 6, 2, 8), 1),
    ("p/c_20200602.csv", "p", dt.date(2020, 6, 2), dt.datetime(2020, 6, 2, 23), 1),
    ("p/a_20200601.csv", "p", dt.date(2020, 6, 1), dt.datetime(2020, 6, 3, 1), 2),
    ("p/d_20200603.csv", "p", dt.date(2020, 6, 3), dt.datetime(2020, 6, 3, 7), 1),
]


def inputs(spark):
    rows = [(f, i + 2, *r, None) for f, lines in LINES.items() for i, r in enumerate(lines)]
    rows += [(f, i + 2, *r, None) for f, lines in [("p/a_20200601.csv", LINES["p/a_20200601.csv"])]
             for i, r in enumerate(lines)]
    return spark.createDataFrame(rows, S.FEED_ROWS_SCHEMA), spark.createDataFrame(DELIVERIES, S.FEED_FILES_SCHEMA)


def test_one_pass_replay_equals_daily_loads(spark):
    feed, files = inputs(spark)
    base_loc = spark.createDataFrame([(40, "North", "Aland")], S.LOCATION_DIM_SCHEMA)
    base = Star(base_loc, spark.createDataFrame([], S.DATE_DIM_SCHEMA), spark.createDataFrame([], S.FACT_SCHEMA))
    one = Warehouse(spark, tempfile.mkdtemp(prefix="replay-") + "/one", base=base)
    seq = Warehouse(spark, tempfile.mkdtemp(prefix="replay-") + "/seq", base=base)
    got = sorted(map(tuple, L.replay_daily_loads(one, feed, files).collect()))
    want = sorted(map(tuple, L.replay_in_sequence(seq, feed, files).collect()))
    assert got == want
    days = {(p, c): d for _, p, c, d in got}
    assert days[("North", "Aland")] is None
    assert days[("Unknown", "Borea")] == dt.date(2020, 6, 1)
    assert days[("Unknown", "Corvia")] == dt.date(2020, 6, 2)
    assert days[("South", "Aland")] is None and days[("Unknown", "Fenn")] is None
    assert ("Unknown", "Elba") not in days and ("Unknown", "Dorne") not in days
    ids = {(p, c): i for i, p, c, _ in got}
    assert ids[("Unknown", "Borea")] == 41 and min(ids[("Unknown", "Corvia")], ids[("South", "Aland")]) > 41
    assert sorted(map(tuple, L.loaded_rows(one).collect())) == sorted(map(tuple, L.loaded_rows(seq).collect()))
    ledger = {r["source_file"]: (r["status"], r["facts_appended"]) for r in one.file_ledger().collect()}
    assert ledger["p/d_20200603.csv"] == ("rejected", 0) and ledger["p/a_20200601.csv"] == ("loaded", 2)
