"""Laws of cleaning, loading and reporting, checked on generated feeds.

The generated rows are made up for the tests: a few places with case, blank
and Unicode variants, missing-value tokens, bad dates, occasional non-numeric
measures, and copies of lines as a redelivered file leaves them.
"""

import tempfile
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart import schema as S
from starmart.operators import clean as C
from starmart.plans import load as L
from starmart.plans import reports as R

COUNTRIES = ["Aland", "ALAND", "Aland ", "Côte", unicodedata.normalize("NFD", "Côte"), "", "NA", None]
PROVINCES = ["North", "South", "", "NA", None, "N/A"]
DATES = ["06/01/2020", "6/2/2020", "2020-06-03", "2020-06-03 10:00", "0", None, "2020", "02/30/2020"]
MEASURES = ["0", "1", "25", "-3", "10.75", "", "NA", None]

line = st.tuples(st.sampled_from(DATES), st.sampled_from(PROVINCES), st.sampled_from(COUNTRIES),
                 st.sampled_from(MEASURES), st.sampled_from(MEASURES), st.sampled_from(MEASURES))
files = st.lists(st.tuples(st.lists(line, min_size=1, max_size=8), st.booleans(), st.booleans()),
                 min_size=1, max_size=4)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def build(spark, spec):
    """Feed rows of the generated files: a file may be delivered twice or carry a bad measure."""
    rows = []
    for i, (lines, twice, bad) in enumerate(spec):
        name = f"made_up/file_{i:03d}.csv"
        body = [list(r) for r in lines]
        if bad:
            body[0][3] = "1,234"
        for copy in range(2 if twice else 1):
            rows += [(name, n + 2, *r, None) for n, r in enumerate(body)]
    return spark.createDataFrame(rows, S.FEED_ROWS_SCHEMA)


def warehouse(spark):
    return L.fresh_warehouse(spark, tempfile.mkdtemp(prefix="props-") + "/wh")


@SETTINGS
@given(files)
def test_two_batches_equal_one(spark, spec):
    feed = build(spark, spec)
    names = sorted({r[0] for r in feed.select("source_file").distinct().collect()})
    first = feed.filter(F.col("source_file").isin(names[: len(names) // 2 + 1]))
    rest = feed.filter(~F.col("source_file").isin(names[: len(names) // 2 + 1]))
    one, two = warehouse(spark), warehouse(spark)
    L.load_feed(one, feed)
    L.load_feed(two, first)
    before = {tuple(r) for r in two.table("location_dim").collect()}
    L.load_feed(two, rest)
    after = {tuple(r) for r in two.table("location_dim").collect()}
    assert before <= after
    for report in (R.daily_confirmed, R.top_confirmed, R.deaths_share, R.country_list, R.global_kpis):
        assert sorted(map(tuple, report(one.star()).collect())) == sorted(map(tuple, report(two.star()).collect()))
    nat = ["province_state", "country_region"]
    assert sorted(map(tuple, one.table("location_dim").select(*nat).collect())) == sorted(after_nat(after))


def after_nat(rows):
    return [(p, c) for _, p, c in rows]


@SETTINGS
@given(files)
def test_remainder_completes_the_total(spark, spec):
    wh = warehouse(spark)
    L.load_feed(wh, build(spark, spec))
    star = wh.star()
    shares = R.deaths_share(star).collect()
    total = sum(r["total_deaths"] for r in R.deaths_by_country(star).collect())
    if shares:
        assert sum(r["total_deaths"] for r in shares) == total
        assert [r["rank"] for r in sorted(shares, key=lambda r: r["rank"])] == list(range(1, len(shares) + 1))


@SETTINGS
@given(files, st.integers(1, 5))
def test_partitioning_changes_nothing(spark, spec, parts):
    feed = build(spark, spec)
    a = sorted(map(tuple, C.clean_feed(feed).collect()))
    b = sorted(map(tuple, C.clean_feed(feed.repartition(parts)).collect()))
    assert a == b
