"""Estimates within their bounds of the exact figures, and the figures that a web page and saved reports hold."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from starmart import jobs
from starmart.operators.clean import CLEAN_FEED_SQL
from tests.compare import duckdb_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_provinces_and_frequent_countries(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    _, rows = duckdb_rows(folder, f"SELECT country, province_state FROM ({CLEAN_FEED_SQL})")
    places = defaultdict(set)
    for country, province in rows:
        places[country].add(province)
    found = {r["country"]: r["est_locations"] for r in jobs.approx_distinct_locations_by_country(spark, folder).collect()}
    assert found.keys() == places.keys()
    assert all(abs(found[c] - len(p)) <= 0.05 * len(p) for c, p in places.items())

    lines = Counter(country for country, _ in rows)
    found = {r["country"]: r["est_rows"] for r in jobs.approx_heavy_countries(spark, folder).collect()}
    assert {c for c, n in lines.items() if n > 0.02 * len(rows)} <= found.keys()
    assert all(lines[c] >= 0.005 * len(rows) and abs(n - lines[c]) <= 0.005 * len(rows) for c, n in found.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_are_close_in_rank(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    _, rows = duckdb_rows(folder, """SELECT country_region, CAST(confirmed AS DOUBLE) FROM observation_fact
                                     JOIN location_dim USING (location_id) ORDER BY 2""")
    values = defaultdict(list)
    for country, value in rows:
        values[country].append(value)
    found = jobs.approx_confirmed_quantiles_by_country(spark, folder).collect()
    assert {r["country_region"]: r["fact_rows"] for r in found} == {c: len(v) for c, v in values.items()}
    for row in found:
        ordered = [v for v in values[row["country_region"]] if v is not None]
        for share, value in ((0.5, row["p50"]), (0.9, row["p90"])):
            first, last = bisect_left(ordered, value) + 1, bisect_right(ordered, value)
            assert first <= last, "not one of the country's values"
            wanted, slack = share * len(ordered), 0.01 * len(ordered) + 1
            assert first <= wanted + slack and last >= wanted - slack
