"""The read slices of a database table cover every key value, and null, exactly once."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.sources.jdbc import slice_predicates


@pytest.fixture(scope="module")
def ids(spark):
    values = [None, -(2 ** 62), -1, 0, 1, 5, 99, 100, 101, 396, 397, 10 ** 12, 2 ** 62]
    return spark.createDataFrame([(v,) for v in values], "location_id bigint")


@pytest.mark.parametrize("slices", [1, 2, 3, 7, 50, 1000])
def test_every_row_matches_exactly_one_slice(ids, slices):
    preds = slice_predicates("location_id", 1, 396, slices)
    matched = sum(ids.filter(p).count() for p in preds)
    assert matched == ids.count()


@settings(max_examples=50, deadline=None)
@given(st.integers(-10 ** 6, 10 ** 6), st.integers(0, 10 ** 6), st.integers(1, 64),
       st.lists(st.integers(-10 ** 7, 10 ** 7), max_size=30))
def test_slices_partition_any_range(lower, width, slices, values):
    preds = slice_predicates("k", lower, lower + width, slices)

    def holds(pred, v):
        env = {"k": v}
        expr = pred.replace("AND", "and").replace(" IS NULL", " is None")
        return bool(eval(expr, {}, env))
    for v in values:
        assert sum(holds(p, v) for p in preds[:-1]) == 1
