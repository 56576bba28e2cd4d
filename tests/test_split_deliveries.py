"""Deliveries in several parts: late, repeated and empty parts, and a loader that starts anew."""

import pytest

from starmart.operators.star import empty_star
from starmart.plans.load import loaded_rows
from starmart.sources.warehouse import Warehouse
from starmart.streaming.split_deliveries import PART_ROWS_SCHEMA, SplitDeliveryLoader


@pytest.fixture
def part(spark):
    """part(name, number, lines): the made-up rows of one part of a delivery of three."""
    def make(name, number, *lines):
        rows = [(name, line, "06/01/2020", "North", "Land", count, "0", "0", None, number, 3) for line, count in lines]
        return spark.createDataFrame([(name, *[None] * 8, number, 3), *rows], PART_ROWS_SCHEMA)
    return make


def test_whole_and_once(spark, part, tmp_path):
    root, epoch = str(tmp_path / "star"), iter(range(20))

    def arrive(*parts):  # a loader of its own for each micro-batch, as after a restart
        batch = parts[0]
        for more in parts[1:]:
            batch = batch.unionByName(more)
        loader = SplitDeliveryLoader(Warehouse(spark, root, base=empty_star(spark)))
        loader(batch, next(epoch))
        return {r["source_file"]: tuple(r)[1:] for r in loader.deliveries().collect()}

    third = part("a", 2, (4, "40"), (5, "50"))
    assert arrive(third, part("b", 0, (2, "1"))) == {"a": ("incomplete", 2, 0), "b": ("incomplete", 1, 0)}
    assert arrive(part("a", 0, (2, "20")), third)["a"] == ("incomplete", 3, 0)
    assert arrive(part("a", 1), part("b", 1, (3, "oops")))["a"] == ("loaded", 3, 3)  # an empty part completes it
    assert arrive(part("a", 1), part("b", 2)) == {"a": ("loaded", 3, 3), "b": ("rejected", 2, 0)}
    facts = loaded_rows(Warehouse(spark, root, base=empty_star(spark))).collect()
    assert sorted((r["source_file"], r["line_number"], int(r["confirmed"])) for r in facts) == [("a", 2, 20), ("a", 4, 40), ("a", 5, 50)]
