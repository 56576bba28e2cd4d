"""Distributed numbering and top-k against a plain sort of the same rows."""

import random

import pytest
from pyspark.sql import functions as F

from starmart.operators.ranking import desc_then_name, number_rows, top_k, top_k_per_group


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    # Made-up figures and names; many ties on the figure, names break them.
    return [(f"c{i:06d}", rng.randint(-50, 50)) for i in range(50_000)]


@pytest.mark.parametrize("partitions", [None, 1, 3, 16])
def test_number_rows_matches_a_plain_sort(spark, rows, partitions):
    df = spark.createDataFrame(rows, "country_region string, v int").repartition(7)
    got = sorted((r["rank"], r["country_region"]) for r in
                 number_rows(df, desc_then_name("v"), partitions=partitions).collect())
    want = [(i + 1, name) for i, (name, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))]
    assert got == want


def test_number_rows_on_empty_input(spark):
    df = spark.createDataFrame([], "country_region string, v int")
    assert number_rows(df, desc_then_name("v")).count() == 0


def test_top_k_and_per_group(spark, rows):
    df = spark.createDataFrame(rows, "country_region string, v int")
    top = [(r["rank"], r["country_region"]) for r in top_k(df, desc_then_name("v"), 10).orderBy("rank").collect()]
    want = [(i + 1, n) for i, (n, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0]))[:10])]
    assert top == want
    grouped = df.withColumn("g", F.pmod(F.col("v"), F.lit(3)))
    per = top_k_per_group(grouped, ["g"], desc_then_name("v"), 2).collect()
    assert len(per) == 6 and {r["rank"] for r in per} == {1, 2}


def test_number_rows_keeps_every_row_with_extra_columns(spark):
    df = spark.range(2_000_000).select((F.col("id") * 7919 % 2_000_003).alias("v"), F.col("id").cast("string").alias("a"), "id")
    got = number_rows(df, [F.col("v")]).agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(got) == (2_000_000, 2_000_000, 1, 2_000_000)
