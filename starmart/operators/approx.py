"""Approximate per-country statistics with mergeable sketches.

Each sketch is a Spark aggregate with partial aggregation: every task builds a
small sketch of its rows and only sketches are merged, so the cost does not
depend on how skewed the countries are.

- distinct provinces: HyperLogLog++ (``approx_count_distinct``) with a 1%
  relative standard deviation, well inside a 5% bound;
- quantiles: Greenwald-Khanna summaries (``percentile_approx``) with rank error
  1/accuracy of the group size;
- heavy hitters: a frequent-items sketch (``approx_top_k``) over the whole
  feed in one pass, with the row count from the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.star import Star


def approx_distinct_locations_by_country(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct provinces per exact country of the clean feed."""
    return clean.groupBy("country").agg(
        F.approx_count_distinct("province_state", rsd).cast("double").alias("est_locations"))


def approx_confirmed_quantiles_by_country(star: Star, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of per-fact confirmed counts per country."""
    facts = (star.observation_fact.select("location_id", F.col("confirmed").cast("double").alias("v"))
             .join(star.location_dim.select("location_id", "country_region"), "location_id"))
    q = F.percentile_approx("v", [0.5, 0.9], accuracy)
    return (facts.groupBy("country_region")
            .agg(F.count(F.lit(1)).cast("long").alias("fact_rows"), q.alias("q"))
            .select("country_region", "fact_rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def approx_heavy_countries(clean: DataFrame, min_share: float = 0.01, max_items: int = 10000) -> DataFrame:
    """Countries sending at least ``min_share`` of the clean rows, with estimated row counts.

    At most 1/min_share countries can reach the share, so the sketch keeps that
    many candidates; its count error is a small fraction of the row total.
    """
    k = int(1 / min_share)
    summary = clean.agg(F.count(F.lit(1)).alias("n"),
                        F.expr(f"approx_top_k(country, {k}, {max_items})").alias("top"))
    return (summary.select("n", F.explode("top").alias("t"))
            .select(F.col("t.item").alias("country"), F.col("t.count").cast("long").alias("est_rows"), "n")
            .filter(F.col("est_rows") >= F.col("n") * F.lit(min_share))
            .drop("n"))
