"""The star (location and date dimensions, observation facts) and its shared aggregates.

Reports sum facts per surrogate key first. That aggregate runs map-side on
every task, so what crosses the network is one row per key and task however
skewed the facts are (one location may hold a large share of them). Only then
is it joined to the dimension, a table of places or days, and summed again by
the dimension attribute. Inner-join semantics are kept: a fact whose key has no
member drops out, exactly as in a plain fact-to-dimension join.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schema as S


@dataclass(frozen=True)
class Star:
    location_dim: DataFrame
    date_dim: DataFrame
    observation_fact: DataFrame
    # Optional per-key fact sums shared by several reports of one run.
    location_sums: DataFrame | None = None
    date_sums: DataFrame | None = None
    pair_sums: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_shared_sums(self) -> "Star":
        """A copy whose per-location and per-date fact sums come from one scan and are kept.

        The facts are summed once per (location, date) pair; the per-location and
        per-date sums are derived from that small table, so a dashboard run
        reads the fact table once whatever the number of reports. A stored star
        that brings these sums along is not read at all.
        """
        pairs = self.pair_sums if self.pair_sums is not None else facts_by(self.observation_fact, ["location_id", "date_id"])
        pairs = pairs.persist(StorageLevel.MEMORY_AND_DISK)
        loc = resum(pairs, ["location_id"], sum_type=S.WIDE_SUM_TYPE).persist(StorageLevel.MEMORY_AND_DISK)
        dates = resum(pairs, ["date_id"], sum_type=S.WIDE_SUM_TYPE).persist(StorageLevel.MEMORY_AND_DISK)
        return replace(self, location_sums=loc, date_sums=dates, pair_sums=pairs)

    def release(self) -> None:
        for df in (self.location_sums, self.date_sums, self.pair_sums):
            if df is not None:
                df.unpersist()

    def register(self) -> None:
        """Make the three tables queryable by name in SQL."""
        for name in S.STAR_SCHEMAS:
            self.table(name).createOrReplaceTempView(name)


def read_star(spark: SparkSession, folder: str) -> Star:
    """The star stored as one Parquet table per name below ``folder``."""
    def load(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{name}.parquet")
    return Star(load("location_dim"), load("date_dim"), load("observation_fact"))


def empty_star(spark: SparkSession) -> Star:
    return Star(*[spark.createDataFrame([], S.STAR_SCHEMAS[n]) for n in S.STAR_SCHEMAS])


def _sums(measures, alias_rows: bool = True):
    out = [F.count(F.lit(1)).alias("fact_rows")] if alias_rows else []
    return out + [F.sum(m).alias(m) for m in measures]


def facts_by(fact: DataFrame, keys, measures=S.MEASURES) -> DataFrame:
    """Fact count and measure sums per key (map-side combined)."""
    return fact.groupBy(*keys).agg(*_sums(measures))


def resum(df: DataFrame, keys, measures=S.MEASURES, sum_type=S.SUM_TYPE) -> DataFrame:
    """Re-aggregate pre-summed rows by ``keys``, keeping the report's sum type."""
    return df.groupBy(*keys).agg(
        F.sum("fact_rows").cast("long").alias("fact_rows"),
        *[F.sum(m).cast(sum_type).alias(m) for m in measures])


def totals_by_location_attrs(star: Star, attrs, measures=S.MEASURES) -> DataFrame:
    """Fact sums per location attribute(s), facts without a location member dropped."""
    pre = star.location_sums if star.location_sums is not None else facts_by(
        star.observation_fact, ["location_id"], measures)
    dim = star.location_dim.select("location_id", *attrs)
    return resum(pre.join(dim, "location_id"), attrs, measures)


def totals_by_date_attrs(star: Star, attrs, measures=S.MEASURES) -> DataFrame:
    """Fact sums per date attribute(s), facts without a date member dropped."""
    pre = star.date_sums if star.date_sums is not None else facts_by(
        star.observation_fact, ["date_id"], measures)
    dim = star.date_dim.select("date_id", *attrs)
    return resum(pre.join(dim, "date_id"), attrs, measures)


def totals_by_both(star: Star, location_attrs, date_attrs, measures=S.MEASURES) -> DataFrame:
    """Fact sums per location and date attributes; facts need both members."""
    pre = star.pair_sums if star.pair_sums is not None else facts_by(
        star.observation_fact, ["location_id", "date_id"], measures)
    joined = (pre.join(star.location_dim.select("location_id", *location_attrs), "location_id")
              .join(star.date_dim.select("date_id", *date_attrs), "date_id"))
    return resum(joined, list(location_attrs) + list(date_attrs), measures)


def country_totals(star: Star, measures=S.MEASURES) -> DataFrame:
    """country_region, fact_rows and measure sums, one row per country with facts."""
    return totals_by_location_attrs(star, ["country_region"], measures)
