"""Ordering, numbering and top-k over aggregated report rows.

``number_rows`` gives a gapless 1-based rank over a total order without moving
every row into one task: rows are range-partitioned on the order, sorted within
each partition, and each partition adds the row count of the partitions before
it. Only the per-partition counts (one row per partition) are broadcast, a size
fixed by the partition count. The counts and the rows must come from one range
partitioning, so the tagged rows are checkpointed first.

``top_k`` keeps the first k rows with a distributed take-ordered, then numbers
those k rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir


def desc_then_name(value: str, name: str = "country_region") -> list[Column]:
    """Descending by a figure, ties by name ascending in binary (code point) order."""
    return [F.col(value).desc_nulls_last(), F.col(name).asc_nulls_first()]


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, 3... following ``order``, which must be a total order.

    Without ``partitions``, adaptive execution sizes the range partitioning to
    the data; merged partitions are contiguous ranges, so the order holds.
    """
    spark = df.sparkSession
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ordered = ranged.sortWithinPartitions(*order)
    tagged = (ordered.withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    ensure_checkpoint_dir(spark)
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    out = tagged.join(F.broadcast(offsets), "_part")
    rank = (F.col("_before") + (F.col("_pos") - F.col("_first")) + 1).cast("int")
    return out.withColumn(name, rank).drop("_part", "_pos", "_first", "_before")


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first k rows of ``order`` with a 1-based rank; fewer when there are fewer rows."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    name: str = "rank") -> DataFrame:
    """The first k rows of each group with a 1-based rank inside the group."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).filter(F.col(name) <= k)
