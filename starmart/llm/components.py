"""Connected components of a link table by repeated star contraction.

Each pass links every node to the smallest node around it, first among its
larger and then among its smaller neighbours, until each component is a star
around its smallest node. Passes are stored in the shared folder, so a lost
executor repeats one pass at most. Nothing is gathered per node: the smallest
neighbour is an aggregate combined before the shuffle, and the joins that
bring it back are ones whose hot keys Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or else its smaller) neighbours, and the node itself, to the smallest of them all."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if larger else both.where("b < a")
    low = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = around.where("b > a") if larger else around
    out = moved.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger:
        out = out.unionByName(low.select("a", F.col("low").alias("b")))
    return out.where("a <> b").distinct()


def component_roots(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, root) for every linked node other than its component's smallest node, the root.

    ``links`` has two comparable columns ``a`` and ``b``, in any direction,
    with repeats and self-links allowed; rows with a null end are no links.
    """
    now = stored(spark, links.where("a <> b").select("a", "b"), "links")
    before = None
    while True:
        now = stored(spark, _star(_star(now, larger=True), larger=False), "links")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
