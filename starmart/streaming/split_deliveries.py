"""Deliveries that arrive as several part files, in any order and across restarts.

A part's rows are feed rows with the number of the part and how many the
delivery has. Each part also has one row without a line number, so that an empty
part is known to have arrived. Every micro-batch stores its lines, and then a
short list of the parts they came from. A delivery is loaded, whole and once, as
soon as that list holds all of its parts; until then it waits and loads
nothing. Only the lines of micro-batches with parts of completed deliveries are
read again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schema as S
from starmart.plans.load import LOADED, load_feed
from starmart.session import new_run_id
from starmart.sources.warehouse import Warehouse

INCOMPLETE = "incomplete"

PART_ROWS_SCHEMA = T.StructType(S.FEED_ROWS_SCHEMA.fields + [
    T.StructField("part", T.IntegerType()), T.StructField("parts", T.IntegerType())])
ARRIVALS_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("part", T.IntegerType()),
    T.StructField("parts", T.IntegerType()), T.StructField("received", T.StringType())])


def read_part_stream(spark: SparkSession, landing: str, files_per_trigger: int = 100) -> DataFrame:
    """Rows of the part files landing in the folders below ``landing``."""
    return (spark.readStream.schema(PART_ROWS_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(f"{landing.rstrip('/')}/*"))


class SplitDeliveryLoader:
    """foreachBatch handler: keep arriving parts, and load the deliveries that they complete."""

    def __init__(self, wh: Warehouse):
        self.wh = wh

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        received = new_run_id()
        batch.write.parquet(f"{self.wh.path('part_lines')}/received={received}")
        parts = batch.select("source_file", "part", "parts").distinct().withColumn("received", F.lit(received))
        # One file, written last: lines whose list is missing were stored by a stopped run and don't count.
        parts.coalesce(1).write.mode("append").parquet(self.wh.path("part_arrivals"))
        self.load_complete(label=f"epoch-{epoch_id}")

    def arrivals(self) -> DataFrame:
        try:
            return self.wh.spark.read.schema(ARRIVALS_SCHEMA).parquet(self.wh.path("part_arrivals"))
        except AnalysisException:
            return self.wh.spark.createDataFrame([], ARRIVALS_SCHEMA)

    def lines(self, arrivals: DataFrame) -> DataFrame:
        """The stored lines of every micro-batch named in ``arrivals``; a part that arrived twice gives them twice."""
        received = [r["received"] for r in arrivals.select("received").distinct().collect()]  # one per micro-batch
        stored = T.StructType(PART_ROWS_SCHEMA.fields + [T.StructField("received", T.StringType())])
        if not received:
            return self.wh.spark.createDataFrame([], stored)
        return (self.wh.spark.read.schema(stored).parquet(self.wh.path("part_lines"))
                .filter(F.col("received").isin(received) & F.col("line_number").isNotNull()))

    def load_complete(self, label: str | None = None) -> None:
        """Load every delivery that has all its parts and is not in the file ledger yet."""
        waiting = self.arrivals().join(self.wh.file_ledger().select("source_file"), "source_file", "left_anti")
        complete = (waiting.groupBy("source_file").agg(F.countDistinct("part").alias("n"), F.max("parts").alias("parts"))
                    .filter("n >= parts").select("source_file"))
        ready = waiting.join(complete, "source_file", "left_semi")
        lines = self.lines(ready).join(complete, "source_file", "left_semi")
        load_feed(self.wh, lines.select(*S.FEED_ROWS_SCHEMA.fieldNames()), label=label)

    def deliveries(self) -> DataFrame:
        """One row per delivery: its status, the distinct lines received and the facts appended."""
        arrivals = self.arrivals()
        lines = (self.lines(arrivals).select("source_file", "line_number").distinct()
                 .groupBy("source_file").agg(F.count("*").alias("lines_received")))
        parts = arrivals.groupBy("source_file").agg(F.countDistinct("part").alias("n"), F.max("parts").alias("parts"))
        ledger = self.wh.file_ledger().select("source_file", "status", "facts_appended")
        # A complete delivery without any line has nothing to load and no ledger entry.
        status = F.coalesce("status", F.when(F.col("n") >= F.col("parts"), F.lit(LOADED)).otherwise(F.lit(INCOMPLETE)))
        return (parts.join(lines, "source_file", "left").join(ledger, "source_file", "left")
                .select("source_file", status.alias("status"), F.coalesce("lines_received", F.lit(0)).cast("long").alias("lines_received"),
                        F.coalesce("facts_appended", F.lit(0)).cast("long").alias("facts_appended")))
