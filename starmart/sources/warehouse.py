"""A star kept as Parquet below one folder and published load by load.

Each load writes its rows to ``<root>/<table>/load_id=<id>/`` and then appends
one commit marker row to ``<root>/_commits``. Readers take only batches whose
load has a marker for the table's stage, so a load stopped half way leaves
nothing visible: its files are ignored and a rerun writes a new batch. A
marker is a single small file, so publishing is one atomic file commit.

Stages are published in order: 'dimensions' (new members) before 'facts' (the
fact batch, the per-file ledger, the quarantine and the staged feed). A load
that stops between the two leaves members without facts, never facts without
members.

Facts can also be stored by month, one batch per month of observation, so that
a correction replaces the months it touches and leaves all other files alone.
A warehouse that holds the whole star keeps sums of each fact batch by place and
date beside it. They are published by the same marker as the facts, so they
always agree, and reports read them instead of the facts.

The base star, the tables as earlier loads left them, is read as it is and is
never rewritten; the current table is the base plus the committed batches.
One writer at a time is assumed; that writer keeps the committed load ids it
last read and reads them again after each of its commits.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schema as S
from starmart.operators.star import Star, facts_by, resum
from starmart.session import new_run_id

DIMENSIONS = "dimensions"
FACTS = "facts"
MONTHS = "months"  # marks a batch with the facts of one month
SUMS = "sums"  # marks a fact batch whose sums are stored
REPLACED = "replaced"  # marks a load whose rows a merged batch holds

COMMIT_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])

FILE_LEDGER_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("facts_appended", T.LongType()),
])

# Rows of a fact batch carry the line they came from.
FACT_BATCH_SCHEMA = T.StructType(S.FACT_SCHEMA.fields + [
    T.StructField("source_file", T.StringType()), T.StructField("line_number", T.LongType())])

FACT_SUMS_SCHEMA = T.StructType([
    T.StructField("location_id", T.LongType()), T.StructField("date_id", T.LongType()),
    T.StructField("fact_rows", T.LongType()), *(T.StructField(m, S.SUM_TYPE) for m in S.MEASURES)])

# Which merged star each location member came from.
MEMBER_ORIGINS_SCHEMA = T.StructType([T.StructField("location_id", T.LongType()), T.StructField("star", T.StringType())])

BATCH_SCHEMAS = {
    "location_dim": S.LOCATION_DIM_SCHEMA,
    "date_dim": S.DATE_DIM_SCHEMA,
    "observation_fact": FACT_BATCH_SCHEMA,
    "fact_sums": FACT_SUMS_SCHEMA,
    "file_ledger": FILE_LEDGER_SCHEMA,
    "quarantine": S.QUARANTINE_SCHEMA,
    "member_origins": MEMBER_ORIGINS_SCHEMA,
}

# Stage that publishes each stored table.
TABLE_STAGE = {
    "location_dim": DIMENSIONS,
    "date_dim": DIMENSIONS,
    "member_origins": DIMENSIONS,
    "observation_fact": FACTS,
    "file_ledger": FACTS,
    "quarantine": FACTS,
}


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, base: Star | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        # Committed load ids per stage, as last read; the single writer drops
        # this whenever it commits.
        self._committed: dict[str, list[str]] | None = None

    def path(self, name: str, load_id: str | None = None) -> str:
        p = f"{self.root}/{name}"
        return f"{p}/load_id={load_id}" if load_id else p

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.path("_commits"))
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def committed(self, stage: str) -> DataFrame:
        commits = self.commits()
        replaced = commits.filter(F.col("stage") == REPLACED).select("load_id")
        return (commits.filter(F.col("stage") == stage).select("load_id", "label")
                .join(replaced, "load_id", "left_anti"))

    def committed_ids(self, stage: str) -> list[str]:
        """Loads committed for a stage. The markers, one small row per load and stage, are read once per commit."""
        if self._committed is None:
            found: dict[str, set[str]] = {}
            for row in self.commits().select("load_id", "stage").collect():
                found.setdefault(row["stage"], set()).add(row["load_id"])
            gone = found.get(REPLACED, set())
            self._committed = {name: sorted(ids - gone) for name, ids in found.items()}
        return self._committed.get(stage, [])

    def table_ids(self, name: str) -> list[str]:
        """The committed batches of one stored table that no correction has replaced."""
        ids = set(self.committed_ids(TABLE_STAGE.get(name, FACTS)))
        if name in ("observation_fact", "fact_sums"):
            name = "observation_fact"
            ids.update(self.committed_ids(MONTHS))
        return sorted(ids.difference(self.committed_ids(f"{REPLACED} {name}")))

    def batches(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Committed batches of a stored table, with their load_id.

        The committed load ids are a partition filter, so Spark reads only the
        folders of committed loads; a batch left by a stopped load is skipped.
        """
        schema = schema or BATCH_SCHEMAS[name]
        with_id = T.StructType(schema.fields + [T.StructField("load_id", T.StringType())])
        ids = self.table_ids(name)
        if not ids:
            return self.spark.createDataFrame([], with_id)
        try:
            rows = self.spark.read.schema(with_id).parquet(self.path(name))
        except AnalysisException:
            return self.spark.createDataFrame([], with_id)
        return rows.filter(F.col("load_id").isin(ids))

    def batch(self, name: str, load_id: str) -> DataFrame:
        schema = BATCH_SCHEMAS.get(name)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(self.path(name, load_id))

    def table(self, name: str) -> DataFrame:
        """The current star table: the base rows plus every committed batch."""
        schema = S.STAR_SCHEMAS[name]
        cols = schema.fieldNames()
        added = self.batches(name).select(*cols)
        if self.base is None:
            return added
        return self.base.table(name).select(*cols).unionByName(added)

    def table_with_load(self, name: str) -> DataFrame:
        """The current star table with the load_id that added each row (null for base rows)."""
        cols = S.STAR_SCHEMAS[name].fieldNames()
        added = self.batches(name).select(*cols, "load_id")
        if self.base is None:
            return added
        base = self.base.table(name).select(*cols, F.lit(None).cast("string").alias("load_id"))
        return base.unionByName(added)

    def has_sums(self) -> bool:
        """Whether the stored sums cover all facts."""
        return self.base is None and set(self.table_ids("observation_fact")) <= set(self.committed_ids(SUMS))

    def star(self) -> Star:
        """The current star; with stored sums, if they cover it, which reports then read instead of the facts."""
        star = Star(self.table("location_dim"), self.table("date_dim"), self.table("observation_fact"))
        if not self.has_sums():
            return star
        pairs = resum(self.batches("fact_sums"), ["location_id", "date_id"])
        return replace(star, pair_sums=pairs, location_sums=resum(pairs, ["location_id"], sum_type=S.WIDE_SUM_TYPE),
                       date_sums=resum(pairs, ["date_id"], sum_type=S.WIDE_SUM_TYPE))

    def file_ledger(self) -> DataFrame:
        """Files committed by earlier loads: source_file, status, facts_appended, load_id."""
        return self.batches("file_ledger", FILE_LEDGER_SCHEMA)

    def write(self, name: str, df: DataFrame, load_id: str) -> None:
        df.write.mode("errorifexists").parquet(self.path(name, load_id))

    def write_counted(self, name: str, df: DataFrame, load_id: str) -> int:
        """Write a batch and return its rows, which the writing tasks count; a task that ran twice counts once."""
        written = Observation()
        self.write(name, df.observe(written, F.count(F.lit(1)).alias("rows")), load_id)
        return written.get["rows"]

    def commit(self, load_id: str, stage: str, rows: int | None = None, label: str | None = None) -> None:
        self.commit_many([(load_id, stage, rows, label)])

    def commit_many(self, markers: list[tuple]) -> None:
        """Publish several loads' stage at once: one marker file, one atomic commit."""
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        rows = [(load_id, stage, rows, label, now) for load_id, stage, rows, label in markers]
        self._committed = None
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.path("_commits"))
        self._committed = None

    def write_months(self, facts: DataFrame, date_dim: DataFrame, load_id: str) -> None:
        """Write facts as one batch per month, named ``<load_id>-<month>``; those without a date member form one too.

        Each file holds a range of places, so a reader that asks for few places
        skips the other files by their statistics. The later sort keys spread a
        place that holds much of a month over several files.
        """
        places = ["load_id", "location_id", "date_id", "source_file", "line_number"]
        months = date_dim.select("date_id", F.date_format("full_date", "yyyy-MM").alias("_month"))
        batch = F.concat(F.lit(f"{load_id}-"), F.coalesce("_month", F.lit("undated")))
        for name in set(FACT_BATCH_SCHEMA.fieldNames()).difference(facts.columns):
            facts = facts.withColumn(name, F.lit(None).cast(FACT_BATCH_SCHEMA[name].dataType))
        (facts.join(months, "date_id", "left").select(*FACT_BATCH_SCHEMA.fieldNames(), batch.alias("load_id"))
         .repartitionByRange(*places).sortWithinPartitions(*places)
         .write.mode("append").partitionBy("load_id").parquet(self.path("observation_fact")))

    def sum_up(self, load_id: str) -> dict[str, int]:
        """Facts in each batch just written whose name begins with ``load_id``.

        Their sums by place and date are stored too, unless a base star, which has none, lies below.
        """
        with_id = T.StructType(FACT_BATCH_SCHEMA.fields + [T.StructField("load_id", T.StringType())])
        try:
            facts = self.spark.read.schema(with_id).parquet(self.path("observation_fact"))
        except AnalysisException:  # no fact was ever written
            return {}
        sums = facts.filter(F.col("load_id").startswith(load_id))
        if self.base is None:
            (facts_by(sums, ["load_id", "location_id", "date_id"]).write.mode("append").partitionBy("load_id")
             .parquet(self.path("fact_sums")))
            stored = T.StructType(FACT_SUMS_SCHEMA.fields + [T.StructField("load_id", T.StringType())])
            try:
                sums = self.spark.read.schema(stored).parquet(self.path("fact_sums")).filter(F.col("load_id").startswith(load_id))
            except AnalysisException:
                return {}
            counted = sums.groupBy("load_id").agg(F.sum("fact_rows").alias("n"))
        else:
            counted = sums.groupBy("load_id").agg(F.count(F.lit(1)).alias("n"))
        return {r["load_id"]: r["n"] for r in counted.collect()}  # one row per batch

    def sums_marker(self, load_ids: list[str]) -> list[tuple]:
        """Markers which tell that ``sum_up`` has stored the sums of these batches."""
        return [(load_id, SUMS, None, None) for load_id in load_ids] if self.base is None else []

    def replace_facts(self, facts: DataFrame, old: list[str], load_id: str, more: list[tuple] = ()) -> None:
        """Publish ``facts``, by month, in place of the fact batches ``old``, with ``more`` markers, all at once."""
        self.write_months(facts, self.table("date_dim"), load_id)
        months = self.sum_up(load_id)
        self.commit_many([*((m, MONTHS, n, None) for m, n in months.items()), *self.sums_marker(list(months)),
                          *((i, f"{REPLACED} observation_fact", None, None) for i in old), *more])

    def adopt(self, star: Star) -> None:
        """Store a whole star as the first load of an empty warehouse, published at once."""
        load_id = new_run_id()
        for name in ("location_dim", "date_dim"):
            self.write(name, star.table(name).select(*S.STAR_SCHEMAS[name].fieldNames()), load_id)
        self.write_months(star.observation_fact, star.date_dim, load_id)
        months = self.sum_up(load_id)
        self.commit_many([(load_id, DIMENSIONS, None, None), (load_id, FACTS, None, None), *self.sums_marker([load_id]),
                          *((m, MONTHS, n, None) for m, n in months.items()), *self.sums_marker(list(months))])

    def compact(self, more_tables: dict[str, T.StructType] | None = None) -> None:
        """Merge the batches of all loads into one, so that readers open few large files.

        One marker file brings in the merged batch and takes out the ones it
        replaces. Their files stay for readers that have already begun, and a
        merge stopped earlier changes nothing. ``more_tables`` are the schemas
        of any tables stored here besides the usual ones. The merged batch has
        no label, so what each load added can no longer be told apart.
        """
        old = sorted({*self.committed_ids(DIMENSIONS), *self.committed_ids(FACTS), *self.committed_ids(MONTHS)})
        if len({*self.committed_ids(DIMENSIONS), *self.committed_ids(FACTS)}) < 2:
            return
        merged = new_run_id()
        for name, schema in {**BATCH_SCHEMAS, **(more_tables or {})}.items():
            if name not in ("observation_fact", "fact_sums"):
                self.write(name, self.batches(name, schema).drop("load_id"), merged)
        self.write_months(self.batches("observation_fact").drop("load_id"), self.table("date_dim"), merged)
        months = self.sum_up(merged)
        self.commit_many([(merged, DIMENSIONS, None, None), (merged, FACTS, None, None), *self.sums_marker([merged]),
                          *((m, MONTHS, n, None) for m, n in months.items()), *self.sums_marker(list(months)),
                          *[(load_id, REPLACED, None, None) for load_id in old]])


def publish_star(spark: SparkSession, star: Star, root: str, load_id: str) -> Warehouse:
    """Store a whole star as one committed load: dimensions first, then facts."""
    wh = Warehouse(spark, root)
    for name in ("location_dim", "date_dim"):
        wh.write(name, star.table(name).select(*S.STAR_SCHEMAS[name].fieldNames()), load_id)
    wh.commit(load_id, DIMENSIONS)
    wh.write("observation_fact", star.observation_fact.select(*S.FACT_SCHEMA.fieldNames()), load_id)
    wh.commit(load_id, FACTS)
    return wh


# Reference SQL (DuckDB): the stored fact table reads back as the given one.
WAREHOUSE_ROUNDTRIP_SQL = "SELECT location_id, date_id, confirmed, deaths, recovered, suspected FROM observation_fact"
