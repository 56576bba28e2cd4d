"""The load job: feed lines into the star, exactly once per file.

One load, for the files of the feed no earlier load committed:

1. clean the feed (copies removed, bad dates dropped, files with non-numeric
   measures rejected) and write the staged feed as header CSV; the rest of the
   load reads the staged copy back, which also cuts the lineage, so a lost
   executor never recomputes the cleaning;
2. quarantine every line left out, with its reason;
3. add new location and date members with keys above the current maximum and
   publish them ('dimensions' commit);
4. resolve both keys of every staged row against the published dimensions and
   append one fact per row, with its source_file and line_number as lineage;
5. record each file's outcome and fact count in the file ledger and publish
   facts, ledger and quarantine together ('facts' commit), with the number of
   valid rows.

A rerun skips files in the ledger, so a file delivered twice, or a load that
is restarted after a stop, never loads a file twice. ``load_in_waves``
loads a fixed sequence of file groups in order, as many in one pass as a bounded
number of lines allows, so a stopped run resumes after its last pass. New members
are numbered group by group, so the star is the same wherever it stopped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schema as S
from starmart.functions import utc_day
from starmart.operators.clean import (
    CLEAN_FEED_SQL,
    REJECTED_FILES_SQL,
    clean_feed,
    file_outcomes,
    quarantine_feed_rows,
)
from starmart.operators.dimensions import date_parts, lookup_keys, new_date_members, new_location_members
from starmart.operators.ranking import number_rows
from starmart.operators.star import Star
from starmart.plans.integrity import reconcile
from starmart.session import new_run_id
from starmart.sources.feed_csv import read_feed_csv
from starmart.sources.staging import read_staged_feed, write_staged_feed
from starmart.sources.warehouse import DIMENSIONS, FACTS, Warehouse

LOADED = "loaded"
REJECTED = "rejected"

LOADED_ROW_COLUMNS = ["source_file", "line_number", "location_id", "date_id", "province_state",
                      "country_region", "full_date", *S.FACT_MEASURES]


CSV_LOAD_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("location_id", T.LongType()),
    T.StructField("date_id", T.LongType()), T.StructField("province_state", T.StringType()),
    T.StructField("country_region", T.StringType()), T.StructField("full_date", T.DateType()),
    *(T.StructField(m, S.MEASURE_TYPE) for m in S.FACT_MEASURES), T.StructField("feed_note", T.StringType())])


@dataclass(frozen=True)
class LoadResult:
    load_id: str
    valid_rows: int


def pending_feed(wh: Warehouse, feed: DataFrame) -> DataFrame:
    """Feed lines of files no committed load holds."""
    done = wh.file_ledger().select("source_file")
    return feed.join(F.broadcast(done), "source_file", "left_anti")


def load_feed(wh: Warehouse, feed: DataFrame, label: str | None = None,
              load_id: str | None = None, turns: DataFrame | None = None) -> LoadResult | None:
    """Load the pending files of ``feed`` into the warehouse; None when nothing is pending.

    With ``turns`` (source_file, turn), new members get the keys that loading the files turn by turn would give.
    """
    pending = pending_feed(wh, feed)
    # One row per file; found once, they serve the clean feed, the quarantine and the ledger.
    files = file_outcomes(pending).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return None if files.isEmpty() else _load_pending(wh, pending, files, label, load_id or new_run_id(), turns)
    finally:
        files.unpersist()


def _load_pending(wh: Warehouse, pending: DataFrame, files: DataFrame, label: str | None,
                  load_id: str, turns: DataFrame | None) -> LoadResult:
    spark = wh.spark
    bad_files = files.filter("bad_measure_rows > 0")
    staged_path = wh.path("staged", load_id)
    write_staged_feed(clean_feed(pending, files), staged_path)
    wh.write("quarantine", quarantine_feed_rows(pending, bad_files), load_id)
    # The staged copy is read once and kept for the passes below; a lost
    # partition is recomputed from the staged files, never from the raw feed.
    staged = read_staged_feed(spark, staged_path).drop("feed_note").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ordered = staged if turns is None else staged.join(F.broadcast(turns), "source_file")
        wh.write("location_dim", new_location_members(ordered, wh.table("location_dim")), load_id)
        wh.write("date_dim", new_date_members(ordered, wh.table("date_dim")), load_id)
        wh.commit(load_id, DIMENSIONS, label=label)

        keyed = lookup_keys(staged, wh.table("location_dim"), wh.table("date_dim"))
        valid = wh.write_counted(
            "observation_fact",
            keyed.select("location_id", "date_id", *S.FACT_MEASURES, "source_file", "line_number"), load_id)
        per_file = staged.groupBy("source_file").agg(F.count(F.lit(1)).alias("facts_appended"))
        ledger = files.join(per_file, "source_file", "left").select(
            "source_file",
            F.when(F.col("bad_measure_rows") > 0, F.lit(REJECTED)).otherwise(F.lit(LOADED)).alias("status"),
            F.coalesce(F.col("facts_appended"), F.lit(0)).cast("long").alias("facts_appended"))
        wh.write("file_ledger", ledger, load_id)
    finally:
        staged.unpersist()
    if wh.base is None:
        wh.sum_up(load_id)
    wh.commit_many([(load_id, FACTS, valid, label), *wh.sums_marker([load_id])])
    return LoadResult(load_id, valid)


def load_csv_files(wh: Warehouse, root: str) -> DataFrame:
    """Load the CSV files below ``root`` that no earlier load holds; one row per appended fact, with its note.

    The files are parsed once, into a landed copy that the load's passes read.
    Afterwards the confirmed total of the staged feed is compared with that of
    the appended facts; a difference raises an error. Files without a record
    below their header leave nothing to load and may come again.
    """
    load_id = new_run_id()
    landed = wh.path("landed", load_id)
    pending_feed(wh, read_feed_csv(wh.spark, root)).write.mode("errorifexists").parquet(landed)
    done = load_feed(wh, wh.spark.read.schema(S.FEED_ROWS_SCHEMA).parquet(landed), load_id=load_id)
    if done is None:
        return wh.spark.createDataFrame([], CSV_LOAD_SCHEMA)
    staged = read_staged_feed(wh.spark, wh.path("staged", load_id))
    check = reconcile(staged, wh.batch("observation_fact", load_id), ["confirmed"]).first()
    if not check["ok"]:
        raise ValueError(f"load {load_id}: confirmed is {check['source_total']} in the files, {check['warehouse_total']} in the star")
    rows = loaded_rows(wh, wh.spark.createDataFrame([(load_id,)], "load_id string"))
    return (rows.join(staged.select("source_file", "line_number", "feed_note"), ["source_file", "line_number"])
            .select(*CSV_LOAD_SCHEMA.fieldNames()))


def loaded_rows(wh: Warehouse, load_ids: DataFrame | None = None) -> DataFrame:
    """Facts appended by committed loads, with their natural keys and lineage."""
    facts = wh.batches("observation_fact")
    if load_ids is not None:
        facts = facts.join(F.broadcast(load_ids), "load_id", "left_semi")
    loc = wh.table("location_dim")
    dates = wh.table("date_dim").select("date_id", "full_date")
    return (facts.join(loc, "location_id", "left").join(dates, "date_id", "left")
            .select(*LOADED_ROW_COLUMNS))


def file_order(feed: DataFrame, files: DataFrame | None) -> DataFrame:
    """Feed files in delivery order: earliest delivered_at, then name; unlisted files last."""
    names = feed.select("source_file").distinct()
    if files is None:
        return names.withColumn("first_delivered_at", F.lit(None).cast("timestamp"))
    first = files.groupBy("source_file").agg(F.min("delivered_at").alias("first_delivered_at"))
    return names.join(first, "source_file", "left")


def load_in_waves(wh: Warehouse, feed: DataFrame, files: DataFrame | None = None, files_per_wave: int = 1,
                  stop_after: int | None = None, lines_per_pass: int = 50_000_000) -> int:
    """Load the feed as a fixed sequence of file groups, each committed whole.

    Groups are consecutive runs of ``files_per_wave`` files in delivery order,
    fixed by the whole feed, so a restarted run forms the same groups and skips
    the committed ones. Groups that follow each other are loaded and committed
    together, up to ``lines_per_pass`` lines, since each pass has fixed costs.
    ``stop_after`` ends the run after that many groups, as an interruption
    would. Returns the number of groups committed by this run.
    """
    order = number_rows(file_order(feed, files),
                        [F.col("first_delivered_at").asc_nulls_last(), F.col("source_file").asc()], "_n")
    waves = order.select("source_file", ((F.col("_n") - 1) / files_per_wave).cast("long").alias("turn"))
    lines = pending_feed(wh, feed).groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
    todo = sorted(tuple(r) for r in waves.join(lines, "source_file").groupBy("turn").agg(F.sum("lines")).collect())
    todo = todo[:stop_after]
    passes, size = [], 0
    for turn, count in todo:
        if not passes or size + count > lines_per_pass:
            passes.append([turn, turn])
            size = 0
        passes[-1][1] = turn
        size += count
    for first, last in passes:
        turns = waves.filter(F.col("turn").between(first, last))
        load_feed(wh, feed.join(F.broadcast(turns.select("source_file")), "source_file", "left_semi"),
                  label=f"wave-{first}" if first == last else f"wave-{first} to {last}", turns=turns)
    return len(todo)


def _day_groups(feed: DataFrame, files: DataFrame) -> tuple[DataFrame, list]:
    """Each file's load day (UTC day of its earliest delivery); unlisted files form a last group."""
    names = feed.select("source_file").unionByName(files.select("source_file"))  # files without lines count too
    order = file_order(names, files).withColumn("day", utc_day("first_delivered_at"))
    days = [r["day"] for r in order.select("day").distinct().collect()]
    days = sorted(d for d in days if d is not None) + ([None] if None in days else [])
    return order.select("source_file", "day"), days


def _label(day) -> str:
    return day.isoformat() if day is not None else "unlisted"


def _first_load_days(wh: Warehouse) -> DataFrame:
    labels = wh.committed(DIMENSIONS).select(
        "load_id", F.when(F.col("label") != "unlisted", F.to_date("label")).alias("first_load_day"))
    members = wh.table_with_load("location_dim")
    return (members.join(labels, "load_id", "left")
            .select("location_id", "province_state", "country_region", "first_load_day"))


def replay_in_sequence(wh: Warehouse, feed: DataFrame, files: DataFrame) -> DataFrame:
    """The daily replay as one load per day, each run after the previous one."""
    groups, days = _day_groups(feed, files)
    for day in days:
        names = groups.filter(F.col("day") == F.lit(day) if day is not None else F.col("day").isNull())
        load_feed(wh, feed.join(names.select("source_file"), "source_file", "left_semi"), label=_label(day))
    return _first_load_days(wh)


def replay_daily_loads(wh: Warehouse, feed: DataFrame, files: DataFrame) -> DataFrame:
    """Load the feed as daily loads in delivery order; members with the day that added them.

    Files are grouped by the UTC day of their earliest delivery; unlisted files
    form a last group. Loading the groups one after another gives each new
    member the first day whose clean rows hold it, and keys above every key
    present before that day, numbered in natural-key order. That outcome is
    computed here in one pass: new members are numbered by (first day, natural
    key) after the current maximum. Each day's new members, facts, file ledger
    and quarantine are then written as that day's own batch, the days'
    dimensions are published before any of their facts, and the result equals
    ``replay_in_sequence``. first_load_day is null for members that existed before.
    """
    spark = wh.spark
    groups, days = _day_groups(feed, files)
    if not days:
        return _first_load_days(wh)
    run = new_run_id()
    day_ids = spark.createDataFrame(
        [(i, d, f"{run}-{i:05d}", _label(d)) for i, d in enumerate(days)],
        "grp int, day date, load_id string, label string")
    file_groups = groups.join(day_ids, groups["day"].eqNullSafe(day_ids["day"])).select(
        "source_file", "grp", "load_id")
    pending = pending_feed(wh, feed).join(file_groups, "source_file")
    if wh.committed_ids(FACTS) and pending.isEmpty():
        return _first_load_days(wh)
    outcomes = file_outcomes(pending).persist(StorageLevel.MEMORY_AND_DISK)
    bad_files = outcomes.filter("bad_measure_rows > 0")
    staged_path = wh.path("staged", run)
    clean = clean_feed(pending.drop("grp", "load_id"), outcomes).join(file_groups, "source_file")
    clean.write.mode("errorifexists").parquet(staged_path)
    staged = spark.read.parquet(staged_path)

    def first_seen(candidates: DataFrame, keys, dim_df: DataFrame) -> DataFrame:
        firsts = candidates.groupBy(*keys).agg(F.min("grp").alias("grp"))
        return firsts.join(dim_df.select(*keys), list(keys), "left_anti")

    loc_now = wh.table("location_dim")
    new_loc = first_seen(staged.select("province_state", F.col("country").alias("country_region"), "grp"),
                         ["province_state", "country_region"], loc_now)
    top_loc = loc_now.select(F.coalesce(F.max("location_id"), F.lit(0)).cast("long")).scalar()
    new_loc = number_rows(new_loc, [F.col("grp").asc(), F.col("country_region").asc(),
                                    F.col("province_state").asc()], "_seq")
    new_loc = new_loc.select((top_loc + F.col("_seq")).cast("long").alias("location_id"),
                             "province_state", "country_region", "grp")

    date_now = wh.table("date_dim")
    new_dates = first_seen(staged.select(F.col("last_update").alias("full_date"), "grp"), ["full_date"], date_now)
    top_date = date_now.select(F.coalesce(F.max("date_id"), F.lit(0)).cast("long")).scalar()
    new_dates = number_rows(date_parts(new_dates), [F.col("grp").asc(), F.col("full_date").asc()], "_seq")
    new_dates = new_dates.select((top_date + F.col("_seq")).cast("long").alias("date_id"),
                                 "full_date", "day", "month", "year", "quarter", "grp")

    def write_by_day(name: str, df: DataFrame) -> None:
        (df.join(F.broadcast(day_ids.select("grp", "load_id")), "grp").drop("grp")
         .write.mode("append").partitionBy("load_id").parquet(wh.path(name)))

    write_by_day("location_dim", new_loc)
    write_by_day("date_dim", new_dates)
    wh.commit_many([(r["load_id"], DIMENSIONS, None, r["label"]) for r in day_ids.collect()])

    keyed = lookup_keys(staged, wh.table("location_dim"), wh.table("date_dim"))
    write_by_day("observation_fact",
                 keyed.select("location_id", "date_id", *S.FACT_MEASURES, "source_file", "line_number", "grp"))
    write_by_day("quarantine", quarantine_feed_rows(pending, bad_files).join(
        file_groups.select("source_file", "grp"), "source_file"))
    facts = spark.read.parquet(wh.path("observation_fact")).join(
        F.broadcast(day_ids.select("load_id")), "load_id", "left_semi")
    per_file = facts.groupBy("source_file").agg(F.count(F.lit(1)).alias("facts_appended"))
    bad = bad_files.select("source_file", F.lit(True).alias("_rejected"))
    ledger = (outcomes.select("source_file").join(file_groups.select("source_file", "grp"), "source_file")
              .join(per_file, "source_file", "left").join(bad, "source_file", "left")
              .select("source_file", "grp",
                      F.when(F.col("_rejected"), F.lit(REJECTED)).otherwise(F.lit(LOADED)).alias("status"),
                      F.coalesce(F.col("facts_appended"), F.lit(0)).cast("long").alias("facts_appended")))
    write_by_day("file_ledger", ledger)
    outcomes.unpersist()
    counts = wh.sum_up(run)
    loads = day_ids.collect()
    wh.commit_many([*((r["load_id"], FACTS, counts.get(r["load_id"], 0), r["label"]) for r in loads),
                    *wh.sums_marker([r["load_id"] for r in loads])])
    return _first_load_days(wh)


def load_audit(wh: Warehouse) -> DataFrame:
    """What each daily load added: facts, new members and rejected files; also loads that added nothing."""
    rejected = wh.file_ledger().filter(F.col("status") == REJECTED)
    added = {"facts_added": wh.batches("observation_fact"), "new_locations": wh.batches("location_dim"),
             "new_dates": wh.batches("date_dim"), "rejected_files": rejected}
    out = wh.committed(FACTS)
    for name, rows in added.items():
        out = out.join(rows.groupBy("load_id").agg(F.count(F.lit(1)).alias(name)), "load_id", "left")
    day = F.when(F.col("label") != "unlisted", F.to_date("label"))
    return out.select(day.alias("load_day"), *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in added])


def refresh_warehouse(wh: Warehouse, given: Star, feed: DataFrame) -> None:
    """Load the feed into a lasting warehouse, which starts as the ``given`` star, and check the totals.

    A refresh that was stopped, or is run again, loads no file twice.
    """
    if not wh.committed_ids(FACTS):
        wh.adopt(given)
    load_feed(wh, feed)
    loaded = wh.batches("observation_fact").join(F.broadcast(feed.select("source_file").distinct()), "source_file", "left_semi")
    wrong = reconcile(clean_feed(feed, notes=False), loaded).filter(~F.col("ok")).collect()  # a row per measure at most
    if wrong:
        raise ValueError(f"the loaded totals differ from the feed's: {wrong}")


def fresh_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """A warehouse with empty star tables, for a first load into a fresh warehouse."""
    return Warehouse(spark, root, base=None)


# Reference SQL (DuckDB): load results that do not depend on the keys chosen.
def summary_sql(rows_sql: str) -> str:
    return (f"SELECT province_state, country_region, full_date, CAST(count(*) AS BIGINT) AS fact_rows, "
            f"CAST(SUM(confirmed) AS DECIMAL(28,4)) AS confirmed, CAST(SUM(deaths) AS DECIMAL(28,4)) AS deaths, "
            f"CAST(SUM(recovered) AS DECIMAL(28,4)) AS recovered FROM ({rows_sql}) "
            f"GROUP BY province_state, country_region, full_date")


NEW_ROWS_SQL = (f"SELECT province_state, country AS country_region, last_update AS full_date, confirmed, deaths, "
                f"recovered FROM ({CLEAN_FEED_SQL})")
GIVEN_ROWS_SQL = """SELECT l.province_state, l.country_region, d.full_date, f.confirmed, f.deaths, f.recovered
FROM observation_fact f LEFT JOIN location_dim l ON f.location_id = l.location_id
LEFT JOIN date_dim d ON f.date_id = d.date_id"""

INITIAL_LOAD_SQL = summary_sql(NEW_ROWS_SQL)
LOAD_STAR_BATCH_SQL = summary_sql(f"{GIVEN_ROWS_SQL} UNION ALL {NEW_ROWS_SQL}")

DAILY_CONFIRMED_AFTER_LOAD_SQL = f"""SELECT full_date, CAST(SUM(confirmed) AS DECIMAL(28,4)) AS total_confirmed FROM (
  SELECT d.full_date, f.confirmed FROM observation_fact f JOIN date_dim d ON f.date_id = d.date_id
  UNION ALL SELECT last_update, confirmed FROM ({CLEAN_FEED_SQL})) GROUP BY full_date"""

TOP_CONFIRMED_AFTER_LOAD_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY total_confirmed DESC, country_region) AS INTEGER) AS rank,
  country_region, total_confirmed FROM (
  SELECT country_region, CAST(SUM(confirmed) AS DECIMAL(28,4)) AS total_confirmed FROM (
    SELECT l.country_region, f.confirmed FROM observation_fact f JOIN location_dim l ON f.location_id = l.location_id
    UNION ALL SELECT country, confirmed FROM ({CLEAN_FEED_SQL})) GROUP BY country_region) QUALIFY rank <= 10"""

LOAD_AUDIT_SQL = f"""WITH listed AS (SELECT source_file, CAST(min(delivered_at) AS DATE) AS day FROM feed_files GROUP BY source_file),
files AS (SELECT source_file, day, day AS turn FROM listed UNION ALL
  SELECT DISTINCT source_file, CAST(NULL AS DATE), DATE '9999-12-31' FROM feed_rows
  WHERE source_file NOT IN (SELECT source_file FROM listed)),
c AS (SELECT c.*, f.turn FROM ({CLEAN_FEED_SQL}) c JOIN files f ON f.source_file = c.source_file),
places AS (SELECT min(turn) AS turn FROM c WHERE NOT EXISTS (SELECT 1 FROM location_dim l
  WHERE l.province_state = c.province_state AND l.country_region = c.country) GROUP BY province_state, country),
dates AS (SELECT min(turn) AS turn FROM c WHERE last_update NOT IN (SELECT full_date FROM date_dim) GROUP BY last_update),
bad AS (SELECT turn FROM files WHERE source_file IN ({REJECTED_FILES_SQL}))
SELECT day AS load_day, (SELECT count(*) FROM c WHERE c.turn = l.turn) AS facts_added,
  (SELECT count(*) FROM places p WHERE p.turn = l.turn) AS new_locations,
  (SELECT count(*) FROM dates d WHERE d.turn = l.turn) AS new_dates,
  (SELECT count(*) FROM bad b WHERE b.turn = l.turn) AS rejected_files
FROM (SELECT DISTINCT day, turn FROM files) l"""

RESUME_INTERRUPTED_LOAD_SQL = f"""WITH kept AS (SELECT source_file, count(*) AS n FROM ({CLEAN_FEED_SQL}) GROUP BY source_file)
SELECT f.source_file,
  CASE WHEN f.source_file IN ({REJECTED_FILES_SQL}) THEN 'rejected' ELSE 'loaded' END AS status,
  CAST(coalesce(k.n, 0) AS BIGINT) AS facts_appended
FROM (SELECT DISTINCT source_file FROM feed_rows) f LEFT JOIN kept k ON f.source_file = k.source_file"""
