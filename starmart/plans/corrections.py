"""Corrections of a stored star: days loaded anew, files taken back, and variants of one place merged.

A correction rewrites only the fact batches that hold facts it changes. The
stored sums tell which these are. New members are published before the facts
that use them, and all replaced facts at once, so readers move from the old star
to the corrected one in a single step.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schema as S
from starmart.operators.clean import CLEAN_FEED_SQL
from starmart.operators.dimensions import lookup_keys, new_date_members, new_location_members
from starmart.operators.star import Star, resum
from starmart.plans.load import GIVEN_ROWS_SQL, NEW_ROWS_SQL, summary_sql
from starmart.session import new_run_id
from starmart.sources.warehouse import BATCH_SCHEMAS, DIMENSIONS, FACT_BATCH_SCHEMA, FACTS, REPLACED, Warehouse

def batches_with(wh: Warehouse, keys: DataFrame, key: str) -> list[str]:
    """The fact batches that hold a fact with one of ``keys``; without stored sums, all of them."""
    if not wh.has_sums():
        return wh.table_ids("observation_fact")
    found = wh.batches("fact_sums").join(keys.select(key), key, "left_semi").select("load_id").distinct()
    return [r["load_id"] for r in found.collect()]  # one row per batch at most


def reload_days(wh: Warehouse, star: Star, clean: DataFrame, from_day: str, to_day: str) -> Star:
    """Replace the facts of the days from ``from_day`` to ``to_day`` by what the clean feed says.

    Facts of other days stay, also those whose date has no member. An empty
    ``wh`` takes in ``star`` first; another is corrected as it is, and only
    the months that the days touch are written again. Running it twice gives
    the same star as running it once.
    """
    if not wh.committed_ids(FACTS):
        wh.adopt(star)
    columns = FACT_BATCH_SCHEMA.fieldNames()
    span = F.lit(from_day).cast("date"), F.lit(to_day).cast("date")
    rows = clean.filter(F.col("last_update").between(*span)).drop("feed_note").persist(StorageLevel.MEMORY_AND_DISK)
    load_id = new_run_id()
    try:
        days = wh.table("date_dim").filter(F.col("full_date").between(*span)).select("date_id")
        wh.write("location_dim", new_location_members(rows, wh.table("location_dim")), load_id)
        wh.write("date_dim", new_date_members(rows, wh.table("date_dim")), load_id)
        wh.commit(load_id, DIMENSIONS)
        old = batches_with(wh, days, "date_id")
        kept = wh.batches("observation_fact").filter(F.col("load_id").isin(old)).join(days, "date_id", "left_anti")
        added = lookup_keys(rows, wh.table("location_dim"), wh.table("date_dim"))
        wh.replace_facts(kept.select(*columns).unionByName(added.select(*columns)), old, load_id)
    finally:
        rows.unpersist()
    return wh.star()


def withdraw_files(wh: Warehouse, files: DataFrame) -> None:
    """Take the files named in ``files.source_file`` back out, so that later loads accept them again.

    Exactly the facts, ledger rows and quarantined lines that these files
    brought go, all at once. Members stay, and so do equal facts of other files.
    Names that no load has taken in are ignored. Only batches with a row of
    the files are written again.
    """
    names = wh.file_ledger().join(files.select("source_file"), "source_file", "left_semi").select("source_file").distinct()
    old = {name: [r["load_id"] for r in wh.batches(name).join(names, "source_file", "left_semi")
                  .select("load_id").distinct().collect()]  # one row per batch at most
           for name in ("file_ledger", "quarantine", "observation_fact")}
    if not old["file_ledger"]:
        return

    def kept(name: str) -> DataFrame:
        rows = wh.batches(name).filter(F.col("load_id").isin(old[name])).join(names, "source_file", "left_anti")
        return rows.select(*BATCH_SCHEMAS[name].fieldNames())

    load_id = new_run_id()
    for name in ("file_ledger", "quarantine"):
        wh.write(name, kept(name), load_id)
    wh.replace_facts(kept("observation_fact"), old["observation_fact"], load_id, more=[
        (load_id, FACTS, None, None), *wh.sums_marker([load_id]),
        *((i, f"{REPLACED} {name}", None, None) for name in ("file_ledger", "quarantine") for i in old[name])])


@F.pandas_udf(T.StringType())
def plain_text(texts: pd.Series) -> pd.Series:
    """Text composed (NFC), in lower case and without outer spaces. Spark has no function that composes."""
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t).lower().strip(" "))


def merge_place_variants(wh: Warehouse) -> DataFrame:
    """Merge members that differ in case, outer spaces or Unicode form alone; one row per member left.

    The smallest id stays, with its province text. Alike countries all take the
    spelling that most members had. Only fact batches with a fact of a merged
    member are written again; facts without a member stay as they are.
    """
    alike = ["_province", "_country"]
    members = wh.table("location_dim").select("*", plain_text("province_state").alias("_province"),
                                              plain_text("country_region").alias("_country"))
    spelling = (members.groupBy("_country", "country_region").agg(F.count("*").alias("n"))
                .groupBy("_country").agg(F.min(F.struct(-F.col("n"), "country_region")).alias("s"))
                .select("_country", "s.country_region"))
    merged = (members.groupBy(*alike)
              .agg(F.min(F.struct("location_id", "province_state")).alias("first"), F.count("*").alias("members_merged"))
              .join(spelling, "_country")
              .select(*alike, "first.location_id", "first.province_state", "country_region", "members_merged"))
    moved = members.select("location_id", *alike).join(
        merged.select(*alike, F.col("location_id").alias("_kept_id")), alike).where("location_id <> _kept_id")
    old = batches_with(wh, moved, "location_id")
    facts = (wh.batches("observation_fact").filter(F.col("load_id").isin(old))
             .join(moved.select("location_id", "_kept_id"), "location_id", "left")
             .withColumn("location_id", F.coalesce("_kept_id", "location_id")))
    load_id, places = new_run_id(), wh.table_ids("location_dim")
    wh.write("location_dim", merged.select(*S.LOCATION_DIM_SCHEMA.fieldNames()), load_id)
    wh.replace_facts(facts.select(*FACT_BATCH_SCHEMA.fieldNames()), old, load_id, more=[
        (load_id, DIMENSIONS, None, None), *((i, f"{REPLACED} location_dim", None, None) for i in places)])
    sums = resum(wh.batches("fact_sums"), ["location_id"])
    return merged.join(sums, "location_id", "left").select(
        "location_id", "province_state", "country_region", "members_merged",
        F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
        *[F.coalesce(m, F.lit(0)).cast(S.SUM_TYPE).alias(m) for m in S.MEASURES])


# Reference SQL (DuckDB) over views named after the feed and star tables.
RELOAD_DAYS_SQL = summary_sql(f"""SELECT * FROM ({GIVEN_ROWS_SQL})
WHERE full_date IS NULL OR full_date NOT BETWEEN DATE '2020-05-01' AND DATE '2020-06-15'
UNION ALL SELECT * FROM ({NEW_ROWS_SQL}) WHERE full_date BETWEEN DATE '2020-05-01' AND DATE '2020-06-15'""")

WITHDRAW_FILES_SQL = summary_sql(f"""{GIVEN_ROWS_SQL}
UNION ALL SELECT province_state, country, last_update, confirmed, deaths, recovered FROM ({CLEAN_FEED_SQL})
WHERE NOT starts_with(source_file, 'northgate/')""")

MERGE_PLACE_VARIANTS_SQL = """WITH m AS (
  SELECT *, trim(lower(nfc_normalize(province_state)), ' ') AS p, trim(lower(nfc_normalize(country_region)), ' ') AS c
  FROM location_dim),
spelling AS (SELECT c, country_region FROM m GROUP BY c, country_region
  QUALIFY row_number() OVER (PARTITION BY c ORDER BY count(*) DESC, country_region) = 1),
g AS (SELECT p, c, min(location_id) AS location_id, arg_min(province_state, location_id) AS province_state,
  count(*) AS members_merged FROM m GROUP BY p, c)
SELECT g.location_id, g.province_state, s.country_region, g.members_merged, count(f.location_id) AS fact_rows,
  CAST(coalesce(sum(f.confirmed), 0) AS DECIMAL(28,4)) AS confirmed,
  CAST(coalesce(sum(f.deaths), 0) AS DECIMAL(28,4)) AS deaths,
  CAST(coalesce(sum(f.recovered), 0) AS DECIMAL(28,4)) AS recovered
FROM g JOIN spelling s ON s.c = g.c JOIN m ON m.p = g.p AND m.c = g.c
LEFT JOIN observation_fact f ON f.location_id = m.location_id
GROUP BY g.location_id, g.province_state, s.country_region, g.members_merged"""


# All facts after daily loads, the reloaded span and the merge of places.
REPORT_SUMS_SQL = f"""WITH places AS (SELECT province_state, country_region FROM location_dim
  UNION SELECT province_state, country_region FROM ({NEW_ROWS_SQL})),
spelling AS (SELECT trim(lower(nfc_normalize(country_region)), ' ') AS c, country_region FROM places GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY c ORDER BY count(*) DESC, country_region) = 1),
facts AS (SELECT * FROM ({GIVEN_ROWS_SQL})
  WHERE full_date IS NULL OR full_date NOT BETWEEN DATE '2020-05-01' AND DATE '2020-06-15'
  UNION ALL SELECT * FROM ({NEW_ROWS_SQL}))
SELECT s.country_region, full_date, count(*) AS fact_rows, CAST(sum(confirmed) AS DECIMAL(28,4)) AS confirmed,
  CAST(sum(deaths) AS DECIMAL(28,4)) AS deaths, CAST(sum(recovered) AS DECIMAL(28,4)) AS recovered
FROM facts f LEFT JOIN spelling s ON s.c = trim(lower(nfc_normalize(f.country_region)), ' ')
GROUP BY s.country_region, full_date"""
