"""Reports straight from the feed and its delivery manifest, before anything is loaded.

They preview a batch (daily and per-country totals of the clean rows) and
audit deliveries: redelivered files, files without data lines, lines from
unlisted files, repeated lines within a file and lines observing a day long
before their file's nominal date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schema as S
from starmart.operators.clean import CLEAN_FEED_SQL, LINE_KEY


def feed_daily_confirmed(clean: DataFrame) -> DataFrame:
    """Clean rows and confirmed total per observed day (late lines count on the day they observe)."""
    return clean.groupBy("last_update").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sum("confirmed").cast(S.SUM_TYPE).alias("total_confirmed"))


def feed_country_totals(clean: DataFrame) -> DataFrame:
    """Clean rows and measure sums per exact country ('' for a missing country)."""
    return clean.groupBy("country").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        *[F.sum(m).cast(S.SUM_TYPE).alias(m) for m in S.MEASURES])


def nowcast_daily_confirmed(clean: DataFrame, files: DataFrame, max_delay: int = 31) -> DataFrame:
    """Confirmed per observed day as reported so far, and as expected once late lines have arrived.

    A line's delay is the number of days from the day it observes to its
    file's day, the smallest nominal date. Older days show by how much totals still grow
    from each delay to the next; these factors complete the younger days.
    ``expected`` is null where a factor has no days or nothing to grow from.
    Lines of unlisted files, with a longer delay than ``max_delay``, or of days outside
    the span of file days don't count.

    The feed is summed by day and delay first, so everything after that works
    on at most ``max_delay`` + 1 rows a day.
    """
    file_days = files.groupBy("source_file").agg(F.min("nominal_date").alias("file_day"))
    span = file_days.agg(F.min("file_day").alias("start"), F.max("file_day").alias("end")).first()
    start, end = F.lit(span["start"]).cast("date"), F.lit(span["end"]).cast("date")
    delay = F.greatest(F.datediff("file_day", "last_update"), F.lit(0))
    cells = (clean.join(file_days, "source_file").withColumn("delay", delay)
             .where((F.col("delay") <= max_delay) & F.col("last_update").between(start, end))
             .groupBy("last_update", "delay").agg(F.sum("confirmed").alias("confirmed"))
             .withColumn("age", F.datediff(end, "last_update")))
    steps = F.filter(F.sequence(F.lit(0), F.lit(max_delay)), lambda d: (d > 0) & (d >= F.col("delay")) & (d <= F.col("age")))
    before = F.sum(F.when(F.col("delay") < F.col("step"), F.col("confirmed")))
    factors = (cells.withColumn("step", F.explode(steps)).groupBy("step")
               .agg(F.try_divide(F.sum("confirmed").cast("double"), before.cast("double")).alias("factor")))
    # Each age still grows by the factors of all later steps; it needs every one of them.
    growth = (factors.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("step") - 1)))
              .groupBy("age").agg(F.product("factor").alias("growth"), F.count("factor").alias("known"))
              .where(F.col("known") == max_delay - F.col("age")).select("age", "growth"))
    days = cells.groupBy("last_update", "age").agg(F.sum("confirmed").cast(S.SUM_TYPE).alias("reported"))
    final = F.when(F.col("age") >= max_delay, F.lit(1.0)).otherwise(F.col("growth"))
    return days.join(growth, "age", "left").select(
        F.col("last_update").alias("full_date"), "age", "reported", (F.col("reported").cast("double") * final).alias("expected"))


def redelivered_files(files: DataFrame) -> DataFrame:
    """Files with more than one delivery, with first and last delivery times."""
    return (files.groupBy("source_file")
            .agg(F.count(F.lit(1)).cast("long").alias("deliveries"),
                 F.min("delivered_at").alias("first_delivered_at"),
                 F.max("delivered_at").alias("last_delivered_at"))
            .filter(F.col("deliveries") > 1))


def feed_manifest_check(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Files listed without data lines ('header_only') and files with lines but unlisted ('unlisted')."""
    with_lines = feed.groupBy("source_file").agg(F.lit(True).alias("has_lines"))
    listed = files.groupBy("source_file").agg(F.lit(True).alias("listed"))
    both = with_lines.join(listed, "source_file", "full_outer")
    issue = (F.when(F.col("listed") & F.col("has_lines").isNull(), F.lit("header_only"))
             .when(F.col("has_lines") & F.col("listed").isNull(), F.lit("unlisted")))
    return both.select("source_file", issue.alias("issue")).filter(F.col("issue").isNotNull())


def repeated_feed_lines(feed: DataFrame) -> DataFrame:
    """Groups of lines in one file with identical content under different line numbers.

    Content is compared exactly with null equal to null. Copies of one line
    (a redelivered file) share a line number and so do not count twice. Lines
    are dealt out by content first: one shuffle then serves both the distinct
    line numbers and the groups.
    """
    content = ["source_file", *S.FEED_TEXT_COLUMNS]
    return (feed.repartition(*content).groupBy(*content)
            .agg(F.min("line_number").alias("first_line_number"),
                 F.count_distinct("line_number").cast("long").alias("copies"))
            .filter(F.col("copies") > 1)
            .select("source_file", "first_line_number", "copies"))


def first_nominal_dates(files: DataFrame) -> DataFrame:
    """Each listed file's nominal date, taken from its earliest delivery."""
    return files.groupBy("source_file").agg(
        F.min_by("nominal_date", F.struct("delivered_at", "delivery_attempt")).alias("nominal_date"))


def late_feed_rows(clean: DataFrame, files: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Clean rows of listed files observing a day more than ``max_lag_days`` before the nominal date."""
    joined = clean.select(*LINE_KEY, "last_update").join(first_nominal_dates(files), "source_file")
    lag = F.datediff("nominal_date", "last_update")
    return (joined.select(*LINE_KEY, "last_update", "nominal_date", lag.cast("int").alias("lag_days"))
            .filter(F.col("lag_days") > max_lag_days))


# Reference SQL (DuckDB) over views named feed_rows and feed_files.
FEED_DAILY_CONFIRMED_SQL = f"""SELECT last_update, CAST(count(*) AS BIGINT) AS rows,
  CAST(SUM(confirmed) AS DECIMAL(28,4)) AS total_confirmed FROM ({CLEAN_FEED_SQL}) GROUP BY last_update"""

FEED_COUNTRY_TOTALS_SQL = f"""SELECT country, CAST(count(*) AS BIGINT) AS rows,
  CAST(SUM(confirmed) AS DECIMAL(28,4)) AS confirmed, CAST(SUM(deaths) AS DECIMAL(28,4)) AS deaths,
  CAST(SUM(recovered) AS DECIMAL(28,4)) AS recovered FROM ({CLEAN_FEED_SQL}) GROUP BY country"""

REDELIVERED_FILES_SQL = """SELECT source_file, CAST(count(*) AS BIGINT) AS deliveries,
  min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at
FROM feed_files GROUP BY source_file HAVING count(*) > 1"""

FEED_MANIFEST_CHECK_SQL = """SELECT source_file, 'header_only' AS issue FROM (SELECT DISTINCT source_file FROM feed_files)
WHERE source_file NOT IN (SELECT source_file FROM feed_rows)
UNION ALL
SELECT source_file, 'unlisted' FROM (SELECT DISTINCT source_file FROM feed_rows)
WHERE source_file NOT IN (SELECT source_file FROM feed_files)"""

REPEATED_FEED_LINES_SQL = """SELECT source_file, min(line_number) AS first_line_number,
  CAST(count(DISTINCT line_number) AS BIGINT) AS copies
FROM feed_rows
GROUP BY source_file, observation_date, province_state, country_region, confirmed, deaths, recovered, feed_note
HAVING count(DISTINCT line_number) > 1"""

LATE_FEED_ROWS_SQL = f"""WITH nominal AS (
  SELECT source_file, arg_min(nominal_date, delivered_at) AS nominal_date FROM feed_files GROUP BY source_file)
SELECT c.source_file, c.line_number, c.last_update, n.nominal_date,
  CAST(n.nominal_date - c.last_update AS INTEGER) AS lag_days
FROM ({CLEAN_FEED_SQL}) c JOIN nominal n ON c.source_file = n.source_file
WHERE n.nominal_date - c.last_update > 7"""

NOWCAST_DAILY_CONFIRMED_SQL = f"""WITH file_days AS (
  SELECT source_file, min(nominal_date) AS file_day FROM feed_files GROUP BY source_file),
span AS (SELECT min(file_day) AS first_day, max(file_day) AS last_day FROM file_days),
kept AS (SELECT last_update AS t, greatest(0, file_day - last_update) AS delay, last_day - last_update AS age, confirmed
  FROM ({CLEAN_FEED_SQL}) JOIN file_days USING (source_file), span
  WHERE file_day - last_update <= 31 AND last_update BETWEEN first_day AND last_day),
factors AS (SELECT d, CAST(sum(confirmed) FILTER (WHERE delay <= d) AS DOUBLE)
    / nullif(CAST(sum(confirmed) FILTER (WHERE delay <= d - 1) AS DOUBLE), 0) AS factor
  FROM range(1, 32) r(d) LEFT JOIN kept ON age >= d GROUP BY d)
SELECT full_date, age, reported, CAST(reported AS DOUBLE) * CASE WHEN age >= 31 THEN 1 ELSE (
    SELECT CASE WHEN count(factor) = count(*) THEN product(factor) END FROM factors WHERE d > days.age) END AS expected
FROM (SELECT t AS full_date, CAST(age AS INTEGER) AS age, CAST(sum(confirmed) AS DECIMAL(28,4)) AS reported FROM kept GROUP BY t, age) days"""
