"""Cleaning of raw feed lines into staged rows, and the accounting of what is left out.

A raw feed row is one data line of a delivered CSV file, every field as text.
Rows that agree in (source_file, line_number) are copies of one line (a file
delivered twice) and count once. A file with any measure text that is neither
a number nor a missing-value token is rejected whole.

Scale notes: a narrow scan of line numbers and measures first finds the files to
reject and those with copies of a line (one row per file). That list is
broadcast. Only the lines of files with copies are then shuffled to remove them;
all other lines, nearly the whole feed, are parsed where they are read. The
shuffle deals out whole lines, so a file that holds a large share of the
feed still spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import schema as S
from starmart.functions import (
    fill_label,
    is_bad_measure,
    is_null_token,
    measure_value,
    parse_observation_date,
)

LINE_KEY = ["source_file", "line_number"]


def any_bad_measure(measures=S.MEASURES) -> Column:
    out = F.lit(False)
    for m in measures:
        out = out | is_bad_measure(m)
    return out


def date_status(raw: str | Column = "observation_date") -> Column:
    """Why a line's date drops it (sentinel, missing, bad), or null when it parses."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return (F.when(raw == F.lit(S.SENTINEL_DATE), F.lit(S.SENTINEL))
            .when(is_null_token(raw), F.lit(S.MISSING_DATE))
            .when(parse_observation_date(raw).isNull(), F.lit(S.BAD_DATE)))


def rejected_files(feed: DataFrame) -> DataFrame:
    """One row per source_file holding at least one non-numeric measure text."""
    return (feed.filter(any_bad_measure())
            .groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("bad_measure_rows")))


def file_outcomes(feed: DataFrame) -> DataFrame:
    """One row per source_file: its lines that hold a non-numeric measure text, and whether it has copies of any line.

    Each 64 consecutive line numbers are gathered as the bits of one number, so
    about one row per 64 lines is shuffled.
    """
    numbers = (feed.groupBy("source_file", F.floor(F.col("line_number") / 64).alias("_block"))
               .agg(F.count(F.lit(1)).alias("_lines"), F.count(F.when(any_bad_measure(), 1)).alias("_bad"),
                    F.bit_or(F.expr("shiftleft(1L, CAST(pmod(line_number, 64) AS INT))")).alias("_seen")))
    return numbers.groupBy("source_file").agg(
        F.sum("_bad").alias("bad_measure_rows"),
        (F.sum("_lines") > F.sum(F.coalesce(F.bit_count("_seen"), F.lit(0)))).alias("has_copies"))


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per (source_file, line_number): copies of a line are identical in every column."""
    return feed.distinct()


def kept_lines(feed: DataFrame, files: DataFrame) -> DataFrame:
    """The distinct lines of the files that aren't rejected; ``files`` are the feed's ``file_outcomes``."""
    reject = F.col("source_file").isNotNull() & (F.col("bad_measure_rows") > 0)
    special = F.broadcast(files.select(F.col("source_file").alias("_file"), reject.alias("_reject"), "has_copies")
                          .filter("_reject OR has_copies"))
    same = F.col("source_file").eqNullSafe(F.col("_file"))
    copied = feed.join(special.filter("NOT _reject"), same, "left_semi")
    return feed.join(special, same, "left_anti").unionByName(distinct_lines(copied))


def clean_feed(feed: DataFrame, files: DataFrame | None = None, notes: bool = True) -> DataFrame:
    """Staged rows: one per distinct kept line of the feed, typed as the load stores them.

    ``files`` are the feed's ``file_outcomes`` when the caller already has them.
    Without ``notes``, by far the longest column, that text is neither read nor
    shuffled and ``feed_note`` is left out.
    """
    files = files if files is not None else file_outcomes(feed)
    if not notes:
        feed = feed.drop("feed_note")
    lines = (kept_lines(feed, files).withColumn("last_update", parse_observation_date("observation_date"))
             .filter(F.col("last_update").isNotNull()))
    return lines.select(
        "source_file",
        "line_number",
        "last_update",
        fill_label("province_state", S.UNKNOWN_PROVINCE).alias("province_state"),
        fill_label("country_region", S.MISSING_COUNTRY).alias("country"),
        *[measure_value(m).alias(m) for m in S.MEASURES],
        F.lit(0).cast(S.MEASURE_TYPE).alias("suspected"),
        *(["feed_note"] if notes else []),
    )


def valid_row_count(feed: DataFrame) -> DataFrame:
    """One row: the number of lines ``clean_feed`` keeps. Only line keys are shuffled."""
    dated = feed.filter(parse_observation_date("observation_date").isNotNull()).select(*LINE_KEY).distinct()
    kept = dated.join(F.broadcast(rejected_files(feed).select("source_file")), "source_file", "left_anti")
    return kept.agg(F.count(F.lit(1)).cast("long").alias("valid_rows"))


def parse_observation_dates(feed: DataFrame) -> DataFrame:
    """The calendar day the load uses for each distinct raw date text (null text included)."""
    return (feed.select(F.col("observation_date").alias("raw_date")).distinct()
            .select("raw_date", parse_observation_date("raw_date").alias("parsed_date")))


def quarantine_feed_rows(feed: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Every distinct line the load leaves out, with the reason.

    A line of a rejected file is 'rejected_file' whatever its date; otherwise
    the date decides: 'sentinel_date' for '0', 'missing_date' for a missing
    value, 'bad_date' for text that is not an accepted date.
    """
    rejected = rejected if rejected is not None else rejected_files(feed)
    flagged = feed.select(*LINE_KEY, "observation_date").join(
        F.broadcast(rejected.select("source_file", F.lit(True).alias("_rejected"))), "source_file", "left")
    reason = F.when(F.col("_rejected"), F.lit(S.REJECTED_FILE)).otherwise(date_status())
    return (flagged.select("source_file", "line_number", reason.alias("reason"), "observation_date")
            .filter(F.col("reason").isNotNull()).distinct())


def measure_parse_failures(feed: DataFrame) -> DataFrame:
    """Every (line, measure) whose text is neither a number nor a missing-value token."""
    pairs = feed.select(
        "source_file", "line_number",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("raw_text"))
                            for m in S.MEASURES])).alias("m"))
    return (pairs.select("source_file", "line_number", "m.measure", "m.raw_text")
            .filter(is_bad_measure("raw_text"))
            .dropDuplicates(LINE_KEY + ["measure"]))


def feed_quality_by_file(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered file: deliveries, lines, kept lines, drops by reason, and rejection."""
    lines = distinct_lines(feed.select(*LINE_KEY, "observation_date", *S.MEASURES))
    per_line = lines.select("source_file", date_status().alias("date_status"),
                            any_bad_measure().cast("int").alias("bad_measure"))
    per_file = per_line.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("date_status").isNull(), 1)).alias("dated"),
        F.count(F.when(F.col("date_status") == S.SENTINEL, 1)).alias("sentinel_date"),
        F.count(F.when(F.col("date_status") == S.MISSING_DATE, 1)).alias("missing_date"),
        F.count(F.when(F.col("date_status") == S.BAD_DATE, 1)).alias("bad_date"),
        F.sum("bad_measure").cast("long").alias("bad_measure_lines"),
    )
    deliveries = files.groupBy("source_file").agg(F.count(F.lit(1)).alias("deliveries"))
    joined = per_file.join(deliveries, "source_file", "full_outer")
    zero = F.lit(0).cast("long")
    bad = F.coalesce(F.col("bad_measure_lines"), zero)
    return joined.select(
        "source_file",
        F.coalesce(F.col("deliveries"), zero).cast("long").alias("deliveries"),
        F.coalesce(F.col("lines"), zero).cast("long").alias("lines"),
        F.when(bad > 0, zero).otherwise(F.coalesce(F.col("dated"), zero)).cast("long").alias("kept"),
        *[F.coalesce(F.col(c), zero).cast("long").alias(c)
          for c in ("sentinel_date", "missing_date", "bad_date")],
        bad.alias("bad_measure_lines"),
        (bad > 0).alias("rejected"),
    )


# Reference SQL (DuckDB) over a view named feed_rows, stating the same rules
# with the engine's own date parser; the other feed checks build on it.
_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in S.NULL_TOKENS)


def _token_sql(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({_TOKENS_SQL}))"


def _bad_measure_sql(c: str) -> str:
    return f"(NOT {_token_sql(c)} AND NOT regexp_full_match({c}, '-?[0-9]+(\\.[0-9]{{1,4}})?'))"


PARSED_DATE_SQL = """CASE
  WHEN regexp_full_match(observation_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
    THEN CAST(try_strptime(observation_date, ['%m/%d/%Y', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S']) AS DATE)
  WHEN regexp_full_match(observation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
    THEN CAST(try_strptime(replace(observation_date, 'T', ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']) AS DATE)
END"""

REJECTED_FILES_SQL = f"""SELECT DISTINCT source_file FROM feed_rows
WHERE {_bad_measure_sql('confirmed')} OR {_bad_measure_sql('deaths')} OR {_bad_measure_sql('recovered')}"""

DISTINCT_LINES_SQL = "SELECT DISTINCT ON (source_file, line_number) * FROM feed_rows"


def _measure_sql(c: str) -> str:
    return f"CAST(CASE WHEN {_token_sql(c)} THEN 0 ELSE CAST({c} AS DECIMAL(18,4)) END AS DECIMAL(18,4)) AS {c}"


CLEAN_FEED_SQL = f"""WITH lines AS ({DISTINCT_LINES_SQL}),
dated AS (SELECT *, {PARSED_DATE_SQL} AS last_update FROM lines
          WHERE source_file NOT IN ({REJECTED_FILES_SQL}))
SELECT source_file, line_number, last_update,
  CASE WHEN {_token_sql('province_state')} THEN 'Unknown' ELSE province_state END AS province_state,
  CASE WHEN {_token_sql('country_region')} THEN '' ELSE country_region END AS country,
  {_measure_sql('confirmed')}, {_measure_sql('deaths')}, {_measure_sql('recovered')},
  CAST(0 AS DECIMAL(18,4)) AS suspected, feed_note
FROM dated WHERE last_update IS NOT NULL"""

VALID_ROW_COUNT_SQL = f"SELECT CAST(count(*) AS BIGINT) AS valid_rows FROM ({CLEAN_FEED_SQL})"

PARSE_OBSERVATION_DATES_SQL = f"""SELECT observation_date AS raw_date, {PARSED_DATE_SQL} AS parsed_date
FROM (SELECT DISTINCT observation_date FROM feed_rows)"""

_DATE_STATUS_SQL = f"""CASE WHEN observation_date = '0' THEN 'sentinel_date'
  WHEN {_token_sql('observation_date')} THEN 'missing_date'
  WHEN ({PARSED_DATE_SQL}) IS NULL THEN 'bad_date' END"""

QUARANTINE_FEED_ROWS_SQL = f"""SELECT * FROM (
  SELECT source_file, line_number,
    CASE WHEN source_file IN ({REJECTED_FILES_SQL}) THEN 'rejected_file' ELSE {_DATE_STATUS_SQL} END AS reason,
    observation_date
  FROM ({DISTINCT_LINES_SQL})) WHERE reason IS NOT NULL"""

MEASURE_PARSE_FAILURES_SQL = f"""SELECT DISTINCT source_file, line_number, measure, raw_text FROM (
  SELECT source_file, line_number, 'confirmed' AS measure, confirmed AS raw_text FROM feed_rows WHERE {_bad_measure_sql('confirmed')}
  UNION ALL SELECT source_file, line_number, 'deaths', deaths FROM feed_rows WHERE {_bad_measure_sql('deaths')}
  UNION ALL SELECT source_file, line_number, 'recovered', recovered FROM feed_rows WHERE {_bad_measure_sql('recovered')})"""

FEED_QUALITY_BY_FILE_SQL = f"""WITH lines AS (
  SELECT source_file, line_number, {_DATE_STATUS_SQL} AS st,
    ({_bad_measure_sql('confirmed')} OR {_bad_measure_sql('deaths')} OR {_bad_measure_sql('recovered')}) AS bad
  FROM ({DISTINCT_LINES_SQL})),
per_file AS (
  SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE st IS NULL) AS dated,
    count(*) FILTER (WHERE st = 'sentinel_date') AS sentinel_date,
    count(*) FILTER (WHERE st = 'missing_date') AS missing_date,
    count(*) FILTER (WHERE st = 'bad_date') AS bad_date,
    count(*) FILTER (WHERE bad) AS bad_measure_lines
  FROM lines GROUP BY source_file),
deliveries AS (SELECT source_file, count(*) AS deliveries FROM feed_files GROUP BY source_file)
SELECT coalesce(p.source_file, d.source_file) AS source_file,
  CAST(coalesce(d.deliveries, 0) AS BIGINT) AS deliveries,
  CAST(coalesce(p.lines, 0) AS BIGINT) AS lines,
  CAST(CASE WHEN coalesce(p.bad_measure_lines, 0) > 0 THEN 0 ELSE coalesce(p.dated, 0) END AS BIGINT) AS kept,
  CAST(coalesce(p.sentinel_date, 0) AS BIGINT) AS sentinel_date,
  CAST(coalesce(p.missing_date, 0) AS BIGINT) AS missing_date,
  CAST(coalesce(p.bad_date, 0) AS BIGINT) AS bad_date,
  CAST(coalesce(p.bad_measure_lines, 0) AS BIGINT) AS bad_measure_lines,
  coalesce(p.bad_measure_lines, 0) > 0 AS rejected
FROM per_file p FULL OUTER JOIN deliveries d ON p.source_file = d.source_file"""
