"""The star in a relational database over JDBC.

Writing appends the dimensions first and the facts last, each with Spark's
JDBC writer, which creates a missing table. Connection details (URL, user,
driver) are parameters; nothing is fixed here. There are two ways:

- ``append_star`` writes straight into the tables. Every write partition is its
  own database transaction: a failed write can leave some partitions committed,
  so the returned summary says how many partitions each append used.
- ``append_star_at_once`` writes into new staging tables, and one closing
  transaction moves all three into place. Readers see the whole star or none of
  it, and a write that failed, or a task that wrote twice, changes nothing.

Reading splits a table into slices by ranges of a numeric key. The slices are
given as predicates that together match every row exactly once: one open range
below the first bound, one per interval, one open range above the last bound
and one for a null key, so ids far outside the expected range are still read,
whatever the number of slices.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from starmart import schema as S
from starmart.operators.star import Star

# Column types for created tables: measures keep scale 4, names take the database's unbounded text type.
CREATE_TYPES = {
    "location_dim": "location_id BIGINT",
    "date_dim": "date_id BIGINT, full_date DATE, day INTEGER, month INTEGER, year INTEGER, quarter INTEGER",
    "observation_fact": ("location_id BIGINT, date_id BIGINT, confirmed NUMERIC(18,4), deaths NUMERIC(18,4), "
                         "recovered NUMERIC(18,4), suspected NUMERIC(18,4)"),
}


def _writer(df: DataFrame, name: str, mode: str) -> DataFrameWriter:
    return df.write.mode(mode).option("createTableColumnTypes", CREATE_TYPES[name])


def append_star(star: Star, url: str, properties: dict[str, str]) -> dict[str, int]:
    """Append the three star tables, dimensions before facts; write partitions per table."""
    written = {}
    for name in ("location_dim", "date_dim", "observation_fact"):
        df = star.table(name)
        _writer(df, name, "append").jdbc(url, name, properties=properties)
        written[name] = df.rdd.getNumPartitions()
    return written


def append_star_at_once(star: Star, url: str, properties: dict[str, str], connect: Callable) -> dict[str, int]:
    """Append the three star tables in one transaction; rows per table.

    ``connect()`` opens a DB-API connection to the database behind ``url``, with
    autocommit off. Executors write into staging tables with names of their own.
    After a failure these remain, and the star's tables are as before.
    """
    run, rows = uuid.uuid4().hex[:12], {}
    for name in CREATE_TYPES:
        df = star.table(name).select(*S.STAR_SCHEMAS[name].fieldNames())
        _writer(df.limit(0), name, "append").jdbc(url, name, properties=properties)  # creates a missing table
        written = Observation()
        _writer(df.observe(written, F.count(F.lit(1)).alias("rows")), name, "errorifexists").jdbc(
            url, f"{name}_{run}", properties=properties)
        rows[name] = written.get["rows"]
    with closing(connect()) as connection:
        move_staged(connection, rows, run)
    return rows


def move_staged(connection, rows: dict[str, int], run: str) -> None:
    """Move the staged tables of a run into the star in one transaction, then drop them.

    ``rows`` are the rows that Spark wrote into each. A task whose commit was
    lost on the way runs again and stages its rows twice; the counts then differ,
    and nothing is moved.
    """
    with closing(connection.cursor()) as cursor:
        try:
            for name, expected in rows.items():
                columns = ", ".join(S.STAR_SCHEMAS[name].fieldNames())
                cursor.execute(f"SELECT count(*) FROM {name}_{run}")
                staged = cursor.fetchone()[0]
                if staged != expected:
                    raise ValueError(f"{name}_{run} holds {staged} rows, {expected} were written")
                cursor.execute(f"INSERT INTO {name} ({columns}) SELECT {columns} FROM {name}_{run}")
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        for name in rows:  # afterwards, since some databases commit before they drop a table
            cursor.execute(f"DROP TABLE {name}_{run}")
        connection.commit()


def slice_predicates(column: str, lower: int, upper: int, slices: int) -> list[str]:
    """Predicates splitting ``column`` into ranges that cover every value, and null, once."""
    slices = max(1, slices)
    step = max(1, (upper - lower + slices) // slices)
    bounds = list(range(lower, upper + 1, step))[1:] or [lower]
    preds = [f"{column} < {bounds[0]}"]
    preds += [f"{column} >= {lo} AND {column} < {hi}" for lo, hi in zip(bounds, bounds[1:])]
    preds += [f"{column} >= {bounds[-1]}", f"{column} IS NULL"]
    return preds


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str], column: str,
               lower: int, upper: int, slices: int) -> DataFrame:
    """A database table read in parallel, one task per slice of ``column``."""
    return spark.read.jdbc(url, table, predicates=slice_predicates(column, lower, upper, slices),
                           properties=properties)
