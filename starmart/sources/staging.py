"""The staged feed as header CSV: written by the load and read back exactly.

Writing keeps leading and trailing blanks, doubles quotes, writes null as an
empty field and '' as a quoted empty field. Reading tells the two apart, so a
missing country ('') survives while a missing note stays null. Columns are
bound by header name and typed as the clean feed types them. Part files are
capped in size, so reading them with multi-line records stays parallel; since
each is read whole anyway, they are compressed, to about a tenth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schema as S

# A value that never occurs as a whole field: unquoted empty fields read as it,
# and it is then mapped to null, while a quoted empty field stays ''.
_NULL_MARK = "\u0000"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "compression": "gzip",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": _NULL_MARK,
    "emptyValue": "",
    "inferSchema": "false",
}


def write_csv(df: DataFrame, path: str, max_records_per_file: int = 1_000_000, mode: str = "errorifexists") -> None:
    """Write ``df`` as header CSV files below ``path``."""
    (df.write.mode(mode).options(**WRITE_OPTIONS)
     .option("maxRecordsPerFile", max_records_per_file).csv(path))


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV files with every field as text, named by the header."""
    return spark.read.options(**READ_OPTIONS).csv(path)


def write_staged_feed(clean: DataFrame, path: str) -> None:
    write_csv(clean.select(*S.CLEAN_FEED_SCHEMA.fieldNames()), path)


def read_staged_feed(spark: SparkSession, path: str) -> DataFrame:
    """The staged feed read back by header name and typed like the clean feed."""
    raw = read_csv_text(spark, path)
    return raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in S.CLEAN_FEED_SCHEMA.fields])
