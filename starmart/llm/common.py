"""Helpers the corpus operators share: stored intermediate tables and hold-out folds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import run_folder


def stored(spark: SparkSession, df: DataFrame, name: str, codec: str = "zstd") -> DataFrame:
    """Write ``df`` to a new folder below the shared root and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and every later pass sees the same rows.
    """
    path = f"{run_folder(spark, name)}/table"
    df.write.option("compression", codec).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(id_column: Column, folds: int) -> Column:
    """Fold 0..folds-1 of a row: CRC-32 of the id's text modulo ``folds``; a null id counts as ''."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit("")).cast("binary")) % folds


def without(docs: DataFrame, rejected: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows whose id is not among ``rejected``; rows with a null id stay."""
    gone = rejected.select(F.col(id_col).alias("_gone")).where("_gone is not null").distinct()
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")


def row_key(id_column: Column, text: Column) -> Column:
    """A checksum of id and text together, which tells apart different texts that share an id."""
    return F.xxhash64(id_column, text)


def slices(batch: pa.RecordBatch, column: int, size: int = 1 << 20):
    """Cut a batch into runs of rows with about ``size`` bytes in a binary column, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy())
    start = 0
    while start < len(batch):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def added_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One sorted (key, count) table from several."""
    keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)
