"""Importance resampling: draw the documents that look most like a target collection.

Texts become bags of hashed word runs. A bucket's gain tells how much likelier
it is in the target texts than in the corpus; a document's weight is the mean
gain of its features. With noise that depends on a seed and the document's id
alone, the documents of highest weight plus noise are a draw without
replacement, in proportion to their likeness to the target.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.common import slices, stored
from starmart.llm.words import DIGITS, LETTERS, word_bytes, word_runs
from starmart.operators.ranking import number_rows

WORD_BYTES = word_bytes(LETTERS + DIGITS)


def hashed_features(text: bytes | None, longest: int) -> tuple[Counter, int]:
    """How often each CRC-32 of a run of 1 to ``longest`` words occurs in a text, and its number of words.

    The words of a run are joined by one space. A run's checksum is carried on
    from the run that is one word shorter.
    """
    found: Counter = Counter()
    total, before = 0, []
    for words in word_runs(text, WORD_BYTES):
        total += len(words)
        words = before + words
        hashes = list(map(crc32, words))
        found.update(islice(hashes, len(before), None))
        if longest > 1:
            spaced = [b" " + word for word in words]
            for length in range(2, longest + 1):
                hashes = list(map(crc32, spaced[length - 1:], hashes))
                found.update(islice(hashes, max(0, len(before) - length + 1), None))  # the others were counted before
            before = words[1 - longest:]
    return found, total


def bucket_counts(spark: SparkSession, docs: DataFrame, buckets: int, longest: int, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall in each bucket: one number per bucket, whatever the corpus."""
    def count(batches):
        sums = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, 0):
                found: Counter = Counter()
                for text in part.column(0):
                    found.update(hashed_features(text.as_py(), longest)[0])
                np.add.at(sums, *(np.fromiter(x, np.int64, len(found)) for x in ((h % buckets for h in found), found.values())))
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], names=["bucket", "n"])

    parts = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, dtype=np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which each bucket is likelier in the target, rounded down."""
    s_all, t_all, buckets = float(source.sum()), float(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + buckets) / ((s + 1.0) * (t_all + buckets))))
                     for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def with_weights(docs: DataFrame, gains: np.ndarray, longest: int, id_col: str, text_col: str) -> DataFrame:
    """(id, n_words, n_features, weight) of every row."""
    def weigh(batches):
        for batch in batches:
            for part in slices(batch, 1):
                rows = []
                for text in part.column(1):
                    found, words = hashed_features(text.as_py(), longest)
                    number = found.total()
                    hashes, times = (np.fromiter(x, np.int64, len(found)) for x in (found, found.values()))
                    rows.append((words, number, int(gains[hashes % len(gains)] @ times) // max(number, 1)))
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, pa.int64()) for c in zip(*rows))],
                                                 names=[id_col, "n_words", "n_features", "weight"])

    source = docs.select(F.col(id_col), F.col(text_col).cast("binary"))
    return source.mapInArrow(weigh, T.StructType([T.StructField(id_col, source.schema[0].dataType), *(
        T.StructField(c, T.LongType()) for c in ("n_words", "n_features", "weight"))]))


def noise(id_column: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number drawn by the seed and the id, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_column.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.ln(-F.ln(share)))


def resample(spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024,
             buckets: int = 10_000, longest: int = 1, least_words: int = 20,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's features, weight and score, and its ``rank`` if it is among those drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn,
    rounded down, highest score first and the smaller id first among equals.
    A null text has no words and weight 0; a null id counts as an empty one in
    the score and goes before others of its score. Repeated rows each take
    part. An empty table gives no rows, an empty target leaves weights that
    favour rare words, and extra columns are ignored.
    """
    gains = bucket_gains(bucket_counts(spark, docs, buckets, longest, text_col),
                         bucket_counts(spark, target, buckets, longest, text_col))
    scored = stored(spark, with_weights(docs, gains, longest, id_col, text_col)
                    .withColumn("score", F.col("weight") + noise(F.col(id_col), seed)), "resampling-scores")
    long_enough = F.col("n_words") >= least_words
    drawn = scored.where(long_enough).count() * percent // 100
    ranked = number_rows(scored.where(long_enough), [F.desc("score"), F.asc(id_col)])
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).cast("long")
    return (ranked.withColumn("rank", rank)
            .unionByName(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))))
