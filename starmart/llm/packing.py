"""Pack documents into fixed-length token sequences, filling gaps exactly where lengths allow it.

The plan is made from the counts of each piece length alone (at most
``capacity`` numbers, whatever the corpus), by exact complements: for the
longest length still waiting, the gap it leaves is looked up among single
lengths, then sums of two, then sums of three, and as many sequences as the
counts allow are closed at once. What has no exact complement goes best-fit:
each piece into the fullest open sequence that still holds it.

Pieces then find their place by their number among the pieces of equal length,
which is counted in buckets, so that no length's pieces meet in one task.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.common import stored
from starmart.llm.tokens import token_ids


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token pieces of every document: (id, piece, start, length, ids_crc32).

    A document is its token ids and then ``end_id``; a null or empty text is
    that end alone. Only a document longer than ``capacity`` is cut: into
    pieces of exactly ``capacity``, the first of which may be shorter.
    ``ids_crc32`` covers the piece's ids as little-endian unsigned 32-bit
    integers. Repeated rows each give their own pieces.
    """
    def cut(batches):
        for batch in batches:
            rows: list[tuple] = []
            for row, text in enumerate(batch.column(1)):
                ids = token_ids(tokenizer_path, text.as_py(), end_id)
                start, stop = 0, (len(ids) - 1) % capacity + 1
                for piece in range(-(-len(ids) // capacity)):
                    rows.append((row, piece, start, stop - start, zlib.crc32(ids[start:stop])))
                    start, stop = stop, stop + capacity
            cols = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(cols[0], pa.int64())), pa.array(cols[1], pa.int32()),
                 *(pa.array(c, pa.int64()) for c in cols[2:])],
                names=[id_col, "piece", "start", "length", "ids_crc32"])

    source = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    schema = T.StructType([T.StructField(id_col, source.schema[0].dataType),
                           T.StructField("piece", T.IntegerType()),
                           *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32"))])
    return source.mapInArrow(cut, schema)


def _exact_fill(left: np.ndarray, longest: int, gap: int) -> tuple[int, ...] | None:
    """One, two or three waiting lengths that add up to ``gap`` beside a piece of ``longest``."""
    have = left > 0
    have[longest] = left[longest] > 1

    def enough(*lengths):
        return all(left[x] >= lengths.count(x) + (x == longest) for x in set(lengths))

    def pair(total, *others):
        if total < 2:
            return None
        first = np.arange(total - 1, (total - 1) // 2, -1)
        for a in first[have[first] & have[total - first]]:
            found = (int(a), int(total - a), *others)
            if enough(*found):
                return found
        return None

    if have[gap]:
        return (gap,)
    if found := pair(gap):
        return found
    for a in np.flatnonzero(have[:gap - 1])[::-1]:
        if found := pair(gap - int(a), int(a)):
            return found
    return None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences to build, as (piece lengths in order, how many), using every counted piece once."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    plan = [((capacity,), int(left[capacity]))] if left[capacity] else []
    residual = []
    for longest in range(capacity - 1, 0, -1):
        while left[longest]:
            fill = _exact_fill(left, longest, capacity - longest)
            if fill is None:
                residual.append((longest, int(left[longest])))
                left[longest] = 0
                break
            lengths = (longest, *fill)
            times = min(int(left[x]) // lengths.count(x) for x in set(lengths))
            for x in lengths:
                left[x] -= times
            plan.append((lengths, times))
    return plan + _best_fit(residual, capacity)


def _best_fit(pieces: list[tuple[int, int]], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over (length, count); equal open sequences are handled together."""
    open_by_gap: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length, count in pieces:
        while count:
            gap = min((g for g, found in open_by_gap.items() if g >= length and found), default=None)
            if gap is None:
                per = min(capacity // length, count)
                times = count // per
                open_by_gap[capacity - per * length].append(((length,) * per, times))
                count -= per * times
                continue
            lengths, times = open_by_gap[gap].pop()
            per = min(gap // length, count)
            used = min(times, count // per)
            if times > used:
                open_by_gap[gap].append((lengths, times - used))
            open_by_gap[gap - per * length].append((lengths + (length,) * per, used))
            count -= per * used
    return [x for found in open_by_gap.values() for x in found]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, ...]:
    """Ranges of piece numbers by length, each with its first sequence and its offset there."""
    taken: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append(((length << 44) + taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return tuple(np.array(c, dtype=np.int64) for c in zip(*sorted(rows))) or (np.zeros(0, np.int64),) * 3


def number_by_length(spark: SparkSession, pieces: DataFrame, total: int, keys: list[str]) -> DataFrame:
    """Add ``number``: 0, 1, ... within each length, without bringing a length's rows together.

    Rows are dealt to buckets by a hash of their keys. Each bucket numbers its
    own, after the counts of the buckets before it.
    """
    buckets = max(1, int(total ** 0.5) // 16)
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    sizes = dealt.groupBy("length", "_bucket").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("length", "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    own = Window.partitionBy("length", "_bucket").orderBy(*keys)
    return (dealt.withColumn("_own", F.row_number().over(own) - 1)
            .join(first, ["length", "_bucket"])
            .withColumn("number", F.col("_first") + F.col("_own"))
            .drop("_bucket", "_first", "_own"))


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str, capacity: int = 1024,
                   end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every token piece: ``token_pieces`` columns plus ``sequence_id`` and ``offset``.

    Sequences are gapless from offset 0 and numbered from 0. An empty table
    gives no rows; extra columns are ignored.
    """
    pieces = stored(spark, token_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col), "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    starts, sequences, offsets = _places(plan_sequences(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = (length.to_numpy(np.int64) << 44) + number.to_numpy(np.int64)
        row = np.searchsorted(starts, at, side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[row] + at - starts[row], "offset": offsets[row]})

    numbered = number_by_length(spark, pieces, sum(counts.values()), [id_col, "piece", "ids_crc32"])
    return (numbered.withColumn("_at", place("length", "number"))
            .select(id_col, "piece", "start", "length", "ids_crc32", "_at.sequence_id", "_at.offset"))
