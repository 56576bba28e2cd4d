"""Write token sequences in training order: a keyed permutation dealt to fixed-stride shard files.

A sequence's number is made from its document's id and its place there, so no
count of what other tasks hold is needed. A Feistel network with cycle-walking
permutes these numbers, and each shard takes an equal range of the permuted
ones. The shard file holds its sequences by permuted number, each in the same
count of bytes. A sequence's global slot is its place in this order, so a
training run reads files from front to back and resumes at any slot with one
seek. The same key gives the same order on any cluster.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.common import stored
from starmart.llm.tokens import token_ids
from starmart.session import run_folder

ROUNDS = 6
SHARD_BYTES = 64 << 20  # text per shard file, about


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    """A well-mixed 64-bit function of x and the round's key."""
    x = (x + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A permutation of 0 .. size-1 chosen by ``key``, applied to some of these numbers.

    The Feistel network permutes the next power of four; a result beyond
    ``size`` goes through it again until it falls inside, which keeps the whole
    one to one. Numbers are whole Python ones, since ids that are far apart make
    ranges beyond 64 bits; only their halves are not.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    out = numbers.astype(object)
    walking = np.arange(len(out))
    while len(walking):
        left, right = (out[walking] >> half).astype(np.uint64), (out[walking] & mask).astype(np.uint64)
        for turn in range(ROUNDS):
            left, right = right, left ^ (_mix(right, (key * ROUNDS + turn) % (1 << 63)) & np.uint64(mask))
        out[walking] = (left.astype(object) << half) | right.astype(object)
        walking = walking[(out[walking] >= size).astype(bool)]
    return out


def write_in_training_order(spark: SparkSession, docs: DataFrame, tokenizer_path: str, key: int, folder: str,
                            length: int = 512, end_id: int = 2, id_bytes: int = 2, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """Cut documents into sequences of up to ``length`` ids and write them to shards in permuted order.

    Returns a row for each sequence: (id, piece, n_tokens, ids_crc32, slot,
    shard, path, position). ``slot`` runs from 0 over all shards, ``position``
    within the file at ``path``, where the sequence takes the ``length``
    little-endian numbers of ``id_bytes`` bytes from byte id_bytes * length *
    position on, filled up with ``end_id``. An id too large for them stops the job.
    ``ids_crc32`` covers the ids as 32-bit numbers. A document is its ids and ``end_id``; a null text is that end
    alone. Ids are any 64-bit integers; a null id counts as one after the largest. Rows
    that repeat an id are all kept, next to each other.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    low, high, longest, total = source.agg(F.min("id"), F.max("id"), F.max(F.octet_length("text")),
                                           F.sum(F.octet_length("text"))).first()
    low, high = low or 0, (high or 0) + 1
    pieces = (longest or 0) // length + 1  # a token is at least a byte
    size = (high - low + 1) * pieces
    shards = 1 + (total or 0) // SHARD_BYTES
    per_shard = -(-size // shards)
    place_bytes = (size.bit_length() + 7) // 8
    kind = f"<u{id_bytes}"
    filling = np.full(length, end_id, kind).tobytes()

    def cut(batches):
        press = zstandard.ZstdCompressor(1)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = token_ids(tokenizer_path, text.as_py(), end_id)
                if int(ids.max()) >> (8 * id_bytes):
                    raise ValueError(f"token ids don't fit into {id_bytes} bytes")
                ids = ids.astype(kind)
                for piece, at in enumerate(range(0, len(ids), length)):
                    rows.append((doc, piece, ((high if doc is None else doc) - low) * pieces + piece,
                                 press.compress(ids[at:at + length].tobytes())))
            doc, piece, number, ids = zip(*rows) if rows else [()] * 4
            place = permute(np.array(number, dtype=object), size, key)
            yield pa.RecordBatch.from_arrays(
                [pa.array((place // per_shard).astype(np.int32)), pa.array([p.to_bytes(place_bytes, "big") for p in place], pa.binary()), pa.array(doc, pa.int64()),
                 pa.array(piece, pa.int32()), pa.array(ids, pa.binary())], names=["shard", "place", "id", "piece", "ids"])

    def write(batches):
        store, base = fs.FileSystem.from_uri(folder)
        unpack = zstandard.ZstdDecompressor()
        out, shard, path, position = None, None, None, 0
        try:
            for batch in batches:
                rows = []
                for number, doc, piece, packed in zip(*(batch.column(c).to_pylist() for c in ("shard", "id", "piece", "ids"))):
                    if number != shard:
                        if out:
                            out.close()
                        shard, position = number, 0
                        path = f"{folder}/shard-{shard:06d}-{uuid.uuid4().hex}.bin"
                        out = store.open_output_stream(f"{base}/{path.rsplit('/', 1)[1]}")
                    ids = np.frombuffer(unpack.decompress(packed), kind)
                    out.write(ids.tobytes() + filling[ids.nbytes:])
                    rows.append((doc, piece, len(ids), zlib.crc32(ids.astype("<u4")), shard, path, position))
                    position += 1
                kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 7, kinds)],
                    names=["id", "piece", "n_tokens", "ids_crc32", "shard", "path", "position"])
        finally:
            if out:
                out.close()

    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    ordered = (source.mapInArrow(cut, "shard int, place binary, id long, piece int, ids binary")
               .repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "place", "piece", "ids"))
    written = stored(spark, ordered.mapInArrow(
        write, "id long, piece int, n_tokens int, ids_crc32 long, shard int, path string, position long"), "training-order")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # over one row per shard
    first = (written.groupBy("shard").agg(F.count("*").alias("rows"))
             .select("shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first")))
    return written.join(first, "shard").select(
        F.col("id").alias(id_col), "piece", "n_tokens", "ids_crc32", (F.col("first") + F.col("position")).alias("slot"),
        "shard", "path", "position")


def read_sequences(path: str, length: int, position: int = 0, count: int | None = None, id_bytes: int = 2):
    """Yield the padded sequences of one shard file from ``position`` on, reading forward alone."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as file:
        file.seek(id_bytes * length * position)
        while count is None or count > 0:
            data = file.read(id_bytes * length)
            if not data:
                return
            yield np.frombuffer(data, f"<u{id_bytes}")
            count = None if count is None else count - 1


def training_order_of(spark: SparkSession, docs: DataFrame, tokenizer_path: str, key: int, **options) -> DataFrame:
    """``write_in_training_order`` to a new folder below the shared root."""
    return write_in_training_order(spark, docs, tokenizer_path, key, f"{run_folder(spark, 'training-order')}/shards", **options)
