"""Find benchmark passages in training documents through a positional inverted index.

The documents are indexed once per block of benchmark items: for each stretch
of documents, the sorted list of (term, position) postings of every word the
block uses. A benchmark window is then looked up from its rarest word: the
positions of that word, moved back by its offset, are the possible starts, and
each further word, in order of rarity, keeps the starts that its own postings
confirm. With ``slop`` 0 that is an exact phrase match; with more, each word
may stand that many words away from its place.

The index is kept beside the documents it covers, so postings are never
shuffled and a frequent word is no hot key. Only the benchmark travels to the
executors, in blocks of bounded size.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.common import stored

STRETCH_WORDS = 1_000_000  # words indexed together; a longer document is a stretch of its own
BLOCK_BYTES = 20_000_000  # benchmark text sent to the executors at once

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                 for b in range(256))


def split_words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or b"").translate(_LETTERS).split()


class Windows:
    """The windows of a block of benchmark items: term numbers, offsets and items."""

    def __init__(self, items: list[tuple[str, bytes | None]], size: int):
        self.terms: dict[bytes, int] = {}
        self.items = [item for item, _ in items]
        rows, owners = [], []
        for owner, (_, text) in enumerate(items):
            ids = [self.terms.setdefault(w, len(self.terms)) for w in split_words(text)]
            for at in range(max(1, len(ids) - size + 1) if ids else 0):
                window = ids[at:at + size]
                rows.append(window + [-1] * (size - len(window)))
                owners.append(owner)
        self.owner = np.array(owners, dtype=np.int64)
        self.term = np.array(rows, dtype=np.int64).reshape(-1, size)
        self.offset = np.broadcast_to(np.arange(size), self.term.shape)

    def rarest_first(self, frequency: dict[int, int]) -> None:
        """Order each window's words by how often the documents use them; absent places go last."""
        often = np.array([frequency.get(t, 0) for t in range(len(self.terms))] + [np.iinfo(np.int64).max])
        order = np.argsort(often[self.term], axis=1, kind="stable")
        self.term = np.take_along_axis(self.term, order, 1)
        self.offset = np.take_along_axis(self.offset, order, 1)


def _index(docs: DataFrame, terms, id_col: str, text_col: str) -> DataFrame:
    """One row per stretch of documents: their ids, text hashes and lengths, and the postings of ``terms``."""
    def build(batches):
        number = terms.value
        ids, hashes, lengths, words, size = [], [], [], [], 0

        def row():
            found = np.concatenate(words)
            at = np.flatnonzero(found >= 0)
            order = np.argsort(found[at], kind="stable")
            used, counts = np.unique(found[at], return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array([ids], pa.list_(id_type)), pa.array([hashes], pa.list_(pa.int64())),
                 pa.array([lengths], pa.list_(pa.int64())),
                 pa.array([used], pa.list_(pa.int64())), pa.array([counts], pa.list_(pa.int64())),
                 pa.array([at[order].astype("<u4").tobytes()])],
                names=["ids", "hashes", "lengths", "terms", "counts", "positions"])

        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc, text, text_hash in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                own = split_words(text.as_py())
                if size and size + len(own) > STRETCH_WORDS:
                    yield row()
                    ids, hashes, lengths, words, size = [], [], [], [], 0
                ids.append(doc)
                hashes.append(text_hash)
                lengths.append(len(own))
                words.append(np.fromiter((number.get(w, -1) for w in own), np.int64, len(own)))
                size += len(own)
        if ids:
            yield row()

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary"), F.xxhash64(F.col(text_col)))
    longs = T.ArrayType(T.LongType())
    return source.mapInArrow(build, T.StructType([
        T.StructField("ids", T.ArrayType(source.schema["id"].dataType)), T.StructField("hashes", longs),
        T.StructField("lengths", longs),
        T.StructField("terms", longs), T.StructField("counts", longs), T.StructField("positions", T.BinaryType())]))


def find_windows(windows: Windows, postings: np.ndarray, starts: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
    """(window, position) of each word of every match within one document.

    ``postings`` are sorted numbers term * 2**32 + position; ``starts`` are the
    documents' first positions.
    """
    rare = windows.term[:, 0] << 32
    low, high = np.searchsorted(postings, rare), np.searchsorted(postings, rare + (1 << 32))
    counts = high - low
    window = np.repeat(np.arange(len(rare)), counts)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    hit = postings[np.repeat(low, counts) + nth] & 0xFFFFFFFF
    start = hit - windows.offset[window, 0]
    doc = np.searchsorted(starts, hit, side="right")
    first = starts[doc - 1]  # no word of an earlier document may take a place
    places = hit[:, None]
    for k in range(1, windows.term.shape[1]):
        term = windows.term[window, k]
        due = start + windows.offset[window, k]
        at = np.searchsorted(postings, (term << 32) + np.maximum(due - slop, first))
        found = postings[np.minimum(at, len(postings) - 1)] if len(postings) else due
        place = np.where(term < 0, hit, found & 0xFFFFFFFF)
        keep = (term < 0) | ((at < len(postings)) & (found >> 32 == term) & (place <= due + slop)
                             & (np.searchsorted(starts, place, side="right") == doc))
        window, hit, start, doc, first = window[keep], hit[keep], start[keep], doc[keep], first[keep]
        places = np.c_[places[keep], place[keep]]
    return np.repeat(window, places.shape[1]), places.ravel()


def _matches(index: DataFrame, shared, slop: int) -> DataFrame:
    """(id, hash, hits, items) of each document that holds a match."""
    def search(batches):
        windows = shared.value
        for batch in batches:
            for ids, hashes, lengths, terms, counts, positions in zip(*batch.columns):
                lengths = lengths.values.to_numpy()
                starts = np.cumsum(lengths) - lengths
                terms = np.repeat(terms.values.to_numpy(), counts.values.to_numpy())
                postings = (terms << 32) + np.frombuffer(positions.as_py(), "<u4")
                filled = np.flatnonzero(lengths)  # documents without words have no positions
                window, place = find_windows(windows, postings, starts[filled], slop)
                doc = filled[np.searchsorted(starts[filled], place, side="right") - 1]
                hits, items = {}, {}
                for d, at in np.unique(np.c_[doc, place], axis=0).tolist():
                    hits.setdefault(d, []).append(at - int(starts[d]))
                for d, owner in np.unique(np.c_[doc, windows.owner[window]], axis=0).tolist():
                    items.setdefault(d, []).append(windows.items[owner])
                docs = pa.array(list(hits), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [ids.values.take(docs), hashes.values.take(docs), pa.array(list(hits.values()), pa.list_(pa.int64())),
                     pa.array(list(items.values()), pa.list_(pa.string()))],
                    names=["id", "hash", "hits", "items"])

    id_type = index.schema["ids"].dataType.elementType.simpleString()
    return (index.select("ids", "hashes", "lengths", "terms", "counts", "positions")
            .mapInArrow(search, f"id {id_type}, hash long, hits array<long>, items array<string>"))


def find_contamination(spark: SparkSession, docs: DataFrame, items: DataFrame, window_words: int = 10, slop: int = 0,
                       id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text") -> DataFrame:
    """(id, n_words, hits, items) of every document.

    ``hits`` are the positions of words inside any match of a window of
    ``window_words`` consecutive item words; an item with fewer words is one
    window, one without words is none. ``items`` are the matched items' ids as
    text, each once (null: ''). Both are empty for clean documents, and for
    null or empty texts. A repeated document row has its own result row. Extra
    columns are ignored.
    """
    source = items.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
                          F.coalesce(F.col(item_text_col).cast("binary"), F.lit(b"")).alias("body"))
    total = source.agg(F.sum(F.octet_length("body") + F.octet_length("item"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    every, found = None, []
    for block in range(blocks):
        rows = source.where(F.pmod(F.xxhash64("item", "body"), F.lit(blocks)) == block).collect()
        windows = Windows([(r["item"], bytes(r["body"])) for r in rows], window_words)
        terms = spark.sparkContext.broadcast(windows.terms)
        index = stored(spark, _index(docs, terms, id_col, text_col), "phrase-index")
        used = (index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t"))
                .groupBy("t.terms").agg(F.sum("t.counts").alias("n")).collect())  # one row per term of the block
        windows.rarest_first({r["terms"]: r["n"] for r in used})
        found.append(_matches(index, spark.sparkContext.broadcast(windows), slop))
        if every is None:
            every = (index.select(F.explode(F.arrays_zip("ids", "hashes", "lengths")).alias("d"))
                     .select(F.col("d.ids").alias("id"), F.col("d.hashes").alias("hash"), F.col("d.lengths").alias("n_words")))
    merged = (reduce(DataFrame.unionAll, found).groupBy("id", "hash")
              .agg(F.array_distinct(F.flatten(F.collect_set("hits"))).alias("hits"),
                   F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
              .withColumnsRenamed({"id": "_id", "hash": "_hash"}))
    none = F.array()
    return (every.join(merged, every["id"].eqNullSafe(merged["_id"]) & (every["hash"] == merged["_hash"]), "left")
            .select(F.col("id").alias(id_col), "n_words",
                    F.coalesce("hits", none.cast("array<long>")).alias("hits"),
                    F.coalesce("items", none.cast("array<string>")).alias("items")))
