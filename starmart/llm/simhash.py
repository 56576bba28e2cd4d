"""SimHash near-duplicates: every pair of fingerprints within a few bits, joined by a binary trie.

Equal fingerprints are one trie leaf. The join walks pairs of trie nodes of the
same depth together, adds up the bits in which their paths differ, and drops a
pair once that passes the allowed distance.

To spread the walk over tasks, the fingerprint's bits are divided into blocks,
a few more than the allowed distance. Two fingerprints that differ in at most
``max_bits`` bits agree on all of some ``blocks - max_bits`` blocks, so one
trie is walked for each choice and each value of those blocks. With more
fingerprints, more blocks are used, which keeps tries small and the result the
same. A trie with more than ``trie_rows`` leaves is dealt into slices, and each
pair of slices is walked by its own task.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import row_key, stored
from starmart.llm.components import component_roots

SEED = 42
BITS = 64
FRONTIER = 1_000_000  # node pairs held at once; more are walked in turn


def fingerprint_bits(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text, as an unsigned 64-bit number.

    Words are runs without ASCII white space, with A-Z in lower case. Every
    shingle of ``shingle_words`` words counts, repeats included; a shorter text
    is one shingle, and one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle_words, len(words))
    starts = [0, *(ends[:len(words) - size] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, ends[size - 1:].tolist())], dtype=">u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, fingerprint) of every row; the 64 bits are held in a signed long."""
    def compute(batches):
        for batch in batches:
            found = np.array([fingerprint_bits(x.as_py(), shingle_words) for x in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             names=["id", "fingerprint"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return source.mapInArrow(compute, f"id {source.schema['id'].dataType.simpleString()}, fingerprint long")


def _splits(rows: int, max_bits: int) -> list[list[tuple[int, int]]]:
    """For each choice of blocks to agree on: the (shift, width) of its bit ranges."""
    blocks = max_bits + 2
    while blocks < 2 * max_bits and rows >> (BITS * (blocks - max_bits) // blocks) > 32:
        blocks += 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    ranges = [(edges[i], edges[i + 1] - edges[i]) for i in range(blocks)]
    return [list(x) for x in combinations(ranges, blocks - max_bits)]


def _agreed(fingerprint: Column, ranges: list[tuple[int, int]]) -> Column:
    """The bits of the chosen blocks, all others zero."""
    mask = sum(((1 << width) - 1) << shift for shift, width in ranges)
    return fingerprint.bitwiseAND(F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask))


def _near_pairs(trie: np.ndarray, leaves: np.ndarray, max_bits: int):
    """Yield (i, j) leaf positions within ``max_bits`` bits; ``leaves`` are sorted by trie, then bits.

    A node is a run of leaves that share a path; a frontier is a set of node
    pairs of one depth: first run, second run and their differing bits so far.
    """
    first = np.flatnonzero(np.r_[True, trie[1:] != trie[:-1]])
    runs = np.c_[first, np.r_[first[1:], len(trie)]]
    start = np.c_[runs, runs, np.zeros(len(runs), dtype=np.int64)]
    stack = [(BITS - 1, start)]
    ones_before = {}
    while stack:
        bit, pairs = stack.pop()
        if len(pairs) > FRONTIER:
            half = len(pairs) // 2
            stack += [(bit, pairs[:half]), (bit, pairs[half:])]
            continue
        a0, a1, b0, b1, apart = pairs.T
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        i, j = a0[single & (a0 < b0)], b0[single & (a0 < b0)]
        near = np.bitwise_count(leaves[i] ^ leaves[j]) <= max_bits
        if near.any():
            yield i[near], j[near]
        a0, a1, b0, b1, apart = pairs[~single].T
        if bit < 0 or not len(a0):
            continue
        if bit not in ones_before:
            ones_before[bit] = np.r_[0, np.cumsum((leaves >> np.uint64(bit)) & np.uint64(1)).astype(np.int64)]
        ones = ones_before[bit]
        a, b = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])  # where the child with bit 1 begins
        children = np.concatenate([
            np.c_[a0, a, b0, b, apart], np.c_[a, a1, b, b1, apart],
            np.c_[a0, a, b, b1, apart + 1], np.c_[a, a1, b0, b, apart + 1][a0 != b0]])
        alive = (children[:, 0] < children[:, 1]) & (children[:, 2] < children[:, 3]) & (children[:, 4] <= max_bits)
        stack.append((bit - 1, children[alive]))


def _lowest_linked(count: int, pairs) -> np.ndarray:
    """For each leaf the lowest leaf it is linked with, directly or not."""
    low = np.arange(count)
    for i, j in pairs:
        while True:
            a, b = low[i], low[j]
            apart = a != b
            if not apart.any():
                break
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(low, np.maximum(a, b), np.minimum(a, b))
            while (low[low] != low).any():
                low = low[low]
    return low


def near_links(spark: SparkSession, leaves: DataFrame, max_bits: int, trie_rows: int = 20_000) -> DataFrame:
    """Links (a, b) between ids whose fingerprints are within ``max_bits`` bits.

    ``leaves`` has one row (id, fingerprint) per distinct fingerprint. The
    links hold each trie's components together; pairs they imply are left out,
    so their number follows the leaves and not the pairs.
    """
    splits = _splits(leaves.count(), max_bits)
    choice = F.explode(F.array(*[F.struct(F.lit(n).alias("split"), _agreed(F.col("fingerprint"), ranges).alias("agreed"))
                                 for n, ranges in enumerate(splits)]))
    rows = leaves.select("id", "fingerprint", choice.alias("_c")).select("id", "fingerprint", "_c.*")
    large = (rows.groupBy("split", "agreed").count().where(F.col("count") > trie_rows)
             .select("split", "agreed", F.ceil(F.col("count") / trie_rows).cast("int").alias("slices")))
    slices = F.coalesce("slices", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), slices).cast("int")
    dealt = (rows.join(large, ["split", "agreed"], "left")
             .withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), slices - 1)))
             .select("id", "fingerprint", F.xxhash64("split", "agreed", F.least("own", "other"),
                                                     F.greatest("own", "other")).alias("trie")))

    def walk(batches):
        def links(parts):
            trie, bits, ids = (np.concatenate([p[k] for p in parts]) for k in range(3))
            order = np.lexsort((bits, trie))
            trie, bits, ids = trie[order], bits[order], ids[order]
            low = _lowest_linked(len(ids), _near_pairs(trie, bits, max_bits))
            linked = np.flatnonzero(low != np.arange(len(ids)))
            return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[low[linked]])], names=["a", "b"])

        held, size = [], 0
        for batch in batches:  # sorted by trie: whole tries are walked as soon as enough have come
            part = [batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64), batch.column(2).to_numpy()]
            cut = int(np.searchsorted(part[0], part[0][-1])) if len(part[0]) else 0
            if size + cut > 10 * trie_rows and (cut or held and held[-1][0][-1] != part[0][0]):
                yield links([*held, [x[:cut] for x in part]])
                held, size, part = [], 0, [x[cut:] for x in part]
            held.append(part)
            size += len(part[0])
        if size:
            yield links(held)

    return (dealt.select("trie", "fingerprint", "id").repartition("trie").sortWithinPartitions("trie")
            .mapInArrow(walk, "a long, b long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) of every document.

    ``fingerprint`` is 16 lowercase hex digits; ``component_id`` is the smallest
    id reachable over links of at most ``max_bits`` differing bits, itself
    included. Ids are integers. Null and empty texts have fingerprint 0 and
    link like any other. A repeated row is returned as often as it occurs, and
    a null id joins its component without naming it (one of null ids alone has
    a null component). Extra columns are ignored.
    """
    prints = stored(spark, with_fingerprint(docs, id_col, text_col, shingle_words), "fingerprints")
    leaves = stored(spark, prints.groupBy("fingerprint").agg(F.min("id").alias("id")).where("id is not null"), "leaves")
    roots = component_roots(spark, near_links(spark, leaves.select(F.col("id").cast("long"), "fingerprint"), max_bits))
    named = (leaves.join(roots, leaves["id"] == roots["node"], "left")
             .select("fingerprint", F.coalesce("root", "id").alias("component_id")))
    return prints.join(named, "fingerprint", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def group_representatives(spark: SparkSession, docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(key): the ``row_key`` of one row from each near-duplicate group, that with the smallest id.

    Null ids come last, and of one id's texts the smallest key is taken. Rows
    that share an id are grouped by their texts alone. Only ids, keys and
    fingerprints are moved.
    """
    row = F.struct(F.col(id_col).isNull(), F.col(id_col), row_key(F.col(id_col), F.col(text_col)).alias("key"))
    prints = stored(spark, with_fingerprint(docs.withColumn("_row", row), "_row", text_col, shingle_words), "fingerprints")
    leaves = stored(spark, prints.select("fingerprint").distinct().select(F.col("fingerprint").alias("id"), "fingerprint"), "leaves")
    roots = component_roots(spark, near_links(spark, leaves, max_bits))
    return (prints.join(roots, prints["fingerprint"] == roots["node"], "left")
            .groupBy(F.coalesce("root", "fingerprint")).agg(F.min("id").alias("first")).select("first.key"))
