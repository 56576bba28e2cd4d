"""Language-model scores by context-tree weighting over bytes.

Each byte is told as eight yes-or-no decisions. Every context of 0 to ``depth``
earlier bytes keeps, for each decision, how often it went either way in the
training texts. A context's own estimate is the Krichevsky-Trofimov one, and
the tree weighs it against the longer contexts below it by how well each
would have coded the training texts, at every depth. The product over a text is
its probability, that is its code length.

Spark counts the byte strings of ``depth + 1`` bytes, from which all shorter
contexts follow. Contexts of up to two bytes are weighed together. All longer
ones are dealt out by their last three bytes and weighed where they lie, so
every string counts, however many there are. The most frequent strings are
looked up in the task that reads a text, and all others are joined.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.common import added_up, slices, stored

SHARED = 3  # context depths weighed together; longer contexts are dealt out by so many last bytes
END = b"\n"  # ends every text; words hold no white space
HOT_WORDS = 100_000  # most frequent words, looked up in the task; all others are joined
HOT_WORD_BYTES = 64
HOT_STRINGS = 1_000_000  # most frequent byte strings, likewise


def words_of(text: bytes | None) -> list[bytes]:
    """Runs without ASCII white space, with A-Z in lower case."""
    return (text or b"").lower().split()


def byte_strings(words: list[bytes], depth: int) -> np.ndarray:
    """For each byte of the words, joined by blanks, and of their end: it and the ``depth`` bytes before it."""
    line = np.frombuffer(END * depth + b" ".join(words) + END, np.uint8).astype(np.uint64)
    out = line[:len(line) - depth]
    for k in range(1, depth + 1):
        out = (out << np.uint64(8)) | line[k:len(line) - depth + k]
    return out


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after eight steps up, exact to double precision for x of 0.5 and more."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5)
    return series - sum(np.log(x + k) for k in range(8))


def _tail(strings: np.ndarray, size: int) -> np.ndarray:
    """The last ``size`` bytes of each string."""
    return strings & np.uint64((1 << (8 * size)) - 1)


def _decision(strings: np.ndarray, bit: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The node that decides bit ``bit`` (0: highest) of the last byte after ``depth`` bytes, and the decision.

    A node is its context and the bits already decided.
    """
    return (_tail(strings, depth + 1) >> np.uint64(8 - bit),
            (strings >> np.uint64(7 - bit)) & np.uint64(1) == 1)


def _shorter(nodes: np.ndarray, bit: int, depth: int) -> np.ndarray:
    """The nodes for the same decision after one byte less than ``depth``."""
    return nodes & np.uint64((1 << (8 * (depth - 1) + bit)) - 1)


@dataclass(frozen=True)
class ContextTree:
    """Chances of a 1 by depth and bit, at the sorted ``nodes``.

    ``mixed`` and ``left`` are, by bit, what the nodes of the last depth hand on
    to longer contexts: the chance from themselves and all shorter ones, and the
    weight not yet given.
    """
    nodes: list[list[np.ndarray]]
    ones: list[list[np.ndarray]]
    mixed: list[np.ndarray]
    left: list[np.ndarray]

    def chances(self, strings: np.ndarray) -> np.ndarray:
        """log10 chance of each string's last byte, each bit at the longest context seen."""
        total = np.zeros(len(strings))
        for bit in range(8):
            chance, left = np.full(len(strings), 0.5), np.arange(len(strings))
            for d in range(len(self.nodes) - 1, -1, -1):
                known = self.nodes[d][bit]
                if len(known) and len(left):
                    node, _ = _decision(strings[left], bit, d)
                    at = np.minimum(np.searchsorted(known, node), len(known) - 1)
                    seen = known[at] == node
                    chance[left[seen]] = self.ones[d][bit][at[seen]]
                    left = left[~seen]
            _, one = _decision(strings, bit, 0)
            total += np.log10(np.where(one, chance, 1 - chance))
        return total


@dataclass(frozen=True)
class _Level:
    """The nodes of one depth and bit: place of the next shorter context's node, estimate, own weight and code length."""
    nodes: np.ndarray
    parent: np.ndarray | None
    estimate: np.ndarray
    weight: np.ndarray
    coded: np.ndarray


def _levels(tables: list[tuple[np.ndarray, np.ndarray]], first: int, bit: int, below: np.ndarray | None) -> list[_Level]:
    """The levels of the tables' depths, from ``first`` on.

    ``below`` says how well contexts longer than these coded, by node of the last depth; without it there are none.
    """
    counted = []
    for d, (strings, counts) in enumerate(tables, first):
        node, one = _decision(strings, bit, d)
        nodes, at = np.unique(node, return_index=True)
        ones, zeros = (np.add.reduceat(np.where(way, counts, 0.0), at) if len(at) else np.zeros(0) for way in (one, ~one))
        parent = np.searchsorted(counted[-1][0], _shorter(nodes, bit, d)) if counted else None
        counted.append((nodes, parent, ones, zeros))
    levels = []
    for d in range(len(tables) - 1, -1, -1):
        nodes, parent, ones, zeros = counted[d]
        own = _log_gamma(ones + 0.5) + _log_gamma(zeros + 0.5) - np.log(np.pi) - _log_gamma(ones + zeros + 1)
        coded = own if below is None else np.logaddexp(own, below) - np.log(2)
        weight = np.ones(len(own)) if below is None else np.exp(own - np.log(2) - coded)
        levels.append(_Level(nodes, parent, (ones + 0.5) / (ones + zeros + 1), weight, coded))
        below = np.bincount(parent, coded, len(counted[d - 1][0])) if d else None
    return levels[::-1]


def weigh_tree(tables: list[tuple[np.ndarray, np.ndarray]], above: ContextTree | None = None,
               below: list[np.ndarray] | None = None) -> ContextTree:
    """The tree from, for each depth d, the sorted strings of d + 1 bytes and their counts.

    The depths begin at 0, or after those of ``above``, whose nodes are then part
    of the result. ``below`` is as for ``_levels``, by bit.
    """
    nodes, chances = ([list(x) for x in (above.nodes, above.ones)] if above else ([], []))
    first, last = len(nodes), []
    nodes += [[None] * 8 for _ in tables]
    chances += [[None] * 8 for _ in tables]
    for bit in range(8):
        mixed, left = np.zeros(1), np.ones(1)  # from shorter contexts, and the weight they leave
        for d, level in enumerate(_levels(tables, first, bit, below and below[bit]), first):
            parent = level.parent
            if above and d == first:
                mixed, left = above.mixed[bit], above.left[bit]
                parent = np.searchsorted(above.nodes[-1][bit], _shorter(level.nodes, bit, d))
            if parent is not None:
                mixed, left = mixed[parent], left[parent]
            nodes[d][bit], chances[d][bit] = level.nodes, mixed + left * level.estimate
            mixed, left = mixed + left * level.weight * level.estimate, left * (1 - level.weight)
        last.append((mixed, left))
    return ContextTree(nodes, chances, [m for m, _ in last], [w for _, w in last])


def _slot(strings: np.ndarray, slots: int) -> np.ndarray:
    return (strings * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - slots.bit_length())


class KnownStrings:
    """Chances of whole strings, found through a table of hash slots, or by bisection where two share a slot."""

    def __init__(self, strings: np.ndarray, logs: np.ndarray):
        order = np.argsort(strings)
        strings = strings[order]
        # One string that no text holds keeps the lookup simple.
        self.strings, self.logs = np.r_[strings, np.uint64((1 << 64) - 1)], np.r_[logs[order], 0.0]
        self.slots = np.full(1 << (len(strings).bit_length() + 2), len(strings), dtype=np.int32)
        self.slots[_slot(strings, len(self.slots))] = np.arange(len(strings))

    def score(self, texts: list[np.ndarray]) -> tuple[np.ndarray, pa.Array]:
        """Each text's sum over the strings found here, and the list of its others."""
        strings = np.concatenate(texts)
        ends = np.cumsum([len(t) for t in texts])
        at = self.slots[_slot(strings, len(self.slots))]
        missed = np.flatnonzero(self.strings[at] != strings)
        at[missed] = np.searchsorted(self.strings, strings[missed])
        other = self.strings[at] != strings
        sums = np.add.reduceat(np.where(other, 0.0, self.logs[at]), np.r_[0, ends[:-1]])
        offsets = np.r_[0, np.cumsum(other)[ends - 1]].astype(np.int32)
        return sums, pa.ListArray.from_arrays(pa.array(offsets), pa.array(strings[other].view(np.int64)))


def _counted(docs: DataFrame, depth: int) -> tuple[DataFrame, DataFrame]:
    """(string, n, uses) of byte strings and (word, n) of words over a table of (training, binary text).

    ``n`` counts in the training texts alone, ``uses`` in all.
    """
    def strings(batches):
        for batch in batches:
            none = np.zeros(0, np.uint64)
            seen = ([(none, np.zeros(0, np.int64))], [(none, np.zeros(0, np.int64))])
            for part in slices(batch, 1, 2 << 20):
                own = ([none], [none])
                for training, text in zip(part.column(0).to_pylist(), part.column(1)):
                    own[training].append(byte_strings(words_of(text.as_py()), depth))
                for kind in (0, 1):
                    seen[kind].append(np.unique(np.concatenate(own[kind]), return_counts=True))
            for kind in (0, 1):
                distinct, sums = added_up(seen[kind])
                yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(sums * kind), pa.array(sums)],
                                                 names=["string", "n", "uses"])

    def words(batches):
        for batch in batches:
            parts = [pa.array([w for t in part.column(0) for w in words_of(t.as_py())], pa.binary()).value_counts()
                     for part in slices(batch, 0)]
            if parts:
                table = pa.concat_tables([pa.table([p.field("values"), p.field("counts")], ["word", "n"]) for p in parts])
                sums = table.group_by("word", use_threads=False).aggregate([("n", "sum")])
                del parts, table
                yield from pa.table([sums["word"].cast(pa.string()), sums["n_sum"]], ["word", "n"]).to_batches()
                del sums
                pa.default_memory_pool().release_unused()

    return (docs.mapInArrow(strings, "string long, n long, uses long").groupBy("string")
            .agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")),
            docs.where("training").select("text").mapInArrow(words, "word string, n long").groupBy("word")
            .agg(F.sum("n").alias("n")))


def _whole_contexts(batches, size: int = 1 << 18):
    """Tables of about ``size`` rows from batches sorted by their first column, no value of which is split."""
    held, rows, enough = [], 0, size
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= enough:
            table = pa.Table.from_batches(held).combine_chunks()
            context = table.column(0).to_numpy()
            cut = int(np.searchsorted(context, context[-1]))
            if cut:
                yield table.slice(0, cut)
            held, rows = table.slice(cut).to_batches(), len(table) - cut
            enough = max(size, 2 * rows)
    if rows:
        yield pa.Table.from_batches(held)


def _tails(strings: np.ndarray, counts: np.ndarray, depths: range) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each depth d, the sorted last d + 1 bytes of the strings and their counts."""
    return [added_up([(_tail(strings, d + 1), counts)]) for d in depths]


def string_chances(spark: SparkSession, strings: DataFrame, depth: int) -> DataFrame:
    """(string, uses, log) of a (string, n, uses) table of ``depth + 1`` bytes: the log10 chance of each one's last byte.

    The tree is that of all strings with their counts ``n``; those with 0 get their chance from it alone.
    """
    shared = min(SHARED, depth)
    context = F.shiftrightunsigned("string", 8).bitwiseAND(F.lit((1 << (8 * shared)) - 1))
    dealt = strings.select(context.alias("context"), "string", "n", "uses")

    def trained(table):
        n = table["n"].to_numpy()
        return _tails(table["string"].to_numpy().view(np.uint64)[n > 0], n[n > 0], range(shared, depth + 1))

    def coded(batches):
        for table in _whole_contexts(batches):
            tables = trained(table)
            for bit in range(8):
                level = _levels(tables, shared, bit, None)[0]
                nodes, place = np.unique(_shorter(level.nodes, bit, shared), return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(nodes), bit, np.int32)), pa.array(nodes.view(np.int64)),
                     pa.array(np.bincount(place, level.coded, len(nodes)))], names=["bit", "node", "coded"])

    top = None
    if shared:
        longer = (dealt.where("n > 0").repartition("context").sortWithinPartitions("context")
                  .mapInArrow(coded, "bit int, node long, coded double")
                  .groupBy("bit", "node").agg(F.sum("coded").alias("coded")).toArrow())
        bits, nodes, sums = (longer[c].to_numpy() for c in ("bit", "node", "coded"))
        below = [sums[bits == bit][np.argsort(nodes[bits == bit])] for bit in range(8)]
        short = (strings.where("n > 0").groupBy(F.col("string").bitwiseAND(F.lit((1 << (8 * shared)) - 1)).alias("string"))
                 .agg(F.sum("n").alias("n")).toArrow())
        top = weigh_tree(_tails(short["string"].to_numpy().view(np.uint64), short["n"].to_numpy(), range(shared)), below=below)
    sent = spark.sparkContext.broadcast(top)

    def chances(batches):
        for table in _whole_contexts(batches):
            logs = weigh_tree(trained(table), above=sent.value).chances(table["string"].to_numpy().view(np.uint64))
            yield from pa.table([table["string"], table["uses"], pa.array(logs)], ["string", "uses", "log"]).to_batches()

    return (dealt.repartition("context").sortWithinPartitions("context")
            .mapInArrow(chances, "string long, uses long, log double"))


def _frequent(strings: DataFrame, most: int) -> int:
    """The least number of uses that at most ``most`` strings have or exceed."""
    table = strings.groupBy("uses").count().toArrow()
    uses, counts = table["uses"].to_numpy(), table["count"].to_numpy()
    order = np.argsort(-uses)
    fitting = uses[order][np.cumsum(counts[order]) <= most]
    return int(fitting[-1]) if len(fitting) else 1 << 62


def score_texts(spark: SparkSession, docs: DataFrame, training: Column, depth: int = 5, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Scores of every document, from a model of those for which ``training`` holds.

    Returns (id, training, n_tokens, n_known, train_tokens, base_score, score).
    A text is its words (runs without ASCII white space, A-Z in lower case) and
    one end, which counts as a token. ``score`` is the log10 probability of the
    words and the end by the context tree. ``base_score`` is that of a unigram
    model with add-one smoothing, and ``n_known`` the tokens it saw in training.
    A null text is an empty one, and a repeated row is scored each time. With
    nothing to train on, the tree gives each byte one chance in 256.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("training"),
                         F.col(text_col).cast("binary").alias("text"))
    learning = source.where("training").select("text")
    strings, words = _counted(source.select("training", "text"), depth)
    strings, words = stored(spark, strings, "byte-strings"), stored(spark, words, "word-counts")
    chances = stored(spark, string_chances(spark, strings, depth), "string-chances")
    n_texts = learning.count()
    n_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_train, n_distinct = n_words + n_texts, distinct + (n_texts > 0)
    hot = (words.where(F.octet_length("word") <= HOT_WORD_BYTES).orderBy(F.desc("n"), "word").limit(HOT_WORDS)
           .select(F.col("word").cast("binary").alias("word"), "n"))
    hot_table = hot.toArrow()
    hot_logs = dict(zip(hot_table["word"].to_pylist(), np.log10(hot_table["n"].to_numpy() + 1.0).tolist()))
    least = _frequent(chances, HOT_STRINGS)
    frequent = chances.where(F.col("uses") >= least).select("string", "log").toArrow()
    shared = spark.sparkContext.broadcast(
        (KnownStrings(frequent["string"].to_numpy().view(np.uint64), frequent["log"].to_numpy()), hot_logs))

    def score(batches):
        known_strings, logs = shared.value
        for batch in (part for whole in batches for part in slices(whole, 2)):
            rows = []
            texts = [words_of(t.as_py()) for t in batch.column(2)]
            for own in texts:
                known = [x for x in map(logs.get, own) if x is not None]
                rest = [w for w in own if w not in logs] if len(known) < len(own) else []
                rows.append((len(own) + 1, len(known), float(np.sum(known)), rest))
            n, known, base, rest = zip(*rows)
            sums, others = known_strings.score([byte_strings(own, depth) for own in texts])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n, pa.int64()), pa.array(known, pa.int64()),
                 pa.array(base, pa.float64()), pa.array(sums), pa.array(rest, pa.list_(pa.binary())).cast(pa.list_(pa.string())),
                 others],
                names=["id", "training", "n_tokens", "known", "base", "score", "rest", "others"])

    scored = stored(spark, source.mapInArrow(score, T.StructType([
        source.schema["id"], source.schema["training"], *(T.StructField(c, T.LongType()) for c in ("n_tokens", "known")),
        *(T.StructField(c, T.DoubleType()) for c in ("base", "score")),
        T.StructField("rest", T.ArrayType(T.StringType())), T.StructField("others", T.ArrayType(T.LongType()))])).withColumn("row", F.monotonically_increasing_id()),
        "text-scores")
    rare = (scored.select("row", F.explode("rest").alias("word")).join(words, "word")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("add")))
    unusual = (scored.select("row", F.explode("others").alias("string"))
               .join(chances.where(F.col("uses") < least), "string").groupBy("row").agg(F.sum("log").alias("further")))
    end = float(np.log10(n_texts + 1))
    each = float(np.log10(n_train + n_distinct + 1))
    return (scored.join(rare, "row", "left").join(unusual, "row", "left").select(
        F.col("id").alias(id_col), "training", "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0)) + int(n_texts > 0)).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("add", F.lit(0.0)) + end - F.col("n_tokens") * each).alias("base_score"),
        (F.col("score") + F.coalesce("further", F.lit(0.0))).alias("score")))
