"""How far the sources of each language differ in their words, in exact whole numbers.

Terms are counted in one pass over the texts. Each task builds blocks in memory:
how often every term occurs in each (language, source) group, and in how many
documents. A full block leaves the task as a run in term order. Spark deals the
runs to hash shards by term and merges them in order there, which gives every
term's frequencies side by side.

Two groups are compared over all terms of their language, also those that one or
both lack. The sum starts as if no term were shared, which follows from each
group's own counts, and is then corrected for the terms that both have, as these
stream by.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.common import slices, stored
from starmart.llm.words import LETTERS, word_bytes, word_runs
from starmart.operators.ranking import number_rows, top_k_per_group

TERM_BYTES = word_bytes(LETTERS)
BLOCK_TERMS = 400_000  # terms that a block holds, over all its groups
PAIRS_HELD = 1_000_000  # pair corrections that a task adds up before it passes them on
PER_BILLION = 1_000_000_000


def term_runs(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs) of every block, in the order of language, term and source.

    Each group also has a row with an empty term in every block, which tells its existence alone.
    """
    def build(batches):
        counts, held = defaultdict(lambda: (Counter(), Counter())), 0

        def run():
            rows = sorted((lang, term, source, n, in_docs[term]) for (lang, source), (terms, in_docs) in counts.items()
                          for term, n in chain([(b"", 0)], terms.items()))
            for at in range(0, len(rows), 50_000):
                lang, term, source, n, in_docs = zip(*rows[at:at + 50_000])
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.binary()).cast(pa.string()) for c in (lang, source, term)),
                     pa.array(n, pa.int64()), pa.array(in_docs, pa.int64())], names=["lang", "source", "term", "n", "docs"])

        for batch in batches:
            for part in slices(batch, 2):
                for lang, source, text in zip(*(c.to_pylist() for c in part.columns)):
                    terms, in_docs = counts[lang, source]
                    before, seen = len(terms), set()
                    for words in word_runs(text, TERM_BYTES):
                        terms.update(words)
                        new = set(words).difference(seen)
                        in_docs.update(new)
                        seen |= new
                    held += len(terms) - before
                if held > BLOCK_TERMS:
                    yield from run()
                    counts.clear()
                    held = 0
        yield from run()

    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).cast("binary").alias(c)
                          for c in ("lang", "source", "text")))
    return texts.mapInArrow(build, "lang string, source string, term string, n long, docs long")


def share(count: Column, words: Column, terms: Column) -> Column:
    """A term's smoothed share of a group's words in billionths, plus one; null in a language without terms.

    Decimals keep it exact where a count times a billion passes 64 bits.
    """
    part = (count + 2).cast("decimal(20,0)") * F.lit(PER_BILLION).cast("decimal(10,0)")
    return F.call_function("div", part, F.nullif(words + 2 * terms, F.lit(0)).cast("decimal(20,0)")) + 1


def apart(p: Column, q: Column) -> Column:
    """The squared difference of two shares over their sum, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def term_frequencies(spark: SparkSession, docs: DataFrame, least_docs: int) -> DataFrame:
    """(lang, term, source, n, in_lang, leads) of the terms in at least ``least_docs`` documents of their language.

    ``in_lang`` is the term's count in the whole language; ``leads`` is 1 in
    one row of each term. Every group also has a row with an empty term.
    """
    shards = term_runs(docs).repartition("lang", "term")
    merged = shards.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    wide = merged.select("lang", "term", "source", "n", F.sum("docs").over(of_term).alias("docs"),
                         F.sum("n").over(of_term).alias("in_lang"),
                         ((F.row_number().over(of_term.orderBy("source")) == 1) & (F.col("term") != "")).cast("long").alias("leads"))
    return stored(spark, wide.where((F.col("docs") >= least_docs) | (F.col("term") == "")).drop("docs"), "term-frequencies")


def shared_term_corrections(scored: DataFrame) -> DataFrame:
    """(a, b, value): what the terms that two groups share add to the sum over their unshared terms."""
    def f(p, q):
        return (p - q) ** 2 // (p + q)

    def correct(table: pa.Table, pairs: dict[int, int]) -> None:
        lang, term = table["lang"].combine_chunks(), table["term"].combine_chunks()
        new = pc.or_(pc.not_equal(term[1:], term[:-1]), pc.not_equal(lang[1:], lang[:-1])).to_numpy(zero_copy_only=False)
        number = np.r_[0, np.cumsum(new)]
        group, p, none = (table[c].to_numpy() for c in ("group", "p", "p_none"))
        for step in range(1, len(number)):
            i = np.flatnonzero(number[step:] == number[:-step])
            if not len(i):
                break
            j = i + step
            value = f(p[i], p[j]) - f(p[i], none[j]) - f(none[i], p[j]) + f(none[i], none[j])
            codes, place = np.unique(np.minimum(group[i], group[j]) << 32 | np.maximum(group[i], group[j]), return_inverse=True)
            sums = np.zeros(len(codes), dtype=np.int64)
            np.add.at(sums, place, value)
            for code, total in zip(codes.tolist(), sums.tolist()):
                pairs[code] = pairs.get(code, 0) + total

    def passed_on(pairs: dict[int, int]) -> pa.RecordBatch:
        codes = np.fromiter(pairs, np.int64, len(pairs))
        return pa.RecordBatch.from_arrays([pa.array(codes >> 32), pa.array(codes & 0xFFFFFFFF),
                                           pa.array(pairs.values(), pa.int64())], names=["a", "b", "value"])

    def stream(batches):
        held, pairs = None, {}
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if held is not None:
                table = pa.concat_tables([held, table])
            if not len(table):
                continue
            last = pc.and_(pc.equal(table["term"], table["term"][-1]), pc.equal(table["lang"], table["lang"][-1]))
            whole = len(table) - last.to_numpy().sum()  # the last term may go on in the next batch
            correct(table[:whole], pairs)
            held = table[whole:]
            if len(pairs) > PAIRS_HELD:
                yield passed_on(pairs)
                pairs.clear()
        if held is not None:
            correct(held, pairs)
        yield passed_on(pairs)

    return (scored.select("lang", "term", "group", "p", "p_none").repartition("lang", "term")
            .sortWithinPartitions("lang", "term").mapInArrow(stream, "a long, b long, value long"))


def source_divergence(spark: SparkSession, docs: DataFrame, least_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source differs from the others and from its language.

    Part ``pair`` names each other source of the language, with the difference
    summed over all its terms. Part ``term`` names the ``top_terms`` terms that
    are more frequent in the source than in the language, by difference. Rank 1
    is the largest value; ties go by the item's bytes.

    ``docs`` has text columns ``text``, ``lang`` and ``source``; nulls count as
    empty. Repeated rows each count, an empty table gives no rows, a language
    without terms gives pairs of value 0, and extra columns are ignored.
    """
    terms = term_frequencies(spark, docs, least_docs)
    langs = terms.groupBy("lang").agg(F.sum("leads").alias("terms"), F.sum("n").alias("lang_words"))
    sizes = terms.groupBy("lang", "source").agg(F.sum("n").alias("words")).join(langs, "lang")
    groups = stored(spark, number_rows(sizes, [F.asc("lang"), F.asc("source")], "group").withColumn(
        "group", F.col("group").cast("long")).withColumn("p_none", share(F.lit(0), F.col("words"), F.col("terms"))), "term-groups")
    scored = stored(spark, terms.where("term <> ''").join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "group", "p_none", share(F.col("n"), F.col("words"), F.col("terms")).alias("p"),
        share(F.col("in_lang"), F.col("lang_words"), F.col("terms")).alias("p_lang")), "term-shares")

    others = groups.select("lang", F.col("group").alias("b"), F.col("p_none").alias("q_none"))
    unshared = (groups.join(others, "lang").where("group <> b")
                .select(F.col("group").alias("a"), "b",
                        F.coalesce(F.col("terms") * apart(F.col("p_none"), F.col("q_none")), F.lit(0)).alias("value")))
    alike = scored.groupBy("lang", "group", "p_none", "p").agg(F.count("*").alias("times"))
    own = (alike.join(others, "lang").where("group <> b")
           .groupBy(F.col("group").alias("a"), "b")
           .agg(F.sum(F.col("times") * (apart(F.col("p"), F.col("q_none")) - apart(F.col("p_none"), F.col("q_none")))).alias("value")))
    one_way = own.unionByName(shared_term_corrections(scored))
    both_ways = one_way.unionByName(one_way.select(F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    sums = unshared.unionByName(both_ways).groupBy("a", "b").agg(F.sum("value").alias("value"))
    names = groups.select(F.col("group").alias("b"), F.col("source").alias("item"))
    pairs = sums.join(groups.select(F.col("group").alias("a"), "lang", "source"), "a").join(names, "b")

    order = [F.desc("value"), F.asc("item")]
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)))
    more_frequent = scored.where("p > p_lang").select(
        "lang", "source", F.col("term").alias("item"), apart(F.col("p"), F.col("p_lang")).alias("value"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (ranked.withColumn("part", F.lit("pair")).select(columns).unionByName(
        top_k_per_group(more_frequent, ["lang", "source"], order, top_terms).withColumn("part", F.lit("term")).select(columns)))
