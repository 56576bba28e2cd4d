"""Source divergence against whole-number sums over every term and group."""

import re
from collections import Counter, defaultdict

from starmart.llm import divergence
from starmart.llm.divergence import source_divergence


def plainly(rows, least, top):
    docs = [((lang or ""), (source or ""), re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
            for lang, source, text in rows]
    out = []
    for lang in {d[0] for d in docs}:
        in_docs = Counter(t for d in docs if d[0] == lang for t in set(d[2]))
        kept = [t for t, n in in_docs.items() if n >= least]
        count = defaultdict(Counter)
        for d in docs:
            if d[0] == lang:
                count[d[1]].update(t for t in d[2] if in_docs[t] >= least)

        def shares(found):
            return {t: 1 + 10**9 * (found[t] + 2) // (sum(found.values()) + 2 * len(kept)) for t in kept}

        def f(p, q):
            return (p - q) ** 2 // (p + q)

        whole, each = shares(sum(count.values(), Counter())), {s: shares(c) for s, c in count.items()}
        for source, p in each.items():
            pairs = [(sum(f(p[t], q[t]) for t in kept), other) for other, q in each.items() if other != source]
            terms = [(f(p[t], whole[t]), t) for t in kept if count[source][t] and p[t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                ordered = sorted(found, key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ordered, 1)
                        if part == "pair" or rank <= top]
    return sorted(out)


def test_same_values_as_plain_sums(spark, sentence, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 40)
    rows = [("xx", f"s{i % 7}", sentence(i, 5 + i % 40)) for i in range(150)]
    rows += [("yy", f"s{i % 3}", "Émile, l'été: 日本 A-B " + sentence(i, i % 9)) for i in range(40)] + rows[:5]
    rows += [(None, "s1", "one two"), (None, None, None), ("xx", None, ""), ("xx", "s9", None), ("zz", "only", "rare words"), ("xx", "", "alpha1 " * 50)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, n int")
    found = source_divergence(spark, docs.repartition(3), least_docs=4, top_terms=5).collect()
    assert sorted(map(tuple, found)) == plainly(rows, 4, 5)
    assert source_divergence(spark, docs.limit(0)).collect() == []


def test_counts_beyond_64_bits_stay_exact(spark):
    from pyspark.sql import functions as F
    row = spark.range(1).select(divergence.share(F.lit(10**13), F.lit(3 * 10**13), F.lit(7)).alias("p")).first()
    assert row["p"] == 1 + 10**9 * (10**13 + 2) // (3 * 10**13 + 14)
