"""Language, toxicity and likelihood models: held-out accuracy, plain counts and odd texts."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from starmart.llm.context_tree import ContextTree, byte_strings, score_texts, weigh_tree
from starmart.llm.language import learn_profiles, predicted_language
from starmart.llm.toxicity import grams, learn_toxicity, toxicity_score

# Invented syllables that stand for three languages.
SYLLABLES = {"aa": "ka to mi re su na".split(), "bb": "schu ver ung ein cht ge".split(), "cc": "eau oi què éon la ment".split()}


def invented(rng, language, words):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3))) for _ in range(words))


def test_language_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, invented(rng, lang, rng.randint(5, 80)), lang, 1.0) for i, lang in enumerate(list(SYLLABLES) * 60)]
    odd = [(1000, None, "aa", 0.0), (1001, "", None, 0.0), (1002, "123 … 4!", "bb", 0.0), (1003, "KA TO", None, 0.0), (1004, "日本", None, 0.0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score double")
    model = learn_profiles(docs.where("doc_id % 4 <> 0 or doc_id >= 1000"))
    found = {r["doc_id"]: r["f"] for r in docs.select("doc_id", predicted_language(spark, model, F.col("text")).alias("f")).collect()}
    unseen = [(i, lang) for i, _, lang, _ in rows if i % 4 == 0]
    assert sum(found[i]["lang_pred"] == lang for i, lang in unseen) >= 0.97 * len(unseen)
    assert all(0 <= f["score"] <= 1 for f in found.values())
    assert [found[i]["lang_pred"] for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "aa"]
    assert found[1004]["lang_pred"] in SYLLABLES
    nothing = learn_profiles(docs.limit(0))
    assert docs.select(predicted_language(spark, nothing, F.col("text")).alias("f")).first()["f"]["lang_pred"] == "und"


def test_toxicity_of_unseen_texts(spark):
    """'blarg' and 'snorf' are made-up insults; a few labels are wrong on purpose."""
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(1200):
        words = invented(rng, "aa", rng.randint(5, 300)).split()
        toxic = i % 6 == 0
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["blarg", "Snorf,"]))
        rows.append((i, " ".join(words), 0.0))
        labels.append((i, int(toxic) if i % 50 else 1 - int(toxic)))
    docs = spark.createDataFrame(rows + [(5000, None, 0.0), (5001, "", 0.0)], "doc_id long, text string, score double")
    marks = spark.createDataFrame(labels + [(None, 1), (7000, None)], "doc_id long, toxic int")
    model = learn_toxicity(spark, docs, marks.where("doc_id % 4 <> 0 or doc_id % 24 = 0"))
    found = {r[0]: r[1] for r in docs.select("doc_id", toxicity_score(spark, model, F.col("text"))).collect()}
    assert all((found[i] >= 0.7) == (i % 6 == 0) for i in range(1200) if i % 4 == 0 or i % 6 == 0)
    assert all(0 <= s < 0.7 for i, s in found.items() if i >= 5000)
    nothing = learn_toxicity(spark, docs, marks.where("toxic = 0"))
    assert docs.where("doc_id = 0").select(toxicity_score(spark, nothing, F.col("text"))).first()[0] < 0.01


def test_rare_toxic_words_count(spark):
    """'blarg' and 'snorf' are made-up insults; 'snorf' is in 5 of 1,200 toxic texts."""
    rng = random.Random(6)
    rows = [(i, f"{invented(rng, 'aa', 8)} {'' if i % 5 else 'snorf' if i < 25 else 'blarg'}", int(i % 5 == 0)) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(spark, docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert model.score(b"ka snorf to") >= 0.7 > model.score(b"ka mi to")


def test_toxicity_counts_characters():
    assert len(grams("привет réelle".encode())) == len(grams(b"abcdef ghijkl"))
    assert len(np.intersect1d(grams("ÉTÉ".encode()), grams("été".encode()))) == len(grams("été".encode()))
    assert len(np.intersect1d(grams("été".encode()), grams(b"ete"))) == 0


def plain_tree_probability(counts, string, depth):
    """The chance of a string's last byte, by the recursive definition of the weighting."""
    def estimate(a, b):  # log chance of a ones and b zeros in any order
        return math.lgamma(a + .5) + math.lgamma(b + .5) - math.log(math.pi) - math.lgamma(a + b + 1)

    def went(context, path, bit):
        found = [0, 0]
        for s, n in counts.items():
            if s[depth - len(context):depth] == context and s[depth] >> (8 - bit) == path:
                found[s[depth] >> (7 - bit) & 1] += n
        return found

    def coded(context, path, bit):
        zeros, ones = went(context, path, bit)
        own = estimate(ones, zeros)
        if len(context) == depth:
            return own
        longer = {s[depth - len(context) - 1:depth] for s in counts if s[depth - len(context):depth] == context}
        below = sum(coded(c, path, bit) for c in longer if sum(went(c, path, bit)))
        return np.logaddexp(own, below) - math.log(2)

    total = 1.0
    for bit in range(8):
        path, chance = string[depth] >> (8 - bit), None
        for d in range(depth, -1, -1):
            context = string[depth - d:depth]
            zeros, ones = went(context, path, bit)
            if zeros + ones:
                own = (ones + .5) / (ones + zeros + 1)
                weight = math.exp(estimate(ones, zeros) - math.log(2) - coded(context, path, bit)) if d < depth else 1
                chance = own if chance is None else weight * own + (1 - weight) * chance
        chance = 0.5 if chance is None else chance
        total *= chance if string[depth] >> (7 - bit) & 1 else 1 - chance
    return total


def test_context_tree_follows_its_definition():
    rng, depth = random.Random(3), 2
    texts = [[bytes(rng.choices(b"abc", k=rng.randint(1, 6))) for _ in range(4)] for _ in range(6)]
    strings = Counter(int(s) for t in texts for s in byte_strings(t, depth))
    tables = []
    for d in range(depth + 1):
        tail = Counter()
        for s, n in strings.items():
            tail[s & ((1 << 8 * (d + 1)) - 1)] += n
        tables.append((np.array(sorted(tail), np.uint64), np.array([tail[s] for s in sorted(tail)])))
    tree: ContextTree = weigh_tree(tables)
    plain = {s.to_bytes(depth + 1, "big"): n for s, n in strings.items()}
    for string in [b"abc", b"cab", b"abz", b"zzz", b"zza", b"ab\n", b"\n\na"]:
        got = tree.chances(np.array([int.from_bytes(string, "big")], np.uint64))[0]
        assert math.isclose(10 ** got, plain_tree_probability(plain, string, depth), rel_tol=1e-5)
    every = np.array([(97 << 16) | (98 << 8) | b for b in range(256)], np.uint64)
    assert math.isclose((10 ** tree.chances(every).astype(float)).sum(), 1.0, rel_tol=1e-5)


def test_every_string_counts(spark, monkeypatch):
    """Random letters, so that most of over 500,000 byte strings occur once."""
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(1500)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    grams = [byte_strings(t.encode().split(), 5) for t in texts]
    every = np.concatenate(grams[1:])
    tails = [np.unique(every & np.uint64((1 << 8 * (d + 1)) - 1), return_counts=True) for d in range(6)]
    assert len(tails[-1][0]) > 500_000
    tree = weigh_tree(tails)
    for hot in (1_000_000, 1000):
        monkeypatch.setattr("starmart.llm.context_tree.HOT_STRINGS", hot, raising=False)
        got = {r["doc_id"]: r["score"] for r in score_texts(spark, docs, F.col("doc_id") > 0).collect()}
        for i in (0, 1, 39):
            assert math.isclose(got[i], tree.chances(grams[i]).astype(float).sum(), rel_tol=1e-6)


def test_text_scores(spark, monkeypatch):
    monkeypatch.setattr("starmart.llm.context_tree.HOT_WORDS", 5)
    rng = random.Random(4)
    texts = [invented(rng, lang, rng.randint(1, 120)) for lang in list(SYLLABLES) * 40] + ["", None, "Ünseen \t wörds KA ka", "x" * 5000]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    got = {r["doc_id"]: r for r in score_texts(spark, docs, F.col("doc_id") % 4 != 0).collect()}
    split = [(t or "").lower().split() for t in texts]
    counts = Counter(w for i, words in enumerate(split) if i % 4 for w in [*words, None])
    total, distinct = sum(counts.values()), len(counts)
    better = 0
    for i, words in enumerate(split):
        tokens = [*words, None]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert math.isclose(got[i]["base_score"], base, rel_tol=1e-9) and got[i]["score"] <= 0
        better += got[i]["score"] > base
    assert better > 0.9 * len(texts)
    untrained = score_texts(spark, docs, F.lit(False)).where("doc_id = 120").first()
    assert math.isclose(untrained["score"], -math.log10(256), rel_tol=1e-6) and untrained["n_known"] == 0
    assert score_texts(spark, docs.limit(0), F.lit(True)).collect() == []
