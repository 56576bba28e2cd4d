"""Resampling against plain counts of every word run."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from starmart.llm import words
from starmart.llm.resampling import hashed_features, resample


def runs(text, longest):
    found = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return found, [b" ".join(found[i:i + k]) for k in range(1, longest + 1) for i in range(len(found) - k + 1)]


def plainly(docs, target, percent, seed, buckets, longest, least):
    s, t = (Counter(crc32(f) % buckets for text in texts for f in runs(text, longest)[1]) for texts in ([d[1] for d in docs], target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    out, drawable = {}, []
    for i, text in docs:
        found, features = runs(text, longest)
        weight = sum(gain[crc32(f) % buckets] for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
        if len(found) >= least:
            drawable.append((-out[i][2], i))
    for rank, (_, i) in enumerate(sorted(drawable)[:percent * len(drawable) // 100], 1):
        out[i][3] = rank
    return out


@pytest.mark.parametrize("longest", [1, 3])
def test_same_draw_as_plain_counts(spark, sentence, monkeypatch, longest):
    monkeypatch.setattr(words, "RUN", 50)  # texts are worked through in several runs
    docs = [(i, sentence(i % 90, i % 60)) for i in range(200)] + [(300, None), (301, ""), (302, "…-!"), (303, "L'Été 日本 A1b " * 30)]
    target = [sentence(i, 30) for i in range(5)] + [None]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, rank int")
    found = resample(spark, table, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, buckets=500,
                     longest=longest, least_words=10)
    got = {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in found.collect()}
    assert got == plainly(docs, target, 30, 2024, 500, longest, 10)


def test_long_runs_cross_slices(monkeypatch):
    monkeypatch.setattr(words, "RUN", 4)
    text = "a bb ccc dd e ff ggg a bb"
    for longest in range(1, 12):
        found, total = hashed_features(text.encode(), longest)
        assert found == Counter(map(crc32, runs(text, longest)[1])) and total == 9


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert resample(spark, nothing, nothing).collect() == []
    one = spark.createDataFrame([(None, "word " * 30), (4, None)], nothing.schema)
    assert {r["doc_id"]: r["rank"] for r in resample(spark, one, nothing, percent=100).collect()} == {None: 1, 4: None}
