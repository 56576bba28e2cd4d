"""Phrase matches against a plain scan of every window in every document."""

import re

from starmart.llm import decontaminate
from starmart.llm.decontaminate import find_contamination


def plain_words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain(text, items):
    words, hits, found = plain_words(text), set(), set()
    for item, body in items:
        own = plain_words(body)
        for at in range(max(1, len(own) - 9) if own else 0):
            window = own[at:at + 10]
            for start in range(len(words) - len(window) + 1):
                if words[start:start + len(window)] == window:
                    hits.update(range(start, start + len(window)))
                    found.add(str(item))
    return len(words), sorted(hits), sorted(found)


def test_matches_plain_scan(spark, sentence, monkeypatch):
    items = [(i, sentence(i, 8 + 3 * i)) for i in range(8)] + [(20, "short one"), (21, ""), (22, None), (23, "short one"),
                                                              (24, "same same same same same same same same same same same")]
    long = [items[k][1] for k in range(8)]
    texts = [sentence(90 + i, 40) for i in range(10)]
    texts += [f"{texts[i]} {long[i].upper().replace(' ', ', ')}! {texts[i + 1]}" for i in range(7)]
    texts += [long[5][:60], "A SHORT--one", "short", "same " * 30, "", None, "...", "é 1 ü", " ".join(long), long[3] + "\n" + long[3]]
    rows = [(i, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[12:14], "doc_id long, text string, n_words long")
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = sorted((i, *plain(t, items)) for i, t, _ in rows + rows[12:14])
    for block, stretch in ((20_000_000, 1_000_000), (300, 70)):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
        monkeypatch.setattr(decontaminate, "STRETCH_WORDS", stretch)
        got = find_contamination(spark, docs, bench).collect()
        assert sorted((r["doc_id"], r["n_words"], sorted(r["hits"]), sorted(r["items"])) for r in got) == want


def test_proximity_allows_words_between(spark):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "one two extra three four"), (3, "four three two one")],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(7, "one two three four")], "item_id long, text string")
    hit = lambda slop: {r["doc_id"] for r in find_contamination(spark, docs, bench, slop=slop).collect() if r["hits"]}
    assert hit(0) == {1} and hit(1) == {1, 2}


def test_proximity_ignores_the_document_before(spark):
    texts = ["x one two", "two one four three", "three four", "one extra two three four"]
    bench = spark.createDataFrame([(7, "one two three four")], "item_id long, text string")

    def hits(rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
        return {r["doc_id"]: sorted(r["hits"]) for r in find_contamination(spark, docs, bench, slop=2).collect()}

    rows = list(enumerate(texts))
    together = hits(rows)
    assert together == {k: v for row in rows for k, v in hits([row]).items()} and together[1] and together[3] and not together[0]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(7, "a")], "item_id long, text string")
    assert [r["hits"] for r in find_contamination(spark, docs, bench.limit(0)).collect()] == [[], []]
    assert find_contamination(spark, docs.limit(0), bench).collect() == []
