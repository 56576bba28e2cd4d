"""Fingerprints and groups against a plain computation over all pairs."""

import random

import numpy as np
import pytest
import xxhash

from starmart.llm import simhash


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, ids, bits):
    low = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a, x in zip(ids, prints):
            for b, y in zip(ids, prints):
                if (x ^ y).bit_count() <= bits and low[a] < low[b]:
                    low[b], changed = low[a], True
    return [low[i] for i in ids]


def test_groups_match_all_pairs(spark, sentence):
    texts = [sentence(i, 60) for i in range(40)]
    texts += [t + " tail" for t in texts[:10]] + [t.upper() for t in texts[5:12]] + [t.replace(" ", "\n\t") for t in texts[:4]]
    texts += ["", None, " \n ", "one", "One", "two words", "é è ü", "x " * 3000, texts[0]]
    docs = spark.createDataFrame([(500 - i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = {r["doc_id"]: r for r in simhash.near_duplicates(spark, docs).collect()}
    prints, ids = [plain_fingerprint(t) for t in texts], [500 - i for i in range(len(texts))]
    assert [got[i]["fingerprint"] for i in ids] == [f"{p:016x}" for p in prints]
    assert [got[i]["component_id"] for i in ids] == plain_groups(prints, ids, 4)


@pytest.mark.parametrize("trie_rows", [20_000, 40])
def test_links_join_every_near_pair(spark, trie_rows):
    """Random clusters, chains and lone fingerprints; small tries force the slicing of large ones."""
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(300)}
    for base in list(prints)[:20]:
        for _ in range(10):
            base ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
            prints.add(base)
    prints = sorted(prints)
    leaves = spark.createDataFrame([(i, int(np.uint64(p).view(np.int64))) for i, p in enumerate(prints)], "id long, fingerprint long")
    links = [tuple(r) for r in simhash.near_links(spark, leaves, 4, trie_rows).collect()]
    low = list(range(len(prints)))

    def root(i):
        while low[i] != i:
            i = low[i]
        return i
    for a, b in links:
        x, y = sorted((root(a), root(b)))
        low[y] = x
    assert [root(i) for i in range(len(prints))] == plain_groups(prints, list(range(len(prints))), 4)


def test_more_blocks_agree_with_fewer():
    for rows in (10, 10**6, 10**8, 10**11):
        splits = simhash._splits(rows, 4)
        blocks = {r for s in splits for r in s}
        assert sum(w for _, w in blocks) == 64 and all(len(s) == len(blocks) - 4 for s in splits)


def test_repeats_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(3, "a b"), (3, "a b"), (None, "a b"), (None, "c d e")], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in simhash.near_duplicates(spark, docs).collect())
    assert got == [(0, 0), (0, 3), (3, 3), (3, 3)]
    assert simhash.near_duplicates(spark, docs.limit(0)).collect() == []
