"""Packing: every id once and in order, gapless sequences, and few of them."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from starmart.llm.packing import pack_documents, plan_sequences
from starmart.llm.tokens import token_ids


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_and_places(spark, sentence, vocabulary):
    texts = [sentence(i, 5 + 7 * i) for i in range(30)] + ["", None, " ", "a  b\n\n c\t", "<|endoftext|>", "one <|endoftext|>\n two<|endoftext|><|endoftext", "Ünï çödé 日本 🙂", sentence(1, 900)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    got = pack_documents(spark, docs, vocabulary, capacity=256).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        pieces = sorted(by_doc[i], key=lambda r: r["piece"])
        assert [r["piece"] for r in pieces] == list(range(-(-len(ids) // 256)))
        assert all(r["length"] == 256 for r in pieces[1:]) and sum(r["length"] for r in pieces) == len(ids)
        for r in pieces:
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes())
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    total = sum(r["length"] for r in got)
    assert len(by_sequence) <= 1.05 * total / 256 + 2


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 2000), max_size=40))
def test_plan_uses_every_piece_once(counts):
    plan, used = plan_sequences(counts, 64), defaultdict(int)
    for lengths, times in plan:
        assert sum(lengths) <= 64 and times > 0
        for x in lengths:
            used[x] += times
    assert used == counts
    if sum(counts.values()) > 20 and min(counts) <= 8:
        assert sum(t for _, t in plan) <= 2 * sum(k * v for k, v in counts.items()) / 64 + 2


def test_exact_complements_leave_no_gap():
    assert plan_sequences({60: 5, 40: 5}, 100) == [((60, 40), 5)]
    assert plan_sequences({50: 2, 30: 2, 20: 2}, 100) == [((50, 50), 1), ((30, 20, 20, 30), 1)]
    assert plan_sequences({70: 3, 10: 9}, 100) == [((70, 10, 10, 10), 3)]


def test_repeats_and_empty_table(spark, vocabulary):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b")], "doc_id long, text string")
    got = pack_documents(spark, docs, vocabulary).collect()
    assert len(got) == 3 and len({(r["sequence_id"], r["offset"]) for r in got}) == 3
    assert pack_documents(spark, docs.limit(0), vocabulary).collect() == []


@pytest.mark.parametrize("text", [" " * 3_000_000, "a" + " \n" * 1_000_000 + "b c", "a  b" + "\t" * 99_999 + " c"])
def test_long_white_space(vocabulary, text):
    ids = Tokenizer.from_file(vocabulary).encode(text, add_special_tokens=False).ids
    assert token_ids(vocabulary, text, 2).tolist() == [*ids, 2]
