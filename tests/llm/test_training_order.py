"""Training order: a true permutation, the same on any partitioning, and exact shard files."""

import os
import zlib

import numpy as np

from starmart.llm import training_order
from starmart.llm.tokens import token_ids
from starmart.llm.training_order import permute, read_sequences, write_in_training_order


def test_permutation_is_one_to_one():
    for size in (1, 2, 5, 64, 1000, 4097):
        a, b = (permute(np.arange(size), size, key) for key in (1, 2))
        assert sorted(a) == list(range(size)) == sorted(b)
        assert size < 10 or (a != b).any()


def test_shards_hold_every_sequence_in_slot_order(spark, sentence, monkeypatch, tmp_path):
    monkeypatch.setattr(training_order, "SHARD_BYTES", 4000)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [sentence(i, 10 + 9 * i) for i in range(25)] + ["", None, "é"]
    docs = spark.createDataFrame([*((10 * i, t, 0) for i, t in enumerate(texts)), (None, "no id", 0), (0, texts[0], 0)],
                                 "doc_id long, text string, slot int")
    orders = []
    for parts in (1, 5):
        got = write_in_training_order(spark, docs.repartition(parts), vocabulary, 42, f"file://{tmp_path}/{parts}", length=64).collect()
        got.sort(key=lambda r: r["slot"])
        assert [r["slot"] for r in got] == list(range(len(got)))
        assert len({r["path"] for r in got}) > 1
        orders.append([(r["doc_id"], r["piece"]) for r in got])
        files = {path: list(read_sequences(path, 64)) for path in {r["path"] for r in got}}
        assert sum(map(len, files.values())) == len(got)
        for r in got:
            ids = files[r["path"]][r["position"]]
            assert zlib.crc32(ids[:r["n_tokens"]].astype("<u4")) == r["ids_crc32"] and (ids[r["n_tokens"]:] == 2).all()
        for i, text in enumerate(texts[1:], 1):
            own = sorted((r["piece"], files[r["path"]][r["position"]][:r["n_tokens"]].tolist()) for r in got if r["doc_id"] == 10 * i)
            assert [x for _, piece in own for x in piece] == token_ids(vocabulary, text, 2).tolist()
    assert orders[0] == orders[1] != sorted(orders[0], key=str)
    last = got[-1]
    assert len(list(read_sequences(last["path"], 64, last["position"]))) == 1
    assert write_in_training_order(spark, docs.limit(0), vocabulary, 1, f"file://{tmp_path}/none").collect() == []


def test_order_is_a_plain_sort_by_permuted_number_for_any_ids(spark, tmp_path):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = [-2**63, 2**63 - 1, 0, 5, -7, 2**40]
    docs = spark.createDataFrame([(i, "word " * (3 + n)) for n, i in enumerate(ids)], "doc_id long, text string")
    got = write_in_training_order(spark, docs, vocabulary, 3, f"file://{tmp_path}/wide", length=4).orderBy("slot").collect()
    pieces = 5 * 8 // 4 + 1  # no token is shorter than a byte, and the longest text has 40
    size = (2**64 + 1) * pieces
    number = [(r["doc_id"] + 2**63) * pieces + r["piece"] for r in got]
    assert list(permute(np.array(number, dtype=object), size, 3)) == sorted(permute(np.array(number, dtype=object), size, 3))
    assert len(set(number)) == len(got) > len(ids)
