"""Sentence pieces: the ids and texts of the library itself, for odd, long and repeated texts."""

import os

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starmart.llm import sentence_pieces
from starmart.llm.sentence_pieces import PieceModel, decoded, encode_texts

ODD = ["", " ", "  a", "a  ", "▁", "x▁ y", "\n\t", "<s> </s> <unk>", "日本 🙂\x00é é", "12 345", "z" * 300, " " * 5000]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def test_same_ids_and_text_as_the_library(spark, sentence, path, library):
    texts = [*ODD, None, *(sentence(i, 3 * i) for i in range(60)), sentence(7, 21)]
    docs = spark.createDataFrame([(i if i else None, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    found = {r["doc_id"]: r for r in encode_texts(docs, path).withColumn("back", decoded(F.col("ids"), path)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(found[i or None]["ids"], "<u4").tolist() == ids
        assert found[i or None]["back"] == library.decode(ids)
    assert encode_texts(docs.limit(0), path).collect() == []


def test_runs_of_a_long_text_join_up(monkeypatch, path, library):
    monkeypatch.setattr(sentence_pieces, "RUN", 9)
    monkeypatch.setattr(sentence_pieces, "TABLE_WORDS", 5)
    model = PieceModel(path)

    @settings(max_examples=400, deadline=None)
    @given(st.text(st.sampled_from("ab  1é\n▁日🙂"), max_size=80))
    def check(text):
        ids = library.encode(text)
        assert np.frombuffer(model.encode([text])[0], "<u4").tolist() == ids
        assert model.decode(np.array([1, *ids, 2])) == library.decode([1, *ids, 2])

    check()
