"""Runnable corpus jobs: each takes a session and the folder holding the tables.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role,
text), one Parquet table each. Jobs that learn a model leave out a fixed fold of
the documents, told by a checksum of the id, so that results can be judged on
documents the model has not seen. The tokenizer's vocabulary file is read from
the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import fold
from starmart.llm.context_tree import score_texts
from starmart.llm.decontaminate import find_contamination
from starmart.llm.divergence import source_divergence
from starmart.llm.language import learn_profiles, predicted_language
from starmart.llm.neighbours import nearest_neighbours
from starmart.llm.packing import pack_documents
from starmart.llm.perspectives import rotate_perspectives
from starmart.llm.resampling import resample
from starmart.llm.sentence_pieces import decoded, encode_texts
from starmart.llm.simhash import near_duplicates
from starmart.llm.toxicity import learn_toxicity, toxicity_score
from starmart.llm.training_order import training_order_of
from starmart.llm.warc import archive_round_trip

TOXIC_FROM = 0.7
SHUFFLE_KEY = 20_240_601


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once from each speaker's side, with training masks."""
    return rotate_perspectives(_table(spark, folder, "conversations"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records in ZIP packages, repeats as revisits, and read them back."""
    return archive_round_trip(spark, _table(spark, folder, "pages"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark, _table(spark, folder, "documents"))


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token sequences in a keyed training order and list every sequence's slot."""
    return training_order_of(spark, _table(spark, folder, "documents"), tokenizer_path(), SHUFFLE_KEY)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id."""
    return nearest_neighbours(spark, _table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    score = toxicity_score(spark, learn_toxicity(spark, docs, labels.where(~held_out)), F.col("text"))
    return (docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into token sequences of 1024."""
    return pack_documents(spark, _table(spark, folder, "documents"), tokenizer_path())


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a context tree learned from six sevenths of them."""
    held_out = fold(F.col("doc_id"), 7) == 2
    scores = score_texts(spark, _table(spark, folder, "documents"), ~held_out)
    return scores.withColumn("held_out", ~F.col("training")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and of which items."""
    found = find_contamination(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = predicted_language(spark, learn_profiles(docs.where(~held_out)), F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("f")).select("doc_id", "held_out", "f.*")


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text into SentencePiece ids and decode them again; checksums of both."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_texts(_table(spark, folder, "documents"), model)
    return encoded.select(
        "doc_id", F.floor(F.length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), model).cast("binary"), 256).alias("decoded_sha256"))


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How the words of each source differ from those of the other sources and of the whole language."""
    return source_divergence(spark, _table(spark, folder, "documents"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents in proportion to their likeness to the benchmark texts."""
    drawn = resample(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
