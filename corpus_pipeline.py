"""Clean a document table for language-model training, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame: the documents it
keeps, with the columns of ``documents``, or from the last stage their places in
packed token sequences. ``run`` applies all stages to the table ``documents`` of
a folder and stores each one's result in the shared folder, so that a stopped
or failed stage costs no earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import row_key, stored, without
from starmart.llm.decontaminate import find_contamination
from starmart.llm.jobs import TOXIC_FROM, tokenizer_path
from starmart.llm.language import UNDETERMINED, learn_profiles, predicted_language
from starmart.llm.packing import pack_documents
from starmart.llm.simhash import group_representatives
from starmart.llm.toxicity import learn_toxicity, toxicity_score


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set each document's language to the predicted one; those without any letters, null texts too, go.

    If no document has a language to learn from, the others stay as they are.
    Repeated rows all stay.
    """
    profiles = learn_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = predicted_language(spark, profiles, F.col("text"))
    columns = [F.col("_found.lang_pred").alias("lang") if c == "lang" else F.col(c) for c in docs.columns]
    return docs.withColumn("_found", found).where(F.col("_found.lang_pred") != UNDETERMINED).select(columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Toxic documents go. Null and empty texts stay, repeated rows fare alike, and without toxic labels all stay."""
    model = learn_toxicity(spark, docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity_score(spark, model, F.col("text")) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each near-duplicate group one row stays, that with the smallest id; null and empty texts form a group.

    Different texts under one id are different documents. The decision is made
    on ids and fingerprints, and then each text is moved once, whatever the
    table's size: a plan that broadcasts a short list would change with it.
    """
    kept = group_representatives(spark, docs, shingle_words=4, max_bits=4)
    keyed = docs.withColumn("_key", row_key(F.col("doc_id"), F.col("text")))
    return (keyed.join(kept.hint("shuffle_hash"), keyed["_key"] == kept["key"], "left_semi")
            .dropDuplicates(["_key", "doc_id", "text"]).drop("_key"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat a benchmark passage go, other texts under the same id stay. Null texts stay."""
    keyed = docs.withColumn("_key", row_key(F.col("doc_id"), F.col("text")))
    found = find_contamination(spark, keyed, spark.read.parquet(f"{folder}/benchmark.parquet"), id_col="_key")
    return without(keyed, stored(spark, found.where(F.size("hits") > 0).select("_key"), "contaminated"), "_key").drop("_key")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every token of the remaining documents in sequences of 1024; a null text is its end token alone."""
    return pack_documents(spark, docs, tokenizer_path())


STAGES = [
    ("language identification", identify_language),
    ("toxicity", drop_toxic),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
