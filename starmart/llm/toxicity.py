"""Toxicity score: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

Every n-gram gets the logarithm of how much more often it occurs in toxic than
in other labelled documents. A text is the set of its n-grams, each with that
ratio as its value, and a logistic regression weighs them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import added_up, slices, stored

LENGTHS = (3, 4, 5)  # characters of an n-gram
SLOTS = 1 << 20


def grams(text: bytes | None) -> np.ndarray:
    """Every n-gram within a word and the blanks around it, repeats included, as a 64-bit hash of its characters.

    Words are runs without white space, in lower case.
    """
    line = f" {' '.join((text or b'').decode('utf-8', 'replace').lower().split())} "
    letters = np.frombuffer(line.encode("utf-32-le"), "<u4").astype(np.int64)
    blank = letters == 32
    out, now, parted = [], letters, np.zeros(len(letters), dtype=bool)  # parted: a blank between first and last
    for n in range(1, max(LENGTHS)):
        now = now[:-1] * 0x2545F4914F6CDD1D + letters[n:]
        parted = parted[:-1] | blank[n - 1:-1] if n > 1 else parted[:-1]
        if n + 1 in LENGTHS:
            out.append(now[~parted])
    return np.concatenate(out)


def _slot(found: np.ndarray) -> np.ndarray:
    return (found * 0x9E3779B1) >> 12 & (SLOTS - 1)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted ``features`` with their weights, ratios included; ``slots`` rules out most other n-grams at once."""
    features: np.ndarray
    weights: np.ndarray
    bias: float
    slots: np.ndarray

    def used(self, text: bytes | None) -> np.ndarray:
        """Places of the features that a text has."""
        found = grams(text)
        found = np.unique(found[self.slots[_slot(found)]])
        at = np.searchsorted(self.features, found)
        known = at < len(self.features)
        return at[known][self.features[at[known]] == found[known]]

    def score(self, text: bytes | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[self.used(text)].sum() + self.bias, -700, 700))))


def _model(features: np.ndarray, weights: np.ndarray, bias: float) -> ToxicityModel:
    slots = np.zeros(SLOTS, dtype=bool)
    slots[_slot(features)] = True
    return ToxicityModel(features, weights, bias, slots)


def _class_counts(labelled: DataFrame) -> DataFrame:
    """(gram, toxic, other): labelled documents of each class that hold the n-gram."""
    def count(batches):
        for batch in batches:
            none = np.zeros(0, np.int64)
            seen = ([(none, none)], [(none, none)])
            for part in slices(batch, 0):
                own = ([none], [none])
                for text, label in zip(part.column(0), part.column(1).to_pylist()):
                    own[label].append(np.unique(grams(text.as_py())))
                for label in (0, 1):
                    seen[label].append(np.unique(np.concatenate(own[label]), return_counts=True))
            for label in (0, 1):
                found, counts = added_up(seen[label])
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts * label), pa.array(counts * (1 - label))],
                                                 names=["gram", "toxic", "other"])

    return (labelled.select("text", "label").mapInArrow(count, "gram long, toxic long, other long")
            .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))


def learn_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic", sample_rows: int = 40_000,
                   least_texts: int = 3, least_chi2: float = 10.8, ridge: float = 1.0) -> ToxicityModel:
    """Fit the classifier on documents that ``labels`` (id, 0 or 1) marks.

    At most about ``sample_rows`` labels are used, taken evenly by a hash of
    their id, so their table is small enough to send to every task and no text
    is shuffled. Copies of a text count once, with the label most of them have.
    An n-gram is used if ``least_texts`` have it and its link to the label is no
    accident (chi-square of ``least_chi2`` or more, by chance one in 1,000),
    however rare it is. A few wrongly labelled documents are left to the penalty
    ``ridge``. Rows with a null id, text or label don't count. Without documents
    of both classes every text scores 0.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where(
        "id is not null and label in (0, 1)")
    share = min(1.0, sample_rows / max(1, marked.count()))
    chosen = marked.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).where("text is not null")
    rows = stored(spark, texts.join(F.broadcast(chosen), "id").groupBy("text")
                  .agg((F.avg("label") >= 0.5).cast("int").alias("label")), "toxicity-sample")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return _model(np.zeros(0, np.int64), np.zeros(0), -700.0)
    n1, n0 = sizes[1], sizes[0]
    a, b = F.col("toxic").cast("double"), F.col("other").cast("double")
    chi2 = (n1 + n0) * F.pow(a * n0 - b * n1, F.lit(2)) / ((a + b) * (n1 + n0 + 1 - a - b) * float(n1) * float(n0))
    kept = (_class_counts(rows).where(F.col("toxic") + F.col("other") >= least_texts)
            .where(chi2 >= least_chi2).toArrow().sort_by("gram"))
    features, toxic, other = (kept[c].to_numpy() for c in ("gram", "toxic", "other"))
    if not len(features):
        return _model(features, np.zeros(0), float(np.log(n1 / n0)))
    ratios = np.log((toxic + 1) / (n1 + 2)) - np.log((other + 1) / (n0 + 2))
    shared = spark.sparkContext.broadcast(_model(features, ratios, 0.0))

    @F.arrow_udf("array<int>")
    def used(values: pa.Array) -> pa.Array:
        return pa.array([shared.value.used(t.as_py()) for t in values], pa.list_(pa.int32()))

    @F.udf(VectorUDT())
    def vector(places):
        return Vectors.sparse(len(shared.value.weights), places, shared.value.weights[places])

    sample = stored(spark, rows.select(used("text").alias("used"), "label"), "toxicity-features")
    fitted = LogisticRegression(labelCol="label", regParam=ridge / (n1 + n0), standardization=False).fit(
        sample.select(vector("used").alias("features"), "label"))
    return _model(features, fitted.coefficients.toArray() * ratios, float(fitted.intercept))


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Probability, from 0 to 1, that a text is toxic; a null text scores as an empty one."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return score(text.cast("binary"))
