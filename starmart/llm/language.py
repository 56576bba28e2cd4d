"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent letter n-grams, by rank.
A text is compared by its own such list: each of its n-grams is out of place by
the difference of the two ranks, or by the most there can be where the
profile lacks it, and the language with the smallest sum is predicted.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.common import added_up, slices

UNDETERMINED = "und"
LONGEST = 3  # bytes of an n-gram
TOP = 300  # n-grams of a profile

_BLANKED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
_ASCII_LETTER = re.compile(rb"[A-Za-z]")


def has_letter(text: bytes) -> bool:
    return bool(_ASCII_LETTER.search(text)) or any(c.isalpha() for c in text.decode("utf-8", "ignore"))


def gram_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The text's n-grams of 1 to ``LONGEST`` bytes and their counts.

    Words are runs of letters, in lower case for A-Z, with one blank on either
    side; n-grams of blanks alone don't count. An n-gram is held as its bytes
    in one integer, which tells lengths apart since no byte is zero.
    """
    line = b" " + b" ".join(text.translate(_BLANKED).split()) + b" "
    letters = np.frombuffer(line, np.uint8).astype(np.uint32)
    grams, now = [letters[letters != 32]], letters
    for n in range(1, LONGEST):
        now = (now[:-1] << np.uint32(8)) | letters[n:]
        grams.append(now)
    return np.unique(np.concatenate(grams), return_counts=True)


def most_frequent(grams: np.ndarray, counts: np.ndarray, top: int) -> np.ndarray:
    """The ``top`` most frequent n-grams, ties by n-gram."""
    return grams[np.lexsort((grams, -counts))[:top]]


@dataclass(frozen=True)
class Profiles:
    """Ranks of every profile n-gram (row) in every language (column); ``top`` where a profile lacks it."""
    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    top: int

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """The language with the smallest out-of-place distance, ties by name, and 1 minus its share of the most possible."""
        if not self.languages or not text or not has_letter(text):
            return UNDETERMINED, 0.0
        own = most_frequent(*gram_counts(text), self.top)
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == own)[:, None], self.ranks[at], self.top)
        known = ranks < self.top
        apart = np.where(known, np.abs(ranks - np.arange(len(own))[:, None]), self.top).sum(axis=0)
        best = int(np.argmin(apart))
        return self.languages[best], 1.0 - float(apart[best]) / (self.top * len(own))


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", top: int = TOP) -> Profiles:
    """Profiles from every row with a text and a language; each language value gets one.

    N-grams are counted per batch of rows and added up by Spark, so the driver
    receives ``top`` rows per language alone.
    """
    def count(batches):
        for batch in batches:
            parts: dict[str, list] = {}
            for part in slices(batch, 0):
                texts: dict[str, list] = {}
                for text, lang in zip(part.column(0), part.column(1).to_pylist()):
                    texts.setdefault(lang, []).append(text.as_py())
                for lang, own in texts.items():
                    parts.setdefault(lang, []).append(gram_counts(b" ".join(own)))
            for lang, counted in parts.items():
                grams, counts = added_up(counted)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(counts)],
                    names=["lang", "gram", "n"])

    source = docs.select(F.col(text_col).cast("binary").alias("t"), F.col(lang_col).cast("string").alias("l")).dropna()
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = (source.mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
              .withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < top)
              .select("lang", "gram", "rank").collect())
    languages = sorted({r["lang"] for r in ranked})
    grams = np.array(sorted({r["gram"] for r in ranked}), dtype=np.uint32)
    ranks = np.full((len(grams), len(languages)), top, dtype=np.int64)
    for r in ranked:
        ranks[np.searchsorted(grams, r["gram"]), languages.index(r["lang"])] = r["rank"]
    return Profiles(languages, grams, ranks, top)


def predicted_language(spark: SparkSession, profiles: Profiles, text: Column) -> Column:
    """Column struct(lang_pred, score) of a text column.

    ``score`` runs from 0 to 1, 1 for a text that ranks its n-grams as the
    profile does. A null text, or one without a letter, is 'und' with score 0.
    """
    shared = spark.sparkContext.broadcast(profiles)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], names=["lang_pred", "score"])

    return predict(text.cast("binary"))
