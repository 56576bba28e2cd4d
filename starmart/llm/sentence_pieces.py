"""SentencePiece encoding through a table of distinct marked words, and decoding.

SentencePiece writes each space as a mark in front of the word that follows it.
In most vocabularies no piece goes on from a word into the next mark, so every
marked word is segmented on its own, whatever stands around it. A task therefore
keeps a table of the marked words it has met, segments each distinct one once,
and joins the ids back in the order of the text.
"""

from __future__ import annotations

import re
from struct import pack

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from starmart.llm.common import slices

MARK = "▁"  # stands for a space
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
WORD_START = re.compile(f"(?<!{MARK}){MARK}")
TABLE_WORDS = 200_000  # the table starts anew beyond this many words
TABLE_LETTERS = 100  # longer words don't stay in the table
RUN = 1 << 20  # letters, or ids, handled at once

_LOADED: dict[str, "PieceModel"] = {}


def packed(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


class PieceModel:
    """A SentencePiece model file with the packed ids of the marked words met so far."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(MARK in piece.lstrip(MARK) for piece in pieces):
            raise ValueError(f"{path} has pieces that cross spaces, so words cannot be segmented one by one")
        if self.model.normalize("a  ") != f"{MARK}a{MARK}{MARK}":
            raise ValueError(f"{path} does not keep every space and put one in front")
        self.starts_word = np.array([piece.startswith(MARK) for piece in pieces])
        self.blank = self.model.piece_to_id(MARK)
        self.table: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        new = [w for w in words if w != MARK]
        # The model puts the first mark there itself; of a lone mark it would see nothing.
        plain = [w[1:].replace(MARK, " ") for w in new]
        self.table.update(zip(new, map(packed, self.model.encode(plain, num_threads=1))))
        self.table[MARK] = packed([self.blank])

    def _joined(self, texts: list[list[str]]) -> list[bytes]:
        """The packed ids of texts given as marked words; words new to the table are segmented together."""
        words = set().union(*texts)
        new = words.difference(self.table)
        if len(self.table) + len(new) > TABLE_WORDS:
            self.table.clear()
            new = words
        self._learn(new)
        ids = [b"".join(map(self.table.__getitem__, text)) for text in texts]
        for word in new:
            if len(word) > TABLE_LETTERS:
                del self.table[word]
        return ids

    def _long(self, marked: str) -> bytes:
        parts, start = [], 0
        while start < len(marked):
            cut = WORD_START.search(marked, start + RUN)
            stop = cut.start() if cut else len(marked)
            parts += self._joined([MARKED_WORD.findall(marked, start, stop)])
            start = stop
        return b"".join(parts)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text, the same as the model's own ``encode`` gives."""
        marked = [self.model.normalize(text) for text in texts]
        if sum(map(len, marked)) > 2 * RUN:
            return [self._long(text) for text in marked]
        return self._joined([MARKED_WORD.findall(text) for text in marked])

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, the same as the model's own ``decode`` gives; long ones in runs of whole words."""
        parts, start = [], 0
        while start < len(ids):
            later = np.flatnonzero(self.starts_word[ids[start + RUN:start + 2 * RUN]])
            stop = start + RUN + int(later[0]) if len(later) else len(ids)
            before = [self.blank] if start else []  # of the first space the model takes one away
            parts.append(self.model.decode(before + ids[start:stop].tolist()))
            start = stop
        return "".join(parts)


def piece_model(path: str) -> PieceModel:
    """The model of a file, loaded once per process."""
    if path not in _LOADED:
        _LOADED[path] = PieceModel(path)
    return _LOADED[path]


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids) of every row: the begin id, the text's ids and the end id.

    ``ids`` are little-endian unsigned 32-bit integers in one binary value. A
    null text counts as empty and has the begin and end ids alone. Repeated
    rows and null ids are kept, extra columns ignored; an empty table gives no
    rows.
    """
    def encode(batches):
        model = piece_model(model_path)
        begin, end = packed([model.model.bos_id()]), packed([model.model.eos_id()])
        for batch in batches:
            for part in slices(batch, 1):
                ids = [begin + x + end for x in model.encode([text or "" for text in part.column(1).to_pylist()])]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], names=[id_col, "ids"])

    source = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return source.mapInArrow(encode, T.StructType([T.StructField(id_col, source.schema[0].dataType),
                                                   T.StructField("ids", T.BinaryType())]))


def decoded(ids: Column, model_path: str) -> Column:
    """The text of packed ids; begin and end ids add nothing, and null ids give null."""
    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        model = piece_model(model_path)
        return column.map(lambda x: None if x is None else model.decode(np.frombuffer(x, "<u4")))

    return decode(ids)
