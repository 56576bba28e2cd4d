"""Token ids of whole texts from a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The split pattern of byte-level BPE vocabularies: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# tiktoken's split pattern fails on some million white-space characters in a row.
LONG_SPACE = re.compile(r"\s{100000}")

_LOADED: dict[str, tiktoken.Encoding] = {}
_SLOWER: dict[str, Tokenizer] = {}


def _byte_letters() -> dict[str, int]:
    """The visible letter by which such a vocabulary file writes each byte."""
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def encoding(path: str) -> tiktoken.Encoding:
    """The encoding in a ``tokenizers`` JSON file, loaded once per process.

    The file's added tokens, such as an end-of-text mark, are one id each wherever a text has their string.
    """
    if path not in _LOADED:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        added = {x["content"]: x["id"] for x in spec["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in word): rank
                 for word, rank in spec["model"]["vocab"].items() if word not in added}
        _LOADED[path] = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)
    return _LOADED[path]


def text_ids(path: str, text: str) -> np.ndarray:
    """The ids of ``text``. ``tokenizers`` gives the same ones, more slowly, and takes any white space."""
    if not LONG_SPACE.search(text):
        return encoding(path).encode_to_numpy(text, allowed_special="all")
    if path not in _SLOWER:
        _SLOWER[path] = Tokenizer.from_file(path)
    return np.array(_SLOWER[path].encode(text, add_special_tokens=False).ids)


def token_ids(path: str, text: str | None, end_id: int) -> np.ndarray:
    """The ids of ``text`` (null: none) followed by ``end_id``, as little-endian unsigned 32-bit integers."""
    return np.append(text_ids(path, text) if text else [], end_id).astype("<u4")
