"""Words of UTF-8 texts by a byte table, in runs that bound the memory of long texts.

A table of 256 bytes puts A-Z in lower case and a blank in place of every
separator. Bytes from 0x80 on always belong to words, so letters outside ASCII
stay whole and ``bytes.split`` gives the words.
"""

from __future__ import annotations

from collections.abc import Iterator

LETTERS = "abcdefghijklmnopqrstuvwxyz"
DIGITS = "0123456789"
RUN = 1 << 20  # bytes split at once


def word_bytes(kept: str) -> bytes:
    """The byte table whose words are runs of the ASCII characters ``kept`` and of all others from 0x80 on."""
    table = bytearray(b" " * 128 + bytes(range(128, 256)))
    for c in kept:
        table[ord(c)] = ord(c)
        table[ord(c.upper())] = ord(c)
    return bytes(table)


def word_runs(text: bytes | None, table: bytes) -> Iterator[list[bytes]]:
    """The words of a text (null: none) in order, in lists that cover about ``RUN`` bytes each."""
    plain, start = (text or b"").translate(table), 0
    while start < len(plain):
        stop = plain.find(b" ", start + RUN)
        stop = len(plain) if stop < 0 else stop
        if words := plain[start:stop].split():
            yield words
        start = stop
