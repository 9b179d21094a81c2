"""Splits Arrow text columns into words and hashes them without building Python strings.

Both word definitions used here are separated by ASCII characters only, so words
can be cut and hashed on the UTF-8 bytes. Hashes ignore the case of A-Z. Work goes
on in pieces of about a megabyte, so a very long text costs no more than its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20


def _table(separators: list[tuple[int, int]]) -> np.ndarray:
    word = np.ones(256, bool)
    for first, last in separators:
        word[first : last + 1] = False
    return word


#: Words of letters, digits and everything beyond ASCII.
ALPHANUMERIC = _table([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])
#: Words between ASCII white space.
SPACED = _table([(0x20, 0x20), (0x09, 0x0D)])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _stream(seed: int, n: int) -> np.ndarray:
    return mix(np.uint64(seed) + np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


_BYTES = _stream(11, 256)
_BYTES[65:91] = _BYTES[97:123]
_GRAM = _stream(13, 64) | np.uint64(1)


@lru_cache(maxsize=2)
def _positions(size: int) -> np.ndarray:
    return _stream(17, size) | np.uint64(1)


def _hash_piece(data: np.ndarray, starts: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a piece and where each word begins; ``starts`` are bytes at which a text begins."""
    inside = table[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = starts[starts < len(data)]
    first[starts] = inside[starts]
    begins = np.flatnonzero(first)
    if not len(begins):
        return np.empty(0, np.uint64), begins
    codes = data[inside]
    at = np.flatnonzero(first[inside])
    lengths = np.diff(at, append=len(codes))
    within = np.arange(len(codes)) - np.repeat(at, lengths)
    places = _positions(1 << max(10, int(lengths.max()).bit_length()))
    sums = np.add.reduceat(_BYTES[codes] * places[within], at)
    return mix(sums + lengths.astype(np.uint64)), begins


def _cut(data: np.ndarray, at: int, table: np.ndarray) -> int:
    """The first separator from ``at`` on, so that no word is cut in two."""
    while at < len(data):
        found = np.flatnonzero(~table[data[at : at + PIECE_BYTES]])
        if len(found):
            return at + int(found[0])
        at += PIECE_BYTES
    return len(data)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its rows; null rows are empty."""
    if pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8), offsets


def words_by_row(texts: pa.Array, table: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, word hashes, bounds) for runs of rows.

    Row ``first + i`` has the hashes from ``bounds[i]`` up to ``bounds[i + 1]``.
    """
    data, offsets = text_bytes(texts)
    row, n = 0, len(texts)
    while row < n:
        begin = offsets[row]
        last = max(row + 1, int(np.searchsorted(offsets, begin + PIECE_BYTES, "right")) - 1)
        if offsets[last] - begin <= PIECE_BYTES:
            hashes, begins = _hash_piece(data[begin : offsets[last]], offsets[row:last] - begin, table)
            bounds = np.searchsorted(begins, offsets[row : last + 1] - begin)
        else:
            text, at, parts = data[begin : offsets[last]], 0, []
            while at < len(text):
                end = _cut(text, at + PIECE_BYTES, table)
                parts.append(_hash_piece(text[at:end], np.zeros(1, np.int64), table)[0])
                at = end
            hashes = np.concatenate(parts)
            bounds = np.array([0, len(hashes)])
        yield row, hashes, bounds
        row = last


def grams(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every run of ``n`` words; runs may cross rows, which callers leave out by their bounds."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    out = np.full(len(words) - n + 1, np.uint64(n))
    for i in range(n):
        out += words[i : len(words) - n + 1 + i] * _GRAM[i]
    return mix(out)


def whole(words: np.ndarray) -> np.uint64:
    """Hash of a whole short sequence, equal to its only gram of that length."""
    return grams(words, len(words))[0]
