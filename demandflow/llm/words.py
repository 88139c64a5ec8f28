"""Hashes of words and word sequences, computed for whole Arrow batches at once.

A word's hash is a polynomial over its bytes. Prefix sums of the polynomial give
the hash of every word, and of every run of k words, in a few array passes
whatever k is. Hashes depend only on the words, never on process or batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_RUN_BASE = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}

#: Text bytes worked on at once; a longer text is one piece of its own.
PIECE_BYTES = 1 << 20
PIECE_ROWS = 2048


class Words(NamedTuple):
    """Words of several texts: ``first[i]:first[i + 1]`` are those of text ``i``, ``bounds`` its bytes."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    bounds: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _alphabet(separators: bytes, lower: bool) -> np.ndarray:
    """A 64-bit value for each byte; 0 for separators, the same for both cases if ``lower``."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    if lower:
        values[65:91] = values[97:123]
    values[np.frombuffer(separators, np.uint8)] = 0
    return values


_SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Words are runs of anything but blanks, tabs and line ends; case counts.
VERBATIM = _alphabet(_SPACES, lower=False)
#: Words are runs of letters, digits and non-ASCII characters; A-Z equal a-z.
LETTERS = _alphabet(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)


def _powers(n: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of an odd base and of its inverse modulo 2**64."""
    have = _POWERS.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, 1 << 16)
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, b & _MASK, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        have = (both[0], both[1])
        if size <= 2 * PIECE_BYTES:
            _POWERS[base] = have
    return have


def _prefix(values: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    power, inverse = _powers(len(values) + 1, base)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return sums, inverse


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts and where each text begins and ends; a null text is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def split_words(texts: pa.Array, alphabet: np.ndarray) -> Words:
    """The words of every text with their hashes and byte positions."""
    data, bounds = text_bytes(texts)
    values = alphabet[data]
    inside = values != 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums, inverse = _prefix(values, _BASE)
    hashes = mix((sums[end] - sums[start]) * inverse[start])
    return Words(hashes, np.searchsorted(start, bounds), start, end, data, bounds)


def runs(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of k words, those across the end of a text included."""
    if len(hashes) < k:
        return np.zeros(0, np.uint64)
    sums, inverse = _prefix(hashes, _RUN_BASE)
    return mix((sums[k:] - sums[:-k]) * inverse[: len(hashes) - k + 1])


def between(hashes: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of word positions a and b that gives the hash of words a to b - 1, as ``runs`` does."""
    sums, inverse = _prefix(hashes, _RUN_BASE)
    return lambda a, b: mix((sums[b] - sums[a]) * inverse[a])


def inside(first: np.ndarray, k: int) -> np.ndarray:
    """Whether a run of k words that begins at each word ends in the same text."""
    last = np.repeat(first[1:], np.diff(first))
    return (np.arange(len(last)) + k <= last)[: max(0, len(last) - k + 1)]


def windows(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of k words inside one text, and the index of each run's first word."""
    at = np.flatnonzero(inside(words.first, k))
    return runs(words.hashes, k)[at], at


def without_each(hashes: np.ndarray) -> np.ndarray:
    """The hash of one text's words with each word left out in turn, equal to that of the shorter text."""
    sums, inverse = _prefix(hashes, _RUN_BASE)
    after = (sums[-1] - sums[1:]) * np.uint64(pow(_RUN_BASE, -1, 1 << 64))
    return mix(sums[:-1] + after)


def pieces(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about PIECE_BYTES of text, so that work arrays stay small."""
    _, bounds = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = int(np.searchsorted(bounds, bounds[at] + PIECE_BYTES, side="right")) - 1
        to = min(max(to, at + 1), at + PIECE_ROWS, batch.num_rows)
        yield batch.slice(at, to - at)
        at = to
