"""Vectorized tokenization of text batches into hashed words.

A word is a run of letters, digits and combining marks, or a single ideograph or kana. Word hashes
are case-insensitive. Offsets are in code points, matching Python slices and Spark's ``substring``.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in chunks of about this size so that their arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 18
# Odd multipliers for two independent polynomial hashes.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD1B54A32D192ED03)

_ROW_OVERHEAD = 64
_MAX_LOOKUP_CODE_POINT = 0x20000
_UNSPACED_SCRIPT_RANGES = (
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, 0x20001),
)
_JOINING, _ALONE = 1, 2


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def find_run_bounds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:]


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[slice, list[str]]]:
    """Yield ``(row slice, texts)`` chunks without splitting any text.

    Nulls become empty strings and invalid UTF-8 is replaced with U+FFFD.
    """
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    cumulative_bytes = np.cumsum(pc.binary_length(raw).to_numpy() + _ROW_OVERHEAD)
    for start, end in zip(*find_run_bounds(cumulative_bytes // CHUNK_BYTES)):
        rows = slice(int(start), int(end))
        yield rows, [text.decode(errors="replace") for text in raw[rows].to_pylist()]


class RollingHash:
    """Hashes any span of a sequence in constant time. Hashes are independent of position."""

    def __init__(self, values: np.ndarray, base: int = HASH_BASES[0]) -> None:
        size = len(values)
        powers, self._backward = _get_default_powers(base)
        if size >= len(powers):
            powers, self._backward = _compute_powers(base, size + 1)
        self._sums = np.zeros(size + 1, np.uint64)
        np.multiply(values, powers[:size], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each span ``[start, end)``."""
        return splitmix64(
            (self._sums[ends] - self._sums[starts]) * self._backward[starts]
        )


class HashIndex:
    """Lookup index over a fixed array of hashes. A bitmap prefilter rejects most misses."""

    _BITS = 20

    def __init__(self, hashes: np.ndarray) -> None:
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matches in ``hashes`` and in the indexed array."""
        candidates = np.flatnonzero(self._occupied[self._cell(hashes)])
        pos = np.searchsorted(self._sorted, hashes[candidates]).clip(
            max=len(self._sorted) - 1
        )
        is_match = self._sorted[pos] == hashes[candidates]
        return candidates[is_match], self._order[pos[is_match]]

    @cached_property
    def _occupied(self) -> np.ndarray:
        occupied = np.zeros(1 << self._BITS, bool)
        occupied[self._cell(self._sorted)] = True
        return occupied

    def _cell(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self._BITS)).view(np.int64)


class TokenizedTexts:
    """A tokenized batch of texts, concatenated in ``chars`` with line feeds around each text.

    Text ``t`` starts at ``chars[origins[t]]`` and has the words ``first[t]:first[t + 1]``. Word
    ``w`` belongs to text ``owners[w]`` and is ``chars[starts[w]:ends[w]]``.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        self.texts = texts
        self.chars = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        code_points = self.chars.astype(np.intp)
        classes, values = (
            table.take(code_points, mode="clip") for table in _build_character_tables()
        )
        is_boundary = (classes[:-1] & classes[1:] & _JOINING) == 0
        self.starts = np.flatnonzero(is_boundary & (classes[1:] > 0)) + 1
        self.ends = np.flatnonzero(is_boundary & (classes[:-1] > 0)) + 1
        self.first = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.first)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self._spans = RollingHash(values)
        self.hashes = self._spans.of(self.starts, self.ends)

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and prefix hash of each word with a prefix of ``length`` characters."""
        word_idx = np.flatnonzero(self.ends - self.starts >= length)
        starts = self.starts[word_idx]
        return word_idx, ~self._spans.of(starts, starts + length)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each shingle of ``size`` consecutive words.

        A text with fewer words produces a single shingle, or none if it has no words.
        """
        counts = np.maximum(self.counts - size + 1, self.counts > 0)
        text_idx = np.repeat(np.arange(len(counts)), counts)
        starts = concat_ranges(self.first[:-1], counts)
        ends = np.minimum(starts + size, self.first[1:][text_idx])
        return text_idx, RollingHash(self.hashes).of(starts, ends)

    def line_feeds(self) -> np.ndarray:
        """Return the offsets of all line feeds in ``chars``, including the text delimiters."""
        return np.flatnonzero(self.chars == ord("\n"))

    def between(self, split_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split the texts at the given offsets in ``chars`` into word spans ``[start, end)``."""
        boundaries = np.union1d(np.searchsorted(self.starts, split_offsets), self.first)
        return boundaries[:-1], boundaries[1:]

    def per_text(
        self, text_idx: np.ndarray, values: pa.Array | np.ndarray
    ) -> pa.ListArray:
        """Group values into one list per text. They must already be sorted by ``text_idx``."""
        offsets = np.searchsorted(text_idx, np.arange(len(self.texts) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from code point to character class and case-insensitive hash."""
    chars = list(map(chr, range(_MAX_LOOKUP_CODE_POINT + 1)))
    classes = np.array(
        [unicodedata.category(char)[0] in "LMN" for char in chars], np.uint8
    )
    for start, end in _UNSPACED_SCRIPT_RANGES:
        classes[start:end] *= _ALONE
    folded = (
        lower if len(lower := char.casefold()) == 1 else char.lower()[0]
        for char in chars
    )
    return classes, splitmix64(np.fromiter(map(ord, folded), np.uint64) + HASH_BASES[1])


def _compute_powers(base: int, size: int) -> tuple[np.ndarray, ...]:
    """Return the first ``size`` powers of ``base`` and of its inverse, modulo 2**64."""
    factors = (base, pow(base, -1, 2**64))
    return tuple(np.cumprod(np.full(size, factor, np.uint64)) for factor in factors)


@cache
def _get_default_powers(base: int) -> tuple[np.ndarray, ...]:
    return _compute_powers(base, 2 * CHUNK_BYTES)
