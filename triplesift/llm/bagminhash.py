"""BagMinHash signatures (Ertl, 2018) of texts as multisets of shingles.

Each weight level of a shingle (here its first, second, ... occurrence) has a Poisson process of
rate 1, whose points are assigned to random components of the signature. Each component keeps its
earliest point among the levels present in the text. The probability that two texts match in a
component is therefore exactly their weighted Jaccard similarity.

Levels are not simulated individually. They are grouped into ranges (0, 1], (1, 2], (2, 4], ...,
each with one process at the combined rate of its levels, and each point's level is sampled
afterwards. The number of processes is logarithmic in the weight, and a process stops as soon as its
time exceeds that of every point in the signature.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from triplesift.llm.words import (
    HASH_BASES,
    TokenizedTexts,
    splitmix64,
    concat_ranges,
    find_run_bounds,
)

_HASH_BITS = 48
_LOW_32_BITS_MASK = 0xFFFFFFFF


class ShingleBags(NamedTuple):
    """The distinct shingles of a batch of texts and their occurrence counts, sorted by text."""

    texts: int
    owners: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, tokenized: TokenizedTexts, shingle_words: int) -> ShingleBags:
        """Count the shingles of each text."""
        text_ids, hashes = tokenized.shingles(shingle_words)
        keys = np.sort(
            text_ids.astype(np.uint64) << _HASH_BITS | hashes >> (64 - _HASH_BITS)
        )
        starts, ends = find_run_bounds(keys)
        text_ids = keys[starts] >> _HASH_BITS
        shingles = keys[starts] & (1 << _HASH_BITS) - 1
        return cls(
            len(tokenized.texts), text_ids.view(np.int64), shingles, ends - starts
        )

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and a hash for each shingle's first, second, ... occurrence.

        Intersecting two texts' hash sets is equivalent to intersecting their shingle multisets.
        """
        occurrence_indices = concat_ranges(
            np.zeros_like(self.weights), self.weights
        ).view(np.uint64)
        hashes = np.repeat(self.shingles, self.weights) + splitmix64(occurrence_indices)
        return np.repeat(self.owners, self.weights), hashes.view(np.int64)

    def signatures(self, size: int) -> np.ndarray:
        """Return one signature row of ``size`` components per text."""
        num_ranges = 1 + np.frexp(self.weights - 1)[1]
        shingle_indices = np.repeat(np.arange(len(num_ranges)), num_ranges)
        range_indices = concat_ranges(np.zeros(len(num_ranges), np.int64), num_ranges)
        lower_bounds = (1 << range_indices) >> 1
        rates = np.maximum(lower_bounds, 1)
        accept_thresholds = (
            (self.weights[shingle_indices] - lower_bounds) / rates * 2.0**32
        )
        seeds = splitmix64(
            self.shingles[shingle_indices] | range_indices.view(np.uint64) << _HASH_BITS
        )
        text_ids = self.owners[shingle_indices]
        last_times = np.zeros(len(shingle_indices))
        num_drawn = 0

        # A point packs its time (float bits, which preserve sort order) above a random 32-bit id.
        min_points = np.full(self.texts * size, np.iinfo(np.int64).max)
        while len(seeds):
            draw_indices = np.arange(
                num_drawn, num_drawn := num_drawn + 1 + num_drawn // 3, dtype=np.uint64
            )
            random_bits = splitmix64(seeds + draw_indices[:, None] * HASH_BASES[0])
            point_ids = (random_bits & _LOW_32_BITS_MASK).view(np.int64)
            wait_times = (
                np.log(((random_bits >> 32).view(np.int64) + 0.5) * 2.0**-32) / -rates
            )
            times = last_times + (
                wait_times if len(draw_indices) == 1 else wait_times.cumsum(axis=0)
            )
            points = (
                times.astype(np.float32).view(np.int32).astype(np.int64) << 32
                | point_ids
            )
            is_accepted = (random_bits * HASH_BASES[1] >> 32).view(
                np.int64
            ) < accept_thresholds
            components = text_ids * size + (point_ids * size >> 32)
            np.minimum.at(min_points, components[is_accepted], points[is_accepted])

            max_per_text = min_points.reshape(-1, size).max(axis=1)
            active = np.flatnonzero(points[-1] >> 32 <= max_per_text[text_ids] >> 32)
            state = (seeds, text_ids, rates, accept_thresholds, times[-1])
            seeds, text_ids, rates, accept_thresholds, last_times = (
                values[active] for values in state
            )
        return (min_points & _LOW_32_BITS_MASK).view(np.uint64).reshape(-1, size)

    def bands(self, num_bands: int, band_rows: int) -> np.ndarray:
        """Return one row of LSH bucket keys per text. Different bands never share a key."""
        signatures = self.signatures(num_bands * band_rows).reshape(
            -1, band_rows, num_bands
        )
        keys = splitmix64(np.arange(1, num_bands + 1, dtype=np.uint64))
        for row in range(band_rows):
            keys = splitmix64(keys + signatures[:, row])
        return keys.view(np.int64)
