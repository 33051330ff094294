"""Floating-point expressions with the edge cases spelled out."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A score must beat the mean by this share of it, so that rounding never decides a tie.
TIE_TOLERANCE = 1e-9

_MANTISSA_BITS = 53
_XXHASH_SEED = 42
_XXHASH_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def exceeds_mean(value: Column, mean: Column) -> Column:
    """Whether ``value`` lies above ``mean`` by more than rounding could explain."""
    return value - mean > TIE_TOLERANCE * F.abs(mean)


def float_divide(dividend: Column, divisor: Column) -> Column:
    """Division in which a zero divisor gives infinity or NaN instead of an error or null."""
    return F.when(divisor == 0, dividend * math.inf).otherwise(dividend / divisor)


def hash_uniform(*keys: Column | str, seed: int) -> Column:
    """A number in [0, 1) that looks random but depends only on ``keys`` and ``seed``.

    Unlike ``rand``, it is the same under any partitioning and when a task is run again.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)


def hash_uniform_array(keys: np.ndarray, seed: int) -> np.ndarray:
    """The numbers that :func:`hash_uniform` gives a column of longs, for use inside a task."""
    return (_xxhash64([seed], keys) >> 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)


def random_vector(key: str, width: int, seed: int) -> Column:
    """An array of ``width`` numbers from -1 to 1 that depends only on ``key`` and ``seed``."""
    elements = (f"xxhash64({seed}, {k}, `{key}`) / {2**63}D" for k in range(width))
    return F.expr(f"array({', '.join(elements)})")


def random_vector_entries(
    keys: np.ndarray, places: Sequence[int], seed: int
) -> np.ndarray:
    """Some places of each key's :func:`random_row`, one row per place, for use inside a task."""
    return np.array(
        [_xxhash64([seed, k], keys).view(np.int64) / 2.0**63 for k in places]
    )


def in_hash_sample(text: Column | str, n: int) -> Column:
    """Whether a text is among the one in ``n`` that its CRC-32 sets aside, as for a test set."""
    return F.crc32(F.encode(text, "UTF-8")) % n == 0


def _xxhash64(literals: Sequence[int], keys: np.ndarray) -> np.ndarray:
    """The bits that SQL's ``xxhash64`` gives some whole numbers followed by a column of longs."""
    p1, p2, p3, p4, p5 = np.array(_XXHASH_PRIMES, np.uint64)[:, None]

    def rotated(bits: np.ndarray, by: int) -> np.ndarray:
        return bits << by | bits >> 64 - by

    def mixed(bits: np.ndarray) -> np.ndarray:
        bits = (bits ^ bits >> 33) * p2
        bits = (bits ^ bits >> 29) * p3
        return bits ^ bits >> 32

    def with_long(state: np.ndarray, longs: np.ndarray) -> np.ndarray:
        bits = (state + p5 + 8) ^ (rotated(longs.astype(np.uint64) * p2, 31) * p1)
        return mixed(rotated(bits, 27) * p1 + p4)

    state = np.array([_XXHASH_SEED], np.uint64)
    for number in literals:
        if -(2**31) <= number < 2**31:
            state = mixed(
                rotated((state + p5 + 4) ^ (p1 * (number % 2**32)), 23) * p2 + p3
            )
        else:
            state = with_long(state, np.array([number]))
    return with_long(state, keys)
