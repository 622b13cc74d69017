"""Deterministic random values computed from a seed and each row's keys.

Results are therefore unaffected by task retries, partitioning or input order. The ``salt``
string keeps the values of different operators independent when they share a seed.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

from seqrec.functions.columns import ColumnLike, as_column

DEFAULT_SEED = 42

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_FEISTEL_STEPS = 6
_MAX_MATERIALIZED_PERMUTATION_SIZE = 1 << 13


def random_bits(seed: int, salt: str, *keys: ColumnLike) -> Column:
    """Hash the seed, salt and keys to 64 random bits. Sorting by the result puts rows in random order."""
    return xxhash64(lit(f"{salt}:{seed}"), *map(as_column, keys))


def uniform(bits: Column) -> Column:
    """Convert random bits to a uniform double in [0, 1)."""
    return shiftrightunsigned(bits, 11) / float(1 << 53)


def uniform_int(bits: Column, low: int, high: ColumnLike) -> Column:
    """Convert random bits to a uniform integer from ``low`` to ``high``, inclusive."""
    return pmod(bits, as_column(high) + (1 - low)) + low


def mix_bits(state: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit values. Distinct inputs never collide."""
    state = (state ^ (state >> 30)) * _MULTIPLIERS[0]
    state = (state ^ (state >> 27)) * _MULTIPLIERS[1]
    return state ^ (state >> 31)


def bit_streams(bits: np.ndarray, length: int) -> np.ndarray:
    """Expand each :func:`random_bits` value into a row of ``length`` independent 64-bit random values."""
    return mix_bits(
        bits.astype(np.uint64)[:, None]
        + np.arange(1, length + 1, dtype=np.uint64) * _INCREMENT
    )


def make_rng(*seeds: int) -> np.random.Generator:
    """Create a NumPy generator from integer seeds, which may be negative."""
    return np.random.default_rng([int(seed) % (1 << 64) for seed in seeds])


def permute(indices: np.ndarray, size: int, *seeds: int) -> np.ndarray:
    """Map ``indices`` through the random permutation of ``range(size)`` determined by ``seeds``.

    Large permutations use a Feistel cipher on a square grid, with cycle walking for values outside ``range(size)``.
    Each task can therefore permute its own indices without sorting, storing or joining a lookup table.
    """
    rng = make_rng(*seeds)
    if size <= _MAX_MATERIALIZED_PERMUTATION_SIZE:
        return rng.permutation(size)[indices]
    grid_width = np.uint64(math.isqrt(size - 1) + 1)
    round_keys = rng.integers(1 << 64, size=_FEISTEL_STEPS, dtype=np.uint64)
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(permuted))
    while len(pending):
        row, column = np.divmod(permuted[pending], grid_width)
        for round_key in round_keys:
            row, column = (
                column,
                (row + (mix_bits(column + round_key) >> 1)) % grid_width,
            )
        permuted[pending] = row * grid_width + column
        pending = pending[permuted[pending] >= size]
    return permuted.astype(np.int64)
