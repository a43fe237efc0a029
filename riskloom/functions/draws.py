"""Deterministic random values derived only from a seed, a tag and a row's keys.

Unlike ``rand``, they are stable across repartitioning, row reordering and task retries. Values generated with
different tags are independent.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    exp,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from riskloom.functions.columns import literal_at


class KeyedRandom:
    """A hash-based random number generator for rows identified by ``keys``."""

    def __init__(self, seed: int, *keys: Column | str):
        self._row = xxhash64(lit(seed).cast("bigint"), *keys)

    def bits(self, tag: str) -> Column:
        """Return 64 random bits as a bigint."""
        return xxhash64(self._row, lit(tag))

    def uniform(self, tag: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample a double uniformly between ``low`` and ``high``. The default range excludes both endpoints."""
        return (shiftrightunsigned(self.bits(tag), 12) + 0.5) * (
            (high - low) / 2**52
        ) + low

    def log_uniform(self, tag: str, low: float, high: float) -> Column:
        """Sample a double from a log-uniform distribution between ``low`` and ``high``."""
        return exp(self.uniform(tag, math.log(low), math.log(high)))

    def index(self, tag: str, size: Column | int) -> Column:
        """Return a random bigint from 0 to ``size - 1``."""
        return pmod(self.bits(tag), lit(size))

    def choice(self, tag: str, values: Sequence) -> Column:
        """Select one of ``values`` uniformly at random."""
        return literal_at(values, self.index(tag, len(values)).cast("int"))

    def happens(self, tag: str, probability: Column | float) -> Column:
        """Return a Bernoulli sample that is true with the given probability."""
        return self.uniform(tag) < probability

    def normal(
        self, tag: str, mean: Column | float = 0.0, stddev: float = 1.0
    ) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = sqrt(-2 * log(self.uniform(f"{tag} radius")))
        return radius * cos(self.uniform(f"{tag} angle", high=math.tau)) * stddev + mean
