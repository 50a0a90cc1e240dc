"""A keyed shuffle of the numbers below a size that needs no table: a Feistel network with cycle walking."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql import functions as F

from broadsheet.llm.arrays import splitmix64

_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A one-to-one map of ``range(size)`` onto itself, chosen by ``seed``.

    The network permutes the smallest range of an even number of bits that holds ``size`` numbers. A value that
    lands outside goes through it again until it is back inside, under four times on average (Black and Rogaway 2002).
    """

    size: int
    seed: int = 0

    def forward(self, numbers: ArrayLike) -> np.ndarray:
        """Where the numbers go."""
        return self._walk(numbers, self._encipher)

    def inverse(self, numbers: ArrayLike) -> np.ndarray:
        """Where the numbers came from."""
        return self._walk(numbers, self._decipher)

    def of(self, number: Column | str) -> Column:
        """``forward`` for a column."""

        def permute(numbers: pa.Array) -> pa.Array:
            return pa.array(self.forward(numbers.to_numpy()))

        # Marked so that a filter on the result is not given a second call of its own.
        return F.arrow_udf(permute, "long").asNondeterministic()(number)

    def _walk(
        self, numbers: ArrayLike, step: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.array(numbers, dtype=np.int64, ndmin=1).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only numbers from 0 up to {self.size} can be permuted.")
        outside = np.arange(len(values))
        while len(outside):
            values[outside] = step(values[outside])
            outside = outside[values[outside] >= self.size]
        return values.view(np.int64)

    def _shape(self) -> tuple[int, int, np.ndarray]:
        """The bits and the mask of half a block, and the round keys."""
        half = max(1, ((self.size - 1).bit_length() + 1) // 2)
        keys = hashlib.shake_128(str(self.seed).encode()).digest(8 * _ROUNDS)
        return half, (1 << half) - 1, np.frombuffer(keys, "<u8")

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        half, mask, keys = self._shape()
        left, right = values >> half, values & mask
        for key in keys:
            left, right = right, left ^ (splitmix64(right ^ key) & mask)
        return (left << half) | right

    def _decipher(self, values: np.ndarray) -> np.ndarray:
        half, mask, keys = self._shape()
        left, right = values >> half, values & mask
        for key in keys[::-1]:
            left, right = right ^ (splitmix64(left ^ key) & mask), left
        return (left << half) | right
