"""Hashing for near-duplicate detection: SimHash fingerprints and signatures of partitioned word sets."""

from __future__ import annotations

import hashlib
import itertools
import struct
from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

FINGERPRINT_BITS = 60

# Tokens need at least three UTF-16 code units: three characters, or two if either is outside the BMP.
_SIMHASH_TOKEN_PATTERN = r"\S{3,}|\S[\x{10000}-\x{10FFFF}]|[\x{10000}-\x{10FFFF}]\S"

# Symmetric difference bounds for which signatures are generated: 0, 1, 2, 3, 4, 6, 8, 12, 16, 23, ...
_DISTANCE_BOUNDS = np.unique(np.ceil(np.append(0, 2 ** (np.arange(62) / 2)))).astype(
    np.int64
)


def _md5_hash(word: str) -> int:
    return int.from_bytes(
        hashlib.md5(word.encode(), usedforsecurity=False).digest()[:8]
    ) >> (64 - FINGERPRINT_BITS)


def _polynomial_hash(word: str) -> int:
    value = 0
    for (code_unit,) in struct.iter_unpack("<H", word.encode("utf-16-le")):
        value = (31 * value + code_unit) & 0xFFFFFFFF
    return value


def _compute_simhashes(
    texts: pa.ListArray, hash_word: Callable[[str], int], num_bits: int
) -> np.ndarray:
    """Compute each text's SimHash as the bitwise majority of its word hashes, hashing each distinct word once."""
    encoded = texts.flatten().dictionary_encode()
    hashes = np.fromiter(map(hash_word, encoded.dictionary.to_pylist()), np.int64)[
        encoded.indices.to_numpy()
    ]
    token_counts = pc.list_value_length(texts).fill_null(0).to_numpy()
    nonempty_rows = np.flatnonzero(token_counts)
    offsets = (np.cumsum(token_counts) - token_counts)[nonempty_rows]
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(num_bits):
        bit_counts = np.add.reduceat((hashes >> bit) & 1, offsets)
        fingerprints[nonempty_rows[2 * bit_counts > token_counts[nonempty_rows]]] |= (
            1 << bit
        )
    return fingerprints


@F.arrow_udf(LongType())
def _simhash60_batch(texts: pa.Array) -> pa.Array:
    return pa.array(_compute_simhashes(texts, _md5_hash, FINGERPRINT_BITS))


@F.arrow_udf(LongType())
def _simhash32_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        _compute_simhashes(texts, _polynomial_hash, 32)
        .astype(np.int32)
        .astype(np.int64)
    )


def simhash_tokens(text: Column | str) -> Column:
    """Extract the lowercase tokens used for SimHash, keeping duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(_SIMHASH_TOKEN_PATTERN), 0)


def simhash(text: Column | str) -> Column:
    """Compute a 60-bit SimHash (Charikar 2002) from MD5 token hashes, or 0 if the text has no tokens."""
    return _simhash60_batch(simhash_tokens(text))


def simhash32(text: Column | str) -> Column:
    """Compute a sign-extended 32-bit SimHash using the JVM string hash, matching legacy stored fingerprints."""
    return _simhash32_batch(simhash_tokens(text))


def hamming_distance(left: Column, right: Column) -> Column:
    """Count the bits that differ between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def fingerprint_signatures(
    column: str, max_distance: int, matching_blocks: int
) -> Column:
    """Generate signatures such that any two fingerprints within ``max_distance`` share one (Manku et al. 2007).

    Bits are split round-robin into ``max_distance + matching_blocks`` blocks, so at least ``matching_blocks`` blocks
    match. Each combination of that many blocks is a signature. Higher values give more, but more selective, signatures.
    """
    num_blocks = max_distance + matching_blocks
    blocks = [
        sum(1 << bit for bit in range(start, FINGERPRINT_BITS, num_blocks))
        for start in range(num_blocks)
    ]
    masks = map(sum, itertools.combinations(blocks, matching_blocks))
    return F.expr(
        f"array({', '.join(f'xxhash64({mask}L, `{column}` & {mask}L)' for mask in masks)})"
    )


def _hash_set_partitions(
    sets: pa.ListArray, max_distances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the ``max_distances[i] + 1`` largest partitions of each set i and return (row index, signature) arrays."""
    hashes = sets.flatten().to_numpy()
    rows = pc.list_parent_indices(sets).to_numpy()
    partition_counts = max_distances + 1 + (max_distances + 3) // 4
    offsets = np.cumsum(partition_counts) - partition_counts
    set_indices = np.repeat(np.arange(len(sets)), partition_counts)
    local_indices = np.arange(len(set_indices)) - offsets[set_indices]
    partition_ids = offsets[rows] + hashes % partition_counts[rows]
    signatures = (partition_counts[set_indices] << 32) + local_indices
    np.bitwise_xor.at(signatures, partition_ids, hashes)
    largest_first = np.lexsort(
        (-np.bincount(partition_ids, minlength=len(set_indices)), set_indices)
    )
    selected_ids = largest_first[local_indices <= max_distances[set_indices]]
    return set_indices[selected_ids], signatures[selected_ids]


def partition_signatures(word_hashes: Column, threshold: Fraction) -> Column:
    """Generate signatures such that two sets with Jaccard similarity >= ``threshold`` share one (Arasu et al. 2006).

    Such sets differ in at most d elements, where d is (1 - t) / t times the smaller set's size. Hashing them into more
    than d partitions guarantees an identical partition, and with extra partitions one is still among each set's d + 1
    largest. This allows skipping near-empty partitions, which collide across unrelated texts. Each set gets
    signatures for every d that a smaller matching set could require.
    """

    @F.arrow_udf(ArrayType(LongType()))
    def compute_signatures(sets: pa.Array) -> pa.Array:
        numer = threshold.numerator
        denom = threshold.denominator
        sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
        min_match_sizes = -(-sizes * numer // denom)
        low, high = (
            np.searchsorted(_DISTANCE_BOUNDS, n * (denom - numer) // numer)
            for n in (min_match_sizes, sizes)
        )
        level_counts = high - low + 1
        rows = np.repeat(np.arange(len(sets)), level_counts)
        levels = (
            low[rows]
            + np.arange(len(rows))
            - (np.cumsum(level_counts) - level_counts)[rows]
        )
        set_indices, signatures = _hash_set_partitions(
            sets.take(rows), _DISTANCE_BOUNDS[levels]
        )
        offsets = np.searchsorted(rows[set_indices], np.arange(len(sets) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), signatures)

    return compute_signatures(word_hashes)
