"""Vector operations on embedding array columns, and executor-side conversion to NumPy matrices."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType

from broadsheet.schemas import EMBEDDING_DIMENSIONS


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def is_well_formed_vector(vector: Column | str) -> Column:
    """Check that a vector has ``EMBEDDING_DIMENSIONS`` elements, all finite. Never returns null."""
    # array_contains returns null if there is no match and the array has a null, so this also rejects null elements.
    no_null_or_neg_inf = ~F.array_contains(vector, -math.inf)
    has_expected_size = F.array_size(vector) == EMBEDDING_DIMENSIONS
    return F.coalesce(
        has_expected_size & no_null_or_neg_inf & is_finite(F.array_max(vector)),
        F.lit(False),
    )


def is_nonzero(vector: Column | str) -> Column:
    """Check that a vector has at least one nonzero element."""
    return (F.array_max(vector) > 0) | (F.array_min(vector) < 0)


def is_valid_vector(vector: Column | str) -> Column:
    """Check that a vector is well formed and nonzero, so cosine similarity is defined. Never returns null."""
    return is_well_formed_vector(vector) & is_nonzero(vector)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two vectors."""
    return _array_sum(F.zip_with(left, right, lambda x, y: x * y))


def norm(vector: Column | str) -> Column:
    """Compute the L2 norm of a vector."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def distance(left: Column | str, right: Column | str) -> Column:
    """Compute the Euclidean distance between two vectors."""
    return norm(F.zip_with(left, right, lambda x, y: x - y))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more non-null, equal-length vectors (Arrow lists or packed binary) to matrix rows."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = (
            vectors.chunk(0)
            if vectors.num_chunks == 1
            else pa.concat_arrays(vectors.chunks)
        )
    if pa.types.is_list(vectors.type):
        return (
            vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        )
    vectors = vectors.cast(pa.binary())
    _, offsets, data_buffer = vectors.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [vectors.offset, vectors.offset + len(vectors)]
    ]
    return np.frombuffer(data_buffer[start:end], np.float64).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to Arrow lists."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def pack_vectors(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each matrix row as packed float64 bytes.

    Spark converts arrays element by element but copies binary values in bulk, so this format is used for vectors
    that pass through several steps.
    """
    buffer = pa.py_buffer(np.ascontiguousarray(matrix, np.float64))
    return pa.Array.from_buffers(
        pa.binary(8 * matrix.shape[1]), len(matrix), [None, buffer]
    ).cast(pa.binary())


@F.arrow_udf(BinaryType())
def pack(vectors: pa.Array) -> pa.Array:
    """Serialize a column of non-null vectors to packed binary."""
    return pack_vectors(to_matrix(vectors))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return matrix / np.where(norms > 0, norms, 1)


@F.arrow_udf(ArrayType(DoubleType()))
def unit_at_nine_decimals(vectors: pa.Array) -> pa.Array:
    """L2-normalize non-null vectors and round to nine decimals so that results do not depend on summation order."""
    return from_matrix(np.round(normalize_rows(to_matrix(vectors)), 9) + 0.0)
