"""Small NumPy and Arrow helpers for the work inside tasks."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths(values: pa.Array) -> np.ndarray:
    """The number of elements of each list, or of bytes of each string; null counts as none."""
    measure = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return measure(values).fill_null(0).to_numpy().astype(np.int64)


def offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_in_runs(counts: np.ndarray) -> np.ndarray:
    """Each element's place in its run: ``[2, 3]`` gives ``[0, 1, 0, 1, 2]``."""
    starts = offsets(counts)
    return np.arange(starts[-1]) - np.repeat(starts[:-1], counts)


def run_lengths(*keys: np.ndarray) -> np.ndarray:
    """The lengths of the runs in which all keys stay the same."""
    ends = np.ones(len(keys[0]), dtype=bool)
    ends[:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.diff(np.flatnonzero(ends), prepend=-1)


def split_ranges_by_weight(
    weights: np.ndarray, limit: int
) -> Iterator[tuple[int, int]]:
    """Cut items into consecutive ranges that outweigh ``limit`` by no more than their last item."""
    return itertools.pairwise(
        offsets(run_lengths(offsets(weights)[:-1] // limit)).tolist()
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into blocks whose ``column`` holds about ``limit`` elements or bytes at most."""
    for batch in batches:
        for start, end in split_ranges_by_weight(lengths(batch[column]), limit):
            yield batch.slice(start, end - start)


def concat_bytes(values: pa.Array) -> np.ndarray:
    """The bytes of all strings, one after another."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(values.buffers()[1], np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(values.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[1]]


def split_bytes(data: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Cut an array into binary values of ``counts`` elements each."""
    bounds = pa.array(offsets(counts) * data.itemsize, pa.int32()).buffers()[1]
    content = pa.py_buffer(np.ascontiguousarray(data).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, bounds, content])


def split_lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Cut an array into lists of ``counts`` elements each."""
    return pa.ListArray.from_arrays(pa.array(offsets(counts), pa.int32()), values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, by the SplitMix64 finaliser (Steele et al. 2014)."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def pack(*arrays: np.ndarray) -> bytes:
    """Compress integer arrays into one value, with bytes of equal significance side by side."""
    planes = (
        np.ascontiguousarray(array)
        .view(np.uint8)
        .reshape(-1, array.itemsize)
        .T.tobytes()
        for array in arrays
    )
    header = np.array([array.nbytes for array in arrays], "<u4").tobytes()
    return header + pa.compress(b"".join(planes), "zstd", asbytes=True)


def unpack(packed: bytes, *dtypes: type) -> list[np.ndarray]:
    """The arrays that ``pack`` was given."""
    sizes = np.frombuffer(packed, "<u4", len(dtypes))
    data = np.frombuffer(
        pa.decompress(packed[sizes.nbytes :], int(sizes.sum()), "zstd"), np.uint8
    )
    return [
        part.reshape(np.dtype(dtype).itemsize, -1).T.flatten().view(dtype)
        for part, dtype in zip(np.split(data, offsets(sizes)[1:-1]), dtypes)
    ]
