"""Mean vectors per key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.vectors import from_matrix, pack_vectors, to_matrix

_MAX_BUFFERED_KEYS = 4096


def mean_vectors(df: DataFrame, key: str, vector_col: str = "embedding") -> DataFrame:
    """Return the ``mean`` vector and ``count`` for each non-null key. All vectors must have the same dimension.

    Each task pre-aggregates a bounded number of keys, so a hot key sends few vectors into the shuffle.
    """
    dtype = dict(df.dtypes)[key]
    keyed = (
        df.filter(F.col(key).isNotNull())
        .select(key, vector_col, F.lit(1).cast("bigint"))
        .toDF("key", "sum", "count")
    )
    partial_sums = keyed.mapInArrow(
        _running_sums, f"key {dtype}, sum binary, count bigint"
    )
    sorted_sums = partial_sums.repartition("key").sortWithinPartitions("key")
    return sorted_sums.mapInArrow(
        _finalize_means, f"key {dtype}, mean array<double>, count bigint"
    ).withColumnRenamed("key", key)


def _sums_by_key(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Sum vectors and counts by key, returning keys in order of first appearance."""
    keys = batch["key"].dictionary_encode()
    codes = keys.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    starts = np.flatnonzero(np.diff(codes[order], prepend=-1))
    vectors = to_matrix(batch["sum"])
    sums = np.stack([vectors[rows].sum(axis=0) for rows in np.split(order, starts[1:])])
    counts = np.add.reduceat(batch["count"].to_numpy()[order], starts)
    return pa.record_batch(
        {"key": keys.dictionary, "sum": pack_vectors(sums), "count": counts}
    )


def _sum_each_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (_sums_by_key(batch) for batch in batches if len(batch))


def _running_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Accumulate partial sums across batches, flushing whenever the buffer reaches ``_MAX_BUFFERED_KEYS``."""

    def flush(key_type: pa.DataType) -> pa.RecordBatch:
        keys = pa.array(list(buffer), key_type)
        totals = list(counts.values())
        sums = np.stack(list(buffer.values()))
        buffer.clear()
        counts.clear()
        return pa.record_batch(
            {"key": keys, "sum": pack_vectors(sums), "count": totals}
        )

    buffer, counts = {}, {}
    for sums in _sum_each_batch(batches):
        for key, vector, count in zip(
            sums["key"].to_pylist(), to_matrix(sums["sum"]), sums["count"].to_pylist()
        ):
            buffer[key] = buffer.get(key, 0) + vector
            counts[key] = counts.get(key, 0) + count
        if len(buffer) >= _MAX_BUFFERED_KEYS:
            yield flush(sums["key"].type)
    if buffer:
        yield flush(sums["key"].type)


def _finalize_means(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute means from partial sums sorted by key.

    The last key of each batch is carried over, since it may continue in the next batch.
    """

    def compute_means(sums: pa.RecordBatch) -> pa.RecordBatch:
        means = to_matrix(sums["sum"]) / sums["count"].to_numpy()[:, None]
        return pa.record_batch(
            {"key": sums["key"], "mean": from_matrix(means), "count": sums["count"]}
        )

    pending = None
    for sums in _sum_each_batch(batches):
        if pending is not None:
            sums = _sums_by_key(pa.concat_batches([pending, sums]))
        pending = sums.slice(len(sums) - 1)
        if len(sums) > 1:
            yield compute_means(sums.slice(0, len(sums) - 1))
    if pending is not None:
        yield compute_means(pending)
