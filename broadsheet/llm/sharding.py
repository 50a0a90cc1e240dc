"""Deterministically shuffle rows into shards whose row counts differ by at most one."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.corpus import unique_column_name
from broadsheet.llm.permutation import Permutation
from broadsheet.workspace import materialize

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_INDEX_BITS = 33


def compute_slice_offsets(df: DataFrame, weight: Column) -> tuple[DataFrame, int]:
    """Add ``slice_start``, the cumulative weight of all preceding slices, and also return the total weight.

    The input must be materialized, with an ordered partition ID in ``slice``. Only one sum per partition is collected
    and broadcast.
    """
    slice_totals = sorted(df.groupBy("slice").agg(F.sum(weight)).collect())
    *offsets, total = itertools.accumulate((row[1] for row in slice_totals), initial=0)
    slice_ids = pa.array([row[0] for row in slice_totals], pa.int32())
    offset_table = pa.table(
        {"slice": slice_ids, "slice_start": pa.array(offsets, pa.int64())}
    )
    return (
        df.join(F.broadcast(df.sparkSession.createDataFrame(offset_table)), "slice"),
        total,
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], index_column: str
) -> tuple[DataFrame, int]:
    """Add a zero-based global row index and also return the row count.

    Rows are sorted by ``order_by``, with nulls first and ties broken by row hash. Range partitions are sorted and
    indexed independently, then materialized so that recomputation after executor loss cannot change the indices.
    """
    row = F.struct("*")
    sort_key = F.struct(*order_by, F.xxhash64(row.cast("string")))
    sorted_rows = (
        df.select(row.alias("row"), sort_key.alias("key"))
        .repartitionByRange("key")
        .sortWithinPartitions("key")
    )
    local_index = F.monotonically_increasing_id() % (1 << _ROW_INDEX_BITS)
    materialized = materialize(
        sorted_rows.select(
            "row", F.spark_partition_id().alias("slice"), local_index.alias("place")
        )
    )
    with_offsets, row_count = compute_slice_offsets(materialized, F.lit(1))
    return (
        with_offsets.select(
            "row.*", (F.col("slice_start") + F.col("place")).alias(index_column)
        ),
        row_count,
    )


def assign_shards(
    df: DataFrame, shards: int, seed: int = 0, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous ``slot`` index within that shard.

    Row ``n`` in ``order_by`` order maps to position ``p = Permutation(count, seed).forward(n)``, which is slot
    ``p // shards`` of shard ``p % shards``. The result depends on the rows and the seed but not on the input
    partitioning, and both the mapping and its inverse can be computed without reading the table.

    Nulls and long values need no special handling. Ties and duplicate rows each get their own slot. With fewer rows
    than shards, the trailing shards are empty. Existing ``shard`` and ``slot`` columns are replaced; others are kept.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    position_column = unique_column_name(df, "position")
    numbered, row_count = number_rows(df, order_by, position_column)
    shuffled = numbered.withColumn(
        position_column, Permutation(row_count, seed).of(position_column)
    )
    shard_columns = {
        "shard": (F.col(position_column) % shards).cast("int"),
        "slot": F.expr(f"{position_column} div {shards}"),
    }
    return shuffled.withColumns(shard_columns).drop(position_column)


def write_shards(df: DataFrame, folder: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet dataset, partitioned by shard and sorted by slot."""
    sorted_rows = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(folder)
