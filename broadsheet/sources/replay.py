"""Stage a table so that a streaming job can replay its history in ordered, bounded micro-batches.

Spark's file source reads a fixed number of files per batch, ordered by modification time. A replay copies the rows
unchanged into batches with equal file counts, each with later modification times than the previous one.
"""

from __future__ import annotations

import itertools
import math
import time
from collections.abc import Sequence
from dataclasses import dataclass
from posixpath import basename, dirname

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.times import period_index
from broadsheet.sources import files
from broadsheet.sources.tables import Table

TARGET_FILE_BYTES = 32 << 20

_MIN_FILE_BYTES = 256 << 10
_MTIME_STEP_SECONDS = 1


@dataclass(frozen=True)
class Replay:
    """A directory to stream from and the number of files per micro-batch."""

    path: str
    files_per_batch: int


def replay_in_order(
    table: Table, order_by: Sequence[str], folder: str, min_batches: int = 2
) -> Replay:
    """Range-partition the table on ``order_by`` into consecutive batches of at most one file per core."""
    spark = table.spark
    table_bytes = files.get_content_summary(spark, table.path).bytes
    files_per_batch = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(table_bytes / min_batches / _MIN_FILE_BYTES),
    )
    num_batches = max(
        min_batches, math.ceil(table_bytes / (files_per_batch * TARGET_FILE_BYTES))
    )
    table.read().repartitionByRange(
        num_batches * files_per_batch, *order_by
    ).write.parquet(f"{folder}/rows")
    part_files = files.glob_paths(spark, f"{folder}/rows/part-*")
    part_files.sort(key=lambda path: int(basename(path).split("-")[1]))
    return _order_batch_files(
        spark,
        [
            part_files[start : start + files_per_batch]
            for start in range(0, len(part_files), files_per_batch)
        ],
        folder,
    )


def replay_by_period(
    table: Table, time_column: str, period_ms: int, folder: str
) -> Replay:
    """Stage one batch per period of a timestamp column, simulating data arriving at that interval."""
    df = table.read().withColumn(
        "delivery", period_index(F.unix_millis(time_column), period_ms)
    )
    df.hint("rebalance", "delivery").write.partitionBy("delivery").parquet(
        f"{folder}/rows"
    )
    part_files = files.glob_paths(table.spark, f"{folder}/rows/delivery=*/part-*")
    part_files.sort(key=lambda path: int(dirname(path).rpartition("=")[2]))
    return _order_batch_files(
        table.spark,
        [list(paths) for _, paths in itertools.groupby(part_files, key=dirname)],
        folder,
    )


def _order_batch_files(
    spark: SparkSession, batches: list[list[str]], folder: str
) -> Replay:
    """Set file modification times in batch order. Object stores do not support this, so copy in order there instead."""
    files_per_batch = max(map(len, batches), default=1)
    if not batches or _supports_setting_mtime(spark, batches[0][0]):
        ordered_paths = itertools.chain.from_iterable(
            _pad_with_empty_files(spark, paths, files_per_batch) for paths in batches
        )
        for mtime_ms, path in enumerate(
            ordered_paths,
            start=int(time.time() * 1000) - files_per_batch * len(batches),
        ):
            files.set_modified(spark, path, mtime_ms)
        return Replay(f"{folder}/rows", files_per_batch)
    for batch_index, paths in enumerate(batches):
        batch_dir = f"{folder}/copies/delivery={batch_index}"
        spark.read.parquet(*paths).coalesce(files_per_batch).write.parquet(batch_dir)
        _pad_with_empty_files(
            spark, files.glob_paths(spark, f"{batch_dir}/part-*"), files_per_batch
        )
        time.sleep(_MTIME_STEP_SECONDS)
    return Replay(f"{folder}/copies", files_per_batch)


def _supports_setting_mtime(spark: SparkSession, path: str) -> bool:
    probe_mtime_ms = files.get_modification_time(spark, path) - 1
    files.set_modified(spark, path, probe_mtime_ms)
    return files.get_modification_time(spark, path) == probe_mtime_ms


def _pad_with_empty_files(
    spark: SparkSession, paths: list[str], target_count: int
) -> list[str]:
    """Pad a batch with zero-byte files, which count towards the batch size but are never opened."""
    padding_paths = [
        f"{dirname(paths[0])}/filler-{index}.parquet"
        for index in range(len(paths), target_count)
    ]
    for path in padding_paths:
        files.create(spark, path)
    return paths + padding_paths
