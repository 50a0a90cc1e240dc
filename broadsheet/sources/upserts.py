"""Upserts and deletes that rewrite only the affected day partitions of a table."""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from broadsheet.functions.times import DAY_MS
from broadsheet.sources.retention import is_retained
from broadsheet.sources.tables import ProgressMarkers, Table, to_day_partition


def upsert(
    table: Table,
    updates_df: DataFrame,
    key_columns: Sequence[str],
    time_ms: Column,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    marks: ProgressMarkers | None = None,
) -> None:
    """Merge ``updates_df`` into the day partitions that contain or receive an updated key, using ``merge_fn``.

    Other partitions are not rewritten, and only their key and timestamp columns are read. A table that is not yet
    partitioned by day, such as a new one, is rewritten in full without looking up the affected partitions.
    """

    @functools.cache
    def get_affected_days() -> set[int]:
        matched_df = table.read().join(
            updates_df.select(*key_columns), list(key_columns), "left_semi"
        )
        affected_days_df = matched_df.select(to_day_partition(time_ms)).union(
            updates_df.select(to_day_partition(time_ms))
        )
        return {row[0] for row in affected_days_df.distinct().collect()}

    table.rewrite(
        lambda df: merge_fn(df, updates_df),
        time_ms=time_ms,
        touches=lambda day: day in get_affected_days(),
        marks=marks,
    )


def delete_before(
    table: Table, time_ms: Column, cutoff_ms: int, output_path: str | None = None
) -> Table:
    """Drop rows older than the cutoff, writing in place or to ``output_path``. Rows with a null timestamp are kept.

    Day partitions after the cutoff are not opened, and those before it are skipped using Parquet statistics.
    """
    retention_filter = is_retained(time_ms, cutoff_ms)
    return table.rewrite(
        lambda df: df.filter(retention_filter),
        output_path,
        time_ms,
        lambda day: day * DAY_MS < cutoff_ms,
    )
