"""Shared query utilities: the default as-of timestamp and helpers for single runs of streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from broadsheet.sources import catalog
from broadsheet.sources.replay import replay_in_order
from broadsheet.streaming.runner import StreamOptions

# Time-dependent queries default to this fixed timestamp so their results are reproducible.
AS_OF = "2025-03-01T00:00:00Z"


def build_single_run_options(
    folder: str, batch_size: int | None = None
) -> StreamOptions:
    """Build stream options that process all available input and then stop, checkpointing under ``folder``."""
    return StreamOptions(f"{folder}/checkpoint", once=True, batch_size=batch_size)


def prepare_ordered_run(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    order_by: Sequence[str],
    folder: str,
) -> tuple[str, StreamOptions]:
    """Stage a table for a single ordered replay in micro-batches and return the input path and stream options."""
    replay = replay_in_order(
        catalog.table(spark, data_dir, table_name), order_by, f"{folder}/replay"
    )
    return replay.path, build_single_run_options(folder, replay.files_per_batch)
