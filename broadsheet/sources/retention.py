"""Retention for directories whose files must stay immutable because a stream tracks them by name.

Like a Kafka partition's log start offset, a cutoff marker only advances, and readers filter out older records.
Files that contain only expired records are left for a separate cleanup step.
"""

from __future__ import annotations

from posixpath import basename
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.sources import files

_CUTOFF_MARKER_PREFIX = "_kept_from_"


def get_retention_cutoff(spark: SparkSession, folder: str) -> int | None:
    """Return a directory's retention cutoff in epoch milliseconds, or None if it has no cutoff."""
    markers = files.glob_paths(spark, f"{folder}/{_CUTOFF_MARKER_PREFIX}*")
    return max(
        (
            int(basename(marker).removeprefix(_CUTOFF_MARKER_PREFIX))
            for marker in markers
        ),
        default=None,
    )


def advance_retention_cutoff(spark: SparkSession, folder: str, cutoff_ms: int) -> None:
    """Atomically advance a directory's retention cutoff. The cutoff never moves backwards."""
    current_cutoff_ms = get_retention_cutoff(spark, folder)
    if current_cutoff_ms is None or current_cutoff_ms < cutoff_ms:
        files.create(spark, f"{folder}/{_CUTOFF_MARKER_PREFIX}{cutoff_ms}")


def is_retained(time_ms: Column, cutoff_ms: int | None) -> Column:
    """Return a predicate matching unexpired records. Records with a null timestamp never expire."""
    return (
        F.lit(True) if cutoff_ms is None else time_ms.isNull() | (time_ms >= cutoff_ms)
    )


def find_expired_files(df: DataFrame, retention_filter: Column) -> list[str]:
    """List the source files of ``df`` in which no record matches ``retention_filter``."""
    files_df = df.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.bool_or(retention_filter).alias("needed")
    )
    return sorted(
        unquote(row.file) for row in files_df.filter("NOT needed").toLocalIterator()
    )
