"""Maintenance jobs that load tables, enforce retention and list files that are safe to delete."""

from __future__ import annotations

import dataclasses
import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.times import DAY_MS, instant_ms
from broadsheet.jobs.index import RETENTION_DAYS, open_search_table
from broadsheet.sources import catalog, files
from broadsheet.sources.logs import ParquetLog
from broadsheet.sources.raw_zone import RawZone
from broadsheet.sources.tables import Table
from broadsheet.sources.upserts import delete_before


@dataclass(frozen=True)
class RetentionDays:
    """Retention period for each layer, in days."""

    raw_messages: int = 7
    raw_articles: int = 90
    cleaned_articles: int = 365
    embedded_articles: int = 90
    indexed_articles: int = RETENTION_DAYS
    cleaned_messages: int = 30
    embedding_messages: int = 30
    raw_zone: int = 90


DEFAULT_RETENTION = RetentionDays()

# Layers that are not tables. Those in _IN_PLACE_ONLY are skipped when writing to an output directory.
_IN_PLACE_ONLY = {
    "cleaned_messages": ParquetLog,
    "embedding_messages": ParquetLog,
    "raw_zone": RawZone,
}
_STREAM_SOURCE_LAYERS = {"raw_messages": ParquetLog, **_IN_PLACE_ONLY}


def load_table(spark: SparkSession, source: str, table: str) -> None:
    """Overwrite a table with the contents of another table or of plain Parquet files."""
    Table(spark, table).replace(Table(spark, source).read())


def expire(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: str | None = None,
    days: RetentionDays = DEFAULT_RETENTION,
) -> DataFrame:
    """Drop expired rows from each existing layer, in place or into ``output_dir``, and return a retention report.

    Row age is based on arrival time in message logs and crawl time elsewhere; rows with a null timestamp are kept.
    In-place runs also cover the downstream logs and the ``raw_zone`` directory. Run ``synchronize_indexes``
    afterwards to update the search table's indexes.
    """
    now_ms, reports = instant_ms(now), []
    for layer, retention_days in dataclasses.asdict(days).items():
        path = (
            f"{data_dir}/{layer}"
            if layer == "raw_zone"
            else catalog.get_table_path(data_dir, layer)
        )
        time_ms = (
            F.unix_millis("arrived_at")
            if layer.endswith("_messages")
            else F.col("crawl_time")
        )
        cutoff_ms = now_ms - retention_days * DAY_MS
        if not files.exists(spark, path) or (output_dir and layer in _IN_PLACE_ONLY):
            continue
        if (
            layer in _STREAM_SOURCE_LAYERS
            and not output_dir
            and not Table(spark, path).versions.newest()
        ):
            store = _STREAM_SOURCE_LAYERS[layer](spark, path)
            original_df = store.read()
            store.expire(cutoff_ms)
        else:
            table = (
                open_search_table(spark, path)
                if layer == "indexed_articles"
                else _open_layer_table(spark, path, layer)
            )
            original_df = table.read()
            store = delete_before(
                table,
                time_ms,
                cutoff_ms,
                output_dir and catalog.get_table_path(output_dir, layer),
            )
        deleted_df = original_df.filter(time_ms < cutoff_ms).select(
            F.lit(False), F.lit(None)
        )
        reports.append(
            _build_retention_report(
                layer,
                retention_days,
                deleted_df.union(store.read().select(F.lit(True), time_ms)),
            )
        )
    if not reports:
        raise FileNotFoundError(f"None of the layers is under {data_dir}")
    return functools.reduce(DataFrame.union, reports)


def _open_layer_table(spark: SparkSession, path: str, layer: str) -> Table:
    """Open a table with the schema inferred from its files, or with its declared schema if it has no files."""
    try:
        Table(spark, path).read()
    except FileNotFoundError:
        return Table(spark, path, catalog.TABLE_SCHEMAS[layer])
    return Table(spark, path)


def _build_retention_report(
    layer: str, days: int, row_status_df: DataFrame
) -> DataFrame:
    return row_status_df.toDF("kept", "time").agg(
        F.lit(layer).alias("layer"),
        F.lit(days).alias("retention_days"),
        F.expr("count_if(NOT kept) AS rows_deleted"),
        F.expr("count_if(kept) AS rows_kept"),
        F.min("time").alias("oldest_kept"),
    )


def expire_logs(
    spark: SparkSession,
    raw_log: str,
    cleaned_log: str,
    raw_zone: str,
    now: str | None = None,
    raw_log_days: int = DEFAULT_RETENTION.raw_messages,
    cleaned_log_days: int = DEFAULT_RETENTION.cleaned_messages,
    raw_zone_days: int = DEFAULT_RETENTION.raw_zone,
) -> None:
    """Expire old records from the raw log, the cleaned log and the raw zone, in place.

    Readers can still resume and writers keep running. Use ``list_superseded`` to find the files this makes obsolete.
    """
    now_ms = instant_ms(now)
    ParquetLog(spark, raw_log).expire(now_ms - raw_log_days * DAY_MS)
    ParquetLog(spark, cleaned_log).expire(now_ms - cleaned_log_days * DAY_MS)
    RawZone(spark, raw_zone).expire(now_ms - raw_zone_days * DAY_MS)


def list_superseded(spark: SparkSession, location: str, kind: str = "table") -> str:
    """List obsolete paths of a 'table' (or index), 'log' or 'raw-zone' for external cleanup; no job deletes them."""
    return "\n".join(
        {"table": Table, "log": ParquetLog, "raw-zone": RawZone}[kind](
            spark, location
        ).superseded()
    )
