"""Lifecycle management for a job's streaming queries."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from broadsheet.schemas import Schema
from broadsheet.session import (
    get_shuffle_partitions,
    limit_arrow_batches,
    temporary_settings,
)
from broadsheet.sources import files
from broadsheet.sources.logs import ParquetLog, KafkaLog
from broadsheet.sources.tables import Table

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_QUERY_SETTINGS = {
    # Unbounded state, such as all seen ids, outgrows the heap; RocksDB keeps it on disk and uploads only changelogs.
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    # No query here chains stateful operators. Disabling this makes Spark use the same watermark to close a window
    # and to drop its late rows; otherwise they would be accepted for one more batch.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}


class Sink(Protocol):
    """A destination for streaming output, such as a table or a message log."""

    def stream_writer(self, df: DataFrame, writer_id: str) -> DataStreamWriter:
        """Return a stream writer for ``df``. ``writer_id`` is stable for the lifetime of the job's checkpoint."""


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    ``checkpoint`` is the job's dedicated directory on shared storage. Restarting with the same checkpoint resumes
    the job; a new one replays its input from the start. With ``once``, the job stops after processing all available
    input. ``batch_size`` limits a micro-batch, in files for a directory or messages for a Kafka topic; the default
    limit scales with the number of cores.
    """

    checkpoint: str
    once: bool = False
    interval_seconds: float | None = None
    batch_size: int | None = None


class StreamingQueryGroup:
    """Context manager that runs a job's streaming queries and stops them all on exit, including on error."""

    def __init__(
        self,
        spark: SparkSession,
        options: StreamOptions,
        default_interval_seconds: float = 10,
    ):
        self.spark = spark
        self.options = options
        self._interval = options.interval_seconds or default_interval_seconds
        self._queries: list[StreamingQuery] = []

    def __enter__(self) -> StreamingQueryGroup:
        return self

    def __exit__(self, *error) -> None:
        for query in self._queries:
            if query.isActive:
                query.stop()

    def follow(self, table: Table) -> DataFrame:
        """Stream the job's input table: its snapshot at the first run, plus all rows added later."""
        origin_path = f"{self.options.checkpoint}/origin.json"
        if not files.exists(self.spark, origin_path):
            files.create_atomic(
                self.spark, origin_path, json.dumps(table.origin()).encode()
            )
        return table.read_stream(
            self.options.batch_size, json.loads(files.read(self.spark, origin_path))
        )

    def staging(self, name: str, schema: Schema) -> Table:
        """Return a staging table in the checkpoint directory, which batch steps read from a high-water mark."""
        return Table(
            self.spark, f"{self.options.checkpoint}/{name}-{self._writer_id()}", schema
        )

    def start(self, name: str, df: DataFrame, sink: Sink) -> None:
        """Start writing ``df`` to a sink, checkpointing under ``name``."""
        self._start(name, sink.stream_writer(df, self._writer_id()))

    def start_updates(
        self, name: str, messages: DataFrame, log: ParquetLog | KafkaLog
    ) -> None:
        """Start publishing an aggregation's updated rows to a message log."""
        self._start(name, log.update_writer(messages, self._writer_id()))

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self.options.checkpoint}/{name}"
        )
        if self.options.once:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{int(self._interval * 1000)} milliseconds"
            )
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(self.spark))
        }
        with temporary_settings(
            self.spark, {**_QUERY_SETTINGS, **shuffle_settings}
        ), limit_arrow_batches(self.spark):
            self._queries.append(writer.start())

    def start_downstream(self, name: str, df: DataFrame, sink: Sink) -> None:
        """Start a query that reads the output of earlier queries. In ``once`` mode, wait for them to finish first."""
        if self.options.once:
            self._finish()
        self.start(name, df, sink)

    def run(
        self,
        upkeep: Callable[[], None] = lambda: None,
        until: Callable[[], bool] = lambda: False,
    ) -> bool:
        """Block until the input is exhausted or a query terminates, calling ``upkeep`` about once per trigger.

        A continuous run also ends when ``until`` returns True, which is the only case where this returns True.
        """
        if self.options.once:
            self._finish()
        else:
            timeout_seconds = max(1, round(self._interval / len(self._queries)))
            while not any(
                query.awaitTermination(timeout_seconds) for query in self._queries
            ):
                upkeep()
                if until():
                    return True
        upkeep()
        return False

    def _finish(self) -> None:
        for query in self._queries:
            query.awaitTermination()

    def _writer_id(self) -> str:
        return files.get_or_set_marker(
            self.spark, f"{self.options.checkpoint}/writer", uuid.uuid4().hex
        )
