"""Logs of keyed JSON messages that connect the streaming stages, backed by a Parquet directory or a Kafka topic.

Messages follow ``schemas.MESSAGE``; ``message_id`` orders them within a key. A message written with an ``error``
is a dead letter: it is stored separately, in the same commit, and excluded from normal reads.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass
from urllib.parse import parse_qsl, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from broadsheet.schemas import MESSAGE, to_ddl, create_empty_df
from broadsheet.sources import files, retention
from broadsheet.sources.tables import claim_sink_dir, read_parquet_stream

_STORAGE_SCHEMA = {**MESSAGE, "error": "string", "outcome": "string"}
_KAFKA_PARTITION_BITS = 16
_KAFKA_MESSAGES_PER_CORE = 10_000
_ROW_GROUP_SIZE = 50_000


@dataclass(frozen=True)
class ParquetLog:
    """A Parquet-backed message log, written either by a single stream or by any number of batch runs."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read all unexpired messages, excluding dead letters."""
        return (
            self._stored()
            .filter(self._is_kept())
            .filter("error IS NULL")
            .select(*MESSAGE)
        )

    def dead_letters(self) -> DataFrame:
        """Read the unexpired dead letters, including their ``error`` column."""
        return (
            self._stored()
            .filter(self._is_kept())
            .filter("outcome = 'failed'")
            .select(*MESSAGE, "error")
        )

    def read_stream(self, batch_size: int | None = None) -> DataFrame:
        """Stream the log from the beginning, with up to ``batch_size`` files per micro-batch."""
        stream_df = read_parquet_stream(
            self.spark,
            self.path,
            _STORAGE_SCHEMA,
            batch_size,
            ignoreMissingFiles=self._has_expired(),
        )
        return (
            stream_df.filter(self._is_kept()).filter("error IS NULL").select(*MESSAGE)
        )

    def expire(self, cutoff_ms: int) -> None:
        """Expire messages that arrived before the cutoff, without interrupting readers or writers."""
        retention.advance_retention_cutoff(self.spark, self.path, cutoff_ms)

    def superseded(self) -> list[str]:
        """List the files that contain only expired messages."""
        return retention.find_expired_files(self._stored(), self._is_kept())

    def append(self, messages: DataFrame) -> None:
        """Append a batch of messages."""
        if files.exists(self.spark, f"{self.path}/_spark_metadata"):
            raise ValueError(
                f"{self.path} is written by a stream, whose readers would not see added files."
            )
        messages.select(*MESSAGE).write.mode("append").parquet(self.path)

    def stream_writer(self, messages: DataFrame, writer_id: str) -> DataStreamWriter:
        """Return a streaming writer that appends messages exactly once."""
        claim_sink_dir(self.spark, self.path, writer_id)
        if "error" not in messages.columns:
            return messages.writeStream.format("parquet").option("path", self.path)
        routed_df = messages.withColumn(
            "outcome", F.expr("IF(error IS NULL, 'sent', 'failed')")
        )
        return (
            routed_df.writeStream.format("parquet")
            .option("path", self.path)
            .partitionBy("outcome")
        )

    def update_writer(self, messages: DataFrame, writer_id: str) -> DataStreamWriter:
        """Return a streaming writer for update-mode aggregations, which Spark's file sink does not support."""
        claim_sink_dir(self.spark, self.path, writer_id)
        writer = _PartitionBatchWriter(
            f"{files.qualify_path(self.spark, self.path)}/part-{writer_id}"
        )
        output_df = messages.withColumn(
            "arrived_at", F.unix_micros("arrived_at")
        ).select(*MESSAGE)
        return output_df.writeStream.outputMode("update").foreach(writer)

    def _has_expired(self) -> bool:
        return retention.get_retention_cutoff(self.spark, self.path) is not None

    def _is_kept(self) -> Column:
        return retention.is_retained(
            F.unix_millis("arrived_at"),
            retention.get_retention_cutoff(self.spark, self.path),
        )

    def _stored(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, _STORAGE_SCHEMA)
        return (
            self.spark.read.schema(to_ddl(_STORAGE_SCHEMA))
            .option("ignoreMissingFiles", self._has_expired())
            .parquet(self.path)
        )


class _PartitionBatchWriter:
    """Writes one file per partition and micro-batch. File names are deterministic, so a retry overwrites its file."""

    _SCHEMA = pa.schema(
        zip(MESSAGE, (pa.int64(), pa.string(), pa.string(), pa.timestamp("us", "UTC")))
    )

    def __init__(self, prefix: str):
        self._prefix = prefix

    def open(self, partition_id: int, batch_id: int) -> bool:
        self._location = f"{self._prefix}-{batch_id:09d}-{partition_id:05d}.parquet"
        self._rows, self._opened, self._writer = [], ExitStack(), None
        return True

    def process(self, row: Row) -> None:
        self._rows.append(row)
        if len(self._rows) == _ROW_GROUP_SIZE:
            self._flush()

    def close(self, error: Exception | None) -> None:
        with self._opened:
            if error is not None:
                raise error
            self._flush()

    def _flush(self) -> None:
        if not self._rows:
            return
        if self._writer is None:
            stream = self._opened.enter_context(files.written_in_task(self._location))
            self._writer = self._opened.enter_context(
                pq.ParquetWriter(stream, self._SCHEMA)
            )
        self._writer.write_table(
            pa.table([list(column) for column in zip(*self._rows)], schema=self._SCHEMA)
        )
        self._rows = []


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka-backed log; needs Spark's Kafka connector. Writes are at-least-once; dead letters go to ``<topic>.failed``."""

    spark: SparkSession
    topic: str
    options: dict[str, str]

    def read(self) -> DataFrame:
        """Read the messages currently in the topic."""
        return from_kafka(
            self.spark.read.format("kafka")
            .options(**self.options, subscribe=self.topic)
            .load()
        )

    def read_stream(self, batch_size: int | None = None) -> DataFrame:
        """Stream the topic, from the earliest offsets by default, with up to ``batch_size`` messages per micro-batch."""
        options = {
            "startingOffsets": "earliest",
            **self.options,
            "subscribe": self.topic,
        }
        num_cores = self.spark.sparkContext.defaultParallelism
        options["maxOffsetsPerTrigger"] = str(
            batch_size or _KAFKA_MESSAGES_PER_CORE * num_cores
        )
        return from_kafka(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def append(self, messages: DataFrame) -> None:
        """Append a batch of messages."""
        to_kafka(messages, self.topic).write.format("kafka").options(
            **self.options
        ).save()

    def stream_writer(self, messages: DataFrame, writer_id: str) -> DataStreamWriter:
        """Return a streaming writer that appends messages to the topic."""
        return (
            to_kafka(messages, self.topic)
            .writeStream.format("kafka")
            .options(**self.options)
        )

    def update_writer(self, messages: DataFrame, writer_id: str) -> DataStreamWriter:
        """Return a streaming writer for update-mode aggregations."""
        return self.stream_writer(messages, writer_id).outputMode("update")


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Each key maps to one partition, so offsets order messages within a key."""
    return records.select(
        (F.shiftleft("offset", _KAFKA_PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("arrived_at"),
    )


def to_kafka(messages: DataFrame, topic: str) -> DataFrame:
    """Convert messages to Kafka records, routing dead letters to ``<topic>.failed``."""
    has_error = (
        F.col("error").isNotNull() if "error" in messages.columns else F.lit(False)
    )
    return messages.select(
        F.when(has_error, f"{topic}.failed").otherwise(topic).alias("topic"),
        F.col("message_key").alias("key"),
        F.col("payload").alias("value"),
    )


def open_log(spark: SparkSession, location: str) -> ParquetLog | KafkaLog:
    """Open a Parquet log at a path, or a Kafka log at ``kafka://host:port/topic?option=value``."""
    url = urlsplit(location)
    if url.scheme != "kafka":
        return ParquetLog(spark, location)
    options = {"kafka.bootstrap.servers": url.netloc, **dict(parse_qsl(url.query))}
    return KafkaLog(spark, url.path.strip("/"), options)
