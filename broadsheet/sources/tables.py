"""Parquet tables with atomic commits, so a failed write cannot corrupt them.

Batch jobs commit to a ``VersionStore``, optionally partitioning by day; each stream appends to its own directory
through Spark's exactly-once file sink. Reads simply scan those directories. Nothing is deleted: ``Table.superseded``
lists the paths eligible for cleanup. Any other Parquet file or directory can also be read as a table.
"""

from __future__ import annotations

import dataclasses
import functools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from broadsheet.functions.times import DAY_MS, period_index
from broadsheet.schemas import Schema, to_ddl, create_empty_df
from broadsheet.sources import files
from broadsheet.sources.versions import (
    APPEND,
    REPLACE,
    REWRITE,
    VersionStore,
    parse_version_number,
)

SPLIT_BYTES = 128 << 20
BATCH_BYTES_PER_CORE = 32 << 20
# Partition value for rows with a null timestamp; sorts after every real day.
NULL_DAY_PARTITION = 10**12

_BATCH_COLUMN = "micro_batch"
_INITIAL_SINK_DIR = "stream-0"

# High-water mark per stream: the timestamp of the last micro-batch merged into the table.
ProgressMarkers = Mapping[str, int]


def to_day_partition(time_ms: Column) -> Column:
    """Convert a timestamp to its partition value: UTC days since the epoch, or ``NULL_DAY_PARTITION`` if null."""
    return F.coalesce(period_index(time_ms, DAY_MS), F.lit(NULL_DAY_PARTITION))


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


@dataclass(frozen=True)
class Table:
    """A table at ``path``, read with the ``layout`` schema if given, otherwise with the merged schema of its files."""

    spark: SparkSession
    path: str
    layout: Schema | None = None

    @property
    def versions(self) -> VersionStore:
        """The version store for batch writes."""
        return VersionStore(self.spark, self.path)

    def is_plain(self) -> bool:
        """Return whether the path holds plain, unversioned Parquet files, which are treated as read-only."""
        return files.is_file(self.spark, self.path) or files.glob_exists(
            self.spark, f"{self.path}/{{*.parquet,*=*}}"
        )

    def exists(self) -> bool:
        """Return whether the path holds plain Parquet files, a committed version or a streaming sink."""
        return bool(self.is_plain() or self.versions.newest() or self._sinks())

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self.replace(create_empty_df(self.spark, self.layout))

    def marks(self) -> ProgressMarkers:
        """Return the per-stream high-water marks from the latest committed version."""
        return self.versions.note(self.versions.newest()).get("marks", {})

    def read(self, spread: bool = False) -> DataFrame:
        """Read a snapshot of the table that is unaffected by later writes.

        ``spread`` repartitions a table that has too few files and bytes to use every core, which helps before
        expensive per-row work. Larger tables are never repartitioned.
        """
        if self.is_plain():
            df = self._scan([self.path])
        else:
            df = self._rows(
                self._folders(), list(self._sinks_after(self.marks()).values())
            )
        if spread:
            num_cores = self.spark.sparkContext.defaultParallelism
            summary = files.get_content_summary(self.spark, self.path)
            if summary.files < num_cores and summary.bytes < num_cores * SPLIT_BYTES:
                return df.repartition(num_cores)
        return df

    def streamed_after(
        self, marks: ProgressMarkers
    ) -> tuple[DataFrame | None, ProgressMarkers]:
        """Return the rows streamed after the given high-water marks (None if there are none) and the updated marks."""
        dfs, updated_marks = [], dict(marks)
        for sink, df in self._sinks_after(marks).items():
            if (last_batch_ms := df.agg(F.max(_BATCH_COLUMN)).first()[0]) is not None:
                dfs.append(df.drop(_BATCH_COLUMN))
                updated_marks[sink] = last_batch_ms
        return (_union_by_name(dfs) if dfs else None), updated_marks

    def take_in(
        self,
        staging_table: Table,
        write_fn: Callable[[DataFrame, ProgressMarkers], None],
    ) -> None:
        """Ingest a staging table's newly streamed rows by passing them to ``write_fn`` with the marks to commit."""
        marks = self.marks()
        staging_name = basename(staging_table.path)
        new_df, updated_marks = staging_table.streamed_after(
            {_INITIAL_SINK_DIR: marks.get(staging_name, 0)}
        )
        if new_df is not None:
            write_fn(new_df, {**marks, staging_name: updated_marks[_INITIAL_SINK_DIR]})

    def append(self, df: DataFrame, marks: ProgressMarkers | None = None) -> None:
        """Append rows, which may add new columns, without rewriting existing data."""
        self._refuse_plain()
        with self.versions.commit(APPEND, {"marks": marks or self.marks()}) as folder:
            df.write.parquet(folder)

    def replace(self, df: DataFrame) -> None:
        """Replace the contents of the table with ``df``."""
        self._refuse_plain()
        with self.versions.commit(
            REPLACE, {"marks": self.streamed_after(self.marks())[1]}
        ) as folder:
            df.write.parquet(folder)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        output_path: str | None = None,
        time_ms: Column | None = None,
        touches: Callable[[int], bool] = lambda day: True,
        marks: ProgressMarkers | None = None,
    ) -> Table:
        """Apply ``transform`` and write the result in place or to ``output_path``. Concurrently streamed rows are kept.

        If ``time_ms`` is given, the result is partitioned by its UTC day. An in-place rewrite neither reads nor
        writes existing day partitions for which ``touches`` returns False.
        """
        target = dataclasses.replace(self, path=output_path or self.path)
        target._refuse_plain()
        streamed_df, marks = target.streamed_after(marks or target.marks())
        if target.path == self.path:
            live_dirs = self._folders()
            untouched_dirs = [
                name
                for name in live_dirs
                if "/day=" in name and not touches(int(name.rpartition("=")[2]))
            ]
            affected_dirs = [name for name in live_dirs if name not in untouched_dirs]
            skip_scan = untouched_dirs and not affected_dirs and streamed_df is None
            df = (
                self.read().limit(0)
                if skip_scan
                else self._rows(
                    affected_dirs, [] if streamed_df is None else [streamed_df]
                )
            )
        else:
            untouched_dirs, df = [], self.read()
        df, metadata = transform(df), {"marks": marks}
        with target.versions.commit(
            REWRITE if target.path == self.path else REPLACE, metadata
        ) as folder:
            metadata["folders"] = untouched_dirs + _write_version(df, folder, time_ms)
        return target

    def superseded(self) -> list[str]:
        """List the directories new readers no longer use: old versions, old day partitions and merged micro-batches."""
        live_dirs = set(self._folders())
        latest_version = self.versions.newest() or ""
        stale_dirs = []
        for folder in self.versions.begun():
            days = {
                basename(day) for day in files.glob_paths(self.spark, f"{folder}/day=*")
            }
            stale_days = {
                day for day in days if f"{basename(folder)}/{day}" not in live_dirs
            }
            if folder < latest_version and basename(folder) not in live_dirs:
                stale_dirs += (
                    [folder]
                    if stale_days == days
                    else [f"{folder}/{day}" for day in stale_days]
                )
        for sink, mark in self.marks().items():
            batch_dirs = files.glob_paths(
                self.spark, f"{self.path}/{sink}/{_BATCH_COLUMN}=*"
            )
            stale_dirs += [
                batch_dir
                for batch_dir in batch_dirs
                if int(batch_dir.rpartition("=")[2]) <= mark
            ]
        return sorted(stale_dirs)

    def origin(self) -> dict:
        """Return the starting position for a new stream over the table. Jobs store this with their checkpoint."""
        latest_version = self.versions.newest()
        return {
            "folders": self._folders(),
            "version": parse_version_number(latest_version or "0"),
            "marks": self.marks(),
        }

    def read_stream(
        self, files_per_batch: int | None = None, start_position: dict | None = None
    ) -> DataFrame:
        """Stream the table's snapshot at ``start_position``, plus rows added since by streaming and batch writes."""
        if not files.exists(self.spark, self.path):
            raise FileNotFoundError(
                f"There is nothing at {self.path}; start the job that feeds it first."
            )
        if not self._sinks() and not next(self.versions.begun(), None):
            return read_parquet_stream(
                self.spark, self.path, self.layout, files_per_batch
            )
        start_position, reader = start_position or self.origin(), _create_stream_reader(
            self.spark, self.layout, files_per_batch
        )
        # A rewrite only contains earlier rows, so it is read only as part of the initial snapshot.
        later_version_globs = [
            f"{number_glob}-{{{REPLACE},{APPEND}}}"
            for number_glob in _build_globs_greater_than(start_position["version"])
        ]
        pattern = f"{self.path}/{{{','.join([*start_position['folders'], *later_version_globs])}}}"
        dfs = [reader.option("recursiveFileLookup", True).parquet(pattern)]
        # Include the initial sink directory even before it has data, so the query's sources stay the same.
        for sink in self._sinks() or [_INITIAL_SINK_DIR]:
            files.make_dirs(self.spark, f"{self.path}/{sink}/_spark_metadata")
            sink_df = read_parquet_stream(
                self.spark,
                f"{self.path}/{sink}",
                {**self.layout, _BATCH_COLUMN: "bigint"},
                files_per_batch,
            )
            dfs.append(
                sink_df.filter(
                    F.col(_BATCH_COLUMN) > start_position["marks"].get(sink, 0)
                ).drop(_BATCH_COLUMN)
            )
        return _union_by_name(dfs)

    def stream_writer(self, df: DataFrame, writer_id: str) -> DataStreamWriter:
        """Return a streaming writer that appends rows exactly once, partitioned by micro-batch timestamp.

        Each writer gets its own directory, because a file sink silently skips batch IDs it has already committed.
        """
        self._refuse_plain()
        timestamped_df = df.withColumn(
            _BATCH_COLUMN, F.unix_millis(F.current_timestamp())
        )
        writer = timestamped_df.writeStream.format("parquet").partitionBy(_BATCH_COLUMN)
        is_first_writer = (
            files.get_or_set_marker(self.spark, f"{self.path}/_writer", writer_id)
            == writer_id
        )
        return writer.option(
            "path",
            f"{self.path}/{_INITIAL_SINK_DIR if is_first_writer else f'stream-{writer_id}'}",
        )

    def _folders(self) -> list[str]:
        """List the directories holding live batch data, relative to the table path."""
        live_versions = self.versions.live()
        if not live_versions:
            return []
        return [
            *self.versions.note(live_versions[0]).get(
                "folders", [basename(live_versions[0])]
            ),
            *map(basename, live_versions[1:]),
        ]

    def _sinks(self) -> list[str]:
        return [
            basename(folder)
            for folder in files.glob_paths(self.spark, f"{self.path}/stream-*")
        ]

    def _sinks_after(self, marks: ProgressMarkers) -> dict[str, DataFrame]:
        dfs_by_sink = {}
        for sink in self._sinks():
            sink_dir = f"{self.path}/{sink}"
            df = self.spark.read.schema(
                to_ddl({**(self.layout or {}), _BATCH_COLUMN: "bigint"})
            ).parquet(sink_dir)
            is_after_mark = F.col(_BATCH_COLUMN) > marks.get(sink, 0)
            if self.layout:
                dfs_by_sink[sink] = df.filter(is_after_mark)
            elif not df.filter(is_after_mark).isEmpty():
                # Cleanup may have deleted older files that are still listed in the sink's metadata log.
                schema_reader = self.spark.read.options(
                    mergeSchema=True, ignoreMissingFiles=True, ignoreCorruptFiles=True
                )
                dfs_by_sink[sink] = (
                    self.spark.read.schema(schema_reader.parquet(sink_dir).schema)
                    .parquet(sink_dir)
                    .filter(is_after_mark)
                )
        return dfs_by_sink

    def _rows(self, folders: list[str], streamed_dfs: list[DataFrame]) -> DataFrame:
        batch_dfs = (
            [self._scan([f"{self.path}/{name}" for name in folders])] if folders else []
        )
        if batch_dfs or streamed_dfs:
            return _union_by_name(
                [*batch_dfs, *(df.drop(_BATCH_COLUMN) for df in streamed_dfs)]
            )
        if self.layout and self._sinks():
            return create_empty_df(self.spark, self.layout)
        raise FileNotFoundError(f"There is no table at {self.path}")

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read
        reader = (
            reader.schema(to_ddl(self.layout))
            if self.layout
            else reader.option("mergeSchema", True)
        )
        return reader.parquet(*paths)

    def _refuse_plain(self) -> None:
        if self.is_plain():
            raise ValueError(
                f"{self.path} holds plain Parquet files, which are only read; name another output."
            )


def _write_version(df: DataFrame, folder: str, time_ms: Column | None) -> list[str]:
    """Write a version and return its directories relative to the table. Empty input produces one schema-only file."""
    if time_ms is not None:
        df.withColumn("day", to_day_partition(time_ms)).hint(
            "rebalance", "day"
        ).write.partitionBy("day").parquet(folder)
        if day_dirs := files.glob_paths(df.sparkSession, f"{folder}/day=*"):
            return [f"{basename(folder)}/{basename(day_dir)}" for day_dir in day_dirs]
        df = df.limit(0)
    df.write.mode("append").parquet(folder)
    return [basename(folder)]


def _build_globs_greater_than(number: int) -> list[str]:
    """Build glob patterns matching zero-padded nine-digit numbers greater than ``number``."""
    digits = f"{number:09d}"
    return [
        f"{digits[:index]}[{int(digit) + 1}-9]*"
        for index, digit in enumerate(digits)
        if digit != "9"
    ]


def _create_stream_reader(
    spark: SparkSession, schema: Schema, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(to_ddl(schema))
    if files_per_batch:
        # Disable the unread-file cache to keep batches full; its last few files would form an undersized batch.
        return reader.options(maxFilesPerTrigger=files_per_batch, maxCachedFiles=0)
    return reader.option(
        "maxBytesPerTrigger",
        BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: Schema,
    files_per_batch: int | None = None,
    **options: object,
) -> DataFrame:
    """Stream a Parquet file, or a directory's files as they arrive. A missing directory is created and monitored.

    Micro-batches are limited to ``files_per_batch`` files if given, otherwise to ``BATCH_BYTES_PER_CORE`` per core.
    """
    reader = _create_stream_reader(spark, schema, files_per_batch).options(**options)
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so use a glob that matches just this file.
        return reader.parquet(f"{path[:-1]}[{path[-1]}]").repartition(
            spark.sparkContext.defaultParallelism
        )
    if not files.exists(spark, path):
        files.make_dirs(spark, path)
    return reader.parquet(path).select(*schema)


def claim_sink_dir(spark: SparkSession, path: str, writer_id: str) -> None:
    """Reserve a file sink directory for one writer; Spark would silently drop a second writer's first batches."""
    if files.get_or_set_marker(spark, f"{path}/_writer", writer_id) != writer_id:
        raise ValueError(
            f"{path} was written under another checkpoint; use that one, or name a new output."
        )
