"""Shared storage for intermediate results, so that they survive executor loss."""

from __future__ import annotations

import atexit
import functools
import shutil
import tempfile
import uuid
from contextlib import AbstractContextManager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from broadsheet.session import is_local_mode, temporary_settings
from broadsheet.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_dirs: list[str] = []


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on a single machine may leave it unset."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    return _get_local_temp_dir()


@functools.cache
def _get_local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="broadsheet-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def allocate_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory and register it for ``cleanup_scratch_dirs``."""
    scratch_dir = f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    _scratch_dirs.append(scratch_dir)
    return scratch_dir


def cleanup_scratch_dirs(spark: SparkSession) -> None:
    """Delete this run's scratch directories. DataFrames that still read from them become unusable."""
    while _scratch_dirs:
        fs, path = files.resolve_path(spark, _scratch_dirs.pop())
        fs.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, truncating its lineage."""
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_dir(df.sparkSession)
    checkpoint_dir = sc.getCheckpointDir()
    if checkpoint_dir is None or urlsplit(shared_dir).path not in checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which shuffle files are deleted after each action, rather than on garbage collection."""
    return temporary_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def materialize_parquet(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Like ``materialize``, but writes Parquet. Use it for large rows, or wide ones that benefit from column pruning."""
    scratch_dir = allocate_scratch_dir(df.sparkSession, "columns")
    with eager_shuffle_cleanup(df.sparkSession):
        df.write.parquet(scratch_dir, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir)


def materialize_bucketed(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Like ``materialize_parquet``, but bucketed, so that later joins on ``key`` do not shuffle this DataFrame."""
    spark = df.sparkSession
    table_name = f"buckets_{uuid.uuid4().hex}"
    with eager_shuffle_cleanup(spark):
        writer = df.write.bucketBy(num_buckets, key).sortBy(key)
        writer.saveAsTable(
            table_name,
            format="parquet",
            path=files.qualify_path(spark, allocate_scratch_dir(spark, "buckets")),
        )
    bucketed_df = spark.table(table_name)
    # This drops only the catalog entry; the resolved plan still references the files and their bucketing.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df
