"""Spark session creation and configuration for the jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A Python worker holds several copies of its current batch and retains that memory while idle.
ARROW_BATCH_ROWS = 1024
# Output batches of this size fit in the socket buffer. Multi-MiB batches in both directions can stall the connection on Linux.
ARROW_BATCH_BYTES = 512 << 10
# For tasks with small outputs whose matrix multiplications benefit from larger batches.
SCORING_BATCH_BYTES = 8 << 20


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``DEFAULT_SETTINGS``, overridden by ``settings``."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE cannot size, capped at default parallelism in local mode."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if is_local_mode(spark)
        else num_partitions
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_arrow_batches(
    spark: SparkSession, max_bytes: int = ARROW_BATCH_BYTES
) -> AbstractContextManager[None]:
    """Return a context manager that caps Arrow batch sizes to suit embeddings and full articles.

    Applies to actions and streams run in the context. Existing lower limits set as plain numbers are preserved.
    """
    settings = {}
    for name, limit in (
        ("maxRecordsPerBatch", ARROW_BATCH_ROWS),
        ("maxBytesPerBatch", max_bytes),
    ):
        key = f"spark.sql.execution.arrow.{name}"
        current_limit = spark.conf.get(key).removesuffix("b")
        if not (current_limit.isdigit() and 0 < int(current_limit) <= limit):
            settings[key] = str(limit)
    return temporary_settings(spark, settings)
