"""Raw article archive: JSON Lines partitioned as ``source=SOURCE/date=YYYY-MM-DD``, using the UTC crawl date."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from broadsheet.functions.times import DAY_MS, utc_date
from broadsheet.schemas import ARTICLE, PAYLOAD_FIELD_NAMES, to_ddl
from broadsheet.sources import files, retention
from broadsheet.sources.tables import claim_sink_dir

_STORAGE_SCHEMA = {
    **{
        PAYLOAD_FIELD_NAMES.get(name, name): data_type
        for name, data_type in ARTICLE.items()
    },
    "date": "date",
}


@dataclass(frozen=True)
class RawZone:
    """The raw article archive at ``path``."""

    spark: SparkSession
    path: str

    def read(self, source: str | None = None, date: str | None = None) -> DataFrame:
        """Read archived articles with their ``date`` column, pruning partitions by source and date if given."""
        df = self._stored().filter(self._is_kept()).select(*_STORAGE_SCHEMA)
        # Partition values cannot be empty, so an empty source is stored as null. Null sources are never archived.
        if source is not None:
            df = df.filter(
                F.col("source") == source if source else F.col("source").isNull()
            )
        if date is not None:
            df = df.filter(F.col("date") == date)
        return df.toDF(*ARTICLE, "date").fillna({"source": ""})

    def append(self, articles: DataFrame) -> None:
        """Archive a batch of articles."""
        if files.exists(self.spark, f"{self.path}/_spark_metadata"):
            raise ValueError(
                f"{self.path} is written by a stream, whose readers would not see added files."
            )
        _to_archive_records(articles).write.mode("append").partitionBy(
            "source", "date"
        ).json(self.path)

    def stream_writer(self, articles: DataFrame, writer_id: str) -> DataStreamWriter:
        """Return a streaming writer that archives articles exactly once."""
        claim_sink_dir(self.spark, self.path, writer_id)
        return (
            _to_archive_records(articles)
            .writeStream.format("json")
            .partitionBy("source", "date")
            .option("path", self.path)
        )

    def expire(self, cutoff_ms: int) -> None:
        """Expire articles crawled before the cutoff."""
        retention.advance_retention_cutoff(self.spark, self.path, cutoff_ms)

    def superseded(self) -> list[str]:
        """List the files that contain only expired articles."""
        return retention.find_expired_files(self._stored(), self._is_kept())

    def _stored(self) -> DataFrame:
        has_cutoff = retention.get_retention_cutoff(self.spark, self.path) is not None
        return (
            self.spark.read.schema(to_ddl(_STORAGE_SCHEMA))
            .option("ignoreMissingFiles", has_cutoff)
            .json(self.path)
        )

    def _is_kept(self) -> Column:
        cutoff_ms = retention.get_retention_cutoff(self.spark, self.path)
        # The date predicate lets Spark prune fully expired partitions.
        day_end_ms = (F.unix_date("date").cast("bigint") + 1) * DAY_MS
        return retention.is_retained(day_end_ms, cutoff_ms) & retention.is_retained(
            F.col("crawlTime"), cutoff_ms
        )


def _to_archive_records(articles: DataFrame) -> DataFrame:
    # Rebalance to write one file per partition per batch, while still splitting skewed sources across tasks.
    return (
        articles.select(*ARTICLE, utc_date(F.col("crawl_time")))
        .toDF(*_STORAGE_SCHEMA)
        .hint("rebalance", "source", "date")
    )
