"""Reading history with one row per user and article, updated incrementally from the user event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.sources.tables import ProgressMarkers, Table
from broadsheet.sources.upserts import upsert

HISTORY_SCHEMA = {
    "user_id": "string",
    "article_id": "string",
    "event_count": "bigint",
    "liked": "boolean",
    "first_read": "timestamp",
    "last_read": "timestamp",
}


def build_history_increments(events: DataFrame) -> DataFrame:
    """Convert each distinct event to a history row. There is no lateness limit, so all events stay in state."""
    distinct_df = events.filter("article_id IS NOT NULL").dropDuplicates()
    expressions = (
        "user_id",
        "article_id",
        "1L",
        "event_type = 'LIKE'",
        "event_time",
        "event_time",
    )
    return distinct_df.selectExpr(
        *(f"{expr} AS {name}" for expr, name in zip(expressions, HISTORY_SCHEMA))
    )


def add_histories(stored: DataFrame, increments: DataFrame) -> DataFrame:
    """Merge histories by user and article. The inputs must have no events in common."""
    grouped = stored.unionByName(increments).groupBy("user_id", "article_id")
    return grouped.agg(
        F.sum("event_count"),
        F.bool_or("liked"),
        F.min("first_read"),
        F.max("last_read"),
    ).toDF(*HISTORY_SCHEMA)


def open_history_table(spark: SparkSession, path: str) -> Table:
    """Open the history table, which is partitioned by the date of each row's last event."""
    return Table(spark, path, HISTORY_SCHEMA)


def upsert_histories(
    table: Table, increments: DataFrame, marks: ProgressMarkers | None = None
) -> None:
    """Upsert increments into the history table."""
    upsert(
        table,
        increments,
        ["user_id", "article_id"],
        F.unix_millis("last_read"),
        add_histories,
        marks,
    )
