"""Time-window aggregations of topic coverage.

Rows are pre-aggregated into one *pane* per topic and minute, then partitioned by topic and twelve-hour block. This
bounds group size under skew, even for a topic with a third of all articles. A sliding window changes only when a pane
enters or leaves it, so aggregates are computed only at those points and apply to a *range* of window starts. Rows are
never replicated per window, so long windows shuffle little more data than short ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from broadsheet.functions.times import MINUTE_MS, minute_start, period_index

WINDOW_MINUTES = 10
BLOCK_MINUTES = 720
LEAD_COLUMNS = ("title", "category", "image_url")


def crawl_minute() -> Column:
    """Return an article's crawl time in whole minutes since the epoch."""
    return period_index(F.col("crawl_time"), MINUTE_MS)


def build_coverage_aggregates(articles: DataFrame) -> list[Column]:
    """Build the aggregates for a group of articles; ``lead`` holds the ``LEAD_COLUMNS`` of its first message."""
    order_column = "message_id" if "message_id" in articles.columns else "crawl_time"
    return [
        F.count("*").alias("article_count"),
        F.collect_set("source").alias("sources"),
        F.min("publish_time").alias("earliest_publish"),
        F.max("publish_time").alias("latest_publish"),
        F.min(F.struct(order_column, *LEAD_COLUMNS)).alias("lead"),
    ]


def with_window_details(windows: DataFrame) -> DataFrame:
    """Count and sort a window's ``sources``, and flatten its ``lead`` article struct."""
    lead_columns = {name: F.col(f"lead.{name}") for name in LEAD_COLUMNS}
    source_columns = {
        "source_count": F.size("sources").cast("bigint"),
        "sources": F.sort_array("sources"),
    }
    return windows.withColumns({**source_columns, **lead_columns}).drop("lead")


def aggregate_minute_panes(articles: DataFrame) -> DataFrame:
    """Aggregate to one row per topic and minute of ``crawl_time``, excluding articles without a topic."""
    grouped = articles.filter("cluster_id IS NOT NULL").groupBy(
        "cluster_id", crawl_minute().alias("minute")
    )
    return grouped.agg(*build_coverage_aggregates(articles))


def _pane_window_spec() -> WindowSpec:
    return Window.partitionBy("cluster_id", "block").orderBy("minute")


def _aggregate_window_ranges(
    panes: DataFrame, offsets: Sequence[int], aggregates: dict[str, Column]
) -> DataFrame:
    """Evaluate window aggregates at each pane and at null marker rows ``offsets`` minutes from it.

    These points must be the last window starts before a change, so each value applies back to the previous point.
    A pane is replicated to every block it can affect, and each block emits only its own window starts.
    """
    offsets = sorted({0, *offsets})
    value_columns = [
        name for name in panes.columns if name not in ("cluster_id", "minute")
    ]
    block_ids = F.sequence(
        *(
            F.floor((F.col("minute") + offset) / BLOCK_MINUTES)
            for offset in (offsets[0], offsets[-1])
        )
    )
    partitioned = panes.withColumn("block", F.explode(block_ids)).repartition(
        "cluster_id", "block"
    )
    change_points = partitioned.withColumn(
        "shift", F.explode(F.lit(offsets))
    ).selectExpr(
        "cluster_id",
        "block",
        "minute + shift AS minute",
        *(f"IF(shift = 0, `{name}`, NULL) AS `{name}`" for name in value_columns),
    )
    block_start = F.col("block") * BLOCK_MINUTES
    return change_points.select(
        "cluster_id",
        F.greatest(F.lag("minute").over(_pane_window_spec()) + 1, block_start).alias(
            "first_start"
        ),
        F.least("minute", block_start + (BLOCK_MINUTES - 1)).alias("last_start"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    ).filter("first_start <= last_start AND article_count > 0")


def compute_sliding_coverage(
    panes: DataFrame, minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Aggregate non-empty sliding windows with a one-minute slide, as ranges ``first_start``..``last_start``."""
    window_spec = _pane_window_spec().rangeBetween(0, minutes - 1)
    aggregates = {
        "article_count": F.sum("article_count").over(window_spec),
        "sources": F.array_distinct(
            F.flatten(F.collect_list("sources").over(window_spec))
        ),
        "earliest_publish": F.min("earliest_publish").over(window_spec),
        "latest_publish": F.max("latest_publish").over(window_spec),
        "lead": F.min("lead").over(window_spec),
    }
    return with_window_details(_aggregate_window_ranges(panes, [-minutes], aggregates))


def compute_sliding_counts_with_previous(
    panes: DataFrame, minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Return window ranges with their ``article_count`` and ``previous_count``.

    ``previous_count`` covers the preceding non-overlapping window, and is null if that window is empty.
    """
    aggregates = {
        "article_count": F.sum("article_count").over(
            _pane_window_spec().rangeBetween(0, minutes - 1)
        ),
        "previous_count": F.sum("article_count").over(
            _pane_window_spec().rangeBetween(-minutes, -1)
        ),
    }
    return _aggregate_window_ranges(panes, [-minutes, minutes], aggregates)


def explode_window_ranges(window_ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per window, identified by ``window_start``."""
    exploded = window_ranges.withColumn(
        "start", F.explode(F.sequence("first_start", "last_start"))
    )
    return exploded.withColumn("window_start", minute_start(F.col("start"))).drop(
        "start", "first_start", "last_start"
    )


def with_window_end(windows: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Add the exclusive ``window_end``."""
    return windows.withColumn(
        "window_end", F.timestamp_seconds(F.unix_seconds("window_start") + 60 * minutes)
    )


def compute_coverage_series(
    articles: DataFrame, minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Count articles and distinct sources per topic in tumbling windows of ``crawl_time``, omitting empty windows."""
    start = minute_start(
        period_index(F.col("crawl_time"), minutes * MINUTE_MS) * minutes
    )
    grouped = articles.filter("cluster_id IS NOT NULL").groupBy(
        "cluster_id", start.alias("window_start")
    )
    return grouped.agg(
        F.count("*").alias("article_count"),
        F.count_distinct("source").alias("source_count"),
    )
