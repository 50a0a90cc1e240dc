"""End-to-end article latency, from crawl to the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Latency budget: five seconds to send an article and ten to clean it.
TARGET_MS = 15_000
PERCENTILES = (50, 95, 99)


def compute_latency_stats(articles: DataFrame, target_ms: int = TARGET_MS) -> DataFrame:
    """Compute the article count, target misses, maximum latency and latency percentiles per source.

    Percentiles are approximated with a mergeable sketch.
    """
    latency_ms = F.unix_millis("process_time") - F.col("crawl_time")
    summary = articles.groupBy("source").agg(
        F.count("*").alias("article_count"),
        F.count_if(latency_ms >= target_ms).alias("over_target"),
        F.max(latency_ms).alias("max_ms"),
        F.percentile_approx(
            latency_ms, [percentile / 100 for percentile in PERCENTILES]
        ).alias("percentiles"),
    )
    percentile_cols = {
        f"p{percentile}_ms": F.col("percentiles")[i]
        for i, percentile in enumerate(PERCENTILES)
    }
    return summary.withColumns(percentile_cols).drop("percentiles")
