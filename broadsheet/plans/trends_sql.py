"""DuckDB reference SQL for the queries in ``trends``."""

from __future__ import annotations

from broadsheet.plans.common_sql import NOW_MS
from broadsheet.plans.topics_sql import RANKED_KEYWORDS

_EVENT_MS = "epoch_ms(event_time)"
_WATERMARK = f"(SELECT epoch_ms(max({_EVENT_MS}) - 600000) FROM clustered_articles WHERE cluster_id IS NOT NULL)"
_ORDER_BY_SCORE = "ORDER BY round(trending_score, 9) DESC, cluster_id"
_COVERAGE_COLUMNS = "cluster_id, window_start, article_count, source_count"
_TRENDING_WINDOW_COLUMNS = """window_start, window_end, cluster_id, article_count, source_count, sources, earliest_publish,
    latest_publish, velocity, trending_score, rank, title, category, image_url"""


def _build_windows_sql(
    time_expr: str = "crawl_time",
    minutes: int = 10,
    slide: int = 1,
    table: str = "clustered_articles",
) -> str:
    """Build SQL that expands each row into its sliding windows and aggregates per topic and non-empty window."""
    return f"""
        SELECT cluster_id, epoch_ms(({time_expr} // {slide * 60000} - back) * {slide * 60000}) AS window_start,
               window_start + INTERVAL {minutes} MINUTE AS window_end, count(*) AS article_count,
               count(DISTINCT source) AS source_count, list(DISTINCT source ORDER BY source) AS sources,
               min(publish_time) AS earliest_publish, max(publish_time) AS latest_publish,
               first(title ORDER BY message_id) AS title, first(category ORDER BY message_id) AS category,
               first(image_url ORDER BY message_id) AS image_url, article_count / {minutes} AS velocity,
               round(0.4 * article_count + 30 * velocity + 3 * source_count, 9) AS trending_score,
               ({NOW_MS} - latest_publish) / 3600000 AS hours_old
        FROM {table}, range({minutes // slide}) AS r(back) WHERE cluster_id IS NOT NULL GROUP BY 1, 2"""


def _build_trending_sql(time_expr: str = "crawl_time", minutes: int = 10) -> str:
    return f"""
        SELECT *, row_number() OVER (PARTITION BY window_start {_ORDER_BY_SCORE})::INTEGER AS rank
        FROM ({_build_windows_sql(time_expr, minutes)}) WHERE article_count >= 3 AND source_count >= 2"""


def _build_time_series_sql(time_expr: str = "crawl_time") -> str:
    return f"""
        SELECT *, avg(article_count) OVER (history ROWS 12 PRECEDING) AS rolling_mean,
               stddev_samp(article_count) OVER (history ROWS 12 PRECEDING) AS rolling_std,
               (article_count - rolling_mean) / (rolling_std + 0.001) AS z_score,
               avg(article_count) OVER (history ROWS 2 PRECEDING) AS short_average,
               avg(article_count) OVER (history ROWS 11 PRECEDING) AS long_average,
               lag(article_count) OVER history AS previous_count, row_number() OVER history::INTEGER AS occurrence
        FROM ({_build_windows_sql(time_expr, slide=10)}) WINDOW history AS (PARTITION BY cluster_id ORDER BY window_start)"""


def _build_top_window_sql(windows_sql: str) -> str:
    return f"""
        SELECT * EXCLUDE (rank) FROM ({windows_sql})
        QUALIFY row_number() OVER (
            PARTITION BY cluster_id ORDER BY round(trending_score, 9) DESC, window_start DESC) = 1"""


_COMPOSITE_SCORES_BASE = f"""
    SELECT * EXCLUDE (trending_score), 100 * article_count / max(article_count) OVER () AS frequency_score,
           article_count::DOUBLE AS velocity_score, 15 * source_count::DOUBLE AS diversity_score,
           coalesce(100 * pow(0.95, hours_old), 50) AS recency_score,
           (frequency_score + velocity_score + diversity_score + recency_score) / 4 AS trending_score
    FROM ({_build_trending_sql()})"""

TRENDING_TOPICS = _build_top_window_sql(_build_trending_sql())

_FLAGGED_TOPICS = f"""
    SELECT *, EXISTS (SELECT 1 FROM ({_build_time_series_sql()}) AS s
                      WHERE s.cluster_id = t.cluster_id AND z_score > 2
                        AND s.window_start < t.window_end AND t.window_start < s.window_end) AS is_spike
    FROM ({TRENDING_TOPICS}) AS t"""

TRENDING_WINDOWS = (
    f"SELECT {_TRENDING_WINDOW_COLUMNS} FROM ({_build_trending_sql()}) WHERE rank <= 50"
)

FINALIZED_TRENDING_WINDOWS = f"SELECT {_TRENDING_WINDOW_COLUMNS} FROM ({_build_trending_sql(_EVENT_MS)}) WHERE window_end <= {_WATERMARK}"

LATEST_SCORES = f"SELECT {_COVERAGE_COLUMNS}, velocity, trending_score FROM ({_build_trending_sql(_EVENT_MS)})"

WINDOW_TITLES = f"""
    SELECT cluster_id, window_start, a.title, count(*) AS title_count, article_count, source_count
    FROM ({_build_trending_sql()}) JOIN clustered_articles AS a USING (cluster_id)
    WHERE epoch_ms(crawl_time) >= window_start AND epoch_ms(crawl_time) < window_end GROUP BY ALL"""

HORIZON_RANKINGS = " UNION ALL ".join(
    f"""SELECT {minutes} AS horizon_minutes, window_start, cluster_id, article_count, source_count, velocity,
               trending_score, rank
        FROM ({_build_trending_sql(minutes=minutes)}) WHERE rank <= 50"""
    for minutes in (5, 30, 120)
)

BREAKING_WINDOWS = f"""
    WITH counts AS ({_build_windows_sql()})
    SELECT x.cluster_id, x.window_start, x.article_count, y.article_count AS previous_count,
           coalesce((x.article_count - previous_count) / (previous_count + 1), x.article_count / 2) AS velocity_change,
           true AS is_breaking
    FROM counts AS x LEFT JOIN counts AS y ON y.cluster_id = x.cluster_id AND y.window_end = x.window_start
    WHERE velocity_change > 2"""

Z_SCORES = f"""
    SELECT cluster_id, window_start, article_count, rolling_mean, rolling_std, z_score, z_score > 2 AS is_spike
    FROM ({_build_time_series_sql()})"""

MOVING_AVERAGES = f"""
    SELECT cluster_id, window_start, article_count, short_average, long_average,
           short_average / (long_average + 0.001) AS ratio, ratio > 1.5 AS is_spike
    FROM ({_build_time_series_sql()})"""

OCCURRENCES = f"""
    SELECT cluster_id, window_start, article_count, occurrence, occurrence = 1 AS is_first_occurrence
    FROM ({_build_time_series_sql()})"""

GROWTH_RATES = f"""
    SELECT cluster_id, window_start, article_count, previous_count,
           coalesce((article_count - previous_count) / previous_count, article_count) AS growth_rate,
           growth_rate > 0.5 AS is_rapid_growth
    FROM ({_build_time_series_sql()})"""

ADJUSTED_SCORES = f"""
    SELECT {_COVERAGE_COLUMNS}, trending_score AS base_score, coalesce(z_score > 2, false) AS is_spike,
           base_score * if(is_spike, 2, 1)
               * CASE WHEN source_count < 2 THEN 0.5 WHEN article_count < 3 THEN 0.7 ELSE 1 END AS adjusted_score
    FROM ({_build_time_series_sql()})"""

SPIKE_ALERTS = f"""
    SELECT cluster_id, window_start, article_count, z_score
    FROM ({_build_time_series_sql(_EVENT_MS)}) WHERE z_score > 2 AND window_end <= {_WATERMARK}"""

COMPOSITE_SCORES = f"""
    SELECT {_COVERAGE_COLUMNS}, frequency_score, velocity_score, diversity_score, recency_score, trending_score
    FROM ({_COMPOSITE_SCORES_BASE})"""

DECAYED_SCORES = f"""
    SELECT {_COVERAGE_COLUMNS}, trending_score, hours_old, trending_score * pow(0.9, hours_old) AS decayed_score
    FROM ({_build_trending_sql()})"""

TOP_TOPICS = f"""
    SELECT row_number() OVER ({_ORDER_BY_SCORE})::INTEGER AS rank, {_COVERAGE_COLUMNS}, trending_score
    FROM ({_build_top_window_sql(_COMPOSITE_SCORES_BASE)}) QUALIFY rank <= 20"""

TOP_TOPICS_PER_CATEGORY = f"""
    SELECT cluster_id, category, row_number() OVER (PARTITION BY category {_ORDER_BY_SCORE})::INTEGER AS category_rank,
           window_start, trending_score
    FROM ({_build_top_window_sql(_COMPOSITE_SCORES_BASE)}) QUALIFY category_rank <= 5"""

SERVED_TOPICS = f"""
    SELECT {_COVERAGE_COLUMNS}, sources, title, coalesce(array_to_string(words[:3], ' | '), title) AS generated_label, category,
           image_url, earliest_publish, latest_publish, velocity, trending_score, is_spike,
           row_number() OVER ({_ORDER_BY_SCORE})::INTEGER AS rank
    FROM ({_FLAGGED_TOPICS}) LEFT JOIN ({RANKED_KEYWORDS}) USING (cluster_id)"""

FILTERED_LISTS = f"""
    WITH topics AS ({TRENDING_TOPICS})
    SELECT category_filter, row_number() OVER (PARTITION BY category_filter {_ORDER_BY_SCORE})::INTEGER AS rank, cluster_id,
           window_start, article_count, trending_score
    FROM (SELECT '' AS category_filter, * FROM topics UNION ALL SELECT category, * FROM topics WHERE category != '')
    QUALIFY rank <= 20"""

BREAKING_TOPICS = f"""
    SELECT row_number() OVER ({_ORDER_BY_SCORE})::INTEGER AS rank, cluster_id, window_start, trending_score, velocity,
           is_spike, true AS is_breaking
    FROM ({_FLAGGED_TOPICS}) WHERE is_spike OR velocity >= 5 QUALIFY rank <= 10"""

TOPIC_DETAILS = f"""
    SELECT cluster_id, window_start, article_count, trending_score, coalesce(newest[:10], []) AS articles
    FROM ({TRENDING_TOPICS}) LEFT JOIN (
        SELECT cluster_id,
               list(struct_pack(id, title, publish_time) ORDER BY publish_time DESC NULLS LAST, id) AS newest
        FROM indexed_articles GROUP BY cluster_id) USING (cluster_id)"""

CATEGORY_SECTIONS = f"""
    SELECT category, row_number() OVER (PARTITION BY category ORDER BY overall_rank)::INTEGER AS category_rank,
           cluster_id, overall_rank, trending_score
    FROM (SELECT * REPLACE (coalesce(category, 'other') AS category),
                 row_number() OVER ({_ORDER_BY_SCORE})::INTEGER AS overall_rank
          FROM ({TRENDING_TOPICS}) QUALIFY overall_rank <= 100)
    QUALIFY category_rank <= 5"""

COVERAGE_WITH_LATE_ARRIVALS = f"""
    WITH delivered AS (
        SELECT *, epoch_ms(arrived_at) // 21600000 AS delivery FROM clustered_articles WHERE cluster_id IS NOT NULL),
    watermarks AS (
        SELECT delivery, max(max({_EVENT_MS})) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                         - 600000 AS watermark
        FROM delivered GROUP BY delivery),
    placed AS (
        SELECT *, ({_EVENT_MS} // 60000 - back) * 60000 AS start_ms
        FROM delivered JOIN watermarks USING (delivery), range(10) AS r(back))
    SELECT cluster_id, epoch_ms(start_ms) AS window_start, count(*) AS article_count,
           count(DISTINCT source) AS source_count
    FROM placed
    WHERE (watermark IS NULL OR start_ms + 600000 > watermark) AND epoch_ms(start_ms + 600000) <= {_WATERMARK}
    GROUP BY ALL"""
