"""Tests for trend scoring edge cases and query plans."""

import re

import pytest

from broadsheet import schemas
from broadsheet.operators import front_page
from broadsheet.operators.trends import TrendRules, rank_topics_per_window
from broadsheet.plans import cleaning, trends, trends_sql
from tests.support import (
    MINUTE_MS,
    NOW_MS,
    assert_matches_sql,
    from_epoch_ms,
    create_df,
    records,
    read_table_records,
    values,
    write_tables,
)


def articles(cluster_id, offsets, sources="ab", **fields):
    return [
        {
            "cluster_id": cluster_id,
            "crawl_time": NOW_MS + offset,
            "source": sources[n % len(sources)],
            **fields,
        }
        for n, offset in enumerate(offsets)
    ]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    rows = [
        *articles(
            1,
            [0, 5 * MINUTE_MS, 10 * MINUTE_MS - 1, 10 * MINUTE_MS],
            title="",
            publish_time=NOW_MS + 90 * MINUTE_MS,
        ),
        *articles(
            2**40,
            [0, 0, 0, 60 * MINUTE_MS, 60 * MINUTE_MS, 60 * MINUTE_MS],
            title="THE the",
            category="",
        ),
        *articles(3, [0, 1, 2], sources="a", title="one source"),
        *articles(
            4, [-NOW_MS + 20 * MINUTE_MS] * 3, title="long ago", category="other"
        ),
        *articles(
            5,
            [n * 10 * MINUTE_MS for n in range(12)] + [125 * MINUTE_MS] * 30,
            title="sudden flood",
        ),
        *articles(None, [0] * 9, title="no topic"),
    ]
    rows = [{"message_id": -n, **row} for n, row in enumerate(rows)]
    tables = {"clustered_articles": [*rows, rows[0]], "stop_words": [{"word": "the"}]}
    return write_tables(tmp_path_factory.mktemp("odd"), **tables)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (trends.composite_trend_score, trends_sql.COMPOSITE_SCORES),
        (trends.breaking_news_windows, trends_sql.BREAKING_WINDOWS),
        (trends.trending_topics_table, trends_sql.SERVED_TOPICS),
        (trends.trending_lists, trends_sql.FILTERED_LISTS),
        (trends.trending_by_category, trends_sql.CATEGORY_SECTIONS),
    ],
    ids=["composite", "breaking", "served", "lists", "sections"],
)
def test_handles_window_boundaries_ties_and_missing_values(spark, odd_dir, query, sql):
    assert assert_matches_sql(query(spark, odd_dir), sql, odd_dir) > 0


def test_equal_scores_tie_despite_floating_point_error(spark):
    rules = TrendRules(
        1, 1, 1, frequency_weight=0.1, velocity_weight=0, diversity_weight=0.02
    )
    rows = [
        *articles(2, [0] * 4, sources="a"),
        *articles(1, [0] * 2),
        *articles(3, [0] * 2),
        *articles(0, [0]),
    ]
    ranked_df = rank_topics_per_window(
        create_df(spark, schemas.CLUSTERED_ARTICLE, rows), rules, top=3
    )
    assert values(ranked_df, "rank", "cluster_id", "trending_score", "window_end") == [
        (rank, rank, 0.6, from_epoch_ms(NOW_MS + MINUTE_MS)) for rank in (1, 2, 3)
    ]


def test_trending_list_size_is_capped(spark):
    topics_df = spark.range(300).selectExpr(
        "id AS cluster_id", "1D AS trending_score", "string(NULL) AS category"
    )
    assert values(
        front_page.build_filtered_lists(topics_df, limit=500), "cluster_id"
    ) == list(range(100))


def test_multi_horizon_plan_prunes_columns_and_limits_before_shuffle(
    spark, data_dir, capsys
):
    trends.trend_multi_horizon(spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {
        "struct<cluster_id:bigint,source:string,crawl_time:bigint>"
    }
    assert (
        "PushedFilters: [IsNotNull(cluster_id)]" in plan
        and "row_number(), 50, Partial" in plan
    )


def test_latency_percentiles(spark, data_dir):
    cleaned_articles = read_table_records(data_dir, "cleaned_articles")
    summaries = records(cleaning.processing_latency_percentiles(spark, data_dir))
    assert sorted(row["source"] for row in summaries) == sorted(
        {row["source"] for row in cleaned_articles}
    )
    for summary in summaries:
        source_articles = (
            row for row in cleaned_articles if row["source"] == summary["source"]
        )
        latencies = sorted(
            (row["process_time"] - from_epoch_ms(row["crawl_time"]))
            // (from_epoch_ms(1) - from_epoch_ms(0))
            for row in source_articles
        )
        expected = (
            len(latencies),
            sum(latency >= 15_000 for latency in latencies),
            latencies[-1],
        )
        assert (
            summary["article_count"],
            summary["over_target"],
            summary["max_ms"],
        ) == expected
        for percentile in (50, 95, 99):
            ranks = [
                rank
                for rank, latency in enumerate(latencies, 1)
                if latency == summary[f"p{percentile}_ms"]
            ]
            assert (
                min(abs(rank - percentile / 100 * len(latencies)) for rank in ranks)
                <= 1
            )
