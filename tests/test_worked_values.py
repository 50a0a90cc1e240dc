"""Check scores and flags against hand-calculated values on both sides of their thresholds."""

import math

import pytest

from broadsheet.plans import embeddings, topics, trends
from tests.support import (
    HOUR_MS,
    MINUTE_MS,
    NOW_MS,
    assert_same_rows,
    values,
    write_tables,
)


def make_topic_series(cluster_id, counts, sources="ab", **fields):
    """Build a topic's article rows, with counts[i] articles in the i-th consecutive ten-minute window."""
    return [
        {
            "cluster_id": cluster_id,
            "crawl_time": NOW_MS + window * 10 * MINUTE_MS,
            "source": sources[n % len(sources)],
        }
        | {"title": "", **fields}
        for window, count in enumerate(counts)
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    clustered_rows = [
        *make_topic_series(1, [1, 1, 1, 3, 3, 3]),
        *make_topic_series(2, [1, 1, 1, 3, 3, 4]),
        *make_topic_series(3, [2, 3, 0, 5, 1]),
        *make_topic_series(4, [1, 1, 1, 1, 1, 7]),
        *make_topic_series(5, [1, 1, 1, 1, 7]),
        *make_topic_series(6, [3], "a"),
        *make_topic_series(
            7, [2], publish_time=NOW_MS - 2 * HOUR_MS, title="Flood flood the dam"
        ),
        *make_topic_series(7, [1], publish_time=NOW_MS - 5 * HOUR_MS, title="town is"),
        *make_topic_series(8, [3], "abc", publish_time=NOW_MS + HOUR_MS, title="town"),
    ]
    cleaned_rows = [("a", "Rain", "rain the town"), ("b", "", "town"), ("c", "the", "")]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        clustered_articles=clustered_rows,
        cleaned_articles=[
            dict(zip(("id", "title", "content"), row)) for row in cleaned_rows
        ],
        stop_words=[{"word": "the"}],
    )


def get_last_window(df, cluster_id, *columns):
    return values(df.filter(f"cluster_id = {cluster_id}"), "window_start", *columns)[
        -1
    ][1:]


def test_spike_requires_moving_average_ratio_above_threshold(spark, folder):
    df = trends.spike_moving_average(spark, folder)
    columns = ("short_average", "long_average", "ratio", "is_spike")
    assert get_last_window(df, 1, *columns) == pytest.approx(
        (3, 2, 1.49925, False), rel=1e-5
    )
    assert get_last_window(df, 2, *columns) == pytest.approx(
        (10 / 3, 13 / 6, 1.537752, True), rel=1e-5
    )


def test_rapid_growth_requires_growth_rate_above_threshold(spark, folder):
    df = trends.rapid_growth(spark, folder).filter("cluster_id = 3")
    actual = [
        row[1:]
        for row in values(
            df, "window_start", "previous_count", "growth_rate", "is_rapid_growth"
        )
    ]
    assert actual == [
        (None, 2, True),
        (2, 0.5, False),
        (3, pytest.approx(2 / 3), True),
        (5, -0.8, False),
    ]


def test_time_decay_lowers_past_scores_and_raises_future_dated_scores(spark, folder):
    df = trends.trend_time_decay(spark, folder)
    columns = ("trending_score", "hours_old", "decayed_score")
    assert get_last_window(df, 7, *columns) == pytest.approx((16.2, 2, 13.122))
    assert get_last_window(df, 8, *columns) == pytest.approx((19.2, -1, 19.2 / 0.9))
    assert get_last_window(df, 1, *columns) == (16.2, None, None)
    assert df.filter("cluster_id = 6").isEmpty()


def test_spike_doubles_score_and_at_most_one_penalty_applies(spark, folder):
    df = trends.trend_boost_and_penalty(spark, folder)
    columns = ("base_score", "is_spike", "adjusted_score")
    # The increase has a z-score of 2.04 after five constant-count windows, but only 1.79 after four.
    assert get_last_window(df, 4, *columns) == pytest.approx((29.8, True, 59.6))
    assert get_last_window(df, 5, *columns) == pytest.approx((29.8, False, 29.8))
    assert get_last_window(df, 6, *columns) == pytest.approx((13.2, False, 6.6))
    scores = [
        score
        for _, score in values(
            df.filter("cluster_id = 3"), "window_start", "adjusted_score"
        )
    ]
    assert scores == pytest.approx([8.96, 16.2, 23, 3.2])


def test_cluster_quality_is_articles_times_sources_per_hour(spark, folder):
    df = topics.cluster_quality(spark, folder).filter("cluster_id >= 6")
    assert values(df, *df.columns) == [
        (6, 3, 1, None, None),
        (7, 3, 2, 3 * HOUR_MS, 1.5),
        (8, 3, 3, 0, 9.0),
    ]


def test_tfidf_labels_use_cluster_level_document_frequency(spark, folder):
    df = topics.cluster_tfidf_labels(spark, folder)
    unique_idf = math.log(9 / 2)
    shared_idf = math.log(9 / 3)
    expected = [
        (7, 1, "flood", 4, 4 * unique_idf),
        (7, 2, "dam", 2, 2 * unique_idf),
        (7, 3, "town", 1, shared_idf),
    ]
    assert_same_rows(
        values(df, *df.columns), [*expected, (8, 1, "town", 3, 3 * shared_idf)]
    )


def test_tfidf_document_count_includes_articles_without_tokens(spark, folder):
    df = embeddings.tfidf_terms(spark, folder)
    expected = [
        ("a", "rain", 2, 1, 2 * math.log(2)),
        *((doc_id, "town", 1, 2, math.log(4 / 3)) for doc_id in "ab"),
    ]
    assert_same_rows(values(df, *df.columns), expected)
