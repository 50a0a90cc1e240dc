"""Tests for clustering invariants and cluster quality."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from broadsheet import schemas
from broadsheet.jobs.cluster import cluster
from broadsheet.operators.clustering import (
    ALGORITHMS,
    assign_clusters,
    cluster_count,
    embedding_features,
)
from broadsheet.plans import topics, topics_sql
from broadsheet.sources.tables import Table
from tests.support import (
    DAY_MS,
    NOW,
    NOW_MS,
    assert_matches_sql,
    append_parquet_file,
    create_df,
    records,
    read_table_records,
    values,
    vector,
    write_tables,
)


def load_recent_vectors(data_dir):
    recent_articles = (
        row
        for row in read_table_records(data_dir, "embedded_articles")
        if row["crawl_time"] > NOW_MS - DAY_MS
    )
    return {
        row["message_id"]: row
        for row in recent_articles
        if len(row["embedding"] or ()) == 768
    }


def compute_inertia(points, labels):
    return sum(
        np.square(points[labels == label] - points[labels == label].mean(axis=0)).sum()
        for label in set(labels)
    )


def check_clustering(rows, articles, k):
    assert sorted(row["message_id"] for row in rows) == sorted(articles)
    points = np.array([articles[row["message_id"]]["embedding"] for row in rows])
    labels = np.array([row["cluster_id"] for row in rows])
    n = len(rows)
    assert set(labels) <= set(range(k)) and len(set(labels)) >= k / 2
    assert len({(*point, label) for point, label in zip(points, labels)}) == len(
        np.unique(points, axis=0)
    )
    assert compute_inertia(points, labels) <= 0.9 * (n - k) / (n - 1) * compute_inertia(
        points, np.zeros(n)
    )
    return points, labels


@pytest.mark.parametrize(
    ("articles", "configured", "k"),
    [(3, None, 3), (24, None, 4), (10**9, -1, 50), (10, 20, 9), (100, 20, 20)],
)
def test_cluster_count(articles, configured, k):
    assert cluster_count(articles, configured) == k


def test_bisecting_kmeans_job(spark, data_dir):
    articles = load_recent_vectors(data_dir)
    rows = records(topics.topic_clustering_job(spark, data_dir))
    check_clustering(rows, articles, cluster_count(len(articles)))
    members_by_cluster = defaultdict(list)
    for row in rows:
        members_by_cluster[row["cluster_id"]].append(articles[row["message_id"]])
    for row in rows:
        members = members_by_cluster[row["cluster_id"]]
        assert (row["cluster_size"], row["source_diversity"]) == (
            len(members),
            len({member["source"] for member in members}),
        )
        assert row["cluster_label"] in {member["title"] for member in members}


def test_kmeans(spark, data_dir):
    articles = load_recent_vectors(data_dir)
    rows = records(topics.cluster_kmeans(spark, data_dir))
    points, labels = check_clustering(rows, articles, min(20, len(articles) - 1))
    distances = {
        label: np.linalg.norm(points - points[labels == label].mean(axis=0), axis=1)
        for label in set(labels)
    }
    assigned_distances = np.array(
        [distances[label][i] for i, label in enumerate(labels)]
    )
    assert [row["distance"] for row in rows] == pytest.approx(assigned_distances)
    assert (
        np.mean(assigned_distances <= np.min(list(distances.values()), axis=0)) >= 0.95
    )


@pytest.mark.parametrize("algorithm", ALGORITHMS)
@pytest.mark.parametrize(
    "points",
    [[vector()] * 6, [vector(1), vector(0, 1)] * 3],
    ids=["one vector", "two vectors"],
)
def test_fewer_distinct_vectors_than_clusters(spark, algorithm, points):
    rows = [
        {"id": str(point[:2]), "message_id": n, "embedding": point}
        for n, point in enumerate(points)
    ]
    features = embedding_features(create_df(spark, schemas.EMBEDDED_ARTICLE, rows))
    assignments = values(assign_clusters(features, 4, algorithm), "id", "cluster_id")
    assert len(assignments) == 6
    assert (
        len(set(assignments))
        == len({label for _, label in assignments})
        == len({row["id"] for row in rows})
    )


def test_tfidf_fallback_has_lower_inertia_than_random_assignment(spark, data_dir):
    stop_words = {row["word"] for row in read_table_records(data_dir, "stop_words")}
    recent_articles = {
        row["id"]: row
        for row in read_table_records(data_dir, "cleaned_articles")
        if row["crawl_time"] > NOW_MS - DAY_MS
    }
    rows = records(topics.topic_clustering_fallback_job(spark, data_dir))
    assert sorted(row["id"] for row in rows) == sorted(recent_articles) and {
        row["features"] for row in rows
    } == {"tfidf"}
    term_counts = [
        Counter(
            "{title} {content}".format(**recent_articles[row["id"]]).lower().split()
        )
        for row in rows
    ]
    vocabulary = sorted(set().union(*term_counts) - stop_words)
    points = np.array(
        [[counts.get(word, 0) for word in vocabulary] for counts in term_counts],
        dtype=float,
    )
    points *= np.log((len(rows) + 1) / ((points > 0).sum(axis=0) + 1))
    labels = np.array([row["cluster_id"] for row in rows])
    n = len(rows)
    assert compute_inertia(points, labels) < (n - len(set(labels))) / (
        n - 1
    ) * compute_inertia(points, np.zeros(n))


def test_fallback_order_and_insufficient_input(spark, tmp_path, caplog):
    def write_clean_table(name, crawl_time, contents):
        rows = [
            {"id": str(n), "title": "", "content": c, "crawl_time": crawl_time}
            for n, c in enumerate(contents)
        ]
        return append_parquet_file(tmp_path / name, schemas.CLEAN_ARTICLE, rows)

    # Simulate an unreadable embedding table with a corrupt file.
    corrupt_path = tmp_path / "embedded.parquet"
    corrupt_path.write_text("not a Parquet file")
    paths = str(corrupt_path), f"{tmp_path}/clustered", f"{tmp_path}/statistics"
    stale_path = write_clean_table("stale", NOW_MS - DAY_MS, ["old"] * 5)
    fresh_path = write_clean_table(
        "fresh",
        NOW_MS,
        ["rain storm", "RAIN và the storm", "goal match", "goal match", ""],
    )
    assert (
        cluster(spark, *paths, [f"{tmp_path}/missing", stale_path, fresh_path], now=NOW)
        == "tfidf"
    )
    clustered_df = Table(spark, paths[1]).read()
    assert clustered_df.columns == [*schemas.CLEAN_ARTICLE, "cluster_id"]
    assignments = dict(values(clustered_df, "id", "cluster_id"))
    assert (
        assignments["0"] == assignments["1"] != assignments["2"] == assignments["3"]
        and len(assignments) == 5
    )
    assert dict(
        values(Table(spark, paths[2]).read(), "cluster_id", "cluster_size")
    ) == Counter(assignments.values())

    assert (
        cluster(
            spark,
            *paths,
            [write_clean_table("few", NOW_MS, ["a", "b"]), fresh_path],
            now=NOW,
        )
        is None
    )
    assert "the earlier topics stay" in caplog.text
    assert (
        dict(values(Table(spark, paths[1]).read(), "id", "cluster_id")) == assignments
    )


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    members = {
        1: [vector(1, 0.5), vector(1, -0.5), vector(1), vector(1), None],
        2**40: [vector(1)],
        3: [vector(0.8, 0.6)],
        4: [vector(0.28, 0.96)],
        5: [vector(0, 0, 1), vector(0, 0, -1)],
        6: [vector(), [1.0]],
        None: [vector(1)],
    }
    indexed = [
        {"id": f"{c}-{n}", "cluster_id": c, "embedding": e}
        for c in members
        for n, e in enumerate(members[c])
    ]
    incoming_vectors = [
        vector(1),
        vector(1.5),
        vector(1.501),
        vector(0, 0, 0.25),
        vector(),
        None,
        [],
    ]
    embedded = [
        {"message_id": n, "id": "same", "embedding": vector}
        for n, vector in enumerate(incoming_vectors)
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        indexed_articles=indexed,
        embedded_articles=embedded,
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (topics.assign_nearest_topic, topics_sql.NEAREST_TOPICS),
        (topics.cluster_membership_gate, topics_sql.MEMBERSHIP_VALIDATION),
        (topics.find_similar_in_topic, topics_sql.SIMILAR_IN_TOPIC),
    ],
    ids=["nearest", "membership", "similar"],
)
def test_queries_match_sql_for_ties_thresholds_and_invalid_vectors(
    spark, odd_dir, query, sql
):
    assert assert_matches_sql(query(spark, odd_dir), sql, odd_dir) > 0


def test_clusters_merge_transitively_at_exact_threshold(spark, odd_dir):
    merged_df = topics.merge_clusters_by_centroid(spark, odd_dir)
    expected_merges = [(cluster_id, 1, 4, 8) for cluster_id in (1, 3, 4)]
    assert values(merged_df, *merged_df.columns) == [
        *expected_merges,
        (5, 5, 1, 2),
        (6, 6, 1, 2),
        (2**40, 1, 4, 8),
    ]
