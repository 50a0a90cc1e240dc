"""Tests for skew handling in join, ranking and graph operators, with thresholds lowered to force hot key splitting."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from broadsheet.operators.centroids import mean_vectors
from broadsheet.operators.components import connected_components, spanning_edges
from broadsheet.operators.joins import (
    broadcast_if_small,
    lookup_join,
    salt_skewed_keys,
    salted_join,
)
from broadsheet.operators.ranking import rank_all
from broadsheet.session import temporary_settings
from tests.support import create_df, records, values

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out


def test_salting_bounds_bucket_size_and_joins_each_pair_once(spark):
    left_df = spark.range(130).selectExpr("IF(id < 100, 0, id) AS key", "id AS a")
    right_df = spark.range(200).selectExpr(
        "CASE WHEN id < 60 THEN 0 WHEN id > 120 THEN -1 ELSE id END AS key", "id AS b"
    )
    salted_left_df, salted_right_df, join_keys = salt_skewed_keys(
        left_df, right_df, "key", ("a", "b"), 10
    )
    assert (
        max(
            max(Counter(values(df, *join_keys)).values())
            for df in (salted_left_df, salted_right_df)
        )
        <= 20
    )
    assert values(
        salted_join(left_df, right_df, "key", ("a", "b"), 10), "a", "b"
    ) == values(left_df.join(right_df, "key"), "a", "b")


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(10**6, "BroadcastHashJoin"), (10**4, "SortMergeJoin")]
)
def test_broadcast_depends_on_measured_bytes(spark, capsys, max_bytes, join):
    wide_df = spark.range(100).selectExpr("id", "repeat('x', 200) AS text")
    assert join in get_final_plan(
        spark.range(1000).join(broadcast_if_small(wide_df, max_bytes), "id"), capsys
    )


def test_lookup_join_allows_aqe_skew_join_optimization(spark, capsys):
    settings = {
        **NO_AUTOMATIC_BROADCAST,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with temporary_settings(spark, settings):
        facts_df = spark.range(20_000, numPartitions=4).selectExpr(
            "IF(id % 100 = 0, id, 0) AS key", "id"
        )
        assert "skew=true" in get_final_plan(
            lookup_join(facts_df, facts_df.groupBy("key").count(), "key"), capsys
        )


@pytest.mark.parametrize("group", [[], ["group"]])
def test_rank_all_assigns_consecutive_ranks_across_partitions(spark, group):
    df = spark.range(500).selectExpr(
        "id", "IF(id % 4 = 0, id % 3, NULL) AS group", "id * 7 % 5 AS score"
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked = records(rank_all(df, group, [F.desc("score"), "id"]))
    group_counts = Counter()
    assert len(ranked) == 500
    for row in sorted(ranked, key=lambda row: (-row["score"], row["id"])):
        key = row["group"] if group else None
        group_counts[key] += 1
        assert row["rank"] == group_counts[key]


@pytest.mark.parametrize("task_edges", [20, 10_000])
def test_connected_components_on_chain_star_and_pair_graphs(spark, task_edges):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, 1001 + n) for n in range(50)),
        (2000, 2001),
        (2001, 2000),
        (3000, 3000),
    ]
    edges_df = create_df(
        spark,
        {"key_a": "bigint", "key_b": "bigint"},
        ({"key_a": a, "key_b": b} for a, b in edges),
    )
    keys_by_component = defaultdict(list)
    for key, component in values(
        connected_components(edges_df, task_edges), "key", "component"
    ):
        keys_by_component[component].append(key)
    assert sorted(keys_by_component.values()) == [
        list(range(300)),
        list(range(1000, 1051)),
        [2000, 2001],
    ]
    assert all(component in keys for component, keys in keys_by_component.items())


def test_spanning_edges_sparsifies_dense_graph_and_preserves_components(spark):
    clique_df = spark.range(100 * 100, numPartitions=1).selectExpr(
        "id DIV 100 AS key_a", "id % 100 AS key_b"
    )
    pairs_df = spark.range(1000, 3000, 2, numPartitions=1).selectExpr("id", "id + 1")
    sparse_edges_df = spanning_edges(clique_df.union(pairs_df), task_edges=500)
    assert sparse_edges_df.count() == 100 + 2000
    assert sorted(
        Counter(values(connected_components(sparse_edges_df), "component")).values()
    ) == [2] * 1000 + [100]


def test_mean_vectors_when_key_spans_arrow_batches(spark):
    df = spark.range(300).selectExpr(
        "nullif(IF(id % 2 = 0, 0, id % 9), 8) AS key", "array(double(id), 1D) AS v"
    )
    expected_df = (
        df.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(F.expr("array(avg(v[0]), 1D) AS mean"), F.count("*"))
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        assert values(mean_vectors(df, "key", "v"), "key", "mean", "count") == values(
            expected_df, *expected_df.columns
        )
