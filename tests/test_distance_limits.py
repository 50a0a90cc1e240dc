"""Tests for exact radius search over wide or dense cells, where a join on cell would heavily replicate vectors."""

import numpy as np

from broadsheet.operators import neighbours, radius
from tests.support import (
    assert_same_rows,
    measure_shuffle_bytes,
    measure_parquet_bytes,
    l2_normalize,
    values,
)
from tests.test_vectors import compute_transitive_closure, tables


def test_radius_search_does_not_replicate_probes_per_cell(spark):
    rng = np.random.default_rng(1)
    centres = l2_normalize(rng.normal(size=(600, 768)))
    distances = rng.choice([0, 0.2, 0.4999999, 0.5000001, 0.9], size=len(centres))
    points = centres + distances[:, None] * l2_normalize(
        rng.normal(size=centres.shape) * (np.arange(768) < 300)
    )
    vectors_by_id = {f"m{n:03d}": centre for n, centre in enumerate(centres.tolist())}
    vectors_by_id |= {
        f"twin{n}": centre for n, centre in enumerate(centres[:50].tolist())
    }
    members_df, probes_df = tables(
        spark, vectors_by_id, [(point, 1) for point in points.tolist()]
    )
    matches = []

    def collect_matches():
        candidates_df = radius.match_within_distance(
            probes_df, members_df, 0.5, block_vectors=150
        )
        matches.extend(
            values(
                neighbours.rank_candidates(candidates_df, 1), "probe", "member", "score"
            )
        )

    assert measure_shuffle_bytes(spark, collect_matches) < 8 * points.nbytes
    assert_same_rows(
        matches,
        [
            (n, f"m{n:03d}", -distance)
            for n, distance in enumerate(distances.tolist())
            if distance <= 0.5
        ],
    )


def test_edge_search_does_not_replicate_vectors_per_cell(spark):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.normal(size=(300, 768)))
    perturbed_vectors = base_vectors + rng.uniform(
        0.7, 0.8, size=(300, 1)
    ) * l2_normalize(rng.normal(size=base_vectors.shape))
    points = np.vstack([base_vectors, perturbed_vectors]) * rng.choice(
        [1e-60, 1, 1e60], size=(600, 1)
    )
    members_df, _ = tables(
        spark, {str(n): point for n, point in enumerate(points.tolist())}, []
    )
    edges = []

    def collect_edges():
        edges.extend(
            values(
                radius.find_edges_within_angle(members_df, 0.8, block_vectors=150),
                "key_a",
                "key_b",
            )
        )

    assert measure_shuffle_bytes(spark, collect_edges) < 8 * points.nbytes
    expected_adjacency = l2_normalize(points) @ l2_normalize(points).T >= 0.8
    adjacency = np.zeros_like(expected_adjacency)
    adjacency[tuple(np.array(edges, dtype=int).T)] = True
    assert 100 < len(edges) < 500
    assert (
        compute_transitive_closure(adjacency)
        == compute_transitive_closure(expected_adjacency)
    ).all()


def test_edge_search_stores_each_vector_once(spark):
    points = np.random.default_rng(3).normal(size=(600, 768))
    points[1] = 2 * points[0]
    members_df, _ = tables(
        spark, {str(n): point for n, point in enumerate(points.tolist())}, []
    )
    edges = []

    def collect_edges():
        edges.extend(
            values(
                radius.find_edges_within_angle(members_df, 0.8, block_vectors=150),
                "key_a",
                "key_b",
            )
        )

    assert measure_parquet_bytes(spark, collect_edges) < 1.5 * points.nbytes
    assert set(map(frozenset, edges)) == {frozenset("01")}


def test_edge_search_in_dense_cell_does_not_replicate_vectors_per_tile(spark):
    labels = np.arange(600) % 2
    points = np.random.default_rng(4).normal(size=(2, 768))[labels]
    members_df, _ = tables(
        spark, {str(n): point for n, point in enumerate(points.tolist())}, []
    )
    edges = []

    def collect_edges():
        edges.extend(
            values(
                radius.find_edges_within_angle(members_df, 0.8, block_vectors=60),
                "key_a",
                "key_b",
            )
        )

    assert measure_shuffle_bytes(spark, collect_edges) < 2 * points.nbytes
    adjacency = np.zeros((600, 600), dtype=bool)
    adjacency[tuple(np.array(edges, dtype=int).T)] = True
    assert (compute_transitive_closure(adjacency) == (labels[:, None] == labels)).all()
