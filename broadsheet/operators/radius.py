"""Exact neighbour joins with a distance limit.

Members are partitioned into cells, each bounded by a ball around its centroid. By the triangle inequality, a probe
that is further from the centroid than the radius plus the limit has no match in that cell, so those probe-cell pairs
are pruned before the join. The join replicates a probe for every candidate cell, and both sides for every tile of a
skewed cell. If the replication factor is too high, as is common in high dimensions, the members are scanned against
blocks of probes instead. Probes and members are as in ``neighbours``; members should be cheap to read several times.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions import vectors
from broadsheet.functions.vectors import to_matrix, normalize_rows
from broadsheet.operators import cells, neighbours
from broadsheet.operators.centroids import mean_vectors
from broadsheet.operators.joins import broadcast_if_small, has_at_most
from broadsheet.operators.neighbours import (
    BLOCK_VECTORS,
    CandidateFilter,
    cosine,
    negated_distance,
    group_indices_by_cell,
)
from broadsheet.operators.sweep import repartition_into_blocks, scan_stored_members
from broadsheet.session import limit_arrow_batches
from broadsheet.workspace import materialize, materialize_parquet

# Well above the rounding error of a distance and of a cosine, respectively.
_TOLERANCE = 1e-6
_COSINE_TOLERANCE = 1e-12
# Well above the single-precision error of a dot product, relative to the squared norms.
_SKETCH_TOLERANCE = 1e-3
# Maximum average number of copies per probe that a join by cell may shuffle.
_MAX_REPLICATION_FACTOR = 4
_SKETCHES = 1024


def match_within_distance(
    probes: DataFrame,
    members: DataFrame,
    max_distance: float,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Find each probe's top members within ``max_distance``, scored by negative distance."""
    bounded_probes = probes.withColumn("floor", F.lit(-max_distance - 1e-9))
    return _match(
        bounded_probes,
        members,
        negated_distance,
        max_distance,
        block_vectors,
        by_direction=False,
    )


def match_within_angle(
    probes: DataFrame,
    members: DataFrame,
    min_cosine: float,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Find each probe's top members with a cosine similarity of at least ``min_cosine``."""
    bounded_probes = probes.withColumn("floor", F.lit(min_cosine - _COSINE_TOLERANCE))
    return _match(
        bounded_probes,
        members,
        cosine,
        _cosine_to_distance(min_cosine),
        block_vectors,
        by_direction=True,
    )


def find_edges_within_angle(
    members: DataFrame, min_cosine: float, block_vectors: int = BLOCK_VECTORS
) -> DataFrame:
    """Return enough edges (``key_a``, ``key_b``) with cosine >= ``min_cosine`` to preserve the connected components.

    Redundant edges are pruned from each block of scores, so a cluster of near-duplicates never produces a row per pair.
    Edges of a large table are not materialized, so that ``spanning_edges`` can prune them further in the same task.
    """
    min_score = min_cosine - _COSINE_TOLERANCE

    def build_pruned_cosine(
        member_block: np.ndarray,
    ) -> Callable[[np.ndarray], np.ndarray]:
        cosine_scorer = cosine(member_block)

        def score(probe_block: np.ndarray) -> np.ndarray:
            scores = cosine_scorer(probe_block)
            return np.where(
                _prune_redundant_edges(scores >= min_score), scores, -np.inf
            )

        return score

    probes = members.selectExpr(
        "member AS probe", "vector", f"{neighbours.UNLIMITED} AS depth"
    )
    bounded_probes = probes.withColumn("floor", F.lit(min_score))
    if has_at_most(members, block_vectors):
        edges = neighbours.match(
            bounded_probes, members, build_pruned_cosine, block_vectors
        )
    else:
        edges = _match_large(
            bounded_probes,
            members,
            build_pruned_cosine,
            _cosine_to_distance(min_cosine),
            block_vectors,
            by_direction=True,
        )
    return edges.filter("probe != member").selectExpr(
        "probe AS key_a", "member AS key_b"
    )


def _prune_redundant_edges(adjacency: np.ndarray) -> np.ndarray:
    """Keep each row's first edge. Rows whose first edges share a column keep one edge in total to each other column."""
    keep_mask = np.zeros_like(adjacency)
    rows = np.flatnonzero(adjacency.any(axis=1))
    for first_col, indices in group_indices_by_cell(
        adjacency[rows].argmax(axis=1)
    ).items():
        group_rows = rows[indices]
        adjacent_cols = np.flatnonzero(adjacency[group_rows].any(axis=0))
        keep_mask[group_rows, first_col] = True
        keep_mask[
            group_rows[adjacency[np.ix_(group_rows, adjacent_cols)].argmax(axis=0)],
            adjacent_cols,
        ] = True
    return keep_mask


def _cosine_to_distance(similarity: float) -> float:
    """Convert a cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * similarity)


def _match(
    probes: DataFrame,
    members: DataFrame,
    metric: neighbours.Metric,
    limit: float,
    block_vectors: int,
    by_direction: bool,
) -> DataFrame:
    if has_at_most(members, block_vectors) or has_at_most(probes, block_vectors):
        return neighbours.match(probes, members, metric, block_vectors)
    with limit_arrow_batches(probes.sparkSession):
        probes = materialize_parquet(
            probes.withColumn("vector", vectors.pack("vector"))
        )
        return materialize_parquet(
            _match_large(probes, members, metric, limit, block_vectors, by_direction)
        )


def _match_large(
    probes: DataFrame,
    members: DataFrame,
    metric: neighbours.Metric,
    limit: float,
    block_vectors: int,
    by_direction: bool,
) -> DataFrame:
    # Keep tiles small, because every pair matches in a cell of near-duplicates.
    probe_count = probes.count()
    tile_rows = max(1, block_vectors // 4)
    with limit_arrow_batches(probes.sparkSession):
        cell_probes, cell_members = find_candidate_cells(
            probes, members, limit, by_direction, block_vectors
        )
        if (
            _estimate_shuffled_vectors(cell_probes, cell_members, tile_rows)
            <= _MAX_REPLICATION_FACTOR * probe_count + cell_members.count()
        ):
            return neighbours.match_in_tiles(
                materialize_parquet(cell_probes), cell_members, metric, tile_rows
            )
    return scan_stored_members(
        repartition_into_blocks(probes, probe_count, block_vectors),
        cell_members,
        metric,
        _build_sketch_filter(limit, by_direction),
    )


def _estimate_shuffled_vectors(
    cell_probes: DataFrame, cell_members: DataFrame, tile_rows: int
) -> int:
    """Estimate how many vectors a join by cell would shuffle: each side of a cell, once per split of the other."""
    probe_counts, member_counts = (
        df.groupBy("cell").count() for df in (cell_probes, cell_members)
    )
    cell_sizes = probe_counts.toDF("cell", "probes").join(
        member_counts.toDF("cell", "members"), "cell"
    )
    copies_sql = (
        f"probes * ceil(members / {tile_rows}) + members * ceil(probes / {tile_rows})"
    )
    return cell_sizes.selectExpr(f"coalesce(sum({copies_sql}), 0)").first()[0]


def _build_sketch_filter(limit: float, by_direction: bool) -> CandidateFilter:
    """Build a probe prefilter from float32 sketches: the first half of each vector and the norm of the rest.

    The distance between two sketches is a lower bound on the distance between their vectors, so no match is lost.
    """

    def sketch(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        head, tail = np.array_split(to_matrix(column), 2, axis=1)
        sketches = np.column_stack([head, np.sqrt(np.einsum("ij,ij->i", tail, tail))])
        sketches = (normalize_rows(sketches) if by_direction else sketches).astype(
            np.float32
        )
        return sketches, np.einsum(
            "ij,ij->i", sketches, sketches * ((1 - _SKETCH_TOLERANCE) / 2)
        )

    def build_probe_filter(probes: pa.Table) -> Callable[[pa.Table], np.ndarray]:
        chunks = [
            sketch(probes["vector"].slice(start, _SKETCHES))
            for start in range(0, len(probes), _SKETCHES)
        ]

        def select_probes(members: pa.Table) -> np.ndarray:
            member_sketches, member_half_sq = sketch(members["vector"])
            bounds = np.concatenate(
                [
                    half_sq + (member_half_sq - chunk @ member_sketches.T).min(axis=1)
                    for chunk, half_sq in chunks
                ]
            )
            # Overflow produces NaN; the negated comparison keeps those probes.
            return np.flatnonzero(~(2 * bounds > limit**2 + _TOLERANCE))

        return select_probes

    return build_probe_filter


def find_candidate_cells(
    probes: DataFrame,
    members: DataFrame,
    limit: float,
    by_direction: bool,
    block_vectors: int = BLOCK_VECTORS,
) -> tuple[DataFrame, DataFrame]:
    """Return the probe-cell pairs that may match within ``limit``, and the members materialized with their ``cell``."""
    trained_centroids = cells.train_centroids(
        members.withColumn("vector_hash", F.xxhash64("vector")), block_vectors
    )
    cell_members = materialize_parquet(
        cells.with_cell(members, trained_centroids, block_vectors), "zstd"
    )
    points = cell_members.select(
        "cell",
        (vectors.unit_at_nine_decimals if by_direction else F.col)("vector").alias(
            "point"
        ),
    )
    centroids = materialize(
        mean_vectors(points, "cell", "point").selectExpr("cell", "mean AS vector")
    )
    radius = F.max(vectors.distance("point", "vector")).alias("radius")
    radii = (
        points.join(broadcast_if_small(centroids), "cell").groupBy("cell").agg(radius)
    )

    def build_selector(balls: pa.Table) -> cells.ProbeSelector:
        scorer = negated_distance(to_matrix(balls["vector"]))
        cell_ids = balls["cell"].to_numpy()
        max_distances = (balls["radius"].to_numpy() + limit + _TOLERANCE) * (
            1 + _TOLERANCE
        )

        def select_cells(batch: pa.RecordBatch, previous: cells.Probes) -> cells.Probes:
            matrix = to_matrix(batch["vector"])
            rows, cols = np.nonzero(
                -scorer(normalize_rows(matrix) if by_direction else matrix)
                <= max_distances
            )
            selected = (
                rows,
                cell_ids[cols],
                np.zeros(len(rows)),
                np.zeros(len(rows), np.int64),
            )
            order = np.argsort(np.concatenate([previous[0], rows]), kind="stable")
            return tuple(
                np.concatenate(pair)[order] for pair in zip(previous, selected)
            )

        return select_cells

    assigned_probes = cells.with_probes(
        probes,
        materialize(centroids.join(radii, "cell")),
        build_selector,
        block_vectors,
    )
    return (
        assigned_probes.select(*probes.columns, F.explode("visits.cell").alias("cell")),
        cell_members,
    )
