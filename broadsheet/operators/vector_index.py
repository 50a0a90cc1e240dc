"""An inverted-file (IVF) index for approximate vector search (Sivic and Zisserman 2003; Jégou et al. 2011).

Each vector is assigned to the cell of its nearest centroid, and a probe searches only its nearest cells. The number of
cells to search (nprobe) is calibrated at build time, so recall does not rely on assumptions about the distribution of
the vectors. The algorithm is the same at every scale, and a probe's results are independent of the other probes in the
batch. All returned scores are exact. See ``neighbours`` for the definitions of probes and members.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions import vectors
from broadsheet.operators import neighbours
from broadsheet.operators.cells import train_centroids, with_cell, with_nearest_cells
from broadsheet.operators.joins import broadcast_if_small, has_at_most
from broadsheet.operators.neighbours import BLOCK_VECTORS, Metric, group_indices_by_cell
from broadsheet.operators.ranking import top_per_group
from broadsheet.operators.sweep import repartition_into_blocks, scan_stored_members
from broadsheet.session import limit_arrow_batches
from broadsheet.sources.versions import REPLACE, VersionStore
from broadsheet.workspace import materialize, materialize_parquet

TARGET_RECALL = 0.96
NUM_CALIBRATION_PROBES = 256

_ENTRIES_SCHEMA = "cell bigint, member {}, vector binary, vector_hash bigint"
_CELLS_SCHEMA = "cell bigint, vector array<double>, size bigint"
_CALIBRATION_DEPTH = 128


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index: members by cell (``entries``), centroids (``cells``) and nprobe per depth from 1 (``visits``).

    Duplicates of a vector beyond the calibration depth go to an overflow cell, ``cell + 1``, which only probes with a
    greater depth need to search.
    """

    entries: DataFrame
    cells: DataFrame
    visits: list[int]

    @classmethod
    def build(
        cls,
        members: DataFrame,
        path: str,
        target_recall: float = TARGET_RECALL,
        typical_probes: DataFrame | None = None,
        metric: Metric = neighbours.cosine,
        sample_size: int = NUM_CALIBRATION_PROBES,
        block_vectors: int = BLOCK_VECTORS,
    ) -> VectorIndex:
        """Build an index of valid vectors (``member``, ``vector``) at ``path``, replacing any existing index.

        Centroids are trained on all vectors, then nprobe is calibrated against exact search on ``sample_size`` of the
        ``typical_probes``. If none are given, probes are interpolated between pairs of members, which makes for harder
        queries than the members themselves.
        """
        spark = members.sparkSession
        metadata = {"member": dict(members.dtypes)["member"]}
        with limit_arrow_batches(spark):
            hashed = materialize_parquet(
                _with_vector_hash(members).withColumn("vector", vectors.pack("vector")),
                "zstd",
            )
            centroids = train_centroids(hashed, block_vectors)
        with limit_arrow_batches(spark), VersionStore(spark, path).commit(
            REPLACE, metadata
        ) as folder:
            entries, cells = _write_index(
                with_cell(hashed, centroids, block_vectors), hashed, centroids, folder
            )
            probes = (
                _interpolate_probes(hashed, sample_size)
                if typical_probes is None
                else typical_probes
            )
            probes = probes.orderBy(F.xxhash64("probe"), "probe").limit(sample_size)
            metadata["visits"] = _calibrate_nprobe(
                entries,
                cells,
                materialize(probes),
                target_recall,
                metric,
                block_vectors,
            )
        return cls(entries, cells, metadata["visits"])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        """Load the latest version of the index at ``path``."""
        versions = VersionStore(spark, path)
        if not (folder := versions.newest()):
            raise FileNotFoundError(f"There is no vector index at {path}")
        metadata = versions.note(folder)
        entries = spark.read.schema(_ENTRIES_SCHEMA.format(metadata["member"])).parquet(
            f"{folder}/entries"
        )
        return cls(
            entries,
            spark.read.schema(_CELLS_SCHEMA).parquet(f"{folder}/cells"),
            metadata["visits"],
        )

    def match(
        self,
        probes: DataFrame,
        block_vectors: int = BLOCK_VECTORS,
        metric: Metric = neighbours.cosine,
    ) -> DataFrame:
        """Return candidates for ``neighbours.rank_candidates``: at least ``depth`` per probe, if enough are indexed."""
        floor_expr = "floor" if "floor" in probes.columns else "double('-inf') AS floor"
        probes = probes.filter("depth > 0").selectExpr(
            "probe", "vector", "bigint(depth) AS depth", floor_expr
        )
        if not has_at_most(probes, block_vectors):
            with limit_arrow_batches(probes.sparkSession):
                # Route after the shuffle, because each probe's cell list grows with the index size.
                routed = self.route(
                    repartition_into_blocks(probes, probes.count(), block_vectors),
                    block_vectors,
                )
                return materialize_parquet(
                    scan_stored_members(
                        routed, self.entries, metric, _build_cell_filter
                    ),
                    "zstd",
                )
        # The probes fit in one block, so broadcast them to run the same comparisons without a shuffle.
        probe_table = self.route(probes, block_vectors).toArrow()
        members = self.entries.drop("vector_hash")
        probes_by_cell = _group_probes_by_cell(probe_table)
        candidate_members = members.filter(
            f"cell IN ({', '.join(f'{cell}L' for cell in probes_by_cell or [1])})"
        )
        schema = neighbours.get_match_schema(probes, members)
        return neighbours.broadcast_search(
            probe_table.drop_columns("cells"),
            candidate_members,
            metric,
            schema,
            probes_by_cell,
        )

    def route(self, probes: DataFrame, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
        """Add the ``cells`` to search per probe: at least nprobe of them, and enough to hold ``2 * depth`` members."""
        depth = F.col("depth")
        calibrated_nprobe = F.expr(
            f"array({', '.join(map(str, self.visits))})[least(depth, {_CALIBRATION_DEPTH}) - 1]"
        )
        nprobe = F.least(
            calibrated_nprobe * F.greatest(F.lit(1.0), depth / _CALIBRATION_DEPTH),
            F.lit(2.0**31),
        )
        cell_queries = probes.withColumns(
            {"cells_wanted": F.ceil(nprobe), "members_wanted": 2.0 * depth}
        )
        routed = with_nearest_cells(
            cell_queries, self.cells.filter("size > 0"), block_vectors
        )
        cells_with_overflow = (
            "flatten(transform(visits.cell, cell -> array(cell, cell + 1)))"
        )
        cells_expr = f"IF(depth > {_CALIBRATION_DEPTH}, {cells_with_overflow}, visits.cell) AS cells"
        return routed.selectExpr(*probes.columns, cells_expr)


def synchronize(path: str, members: DataFrame) -> None:
    """Update a stored index to contain exactly ``members``.

    Only new and changed vectors are assigned to cells. Centroids are not retrained unless the index has none.
    """
    versions = VersionStore(members.sparkSession, path)
    index = VectorIndex.load(members.sparkSession, path)
    hashed = _with_vector_hash(members)
    join_keys = ["member", "vector_hash"]
    if index.cells.isEmpty():
        VectorIndex.build(members, path)
        return
    current_keys = materialize(hashed.select(*join_keys))
    upserts = hashed.join(
        index.entries.select(*join_keys), join_keys, "left_anti"
    ).withColumn("vector", vectors.pack("vector"))
    unchanged = index.entries.join(current_keys, join_keys, "left_semi").withColumn(
        "cell", F.expr("cell & -2")
    )
    centroids = index.cells.drop("size")
    metadata = versions.note(versions.newest())
    with limit_arrow_batches(members.sparkSession), versions.commit(
        REPLACE, metadata
    ) as folder:
        entries, cells = _write_index(
            unchanged.unionByName(with_cell(upserts, centroids)),
            current_keys,
            centroids,
            folder,
        )
        # New articles drift from the existing centroids, so nprobe may need to increase.
        probes = materialize(_interpolate_probes(entries, NUM_CALIBRATION_PROBES))
        nprobe_by_depth = _calibrate_nprobe(
            entries, cells, probes, TARGET_RECALL, neighbours.cosine, BLOCK_VECTORS
        )
        metadata["visits"] = list(map(max, metadata["visits"], nprobe_by_depth))


def _group_probes_by_cell(routed: pa.Table) -> dict[int, np.ndarray]:
    """Map each cell to the row indices of the probes routed to it."""
    cells = routed["cells"].combine_chunks()
    probe_indices = cells.value_parent_indices().to_numpy()
    return {
        cell: probe_indices[positions]
        for cell, positions in group_indices_by_cell(cells.flatten().to_numpy()).items()
    }


def _build_cell_filter(routed: pa.Table) -> Callable[[pa.Table], np.ndarray]:
    """Build a filter that takes members of a single cell and returns the indices of the probes routed to it."""
    probes_by_cell = _group_probes_by_cell(routed)
    return lambda members: probes_by_cell.get(
        members["cell"][0].as_py(), np.empty(0, np.int64)
    )


def _with_vector_hash(members: DataFrame) -> DataFrame:
    return members.select("member", "vector", F.xxhash64("vector").alias("vector_hash"))


def _write_index(
    assignments: DataFrame, hashes: DataFrame, centroids: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Write the entries and cells, then read both back. Entries are sorted by cell to enable data skipping."""
    spark = assignments.sparkSession
    ranked_duplicates = top_per_group(
        hashes.select("member", "vector_hash"),
        ["vector_hash"],
        ["member"],
        _CALIBRATION_DEPTH,
    )
    overflow_cutoffs = ranked_duplicates.filter(
        F.col("rank") == _CALIBRATION_DEPTH
    ).selectExpr("vector_hash", "member AS last_needed")
    entries = assignments.join(
        broadcast_if_small(materialize(overflow_cutoffs)), "vector_hash", "left"
    ).selectExpr(
        "cell + IF(member > last_needed, 1, 0) AS cell",
        "member",
        "vector",
        "vector_hash",
    )
    sorted_entries = entries.hint("rebalance", "cell").sortWithinPartitions("cell")
    sorted_entries.write.parquet(f"{folder}/entries", compression="zstd")
    entries = spark.read.schema(entries.schema).parquet(f"{folder}/entries")
    cell_sizes = entries.groupBy("cell").agg(F.count("*").alias("size"))
    centroids.join(cell_sizes, "cell", "left").fillna({"size": 0}).write.parquet(
        f"{folder}/cells"
    )
    return entries, spark.read.schema(_CELLS_SCHEMA).parquet(f"{folder}/cells")


def _interpolate_probes(members: DataFrame, sample_size: int) -> DataFrame:
    """Generate synthetic probes by interpolating between pairs of sampled members."""
    sample = (
        members.orderBy(F.xxhash64("member"), "member")
        .limit(sample_size)
        .select("vector")
        .toArrow()["vector"]
    )
    unit_vectors = (
        vectors.normalize_rows(vectors.to_matrix(sample))
        if len(sample)
        else np.empty((0, 1))
    )
    interpolated = vectors.from_matrix(
        unit_vectors + np.roll(unit_vectors, 1, axis=0) / math.sqrt(2)
    )
    return members.sparkSession.createDataFrame(
        pa.table({"probe": np.arange(len(interpolated)), "vector": interpolated})
    )


def _calibrate_nprobe(
    entries: DataFrame,
    cells: DataFrame,
    probes: DataFrame,
    target_recall: float,
    metric: Metric,
    block_vectors: int,
) -> list[int]:
    """For each depth, return the nprobe that reaches ``target_recall`` on the probes' exact neighbours.

    Recall is measured on the harder half of the neighbours, those ranked in ``(depth // 2, depth]``.
    """
    primary_members = entries.filter("cell % 2 = 0").selectExpr("member", "vector")
    candidates = neighbours.match(
        probes.withColumn("depth", F.lit(_CALIBRATION_DEPTH)),
        primary_members,
        metric,
        block_vectors,
    )
    ground_truth = neighbours.rank_candidates(candidates, _CALIBRATION_DEPTH).join(
        entries.select("member", "cell"), "member"
    )
    cell_queries = probes.selectExpr(
        "probe", "vector", f"{2**31}L AS cells_wanted", "0 AS members_wanted"
    )
    routed = with_nearest_cells(cell_queries, cells.filter("size > 0"), block_vectors)
    ranked_cells = routed.selectExpr(
        "probe", "posexplode(visits.cell) AS (place, cell)"
    )
    rank_pairs = (
        ground_truth.join(ranked_cells, ["probe", "cell"])
        .select("rank", "place")
        .toArrow()
    )
    ranks = rank_pairs["rank"].to_numpy()
    cell_ranks = rank_pairs["place"].to_numpy()
    tail_cell_ranks = (
        cell_ranks[(ranks > depth // 2) & (ranks <= depth)]
        for depth in range(1, _CALIBRATION_DEPTH + 1)
    )
    nprobe_by_depth = [
        1 + np.quantile(tail, target_recall, method="higher") if len(tail) else 1
        for tail in tail_cell_ranks
    ]
    return np.maximum.accumulate(nprobe_by_depth).tolist()
