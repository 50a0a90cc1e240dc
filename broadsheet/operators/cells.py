"""Partition vectors into cells with spherical k-means over the full dataset, and select the cells each vector probes.

Input rows have a ``vector`` column. Cells are also a DataFrame: ``cell``, the centroid ``vector``, and any columns the
caller adds. There are roughly sqrt(n) cells for n vectors, and tasks process them one bounded block at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.vectors import to_matrix, normalize_rows
from broadsheet.operators.centroids import mean_vectors
from broadsheet.operators.neighbours import BLOCK_VECTORS, iter_blocks
from broadsheet.schemas import to_ddl
from broadsheet.workspace import materialize

TRAINING_PASSES = 2

_CELLS_PER_ROOT = 1.5
_CELLS_PER_TRAINING_TASK = 64
_PAIRS_PER_BATCH = 1 << 20
_PROBES_TYPE = "array<struct<cell: bigint, score: double, size: bigint>>"

# Probes as four parallel arrays: row index, cell id, score and cell size.
Probes = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
ProbeSelector = Callable[[pa.RecordBatch, Probes], Probes]


def train_centroids(
    df: DataFrame, block_vectors: int = BLOCK_VECTORS, passes: int = TRAINING_PASSES
) -> DataFrame:
    """Train cell centroids on a materialized DataFrame with a ``vector_hash`` column.

    Seeds are sampled by hash, so they do not depend on partitioning. Cell ids are even.
    """
    num_distinct, min_hash = df.agg(
        F.count_distinct("vector_hash"), F.min("vector_hash")
    ).first()
    max_seed_hash = min(
        2**63 - 1,
        (min_hash or 0) + int(2**64 * _CELLS_PER_ROOT / math.sqrt(num_distinct or 1)),
    )
    seeds = df.filter(F.col("vector_hash") <= max_seed_hash).selectExpr(
        "vector_hash & -2 AS cell", "vector"
    )
    centroids = seeds.dropDuplicates(["cell"])
    # Each task shuffles one partial sum per cell. Scaling tasks with cells keeps the shuffle linear in the row count.
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_cells = _CELLS_PER_ROOT * math.sqrt(num_distinct)
    points = df.select("vector").coalesce(
        cores * max(1, int(num_cells / (_CELLS_PER_TRAINING_TASK * cores)))
    )
    for _ in range(passes):
        means = mean_vectors(
            with_cell(points, centroids, block_vectors), "cell", "vector"
        )
        centroids = materialize(means.selectExpr("cell", "mean AS vector"))
    return centroids


def with_cell(
    df: DataFrame, centroids: DataFrame, block_vectors: int = BLOCK_VECTORS
) -> DataFrame:
    """Add the ``cell`` whose centroid has the highest cosine similarity to each row's vector."""
    queries = df.withColumns({"cells_wanted": F.lit(1), "members_wanted": F.lit(0)})
    probed = with_nearest_cells(
        queries, centroids.withColumn("size", F.lit(0)), block_vectors
    )
    return probed.select(*df.columns, F.col("visits")[0]["cell"].alias("cell"))


def with_nearest_cells(
    df: DataFrame, cells: DataFrame, block_vectors: int = BLOCK_VECTORS
) -> DataFrame:
    """Add the cells to probe as ``visits``, nearest first.

    Selects ``cells_wanted`` cells, plus as many more as needed for their total ``size`` to reach ``members_wanted``.
    """

    def build_selector(block: pa.Table) -> ProbeSelector:
        unit_centroids = normalize_rows(to_matrix(block["vector"])).T
        cell_ids = block["cell"].to_numpy()
        sizes = block["size"].to_numpy()
        min_total_sizes = np.cumsum(np.sort(sizes))

        def select_probes(batch: pa.RecordBatch, previous: Probes) -> Probes:
            min_cells = batch["cells_wanted"].to_numpy()
            min_members = batch["members_wanted"].to_numpy()
            scores = np.round(
                normalize_rows(to_matrix(batch["vector"])) @ unit_centroids, 9
            )
            top_k = min(
                len(block),
                max(
                    min_cells.max(),
                    np.searchsorted(min_total_sizes, min_members.max()) + 1,
                ),
            )
            rows, columns = np.nonzero(
                scores >= np.partition(scores, -top_k, axis=1)[:, -top_k, None]
            )
            candidates = (
                rows,
                cell_ids[columns],
                scores[rows, columns],
                sizes[columns],
            )
            probes = [np.concatenate(pair) for pair in zip(previous, candidates)]
            order = np.lexsort((probes[1], -probes[2], probes[0]))
            rows = probes[0][order]
            offsets = np.cumsum(probes[3][order]) - probes[3][order]
            starts = np.searchsorted(rows, rows)
            mask = (np.arange(len(rows)) - starts < min_cells[rows]) | (
                offsets - offsets[starts] < min_members[rows]
            )
            return tuple(values[order[mask]] for values in probes)

        return select_probes

    return with_probes(df, cells, build_selector, block_vectors)


def with_probes(
    df: DataFrame,
    cells: DataFrame,
    build_selector: Callable[[pa.Table], ProbeSelector],
    block_vectors: int,
) -> DataFrame:
    """Add the cells to probe as ``visits``, updating them with each broadcast block of cells in turn.

    ``df`` is not shuffled. The result is empty if there are no cells.
    """
    schema = to_ddl({**dict(df.dtypes), "visits": _PROBES_TYPE})
    df = df.withColumn("visits", F.array().cast(_PROBES_TYPE))
    has_probes = False
    for block in iter_blocks(cells, block_vectors):
        block_bc = df.sparkSession.sparkContext.broadcast(block)

        def update_probes(
            batches: Iterator[pa.RecordBatch], block_bc=block_bc
        ) -> Iterator[pa.RecordBatch]:
            selector = build_selector(block_bc.value)
            step = max(1, _PAIRS_PER_BATCH // len(block_bc.value))
            for chunk in (
                batch.slice(start, step)
                for batch in batches
                for start in range(0, len(batch), step)
            ):
                counts, previous = (
                    chunk["visits"].value_lengths().to_numpy(),
                    chunk["visits"].flatten(),
                )
                previous_rows = np.repeat(np.arange(len(chunk)), counts)
                rows, *fields = selector(
                    chunk,
                    (
                        previous_rows,
                        *(values.to_numpy() for values in previous.flatten()),
                    ),
                )
                offsets = np.searchsorted(rows, np.arange(len(chunk) + 1)).astype(
                    np.int32
                )
                probes = pa.ListArray.from_arrays(
                    offsets, pa.StructArray.from_arrays(fields, previous.type.names)
                )
                yield chunk.set_column(chunk.num_columns - 1, "visits", probes)

        df = (materialize(df) if has_probes else df).mapInArrow(update_probes, schema)
        has_probes = True
    return df if has_probes else df.limit(0)
