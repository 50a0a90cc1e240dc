"""Exact nearest-neighbour joins between two tables of vectors.

*Probes* are the query side: ``probe`` (an id), ``vector``, ``depth`` (the number of neighbours to find) and optionally
``floor`` (the minimum score). *Members* are the corpus side: ``member`` (an id) and ``vector``. If the probes have a
``cell``, each is compared only with the members of that cell. Scores are computed block by block as matrix products,
and each task emits only its top candidates, so the full cross join is never materialized.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from broadsheet.functions.vectors import from_matrix, to_matrix, normalize_rows
from broadsheet.operators.joins import has_at_most, salt_skewed_keys
from broadsheet.operators.ranking import rounded_score_desc, top_per_group, top_to_depth
from broadsheet.session import SCORING_BATCH_BYTES, limit_arrow_batches
from broadsheet.workspace import materialize

# Maximum number of vectors broadcast, or held per side by a task: 48 MiB at 768 doubles each.
BLOCK_VECTORS = 8192
UNLIMITED = 2**62

_MAX_SCORES_PER_BATCH = 1 << 21
_MAX_BUFFERED_CANDIDATES = 1 << 20
_MAX_PENDING_CANDIDATES = 1 << 16
_PROBE_BATCH_SIZE = 512
# Scores that are further apart than this cannot tie at nine decimals.
_TIE_MARGIN = 2e-9

Metric = Callable[[np.ndarray], Callable[[np.ndarray], np.ndarray]]
# Given a block of probes, returns a function that maps members of one cell to the indices of the probes to score.
CandidateFilter = Callable[[pa.Table], Callable[[pa.Table], np.ndarray]]


def cosine(members: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that scores probes against ``members`` by cosine similarity."""
    normalized_members = normalize_rows(members).T
    return lambda probes: normalize_rows(probes) @ normalized_members


def negated_distance(members: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that scores probes against ``members`` by negative Euclidean distance."""
    member_sq_norms = np.einsum("ij,ij->i", members, members)

    def score(probes: np.ndarray) -> np.ndarray:
        probe_sq_norms = np.einsum("ij,ij->i", probes, probes)[:, None]
        sq_distances = probe_sq_norms + member_sq_norms - 2 * (probes @ members.T)
        # The expanded form loses precision to cancellation for nearly equal vectors, so compute those directly.
        is_close = sq_distances <= 1e-6 * probe_sq_norms
        for row in np.flatnonzero(is_close.any(axis=1)):
            sq_distances[row, is_close[row]] = np.square(
                members[is_close[row]] - probes[row]
            ).sum(axis=1)
        return -np.sqrt(sq_distances)

    return score


def _build_top_k_search(
    members: pa.Table, metric: Metric, deepest: int
) -> Callable[[pa.Table], Iterator[pa.Table]]:
    """Build a search for each probe's top ``depth`` members scoring at least ``floor``, run in bounded batches."""
    members = _drop_excess_duplicates(members.sort_by("member"), deepest)
    score = metric(to_matrix(members["vector"]))
    batch_size = max(1, _MAX_SCORES_PER_BATCH // len(members))

    def search(probes: pa.Table) -> Iterator[pa.Table]:
        vectors = to_matrix(probes["vector"])
        depths = probes["depth"].to_numpy()
        floors = probes["floor"].to_numpy().astype(vectors.dtype)
        for start in range(0, len(probes), batch_size):
            scores = score(vectors[start : start + batch_size])
            rows, cols = _select_top_k(
                scores,
                depths[start : start + batch_size],
                floors[start : start + batch_size],
            )
            probe_fields = {
                name: probes[name].take(start + rows) for name in ("probe", "depth")
            }
            member_fields = {
                name: members[name].take(cols) for name in ("cell", "member")
            }
            yield pa.table(
                {
                    **probe_fields,
                    **member_fields,
                    "score": scores[rows, cols].astype(np.float64),
                }
            )

    return search


def _search_block(
    probes: pa.Table, members: pa.Table, metric: Metric
) -> Iterator[pa.Table]:
    if len(probes) and len(members):
        yield from _build_top_k_search(
            members, metric, probes["depth"].to_numpy().max()
        )(probes)


def _drop_excess_duplicates(members: pa.Table, depth: int) -> pa.Table:
    """Keep the first ``depth`` copies of each vector. Ties go to the smaller id, so later copies can never rank."""
    if len(members) <= depth:
        return members
    counts, keep_mask = Counter(), []
    for vector in map(np.ndarray.tobytes, to_matrix(members["vector"])):
        counts[vector] += 1
        keep_mask.append(counts[vector] <= depth)
    return members if all(keep_mask) else members.filter(keep_mask)


def _select_top_k(
    scores: np.ndarray, depths: np.ndarray, floors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top scores, compared at nine decimals. Ties go to the earlier column."""
    keep_mask = scores >= floors[:, None]
    trim_rows = np.flatnonzero(np.count_nonzero(keep_mask, axis=1) > depths)
    if len(trim_rows):
        width = scores.shape[1]
        max_depth = depths[trim_rows].max()
        sort_keys = np.rint(scores[trim_rows] * np.float64(1e9)) - np.arange(width) / (
            2 * width
        )
        top_keys = np.sort(
            np.partition(sort_keys, width - max_depth, axis=1)[:, width - max_depth :],
            axis=1,
        )
        keep_mask[trim_rows] &= (
            sort_keys
            >= top_keys[np.arange(len(trim_rows)), max_depth - depths[trim_rows], None]
        )
    return np.divmod(np.flatnonzero(keep_mask), scores.shape[1])


def group_indices_by_cell(cell_ids: np.ndarray) -> dict[int, np.ndarray]:
    """Map each cell id to the indices where it occurs."""
    order = np.argsort(cell_ids, kind="stable")
    unique_ids, starts = np.unique(cell_ids[order], return_index=True)
    return dict(zip(unique_ids.tolist(), np.split(order, starts[1:])))


def _standardize_inputs(
    probes: DataFrame, members: DataFrame
) -> tuple[DataFrame, DataFrame, str]:
    """Return both inputs with defaults for their optional columns, along with the output schema."""
    cell = (
        (F.col("cell") if "cell" in probes.columns else F.lit(0))
        .cast("bigint")
        .alias("cell")
    )
    floor = (
        (F.col("floor") if "floor" in probes.columns else F.lit(-math.inf))
        .cast("double")
        .alias("floor")
    )
    probes = probes.where("depth > 0").select(
        cell, "probe", "vector", F.col("depth").cast("bigint"), floor
    )
    members = members.select(cell, "member", "vector")
    return probes, members, get_match_schema(probes, members)


def get_match_schema(probes: DataFrame, members: DataFrame) -> str:
    """Return the DDL schema of the candidates produced by matching ``probes`` with ``members``."""
    probe_type = dict(probes.dtypes)["probe"]
    member_type = dict(members.dtypes)["member"]
    return f"probe {probe_type}, depth bigint, cell bigint, member {member_type}, score double"


def match_in_tiles(
    probes: DataFrame,
    members: DataFrame,
    metric: Metric = cosine,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return candidates that include each probe's top members in its ``cell``. Skewed cells are salted into tiles."""
    probes, members, schema = _standardize_inputs(probes, members)
    probes, members, join_keys = salt_skewed_keys(
        probes, members, "cell", ("probe", "member"), block_vectors
    )
    key_aliases = {key: f"probe_{key}" for key in join_keys}
    tiles = (
        probes.withColumnsRenamed(key_aliases)
        .groupBy(*key_aliases.values())
        .cogroup(members.groupBy(*join_keys))
    )
    empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def match_tile(tile_probes: pa.Table, tile_members: pa.Table) -> pa.Table:
        return pa.concat_tables(
            list(_search_block(tile_probes, tile_members, metric)) or [empty_table]
        )

    return tiles.applyInArrow(match_tile, schema)


def match(
    probes: DataFrame,
    members: DataFrame,
    metric: Metric = cosine,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return candidates that include each probe's top members overall. Broadcasts blocks to avoid shuffling vectors."""
    probes, members, schema = _standardize_inputs(probes, members)
    if has_at_most(probes, block_vectors):
        return broadcast_search(probes.toArrow(), members, metric, schema)
    if has_at_most(members, block_vectors):
        return broadcast_search(members.toArrow(), probes, metric, schema)
    results = [
        broadcast_search(block, members, metric, schema)
        for block in iter_blocks(probes, block_vectors)
    ]
    return functools.reduce(lambda acc, df: acc.union(df), results)


def iter_blocks(df: DataFrame, block_vectors: int) -> Iterator[pa.Table]:
    """Collect ``df`` to the driver one non-empty block at a time, each of at most about ``block_vectors`` rows."""
    head = df.limit(block_vectors + 1).toArrow()
    if len(head) <= block_vectors:
        return iter([head] if len(head) else [])
    hashed = materialize(
        df.withColumn("block", F.xxhash64(F.monotonically_increasing_id()))
    )
    num_blocks = math.ceil(hashed.count() / block_vectors)
    blocks = (
        hashed.where(f"pmod(block, {num_blocks}) = {i}").drop("block").toArrow()
        for i in range(num_blocks)
    )
    return filter(len, blocks)


def _accumulate_top_k(
    candidates: Iterator[pa.Table],
    on_prune: Callable[[pa.Table], None] = lambda top_k: None,
) -> Iterator[pa.RecordBatch]:
    """Keep each probe's top candidates across a task, flushing early if even those take too much memory."""

    def merge_top_k(tables: list[pa.Table]) -> pa.Table:
        table = pa.concat_tables(tables)
        sort_keys = table.append_column(
            "demerit", pa.array(-np.rint(table["score"].to_numpy() * 1e9))
        )
        table = table.take(
            pc.sort_indices(
                sort_keys,
                [(name, "ascending") for name in ("probe", "demerit", "member")],
            )
        )
        probes = table["probe"].combine_chunks().dictionary_encode().indices.to_numpy()
        return table.filter(
            np.arange(len(table)) - np.searchsorted(probes, probes)
            < table["depth"].to_numpy()
        )

    buffer, buffered_count, retained_count = [], 0, 0
    for table in filter(len, candidates):
        buffer.append(table)
        buffered_count += len(table)
        if buffered_count > min(
            _MAX_BUFFERED_CANDIDATES, 2 * retained_count + _MAX_PENDING_CANDIDATES
        ):
            buffer = [merge_top_k(buffer)]
            on_prune(buffer[0])
            if 2 * len(buffer[0]) > _MAX_BUFFERED_CANDIDATES:
                yield from buffer.pop().to_batches()
            buffered_count = retained_count = sum(map(len, buffer))
    if buffer:
        yield from merge_top_k(buffer).to_batches()


def search_member_batches(
    probes: pa.Table,
    batches: Iterator[pa.RecordBatch],
    metric: Metric,
    candidate_filter: CandidateFilter,
) -> Iterator[pa.RecordBatch]:
    """Yield each probe's top members from ``batches``. Once a probe has ``depth`` matches, worse ones are skipped."""
    select_probes = candidate_filter(probes)
    vectors = to_matrix(probes["vector"])
    depths = probes["depth"].to_numpy().astype(np.int64)
    floors = probes["floor"].to_numpy().astype(np.float64)

    def search_by_probe_index() -> Iterator[pa.Table]:
        for batch in batches:
            for row_indices in group_indices_by_cell(batch["cell"].to_numpy()).values():
                members = pa.table(batch.take(row_indices))
                probe_indices = select_probes(members)
                if not len(probe_indices):
                    continue
                search = _build_top_k_search(
                    members, metric, depths[probe_indices].max()
                )
                for ix in np.array_split(
                    probe_indices, math.ceil(len(probe_indices) / _PROBE_BATCH_SIZE)
                ):
                    chunk = {
                        "probe": ix,
                        "vector": from_matrix(vectors[ix]),
                        "depth": depths[ix],
                        "floor": floors[ix],
                    }
                    yield from search(pa.table(chunk))

    def raise_floors(top_k: pa.Table) -> None:
        probe_indices, starts, counts = np.unique(
            top_k["probe"].to_numpy(), return_index=True, return_counts=True
        )
        min_scores = np.minimum.reduceat(top_k["score"].to_numpy(), starts)
        is_full = counts >= depths[probe_indices]
        np.maximum.at(floors, probe_indices[is_full], min_scores[is_full] - _TIE_MARGIN)

    for top_k in _accumulate_top_k(search_by_probe_index(), raise_floors):
        yield top_k.set_column(
            0, "probe", probes["probe"].take(top_k["probe"]).combine_chunks()
        )


def broadcast_search(
    table: pa.Table,
    streamed: DataFrame,
    metric: Metric,
    schema: str,
    rows_by_cell: dict[int, np.ndarray] | None = None,
) -> DataFrame:
    """Broadcast a block of probes or members, match it map-side with the other input, and materialize the top matches.

    ``rows_by_cell`` maps each cell to row indices in ``table``. Pass it when a row can belong to several cells.
    """
    broadcasts_probes = "probe" in table.column_names
    rows_by_cell = (
        group_indices_by_cell(table["cell"].to_numpy())
        if rows_by_cell is None
        else rows_by_cell
    )
    broadcast = streamed.sparkSession.sparkContext.broadcast((table, rows_by_cell))

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        block, block_rows = broadcast.value
        for batch in batches:
            for cell, row_indices in group_indices_by_cell(
                batch["cell"].to_numpy()
            ).items():
                if cell in block_rows:
                    sides = block.take(block_rows[cell]), pa.table(
                        batch.take(row_indices)
                    )
                    yield from _search_block(
                        *(sides if broadcasts_probes else reversed(sides)), metric
                    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, block_rows = broadcast.value

        def select_probes(members: pa.Table) -> np.ndarray:
            return block_rows.get(members["cell"][0].as_py(), np.empty(0, np.int64))

        if broadcasts_probes and len(block):
            return search_member_batches(
                block, batches, metric, lambda _: select_probes
            )
        return _accumulate_top_k(match_batches(batches))

    with limit_arrow_batches(streamed.sparkSession, SCORING_BATCH_BYTES):
        return materialize(streamed.mapInArrow(match_partition, schema))


def rank_candidates(
    candidates: DataFrame, limit: int | None = None, deepest: int | None = None
) -> DataFrame:
    """Rank each probe's candidates from 1, keeping ``limit`` if given, otherwise ``depth`` (at most ``deepest``)."""
    order_by = [rounded_score_desc("score"), "member"]
    if limit is None:
        return top_to_depth(candidates, "probe", order_by, deepest).select(
            "probe", "rank", "member", "score"
        )
    return top_per_group(candidates, ["probe"], order_by, limit).select(
        "probe", "rank", "member", "score"
    )
