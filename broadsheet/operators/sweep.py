"""Nearest-neighbour joins between two large vector tables, without replicating each probe per searched cell.

Probes are shuffled once into blocks; members are not shuffled. Each task holds one probe block in memory and scans the
members in batches, keeping only the top matches per probe. Members are therefore read once per block, but shuffle and
storage sizes stay linear in the input. See ``neighbours`` for the definitions of probes and members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from broadsheet.operators.neighbours import (
    BLOCK_VECTORS,
    Metric,
    CandidateFilter,
    search_member_batches,
    get_match_schema,
)
from broadsheet.session import ARROW_BATCH_ROWS
from broadsheet.sources.files import qualify_path, resolve_in_task
from broadsheet.workspace import materialize_parquet, get_shared_dir


def repartition_into_blocks(
    probes: DataFrame, num_probes: int, block_vectors: int = BLOCK_VECTORS
) -> DataFrame:
    """Repartition the probes into evenly sized blocks that each fit in a task's memory."""
    parallelism = probes.sparkSession.sparkContext.defaultParallelism
    # Only the probe side is held in memory, so it can use the budget of both sides.
    return probes.repartition(
        parallelism * max(1, math.ceil(num_probes / (2 * block_vectors * parallelism))),
        "probe",
    )


def scan_stored_members(
    probes: DataFrame,
    members: DataFrame,
    metric: Metric,
    candidate_filter: CandidateFilter,
) -> DataFrame:
    """Return candidates that include each probe's top matches among the pairs allowed by ``candidate_filter``.

    ``probes`` must come from ``repartition_into_blocks`` and have a ``floor`` column. If it also has ``cells``, members
    are scanned by ``cell``. ``members`` must be a plain, unfiltered Parquet read, as tasks open its files with Arrow.
    """
    file_uris = _stage_member_files(members)
    by_cell = "cells" in probes.columns

    def match_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if probe_block := list(filter(len, batches)):
            probe_block = pa.Table.from_batches(probe_block).combine_chunks()
            yield from search_member_batches(
                probe_block, _read_batches(file_uris, by_cell), metric, candidate_filter
            )

    return probes.mapInArrow(match_block, get_match_schema(probes, members))


def _stage_member_files(members: DataFrame) -> list[str]:
    """Return the member file URIs, staging a copy if needed.

    Files are copied only if any is outside the shared directory's filesystem, as Arrow may not support other ones.
    """
    shared_fs = urlsplit(
        qualify_path(members.sparkSession, get_shared_dir(members.sparkSession))
    )[:2]
    if any(urlsplit(uri)[:2] != shared_fs for uri in members.inputFiles()):
        members = materialize_parquet(members, "zstd")
    return sorted(map(unquote, members.inputFiles()))


def _read_batches(file_uris: list[str], by_cell: bool) -> Iterator[pa.RecordBatch]:
    for filesystem, path in map(resolve_in_task, file_uris):
        with pq.ParquetFile(
            path, filesystem=filesystem, buffer_size=1 << 20, pre_buffer=False
        ) as file:
            for batch in file.iter_batches(
                ARROW_BATCH_ROWS,
                columns=["cell", "member", "vector"],
                use_threads=False,
            ):
                cell = batch["cell"] if by_cell else np.zeros(len(batch), np.int64)
                yield pa.record_batch(
                    {"cell": cell, "member": batch["member"], "vector": batch["vector"]}
                )
