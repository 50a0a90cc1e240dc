"""Group near-duplicate documents with SimHash (Charikar 2002), using an inverted index of fingerprint bytes.

Fingerprints within Hamming distance ``d`` differ in at most ``d`` of their eight bytes. The index has one posting list
per byte position and value, and only pairs that share at least ``8 - d`` posting lists are compared.

In a single global index, each posting list would hold 1/256 of the corpus. The index is therefore sharded by the first
few bytes a pair may share: each fingerprint is replicated to one shard per combination of those byte positions, and
each shard indexes the subsequent positions.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm import arrays
from broadsheet.llm.corpus import (
    MAX_DOC_ID,
    ROW_KEY,
    ROW_KEY_SCHEMA,
    index_range,
    select_keyed_text,
    let,
    lower_ascii,
    select_distinct_matches,
    window_count,
    with_annotations,
    words,
)
from broadsheet.operators.components import (
    connected_components,
    spanning_edges,
    with_component,
)
from broadsheet.operators.joins import (
    broadcast_if_small,
    estimate_salt_buckets,
    lookup_join,
)
from broadsheet.workspace import materialize

ROWS_PER_PART = 512

_FINGERPRINT_BYTES = 8
_TYPICAL_SHARD_ROWS = 32
_MAX_COUNTERS = 1 << 21
_HASHES_PER_BATCH = 1 << 17


def compute_fingerprints(corpus: DataFrame, shingle: int = 4) -> DataFrame:
    """Replace each text with its SimHash fingerprint, ``key``, computed over shingles of ``shingle`` words.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is split on ASCII whitespace with
    A-Z lowercased. Text with fewer than ``shingle`` words forms one shingle; text with no words has fingerprint zero.
    """

    def hash_shingles(tokens: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            return F.xxhash64(
                F.concat_ws(" ", *(F.get(tokens, start + k) for k in range(shingle)))
            )

        return F.transform(
            index_range(window_count(F.size(tokens), shingle)), hash_shingle_at
        )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.select(ROW_KEY).append_column("key", _majority_bits(batch["hashes"]))
            for batch in batches
        )

    shingle_hashes = corpus.select(
        *ROW_KEY, let(words(lower_ascii(F.col("text"))), hash_shingles).alias("hashes")
    )
    return shingle_hashes.mapInArrow(fingerprint_batches, f"{ROW_KEY_SCHEMA}, key long")


def _majority_bits(hashes: pa.Array) -> pa.Array:
    counts = arrays.lengths(hashes)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    result = np.zeros((len(hashes), _FINGERPRINT_BYTES), np.uint8)
    for start, end in arrays.split_ranges_by_weight(counts + 256, _HASHES_PER_BATCH):
        hash_bytes = (
            hashes[start:end]
            .flatten()
            .to_numpy()
            .view(np.uint8)
            .reshape(-1, _FINGERPRINT_BYTES)
        )
        row_offsets = np.repeat(np.arange(end - start) * 256, counts[start:end])
        for position in range(_FINGERPRINT_BYTES):
            histogram = np.bincount(
                row_offsets + hash_bytes[:, position], minlength=256 * (end - start)
            ).reshape(-1, 256)
            result[start:end, position] = np.packbits(
                2 * histogram @ byte_to_bits > counts[start:end, None]
            )
    return pa.array(result.view(np.int64).ravel())


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, part_rows: int = ROWS_PER_PART
) -> DataFrame:
    """Find fingerprint pairs (``key_a``, ``key_b``) within Hamming distance ``max_distance``.

    The input must be materialized and distinct on ``key``. A pair may be returned more than once. Shards skewed by a
    large near-duplicate cluster are salted into buckets of about ``part_rows`` rows. Each pair of buckets is compared
    in its own tile, so tile size does not grow with the cluster.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            "The distance must be from 0 to 7 bits, or close fingerprints need not share a byte."
        )
    count, shard_key_bytes = fingerprints.count(), 0
    while (
        shard_key_bytes < _FINGERPRINT_BYTES - max_distance - 1
        and count > _TYPICAL_SHARD_ROWS * 256**shard_key_bytes
    ):
        shard_key_bytes += 1
    choices = list(
        itertools.combinations(range(max_distance + shard_key_bytes), shard_key_bytes)
    )
    shard_exprs = (
        f"xxhash64({choice_id}, key & {sum(255 << 8 * position for position in choice)}L)"
        for choice_id, choice in enumerate(choices)
    )
    entries = fingerprints.selectExpr(
        "key", f"posexplode(array({', '.join(shard_exprs)})) AS (choice, shard)"
    )
    skewed_shards = broadcast_if_small(
        materialize(estimate_salt_buckets(entries, "shard", "key", part_rows))
    )
    salted = entries.join(skewed_shards, "shard", "left").selectExpr(
        "*",
        "pmod(xxhash64(key), coalesce(parts, 1)) AS own",
        "explode(sequence(0, coalesce(parts, 1) - 1)) AS other",
    )
    tiled = salted.filter("parts IS NULL OR own != other").selectExpr(
        "choice",
        "xxhash64(shard, least(own, other), greatest(own, other)) AS tile",
        "key",
    )
    search = functools.partial(
        _search_tiles, choices=choices, max_distance=max_distance
    )
    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile", "choice")
        .mapInArrow(search, "key_a long, key_b long")
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup sorted batches into (choice, tile, key) arrays, splitting only at tile boundaries."""
    rows = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([rows, [column.to_numpy() for column in batch.columns]])
        last_tile_start = np.searchsorted(rows[1], rows[1, -1])
        yield rows[:, :last_tile_start]
        rows = rows[:, last_tile_start:]
    yield rows


def _search_tiles(
    batches: Iterator[pa.RecordBatch],
    choices: Sequence[tuple[int, ...]],
    max_distance: int,
) -> Iterator[pa.RecordBatch]:
    first_indexed_byte = np.array([max(choice, default=-1) + 1 for choice in choices])
    min_matches = _FINGERPRINT_BYTES - max_distance - len(choices[0])
    for choice_ids, tile_ids, keys in _rebatch_by_tile(batches):
        tile_sizes = arrays.run_lengths(tile_ids, choice_ids)
        tile_offsets = arrays.offsets(tile_sizes)
        for start, end in arrays.split_ranges_by_weight(tile_sizes**2, _MAX_COUNTERS):
            rows = slice(tile_offsets[start], tile_offsets[end])
            left, right = _count_filter(
                keys[rows],
                tile_sizes[start:end],
                first_indexed_byte[choice_ids[rows]],
                min_matches,
            )
            within_distance = (
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            )
            yield pa.record_batch(
                {"key_a": left[within_distance], "key_b": right[within_distance]}
            )


def _count_filter(
    keys: np.ndarray,
    tile_sizes: np.ndarray,
    first_indexed_byte: np.ndarray,
    min_matches: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the key pairs within each contiguous tile that share at least ``min_matches`` indexed bytes."""
    tile_ids = np.repeat(np.arange(len(tile_sizes)), tile_sizes)
    local_indices = arrays.positions_in_runs(tile_sizes)
    counter_offsets = arrays.offsets(tile_sizes[tile_ids])
    match_counts = np.zeros(counter_offsets[-1], np.uint8)
    for position in range(_FINGERPRINT_BYTES):
        rows = np.flatnonzero(
            (first_indexed_byte <= position) & (tile_sizes[tile_ids] > 1)
        )
        posting_keys = tile_ids[rows] << 8 | (keys[rows] >> 8 * position) & 255
        order = np.argsort(posting_keys, kind="stable")
        rows = rows[order]
        posting_ranks = arrays.positions_in_runs(
            arrays.run_lengths(posting_keys[order])
        )
        left_postings = np.repeat(np.arange(len(rows)), posting_ranks)
        match_counts[
            counter_offsets[rows][left_postings]
            + local_indices[rows][
                left_postings - 1 - arrays.positions_in_runs(posting_ranks)
            ]
        ] += 1
    candidates = np.flatnonzero(match_counts >= min_matches)
    left = np.searchsorted(counter_offsets, candidates, side="right") - 1
    return (
        keys[left],
        keys[left - local_indices[left] + candidates - counter_offsets[left]],
    )


def _find_duplicate_components(
    docs: DataFrame, shingle: int, max_distance: int, part_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: each row's fingerprint (``key``), and each fingerprint's ``component`` and ``first`` row."""
    if shingle < 1:
        raise ValueError("A shingle has at least one word.")
    fingerprints = materialize(compute_fingerprints(select_keyed_text(docs), shingle))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("key").agg(F.min(F.struct(*ROW_KEY)).alias("first"))
    )
    edges = spanning_edges(
        find_near_duplicate_pairs(
            distinct_fingerprints.select("key"), max_distance, part_rows
        )
    )
    return fingerprints, with_component(
        distinct_fingerprints, connected_components(edges)
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle: int = 4,
    max_distance: int = 4,
    part_rows: int = ROWS_PER_PART,
) -> DataFrame:
    """Add each document's ``fingerprint`` and ``component_id``, the smallest ID in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and all such pairs are found.
    Identical fingerprints are deduplicated before the search. Text with no words, including null, has fingerprint zero
    and is matched like any other. If all IDs in a component are null, its ``component_id`` is null. See ``corpus`` for
    handling of long texts, duplicate rows, extra columns and empty tables.
    """
    fingerprints, members = _find_duplicate_components(
        docs, shingle, max_distance, part_rows
    )
    component_ids = members.groupBy("component").agg(
        F.nullif(F.min("first.doc_id"), F.lit(MAX_DOC_ID)).alias("component_id")
    )
    labels = lookup_join(
        members.select("key", "component"), component_ids, "component"
    ).drop("component")
    annotations = lookup_join(fingerprints.distinct(), labels, "key")
    return with_annotations(
        docs,
        annotations.select(*ROW_KEY, F.col("key").alias("fingerprint"), "component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = 4,
    max_distance: int = 4,
    part_rows: int = ROWS_PER_PART,
) -> DataFrame:
    """Keep exactly one unchanged row per ``group_near_duplicates`` component, choosing one with the smallest ID."""
    _, members = _find_duplicate_components(docs, shingle, max_distance, part_rows)
    return select_distinct_matches(
        docs,
        members.groupBy("component")
        .agg(F.min("first").alias("first"))
        .select("first.*"),
    )
