"""Deduplicate lines across documents, using two Bloom filters to avoid shuffling unique lines.

Each filter is a table of 64-bit cells. The high bits of a line's hash select a cell, and the low bits select four bits
to set in it. ``once`` holds the bits set by any line and ``twice`` holds those set more than once, so partial filters
can be merged in any order with no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm import arrays
from broadsheet.llm.corpus import (
    ASCII_WHITESPACE,
    ROW_KEY,
    index_range,
    select_keyed_text,
    let,
    lower_ascii,
    unique_column_name,
    materialize_annotations,
    with_annotations,
    with_text,
)
from broadsheet.operators.joins import lookup_join
from broadsheet.workspace import materialize, materialize_parquet

MAX_BROADCAST_CELLS = 1 << 21

_BITS_PER_HASH = 4


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = 10,
    dropped_column: str | None = None,
    lines_per_cell: int = 4,
    max_broadcast_cells: int = MAX_BROADCAST_CELLS,
) -> DataFrame:
    """Remove lines whose deduplication key also occurs in a document with a smaller ID.

    Text is split on line feeds. The key is the line with ASCII whitespace trimmed and A-Z lowercased; keys shorter
    than ``min_length`` code points are ignored. The document with the smallest ID keeps every occurrence of a key.
    If ``dropped_column`` is set, a column of that name holds the zero-based indices of the removed lines. The other
    parameters control Bloom filter sizing and do not affect the result.

    All rows are preserved. Text with no duplicate lines, including null, is unchanged. Text with every line removed
    becomes empty, and ``n_chars`` is kept in sync. See ``corpus`` for handling of null IDs, duplicate rows, extra
    columns and empty tables.
    """
    candidates = materialize_parquet(
        find_candidate_lines(
            select_keyed_text(docs), min_length, lines_per_cell, max_broadcast_cells
        )
    )
    doc_id_ranges = candidates.groupBy("key").agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")
    )
    duplicates = lookup_join(
        candidates, doc_id_ranges.filter("owner < last").drop("last"), "key"
    ).filter("doc_id > owner")
    indices_column = dropped_column or unique_column_name(docs, "dropped")
    annotations = duplicates.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set("number")).alias(indices_column)
    )

    def join_remaining_lines(lines: Column) -> Column:
        indices = F.array_except(index_range(F.size(lines)), F.col(indices_column))
        return F.array_join(F.transform(indices, lambda index: lines[index]), "\n")

    annotated = with_annotations(
        docs, materialize_annotations(annotations), {indices_column: F.array()}
    )
    deduplicated = with_text(
        annotated,
        let(F.split("text", "\n"), join_remaining_lines),
        F.size(indices_column) > 0,
    )
    return deduplicated if dropped_column else deduplicated.drop(indices_column)


def find_candidate_lines(
    corpus: DataFrame, min_length: int, lines_per_cell: int, max_broadcast_cells: int
) -> DataFrame:
    """Return ``number`` and ``key`` for lines in the ``twice`` filter: all duplicates and a few false positives."""
    trimmed_lines = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(ASCII_WHITESPACE))
    )
    lines = corpus.select(*ROW_KEY, F.posexplode(trimmed_lines).alias("number", "line"))
    # Unicode lowercasing is cheaper than ASCII-only lowercasing, and lines with equal keys still get the same hash.
    lines = lines.filter(F.length("line") >= min_length).withColumn(
        "hash", F.xxhash64(F.lower("line"))
    )
    line_count = corpus.select(F.sum(F.size(F.split("text", "\n")))).first()[0] or 0
    duplicate_filter, index_bits = build_duplicate_filter(
        lines.select("hash"), line_count, lines_per_cell
    )

    matches_filter = (_cell_index(index_bits) == F.col("cell")) & (
        F.col("twice").bitwiseAND(_cell_bitmask()) == _cell_bitmask()
    )
    if 1 << index_bits <= max_broadcast_cells:
        candidates = lines.join(F.broadcast(duplicate_filter), matches_filter)
    else:
        # The filter is too large to broadcast, so shuffle the hashes and fetch the line text only for matches.
        matched_hashes = lines.drop("line").join(
            duplicate_filter.hint("merge"), matches_filter
        )
        matched_docs = corpus.join(
            matched_hashes.groupBy(*ROW_KEY).agg(
                F.collect_set("number").alias("numbers")
            ),
            list(ROW_KEY),
        )
        matched_lines = let(
            trimmed_lines,
            lambda all_lines: F.transform(
                "numbers", lambda n: F.struct(n, all_lines[n])
            ),
        )
        candidates = matched_docs.select(
            *ROW_KEY, F.inline(matched_lines).alias("number", "line")
        )
    return candidates.select(
        *ROW_KEY, "number", lower_ascii(F.col("line")).alias("key")
    )


def build_duplicate_filter(
    hashes: DataFrame, estimated_count: int, lines_per_cell: int
) -> tuple[DataFrame, int]:
    """Build a Bloom filter of duplicate hashes, sized for about ``estimated_count`` input hashes.

    Returns the filter, with columns ``cell`` and ``twice``, and the bit width of its cell index. Each task
    pre-aggregates its own pair of filters, so even a very frequent line shuffles only one cell per task.
    """
    index_bits = max(1, (estimated_count // lines_per_cell).bit_length())
    cells = hashes.select(
        _cell_index(index_bits).alias("cell"),
        _cell_bitmask().alias("once"),
        F.lit(0).cast("long").alias("twice"),
    )
    partial_filters = cells.sortWithinPartitions("cell").mapInArrow(
        _merge_cells, cells.schema
    )
    merged = (
        partial_filters.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(_merge_cells, cells.schema)
    )
    duplicate_filter = materialize(
        merged.filter(F.bit_count("twice") >= _BITS_PER_HASH).drop("once")
    )
    # Duplicates are a small fraction of all lines, so shrink their filter by OR-ing adjacent cells.
    compact_bits = min(
        index_bits, max(1, (duplicate_filter.count() // lines_per_cell).bit_length())
    )
    compact_filter = duplicate_filter.groupBy(
        F.shiftright("cell", index_bits - compact_bits).alias("cell")
    ).agg(F.bit_or("twice").alias("twice"))
    return compact_filter.hint("rebalance"), compact_bits


def _cell_index(index_bits: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - index_bits)


def _cell_bitmask() -> Column:
    """Derive a mask from the hash with one bit set in each 16-bit segment of a cell."""
    bit_exprs = (
        f"shiftleft(1L, {16 * k} + int(shiftright(hash, {4 * k}) & 15))"
        for k in range(_BITS_PER_HASH)
    )
    return F.expr(" | ".join(bit_exprs))


def _merge_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge rows sorted by cell into one row per cell. A bit set in ``once`` in two rows is also set in ``twice``."""
    columns = ["cell", "once", "twice"]
    rows = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([rows, [batch[column].to_numpy() for column in columns]])
        while len(
            right_indices := np.flatnonzero(
                arrays.positions_in_runs(arrays.run_lengths(rows[0])) % 2
            )
        ):
            _, once, twice = rows
            twice[right_indices - 1] |= twice[right_indices] | (
                once[right_indices - 1] & once[right_indices]
            )
            once[right_indices - 1] |= once[right_indices]
            rows = np.delete(rows, right_indices, axis=1)
        yield pa.record_batch(list(rows[:, :-1]), columns)
        rows = rows[:, -1:]
    yield pa.record_batch(list(rows), columns)
