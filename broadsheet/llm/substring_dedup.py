"""Exact substring deduplication across documents using prefix-partitioned suffix trees (Mansour et al. 2011).

Suffixes with a common prefix belong to the same subtree. Each suffix is partitioned by its shortest sufficiently rare
prefix. Prefixes are bucketed into groups that fit in a task's memory, and each task builds one group's subtrees. An
internal node at the minimum match depth is a duplicate substring; adjacent matches are merged into maximal spans.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm import arrays
from broadsheet.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    index_range,
    select_keyed_text,
    let,
    unique_column_name,
    materialize_annotations,
    with_annotations,
    with_text,
    words,
)
from broadsheet.llm.suffix_tree import (
    HotPrefixes,
    Suffixes,
    find_duplicate_occurrences,
    suffix_dtype,
)
from broadsheet.operators.joins import lookup_join
from broadsheet.workspace import materialize, materialize_parquet

SUFFIXES_PER_GROUP = 750_000

_PREFIXES_PER_GROUP = 8
_SAMPLES_PER_HOT_PREFIX = 32
_MAX_PLAN_BITS = 1 << 27
_LEAF_SCHEMA = f"{ROW_KEY_SCHEMA}, position int"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = 13,
    spans_column: str | None = None,
    group_suffixes: int = SUFFIXES_PER_GROUP,
    waves: int = 6,
) -> DataFrame:
    """Remove every run of at least ``min_words`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and matched exactly against the original input, not the deduplicated output.
    If a text loses words, the remaining words are joined by spaces and ``n_chars`` is updated. If set, ``spans_column``
    adds the removed spans as structs of ``start`` and ``end`` (0-based word offsets) and the smallest ``source_id``.
    The other parameters do not affect the result; see ``find_duplicate_suffixes``.

    No rows are dropped. Null, empty and shorter texts are unchanged, as are duplicates within a single document. See
    ``corpus`` for the handling of long texts, null ids, duplicate rows, extra columns and empty tables.
    """
    if min(min_words, group_suffixes, waves) < 1:
        raise ValueError(
            "The length of a repeat, the size of a group and the number of waves must be positive."
        )
    spans_col = spans_column or unique_column_name(docs, "spans")
    grouped = (
        find_duplicate_suffixes(
            select_keyed_text(docs), min_words, group_suffixes, waves
        )
        .repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
    )
    leaves_df = grouped.agg(
        F.sort_array(F.collect_list(F.struct("position", "source_id"))).alias("leaves")
    )
    spans_df = materialize_annotations(
        leaves_df.select(
            *ROW_KEY, _maximal_spans(F.col("leaves"), min_words).alias(spans_col)
        )
    )
    remaining_text = let(
        words(F.col("text")),
        lambda tokens: _text_outside_spans(tokens, F.col(spans_col)),
    )
    deduped_df = with_text(
        with_annotations(docs, spans_df, {spans_col: F.array()}),
        remaining_text,
        F.size(spans_col) > 0,
    )
    return deduped_df if spans_column else deduped_df.drop(spans_col)


def find_duplicate_suffixes(
    corpus: DataFrame, depth: int, group_suffixes: int, waves: int
) -> DataFrame:
    """Return the ``position`` of each suffix whose first ``depth`` words occur in an earlier document, ``source_id``.

    Each task builds subtrees for about ``group_suffixes`` suffixes. Suffixes are several times larger than their text,
    so groups are processed in up to ``waves`` waves, keeping only one wave's shuffle data on disk at a time.
    """
    sc = corpus.sparkSession.sparkContext
    hashed_df = materialize_word_hashes(corpus).filter(F.col("n_words") >= depth)
    num_suffixes = hashed_df.agg(F.sum(F.col("n_words") - depth + 1)).first()[0] or 0
    hot_prefixes = find_hot_prefixes(
        hashed_df, depth, max(1, group_suffixes // _PREFIXES_PER_GROUP)
    )
    # Broadcast plain values only, since this package's classes may not be available on executors.
    plan = sc.broadcast((hot_prefixes.bits, hot_prefixes.longest))

    groups = max(-(-num_suffixes // group_suffixes), sc.defaultParallelism)
    groups_per_wave = max(-(-groups // waves), sc.defaultParallelism)
    duplicate_dfs = (
        [_find_hot_prefix_duplicates(hashed_df, depth, plan)]
        if hot_prefixes.longest == depth
        else []
    )
    for first_group in range(0, groups, groups_per_wave):
        wave = range(first_group, min(first_group + groups_per_wave, groups))
        partition_fn = functools.partial(
            _partition_suffixes, depth=depth, plan=plan, groups=groups, wave=wave
        )
        partitioned_df = hashed_df.mapInArrow(
            partition_fn, "group int, suffixes binary"
        ).repartitionById(len(wave), "group")
        wave_df = partitioned_df.mapInArrow(
            functools.partial(_find_subtree_duplicates, depth=depth),
            f"{_LEAF_SCHEMA}, source_id long",
        )
        duplicate_dfs.append(materialize_parquet(wave_df, "zstd"))
    return functools.reduce(lambda left, right: left.unionByName(right), duplicate_dfs)


def materialize_word_hashes(corpus: DataFrame) -> DataFrame:
    """Materialize the corpus as ``n_words`` and ``words``, a binary column of packed 64-bit word hashes."""

    def pack_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "words", 1 << 18):
            counts = arrays.lengths(batch["words"])
            packed = arrays.split_bytes(batch["words"].flatten().to_numpy(), counts)
            yield pa.record_batch(
                {name: batch[name] for name in ROW_KEY}
                | {"n_words": counts, "words": packed}
            )

    hashed_df = corpus.select(
        *ROW_KEY,
        F.transform(words(F.col("text")), lambda word: F.xxhash64(word)).alias("words"),
    )
    return materialize_parquet(
        hashed_df.mapInArrow(
            pack_hashes, f"{ROW_KEY_SCHEMA}, n_words long, words binary"
        ),
        "zstd",
    )


def find_hot_prefixes(hashed_df: DataFrame, depth: int, limit: int) -> HotPrefixes:
    """Build a bitmap (at most 16 MiB) of the prefixes of any length shared by more than about ``limit`` suffixes.

    Counts are estimated from a fixed-rate sample of the suffixes. They affect only partitioning, never the result.
    """
    sample_interval = max(1, limit // _SAMPLES_PER_HOT_PREFIX)

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in Suffixes.of(batches, depth):
            is_sampled = (
                arrays.splitmix64(
                    suffixes.starts.astype(np.uint64) + suffixes.words.sum()
                )
                % sample_interval
                == 0
            )
            prefixes = np.concatenate(
                list(suffixes.prefixes(suffixes.starts[is_sampled]))
            ).view(np.int64)
            yield pa.record_batch(
                {
                    "prefix": prefixes,
                    "length": np.repeat(np.arange(depth) + 1, is_sampled.sum()),
                }
            )

    counts_df = (
        hashed_df.mapInArrow(sample_prefixes, "prefix long, length long")
        .groupBy("prefix", "length")
        .count()
    )
    hot_df = materialize(counts_df.filter(F.col("count") * sample_interval > limit))
    num_hot, max_length = hot_df.agg(F.count("*"), F.max("length")).first()
    num_bits = min(_MAX_PLAN_BITS, 256 << num_hot.bit_length())
    cells = hot_df.groupBy(F.expr(f"(prefix & {num_bits - 1}) div 64 AS cell"))
    cells = cells.agg(
        F.expr("bit_or(shiftleft(1L, int(prefix & 63))) AS bits")
    ).toArrow()
    bitmap = np.zeros(num_bits // 64, "<i8")
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return HotPrefixes(bitmap.view(np.uint8), max_length or 0)


def _partition_suffixes(
    batches: Iterator[pa.RecordBatch],
    depth: int,
    plan: Broadcast,
    groups: int,
    wave: range,
) -> Iterator[pa.RecordBatch]:
    """Yield one row of packed suffixes per document batch and group in ``wave``."""
    for suffixes in Suffixes.of(batches, depth):
        prefixes, hot_indices = suffixes.shortest_uncrowded(HotPrefixes(*plan.value))
        group_ids = ((prefixes >> 32) * groups >> 32).astype(np.int32)
        group_ids[hot_indices] = -1
        wave_indices = np.flatnonzero(
            (group_ids >= wave.start) & (group_ids < wave.stop)
        )
        unique_groups, counts = np.unique(group_ids[wave_indices], return_counts=True)
        records = suffixes.records(suffixes.starts[wave_indices]).take(
            np.argsort(group_ids[wave_indices], kind="stable")
        )
        yield pa.record_batch(
            {"group": unique_groups, "suffixes": arrays.split_bytes(records, counts)}
        )


def _to_leaf_batch(suffixes: np.ndarray, **extra_columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: suffixes[name].copy() for name in (*ROW_KEY, "position")} | extra_columns
    )


def _find_subtree_duplicates(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    buffers = [arrays.concat_bytes(batch["suffixes"]) for batch in batches]
    if buffers:
        duplicates, source_ids = find_duplicate_occurrences(
            np.concatenate(buffers).view(suffix_dtype(depth))
        )
        yield _to_leaf_batch(duplicates, source_id=source_ids).sort_by("doc_id")


def _find_hot_prefix_duplicates(
    hashed_df: DataFrame, depth: int, plan: Broadcast
) -> DataFrame:
    """Find duplicates among suffixes whose prefix is still hot at full depth.

    Such a prefix is already a full-depth node with too many leaves for one task, so its source is found by aggregation.
    """

    def extract_hot_leaves(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for suffixes in Suffixes.of(batches, depth):
            _, hot_indices = suffixes.shortest_uncrowded(HotPrefixes(*plan.value))
            records = suffixes.records(suffixes.starts[hot_indices])
            yield _to_leaf_batch(records, node=records["digest"].copy())

    hot_leaves_df = materialize_parquet(
        hashed_df.mapInArrow(extract_hot_leaves, f"{_LEAF_SCHEMA}, node long")
    )
    sources_df = hot_leaves_df.groupBy("node").agg(F.min("doc_id").alias("source_id"))
    return (
        lookup_join(hot_leaves_df, sources_df, "node")
        .filter("doc_id > source_id")
        .drop("node")
    )


def _maximal_spans(leaves: Column, width: int) -> Column:
    """Merge adjacent or overlapping windows into maximal spans. ``leaves`` must be sorted by position."""

    def build_spans(start_indices: Column) -> Column:
        def build_span(start_index: Column, span_index: Column) -> Column:
            end_index = F.coalesce(F.get(start_indices, span_index + 1), F.size(leaves))
            source_id = F.array_min(
                F.slice(leaves, start_index + 1, end_index - start_index)["source_id"]
            ).alias("source_id")
            end = (leaves[end_index - 1]["position"] + width).alias("end")
            return F.struct(
                leaves[start_index]["position"].alias("start"), end, source_id
            )

        return F.transform(start_indices, build_span)

    def is_span_start(index: Column) -> Column:
        return F.coalesce(
            leaves[index]["position"] > F.get(leaves, index - 1)["position"] + width,
            F.lit(True),
        )

    return let(F.filter(index_range(F.size(leaves)), is_span_start), build_spans)


def _text_outside_spans(tokens: Column, spans: Column) -> Column:
    """Return the words outside the sorted ``spans``, joined by spaces."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.size(tokens))
    segments = F.zip_with(
        starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
    )
    return F.array_join(F.flatten(segments), " ")
