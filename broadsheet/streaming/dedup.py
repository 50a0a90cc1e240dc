"""Streaming deduplication of exact and near-duplicate articles. Results are independent of batch boundaries."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from broadsheet.functions.fingerprints import fingerprint_signatures, simhash
from broadsheet.operators.dedup import MAX_FINGERPRINT_DISTANCE, DEDUP_WINDOW_MS
from broadsheet.streaming.state import (
    set_state_timeout,
    filter_by_votes,
    with_timeout_watermark,
)

# How far an article may lag the latest crawl time and still be compared with all of its potential duplicates.
WATERMARK_DELAY = "1 hour"

_MIN_MATCHING_BLOCKS = 2
# Signatures are bucketed because each state key costs a Python call. Changing this invalidates existing checkpoints.
_SIGNATURE_BUCKETS = 4096
_MAX_VECTORIZED_STEPS = 64
_STATE_COLUMNS = ("signature", "fingerprint", "crawl_time")

PandasBatches = Iterator[pd.DataFrame]


def _iter_tuples(batches: PandasBatches, *columns: str) -> Iterator[tuple]:
    for pdf in batches:
        yield from zip(*(pdf[name].tolist() for name in columns))


def _deduplicate_within_batches(articles: DataFrame, key: str) -> DataFrame:
    """Keep the first message per key in each Arrow batch, reducing skew from hot keys before a shuffle."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = pc.sort_indices(batch["message_id"])
            keys = batch[key].take(order)
            yield batch.take(order.take(pc.index_in(keys.unique(), keys)))

    return articles.mapInArrow(deduplicate_batches, articles.schema)


def deduplicate_by_id(articles: DataFrame) -> DataFrame:
    """Keep the row with the smallest ``message_id`` for each id, no matter how late its duplicates arrive.

    ``dropDuplicates`` would pick an arbitrary row within a batch. This iterates over each id's rows instead, with
    every row serialized as a single JSON value.
    """

    def emit_first_record(
        _: tuple, batches: PandasBatches, state: GroupState
    ) -> PandasBatches:
        article = min(_iter_tuples(batches, "message_id", "article"))[1]
        if not state.exists:
            state.update((True,))
            yield pd.DataFrame({"article": [article]})

    serialized_df = _deduplicate_within_batches(
        articles.select("id", "message_id", F.to_json(F.struct("*")).alias("article")),
        "id",
    )
    deduplicated_df = serialized_df.groupBy("id").applyInPandasWithState(
        emit_first_record,
        "article string",
        "seen boolean",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return deduplicated_df.select(
        F.inline(F.array(F.from_json("article", articles.schema)))
    )


def deduplicate_within_window(
    articles: DataFrame,
    window_ms: int = DEDUP_WINDOW_MS,
    lateness: str = WATERMARK_DELAY,
) -> DataFrame:
    """Keep a message only if it was crawled more than ``window_ms`` after the last kept message with the same id.

    Dropped messages do not extend the window. An id's state is evicted once the watermark passes the window end.
    """

    def deduplicate_by_crawl_time(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.sort_values(["crawl_time", "message_id"]).drop_duplicates(
            ["id", "crawl_time"]
        )

    def emit_votes(
        _: tuple, batches: PandasBatches, state: GroupState
    ) -> PandasBatches:
        if state.hasTimedOut:
            state.remove()
            return
        window_end_ms = state.get[0] if state.exists else -math.inf
        kept_ids = []
        for crawl_time, message_id in sorted(
            tuple(sort_key.tolist()) for (sort_key,) in _iter_tuples(batches, "place")
        ):
            if crawl_time > window_end_ms:
                # crawl_time is converted to a float when the message_id in the same array is null.
                window_end_ms = int(crawl_time) + window_ms
                kept_ids.append(message_id)
        state.update((window_end_ms,))
        set_state_timeout(state, window_end_ms)
        if kept_ids:
            yield pd.DataFrame({"message_id": kept_ids})

    observations_df = articles.where("crawl_time IS NOT NULL").select(
        "id", "crawl_time", "message_id"
    )
    observations_df = observations_df.mapInPandas(
        lambda batches: map(deduplicate_by_crawl_time, batches), observations_df.schema
    )
    watermarked_df = with_timeout_watermark(observations_df, "crawl_time", lateness)
    # Most ids have only one or two rows, so Python overhead scales with the columns converted per id, not the rows.
    packed_df = watermarked_df.select(
        "id", F.array("crawl_time", "message_id").alias("place"), "clock"
    )
    votes_df = packed_df.groupBy("id").applyInPandasWithState(
        emit_votes,
        "message_id bigint",
        "quiet_until bigint",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return filter_by_votes(
        _deduplicate_within_batches(articles, "message_id"), votes_df, "message_id"
    )


def _compute_unique_mask(
    observations: np.ndarray, num_existing: int, max_distance: int, window_ms: int
) -> np.ndarray:
    """Return a mask of the new observations that have no earlier near duplicate with the same signature in the window.

    Each column of ``observations`` holds a signature, fingerprint and time; the first ``num_existing`` come from
    state. A vectorized scan moves backward one step at a time, stopping for each observation at its first match or
    at the start of its window. Observations still unresolved at the step limit are then checked individually.
    """
    order = np.argsort(observations[0], kind="stable")
    signatures, fingerprints, times = observations[:, order]
    group_starts = np.searchsorted(signatures, signatures)
    unique_times = np.unique(times)
    running_max = np.maximum.accumulate(
        group_starts * len(unique_times) + np.searchsorted(unique_times, times)
    )
    window_starts = np.searchsorted(
        running_max,
        group_starts * len(unique_times)
        + np.searchsorted(unique_times, times - window_ms),
    )
    is_unique = np.ones(len(order), bool)
    pending = np.flatnonzero(order >= num_existing)
    for step in range(1, _MAX_VECTORIZED_STEPS + 1):
        pending = pending[pending - step >= window_starts[pending]]
        if not len(pending):
            break
        is_similar = (
            np.bitwise_count(fingerprints[pending] ^ fingerprints[pending - step])
            <= max_distance
        )
        is_duplicate = is_similar & (
            times[pending - step] >= times[pending] - window_ms
        )
        is_unique[order[pending[is_duplicate]]] = False
        pending = pending[~is_duplicate]
    for i in pending.tolist():
        is_similar = (
            np.bitwise_count(fingerprints[window_starts[i] : i] ^ fingerprints[i])
            <= max_distance
        )
        is_unique[order[i]] = not (
            times[window_starts[i] : i][is_similar] >= times[i] - window_ms
        ).any()
    return is_unique[num_existing:]


def _get_latest_observations(observations: np.ndarray) -> np.ndarray:
    """Return the latest observation for each (signature, fingerprint) pair."""
    ordered = observations[:, np.lexsort(observations[::-1])]
    is_last = np.ones(ordered.shape[1], bool)
    is_last[:-1] = (ordered[:2, :-1] != ordered[:2, 1:]).any(axis=0)
    return ordered[:, is_last]


def drop_near_duplicates(
    articles: DataFrame,
    max_distance: int = MAX_FINGERPRINT_DISTANCE,
    window_ms: int = DEDUP_WINDOW_MS,
    lateness: str = WATERMARK_DELAY,
) -> DataFrame:
    """Add a ``fingerprint`` column and drop near duplicates of articles crawled in the preceding ``window_ms``.

    Article ids must be unique. Each fingerprint stays in state under all of its signatures, whether or not its
    article was kept, until the watermark passes its window. An article is kept if none of its signatures matches a
    fingerprint within ``max_distance``.
    """

    def keep_first_and_last(pdf: pd.DataFrame) -> pd.DataFrame:
        # Exact copies between a period's first and last are duplicates, and match nothing that those two would miss.
        pdf = pdf.sort_values(["crawl_time", "id"])
        dedup_keys = pdf[["fingerprint"]].assign(period=pdf["crawl_time"] // window_ms)
        return pdf[
            ~(
                dedup_keys.duplicated(keep="first") & dedup_keys.duplicated(keep="last")
            ).to_numpy()
        ]

    def emit_votes(
        _: tuple, batches: PandasBatches, state: GroupState
    ) -> PandasBatches:
        observations = np.array(
            state.get if state.exists else [[]] * len(_STATE_COLUMNS), np.int64
        )
        votes_pdf = None
        if not state.hasTimedOut:
            pdfs = list(batches)
            incoming = {
                name: np.concatenate([pdf[name].to_numpy() for pdf in pdfs])
                for name in ("id", *_STATE_COLUMNS)
            }
            ids = pa.array(incoming["id"], pa.string(), from_pandas=True)
            sort_keys = pa.table({"crawl_time": incoming["crawl_time"], "id": ids})
            order = pc.sort_indices(
                sort_keys, [(name, "ascending") for name in sort_keys.column_names]
            ).to_numpy()
            num_existing = observations.shape[1]
            observations = np.hstack(
                [observations, [incoming[name][order] for name in _STATE_COLUMNS]]
            )
            unique_indices = order[
                _compute_unique_mask(
                    observations, num_existing, max_distance, window_ms
                )
            ]
            votes_pdf = pd.DataFrame(
                {name: incoming[name][unique_indices] for name in ("id", "fingerprint")}
            )
        unexpired = _get_latest_observations(
            observations[
                :, observations[2] + window_ms >= state.getCurrentWatermarkMs()
            ]
        )
        if unexpired.size:
            state.update(tuple(unexpired.tolist()))
            set_state_timeout(state, unexpired[2].min() + window_ms)
        else:
            state.remove()
        if votes_pdf is not None and len(votes_pdf):
            yield votes_pdf

    fingerprints_df = articles.dropna(subset="crawl_time").select(
        "id", "crawl_time", simhash("content").alias("fingerprint")
    )
    fingerprints_df = fingerprints_df.mapInPandas(
        lambda batches: map(keep_first_and_last, batches), fingerprints_df.schema
    )
    signatures = fingerprint_signatures(
        "fingerprint", max_distance, _MIN_MATCHING_BLOCKS
    )
    signatures_df = with_timeout_watermark(
        fingerprints_df.withColumn("signature", F.explode(signatures)),
        "crawl_time",
        lateness,
    )
    bucketed_df = signatures_df.withColumn(
        "bucket", F.pmod("signature", F.lit(_SIGNATURE_BUCKETS))
    )
    votes_df = bucketed_df.groupBy("bucket").applyInPandasWithState(
        emit_votes,
        "id string, fingerprint bigint",
        "signatures array<bigint>, fingerprints array<bigint>, times array<bigint>",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return filter_by_votes(
        articles,
        votes_df,
        "id",
        math.comb(max_distance + _MIN_MATCHING_BLOCKS, _MIN_MATCHING_BLOCKS),
    )
