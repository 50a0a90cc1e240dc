"""Executor-side helpers for a partitioned suffix tree: partition suffixes and build each group's subtrees.

The tree is word-level and truncated at the minimum match length. Each suffix is shuffled as its path (a 16-bit label
per word) and a 64-bit digest of those words, which resolves label collisions between different words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from broadsheet.llm import arrays

_WORDS_PER_BATCH = 1 << 18


def suffix_dtype(depth: int) -> np.dtype:
    """Return the structured dtype used to shuffle suffixes."""
    location_fields = [("doc_id", "<i8"), ("text_hash", "<i4"), ("position", "<i4")]
    return np.dtype([*location_fields, ("digest", "<i8"), ("path", "<u2", (depth,))])


def extend(prefixes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Extend each prefix hash by one word."""
    mixed = (prefixes ^ words) * 0x9E3779B97F4A7C15
    return mixed ^ (mixed >> 32)


@dataclass(frozen=True)
class HotPrefixes:
    """Bitmap of the prefixes with too many suffixes for one group, plus the length of the longest such prefix.

    Prefixes can collide. A false positive is harmless: the prefix is split further, consistently for all its suffixes.
    """

    bits: np.ndarray
    longest: int

    def __call__(self, prefixes: np.ndarray) -> np.ndarray:
        bit_indices = prefixes.view(np.int64) & (8 * len(self.bits) - 1)
        return (
            self.bits[bit_indices >> 3] >> (bit_indices.astype(np.uint8) & 7) & 1
        ).view(bool)


class Suffixes:
    """Suffixes of at least ``depth`` words in a batch of documents, stored as offsets (``starts``) into ``words``."""

    def __init__(self, block: pa.RecordBatch, depth: int) -> None:
        self.block, self.depth = block, depth
        self.words = np.require(
            arrays.concat_bytes(block["words"]).view(np.uint64), requirements="A"
        )
        self.bounds = arrays.offsets(arrays.lengths(block["words"]) // 8)
        counts = np.maximum(np.diff(self.bounds) - depth + 1, 0)
        self.starts = np.repeat(
            self.bounds[:-1] - arrays.offsets(counts)[:-1], counts
        ) + np.arange(counts.sum())

    @classmethod
    def of(cls, batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[Suffixes]:
        """Yield the suffixes of each size-bounded batch. The ``words`` column must contain packed 64-bit hashes."""
        return (
            cls(block, depth)
            for block in arrays.split_batches(batches, "words", 8 * _WORDS_PER_BATCH)
        )

    def prefixes(self, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the prefix hashes of the suffixes at ``starts``, for each length from 1 to ``depth``."""
        hashes = np.uint64(0)
        for level in range(self.depth):
            hashes = extend(hashes, self.words[level:][starts])
            yield hashes

    def shortest_uncrowded(
        self, hot_prefixes: HotPrefixes
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each suffix's shortest non-hot prefix, and the indices of suffixes that have none."""
        hashes = extend(np.uint64(0), self.words[self.starts])
        hot_indices = np.flatnonzero(hot_prefixes(hashes))
        for level in range(1, self.depth):
            hashes[hot_indices] = extended = extend(
                hashes[hot_indices], self.words[level:][self.starts[hot_indices]]
            )
            hot_indices = hot_indices[
                hot_prefixes(extended) & (level < hot_prefixes.longest)
            ]
        return hashes, hot_indices

    def records(self, starts: np.ndarray) -> np.ndarray:
        """Build shuffle records for the suffixes at ``starts``."""
        records = np.empty(len(starts), suffix_dtype(self.depth))
        row_indices = np.searchsorted(self.bounds, starts, side="right") - 1
        for name in ("doc_id", "text_hash"):
            records[name] = self.block[name].to_numpy()[row_indices]
        records["position"] = starts - self.bounds[row_indices]
        *_, records["digest"] = self.prefixes(starts)
        records["path"] = np.lib.stride_tricks.sliding_window_view(
            self.words.astype(np.uint16), self.depth
        )[starts]
        return records


def find_full_depth_nodes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf indices under full-depth internal nodes, grouped by node, and each node's leaf count.

    Subtrees are built top-down, one level at a time (Giegerich et al. 2003). Each node's suffixes are sorted into
    children by their next label; a child with a single suffix is a leaf and is not expanded further.
    """
    leaves = np.arange(len(suffixes))
    sizes = np.array([len(suffixes)])
    for labels in suffixes["path"].T:
        leaves, sizes = _split_nodes(leaves, sizes, labels[leaves])
    return _split_nodes(
        leaves, sizes, np.unique(suffixes["digest"][leaves], return_inverse=True)[1]
    )


def _split_nodes(
    leaves: np.ndarray, sizes: np.ndarray, edges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split each node's leaves by their next edge, and keep the children that are internal nodes."""
    child_keys = np.repeat(np.arange(len(sizes)) << 32, sizes) | edges
    order = np.argsort(child_keys)
    sizes = arrays.run_lengths(child_keys[order])
    return leaves[order[np.repeat(sizes > 1, sizes)]], sizes[sizes > 1]


def find_duplicate_occurrences(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes sharing a full-depth node with a lower-id document, and the smallest such id for each."""
    leaves, sizes = find_full_depth_nodes(suffixes)
    doc_ids = suffixes["doc_id"][leaves]
    source_ids = np.repeat(
        np.minimum.reduceat(doc_ids, arrays.offsets(sizes)[:-1]), sizes
    )
    return suffixes[leaves[doc_ids > source_ids]], source_ids[doc_ids > source_ids]
