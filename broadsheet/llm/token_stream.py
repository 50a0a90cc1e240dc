"""Tokenize a corpus into one token stream, ordered by document id, with an end-of-text token after each document."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.workers import get_or_load
from broadsheet.llm import arrays
from broadsheet.llm.corpus import MAX_DOC_ID, ROW_KEY, select_keyed_text
from broadsheet.llm.sharding import compute_slice_offsets
from broadsheet.llm.vocabularies import read_vocabulary
from broadsheet.workspace import materialize_parquet

# Pre-tokenization pattern used by GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Words are split before a space that follows a visible character, so no word can contain this separator.
_SEPARATOR = "<| |>"
_BYTES_PER_BATCH = 10 << 20


class RankedBpe:
    """Byte-level BPE tokenizer loaded from a ``.tiktoken`` rank file. The end-of-text id is the highest rank plus 1."""

    def __init__(self, path: str | None = None) -> None:
        self.definition = read_vocabulary(path, "byte_bpe_50k.tiktoken")
        self.digest = hashlib.sha256(self.definition.encode()).hexdigest()
        self.end_id = (
            max(int(line.rpartition(" ")[2]) for line in self.definition.splitlines())
            + 1
        )
        self.dtype = np.dtype("<u2" if self.end_id < 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids, with ``end_id`` after each text, and per-text counts. Distinct words are encoded once."""
        data = arrays.concat_bytes(texts)
        text_offsets = arrays.offsets(arrays.lengths(texts))
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        # ASCII characters above 0x20 and two-byte UTF-8 characters from U+00C0 onward are never whitespace.
        is_visible = ((data[1:-1] > 0x20) & (data[1:-1] < 0x80)) | (
            (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
        )
        is_boundary[2:-1] = (data[2:] == ord(" ")) & is_visible
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = arrays.split_bytes(data, np.diff(word_offsets)).dictionary_encode()

        joined_words = _SEPARATOR.join(
            [*words.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False), ""]
        )
        encoded = get_or_load(("ranks", self.digest), self._load).encode_to_numpy(
            joined_words, allowed_special="all"
        )
        word_ends = np.flatnonzero(encoded == self.end_id)
        dictionary_tokens = arrays.split_lists(
            np.delete(encoded, word_ends).astype(self.dtype),
            np.diff(word_ends, prepend=-1) - 1,
        )

        word_tokens = dictionary_tokens.take(words.indices)
        token_offsets = arrays.offsets(arrays.lengths(word_tokens))[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return (
            np.insert(word_tokens.flatten().to_numpy(), token_offsets[1:], self.end_id),
            np.diff(token_offsets) + 1,
        )

    def ranks(self) -> dict[bytes, int]:
        """Return the mapping from token bytes to token id."""
        entries = (line.rpartition(" ") for line in self.definition.splitlines())
        return {base64.b64decode(token): int(rank) for token, _, rank in entries}

    def _load(self) -> tiktoken.Encoding:
        special_tokens = {_SEPARATOR: self.end_id}
        return tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks(),
            special_tokens=special_tokens,
        )


def token_stream(docs: DataFrame, bpe: RankedBpe) -> tuple[DataFrame, int]:
    """Tokenize a corpus and return the materialized rows and the total token count.

    Each row has ``doc_id``, ``start`` (its offset in the stream), ``n_tokens`` and ``tokens`` (packed as bytes).
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in arrays.split_batches(batches, "text", _BYTES_PER_BATCH):
            token_ids, counts = bpe.encode(batch["text"])
            columns = {
                "place": offset + arrays.offsets(counts)[:-1],
                "n_tokens": counts,
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **columns,
                    "tokens": arrays.split_bytes(token_ids, counts),
                }
            )
            offset += len(token_ids)

    sorted_df = (
        select_keyed_text(docs)
        .repartitionByRange(*ROW_KEY)
        .sortWithinPartitions(*ROW_KEY)
    )
    encoded_df = sorted_df.mapInArrow(
        tokenize, "doc_id long, place long, n_tokens long, tokens binary"
    )
    materialized_df = materialize_parquet(
        encoded_df.withColumn("slice", F.spark_partition_id()), "zstd"
    )
    offsets_df, total_tokens = compute_slice_offsets(materialized_df, F.col("n_tokens"))
    columns = [
        f"nullif(doc_id, {MAX_DOC_ID}) AS doc_id",
        "slice_start + place AS start",
        "n_tokens",
        "tokens",
    ]
    return offsets_df.selectExpr(*columns), total_tokens
