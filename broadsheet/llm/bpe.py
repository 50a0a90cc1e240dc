"""Byte-level BPE encoding and decoding using lookup tables of distinct words and token pieces.

Exploding to one row per word occurrence would shuffle several times the corpus size. Instead, each block of documents
is dictionary-encoded and stored once, as its distinct words plus a dictionary index per position. Only the distinct
words are shuffled to their word table shard for encoding, and their token ids are shuffled back to the block.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from broadsheet.functions.workers import get_or_load
from broadsheet.llm import arrays
from broadsheet.llm.corpus import matches, unique_column_name, text_or_empty
from broadsheet.llm.vocabularies import byte_alphabet, read_vocabulary
from broadsheet.workspace import materialize, materialize_bucketed

BLOCK_WORDS = 6_000_000
TEXT_BYTES_PER_SHARD = 16 << 20

_MAX_BUCKETS = 100_000
_IDS_PER_ROW = 8
_WORDS_PER_BATCH = 8192
_POSITIONS_PER_BATCH = 1 << 17
_BLOCK_SCHEMA = "block long, doc_ids array<long>, layout binary, requests array<struct<shard: int, words: binary>>"
_REQUESTS_TYPE = pa.list_(pa.struct({"shard": pa.int32(), "words": pa.binary()}))
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ENCODED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "ids": _TOKEN_IDS_TYPE, "ids_sha256": pa.string()}
)


class ByteLevelBpe:
    """A byte-level BPE tokenizer in the ``tokenizers`` JSON format, with no normalizer or prefix space."""

    def __init__(self, path: str | None = None) -> None:
        self.definition = read_vocabulary(path, "byte_bpe_50k.json")
        self.digest = hashlib.sha256(self.definition.encode()).hexdigest()
        config = json.loads(self.definition)
        self.special = [token["content"] for token in config["added_tokens"]]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain_byte_level = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        if (
            not is_plain_byte_level
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
        ):
            raise ValueError(
                "Only plain byte-level tokenizers encode a word alike wherever it stands."
            )
        for token in config["added_tokens"]:
            is_context_sensitive = (
                token["lstrip"] or token["rstrip"] or token["single_word"]
            )
            if (
                is_context_sensitive
                or token["content"][0].isalpha()
                or any(map(str.isspace, token["content"]))
            ):
                raise ValueError(
                    f"The added token {token['content']!r} could reach across words."
                )

    def split(self, text: Column) -> Column:
        """Split text into words, only at boundaries where the tokenizer would also split.

        A word is a run of letters or, failing that, of non-whitespace characters, with an optional leading space.
        Whitespace runs are also words. A character that is unassigned in this JVM's Unicode version may be a letter
        to the tokenizer, so a run of letters never ends just before one.
        """
        whitespace = r"\p{IsWhite_Space}"
        non_whitespace = r"\P{IsWhite_Space}"
        before_special = [rf"{whitespace}++(?=\Q{token}\E)" for token in self.special]
        patterns = [
            r" ?\p{L}++(?!\p{Cn})",
            f" ?{non_whitespace}+",
            *before_special,
            f"{whitespace}+(?!{non_whitespace})",
            f"{whitespace}+",
        ]
        return matches(text, "|".join(patterns))

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each word."""
        tokenizer = get_or_load(("bpe", self.digest), self._load)
        ids = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(words), _WORDS_PER_BATCH):
            batch = (
                words[start : start + _WORDS_PER_BATCH]
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            ids.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(ids)

    def pieces(self) -> pa.Table:
        """Return a lookup table from token ``id`` to ``piece`` bytes."""
        config = json.loads(self.definition)
        alphabet = byte_alphabet()
        id_to_piece = {
            token_id: piece for piece, token_id in config["model"]["vocab"].items()
        }
        id_to_piece |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        pieces = [
            bytes(map(alphabet.get, p)) if set(p) <= alphabet.keys() else p.encode()
            for p in id_to_piece.values()
        ]
        return pa.table(
            {"id": pa.array(list(id_to_piece), pa.int32()), "piece": pieces}
        )

    def _load(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def encode(
    docs: DataFrame,
    bpe: ByteLevelBpe,
    block_words: int = BLOCK_WORDS,
    bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``ids`` and ``ids_sha256`` (checksum of the ids as little-endian uint32).

    The ids match the tokenizer's output for the full text with no tokens added; a special token that appears in the
    text maps to its id. Each distinct word in the corpus is encoded once. The word table has one shard per
    ``bytes_per_shard`` of text, and even the most frequent word is sent to its shard only once per block.

    Null or empty text produces no token ids. Null or duplicate document ids and duplicate rows are preserved. Other
    columns are not read, and an empty corpus returns no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    total_bytes = texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        total_bytes // bytes_per_shard,
    )

    pretokenized = texts.select("doc_id", bpe.split(F.col("text")).alias("words"))
    index_fn = functools.partial(_index_blocks, shards=shards, limit=block_words)
    blocks = pretokenized.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        index_fn, _BLOCK_SCHEMA
    )
    blocks = materialize_bucketed(blocks, "block", min(2 * shards, _MAX_BUCKETS))

    def join_word_table(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return lookup_token_ids(requests, bpe)

    requests = blocks.select("block", F.inline("requests"))
    answers = requests.groupBy("shard").applyInArrow(
        join_word_table, "block long, shard int, ids binary"
    )
    by_block = (
        blocks.drop("requests").groupBy("block").cogroup(answers.groupBy("block"))
    )
    return by_block.applyInArrow(
        _assemble_token_ids, "doc_id long, ids array<int>, ids_sha256 string"
    )


def _index_blocks(
    batches: Iterator[pa.RecordBatch], shards: int, limit: int
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each block of documents into a layout and one lookup request per shard its words hash to."""
    for block in arrays.split_batches(batches, "words", limit):
        words = block["words"].flatten().dictionary_encode()
        distinct_words = words.dictionary.cast(pa.binary())
        shard_ids = np.fromiter(
            map(zlib.crc32, distinct_words.to_numpy(zero_copy_only=False)), np.uint32
        ) % np.uint32(shards)
        order = np.argsort(shard_ids, kind="stable")
        requests = []
        for start, end in itertools.pairwise(
            arrays.offsets(arrays.run_lengths(shard_ids[order]))
        ):
            shard_words = distinct_words.take(order[start:end])
            packed = arrays.pack(
                arrays.lengths(shard_words), arrays.concat_bytes(shard_words)
            )
            requests.append({"shard": int(shard_ids[order[start]]), "words": packed})
        yield pa.record_batch(
            {
                "block": block["row"][:1],
                "doc_ids": pa.ListArray.from_arrays([0, len(block)], block["doc_id"]),
                "layout": [
                    arrays.pack(
                        arrays.lengths(block["words"]),
                        shard_ids,
                        words.indices.to_numpy(),
                    )
                ],
                "requests": pa.array([requests], _REQUESTS_TYPE),
            }
        )


def lookup_token_ids(
    requests: Iterator[pa.RecordBatch], bpe: ByteLevelBpe
) -> Iterator[pa.RecordBatch]:
    """Look up token ids for a shard's requests, encoding unseen words and caching them in its word table.

    Only the table is retained, so a shard's memory usage does not grow with the number of blocks requesting a word.
    """
    cached_words = pa.array([], pa.binary())
    cached_ids = pa.array([], _TOKEN_IDS_TYPE)
    for batch in arrays.split_batches(requests, "words", 4 << 20):
        unpacked_requests = [
            arrays.unpack(packed, np.int64, np.uint8)
            for packed in batch["words"].to_pylist()
        ]
        words = pa.concat_arrays(
            [arrays.split_bytes(data, sizes) for sizes, data in unpacked_requests]
        )
        new_words = pc.unique(words.filter(pc.invert(pc.is_in(words, cached_words))))
        cached_words = pa.concat_arrays([cached_words, new_words])
        cached_ids = pa.concat_arrays([cached_ids, bpe.encode_words(new_words)])
        ids = cached_ids.take(pc.index_in(words, cached_words))
        ids_by_request = (
            ids[a:b]
            for a, b in itertools.pairwise(
                arrays.offsets([len(sizes) for sizes, _ in unpacked_requests])
            )
        )
        packed = [
            arrays.pack(arrays.lengths(word_ids), word_ids.flatten().to_numpy())
            for word_ids in ids_by_request
        ]
        yield pa.record_batch(
            {"block": batch["block"], "shard": batch["shard"], "ids": packed}
        )


def _assemble_token_ids(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Assemble each document's token ids from the block layout and the per-shard lookup results."""
    word_counts, shard_ids, word_indices = arrays.unpack(
        block["layout"][0].as_py(), np.int64, np.uint32, np.int32
    )
    shard_results = (
        arrays.unpack(packed.as_py(), np.int64, np.int32)
        for packed in answers.sort_by("shard")["ids"]
    )
    ids_by_shard = pa.chunked_array(
        [arrays.split_lists(ids, sizes) for sizes, ids in shard_results],
        _TOKEN_IDS_TYPE,
    )
    ids_by_word = ids_by_shard.combine_chunks().take(
        np.argsort(np.argsort(shard_ids, kind="stable"))
    )
    doc_ids = block["doc_ids"][0].values
    word_offsets = arrays.offsets(word_counts)
    batches = []
    for start, end in arrays.split_ranges_by_weight(word_counts, _POSITIONS_PER_BATCH):
        ids_by_position = ids_by_word.take(
            word_indices[word_offsets[start] : word_offsets[end]]
        )
        ids = ids_by_position.flatten().to_numpy()
        token_offsets = ids_by_position.offsets.to_numpy()[
            word_offsets[start : end + 1] - word_offsets[start]
        ]
        digests = [
            hashlib.sha256(ids[a:b].astype("<u4")).hexdigest()
            for a, b in itertools.pairwise(token_offsets)
        ]
        columns = [
            doc_ids[start:end],
            arrays.split_lists(ids, np.diff(token_offsets)),
            digests,
        ]
        batches.append(pa.record_batch(columns, schema=_ENCODED_SCHEMA))
    return pa.Table.from_batches(batches, _ENCODED_SCHEMA)


def decode(
    encoded: DataFrame, bpe: ByteLevelBpe, ids_col: str = "ids", keep_ids: bool = False
) -> DataFrame:
    """Replace a column of token ids with the decoded ``text``, including special tokens.

    The ids are broadcast-joined to the vocabulary-sized lookup table of pieces. This keeps each row's pieces
    contiguous and in order, so they can be concatenated without a shuffle.

    Null and empty lists decode to empty text, null and unknown ids are skipped, and invalid UTF-8 bytes become
    U+FFFD. All rows and other columns are preserved, except that an existing ``text`` column is overwritten.
    """
    temp_text_col = unique_column_name(encoded, "text")
    nested = encoded.withColumn(temp_text_col, F.lit(True)).select(
        F.struct("*").alias("row"), F.col(ids_col).alias("ids")
    )
    nested = (
        nested
        if keep_ids
        else nested.withColumn("row", F.col("row").dropFields(ids_col))
    )
    pieces = _lookup_text_pieces(
        nested,
        F.broadcast(materialize(encoded.sparkSession.createDataFrame(bpe.pieces()))),
    )
    schema = pieces.select("row", F.col("piece").cast("string").alias("text")).schema
    decoded = pieces.mapInArrow(_concatenate, schema).select(
        F.col("row").withField(temp_text_col, F.col("text")).alias("row")
    )
    return (
        decoded.select("row.*")
        .withColumn("text", F.col(temp_text_col))
        .drop(temp_text_col)
    )


def _lookup_text_pieces(nested: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one text ``piece`` per chunk of ``ids``, in order, with ``row`` set only on each row's first chunk.

    Per-row overhead far exceeds the cost of a lookup, so each id in a chunk gets its own column and vocabulary join.
    """
    offsets = range(_IDS_PER_ROW)
    chunk_starts_expr = f"explode(sequence(0, greatest(array_size(ids) - 1, 0), {_IDS_PER_ROW})) AS start"
    chunks = nested.selectExpr("*", chunk_starts_expr).selectExpr(
        "if(start = 0, row, NULL) AS row",
        *(f"get(ids, start + {offset}) AS id_{offset}" for offset in offsets),
    )
    for offset in offsets:
        chunks = chunks.join(
            vocabulary.toDF(f"id_{offset}", f"piece_{offset}"), f"id_{offset}", "left"
        )
    return chunks.select(
        "row",
        F.concat(
            *(F.coalesce(f"piece_{offset}", F.lit(b"")) for offset in offsets)
        ).alias("piece"),
    )


def _concatenate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate pieces into one text per original row. Each non-null ``row`` starts a new text."""

    def decode_batch(rows: pa.Array, byte_strings: list[bytes]) -> pa.RecordBatch:
        texts = pa.array(
            [data.decode(errors="replace") for data in byte_strings], pa.string()
        )
        return pa.record_batch({"row": rows, "text": texts})

    pending_row, pending_bytes = None, bytearray()
    for batch in batches:
        row_starts = np.flatnonzero(batch["row"].is_valid())
        byte_offsets = arrays.offsets(arrays.lengths(batch["piece"]))[row_starts]
        continuation, *row_bytes = (
            part.tobytes()
            for part in np.split(arrays.concat_bytes(batch["piece"]), byte_offsets)
        )
        pending_bytes += continuation
        if row_bytes:
            rows = batch["row"].take(row_starts)
            if pending_row is not None:
                rows, row_bytes = pa.concat_arrays([pending_row, rows]), [
                    pending_bytes,
                    *row_bytes,
                ]
            yield decode_batch(rows[:-1], row_bytes[:-1])
            pending_row = rows[-1:]
            pending_bytes = bytearray(row_bytes[-1])
    if pending_row is not None:
        yield decode_batch(pending_row, [pending_bytes])
