"""Write and read shards of token sequences in training order.

The token stream is split into fixed-length sequences, each assigned a slot by a keyed permutation. Output layout:

- ``shard-NNNNNN.bin``: sequences for consecutive slots as raw little-endian ids, so slot ``s`` is in file
  ``s // sequences_per_shard`` at byte offset ``s % sequences_per_shard * stride``;
- ``documents``: a Parquet table of each document's location in the stream;
- ``manifest.json``: written last to mark the output as complete.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.llm import arrays
from broadsheet.llm.permutation import Permutation
from broadsheet.llm.token_stream import RankedBpe, token_stream
from broadsheet.sources import files
from broadsheet.workspace import eager_shuffle_cleanup

_MANIFEST = "manifest.json"
_SEQUENCES_PER_BATCH = 512


@dataclass(frozen=True)
class Manifest:
    """Metadata needed to locate any slot or token in a shard folder."""

    tokens: int
    sequence_length: int
    sequences_per_shard: int
    seed: int
    dtype: str
    end_id: int
    vocabulary_sha256: str

    @property
    def sequences(self) -> int:
        """The number of sequences, which equals the number of slots."""
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        """The number of shard files; only the last may be partial."""
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> Permutation:
        """The permutation that maps a sequence's index in the stream to its slot."""
        return Permutation(self.sequences, self.seed)

    @classmethod
    def load(cls, folder: str) -> Manifest:
        """Load the manifest from a fully written shard folder."""
        filesystem, path = files.resolve_in_task(folder)
        with filesystem.open_input_stream(f"{path}/{_MANIFEST}") as stream:
            return cls(**json.loads(stream.read()))


def _shard_file(path: str, shard: int) -> str:
    return f"{path}/shard-{shard:06d}.bin"


def write_training_shards(
    docs: DataFrame,
    folder: str,
    bpe: RankedBpe,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    seed: int = 0,
    waves: int = 4,
) -> Manifest:
    """Tokenize a corpus and write it to a new folder, which must be accessible to all executors.

    The output depends on the rows and the seed, not on input partitioning. Each slot range maps to one partition
    and one file, which is committed by rename and is identical across task retries. Shards are written in up to
    ``waves`` waves, keeping only one wave's shuffle data on disk at a time.

    A null or empty text yields only an end-of-text (EOT) token, and a long text spans multiple sequences. Special
    token strings are encoded as ordinary text. The last sequence is padded with EOT tokens. Rows with the same id
    are ordered by text hash, null ids sort last, and duplicate rows are all written. Other columns are ignored. An
    empty corpus produces a manifest and no shards.
    """
    spark = docs.sparkSession
    if min(sequence_length, sequences_per_shard, waves) < 1:
        raise ValueError(
            "The sequence length, shard length and number of waves must be positive."
        )
    if files.exists(spark, folder):
        raise FileExistsError(
            f"{folder} exists already; shards are written to a new folder."
        )
    tokens_df, total_tokens = token_stream(docs, bpe)
    manifest = Manifest(
        total_tokens,
        sequence_length,
        sequences_per_shard,
        seed,
        bpe.dtype.str,
        bpe.end_id,
        bpe.digest,
    )
    tokens_df.drop("tokens").write.parquet(f"{folder}/documents")

    bytes_per_token = bpe.dtype.itemsize
    chunks_df = _split_at_sequence_boundaries(tokens_df, manifest).selectExpr(
        "sequence",
        "offset",
        f"substring(tokens, int(skipped * {bytes_per_token} + 1), length * {bytes_per_token}) AS tokens",
    )
    chunks_df = chunks_df.withColumn("slot", manifest.order.of("sequence")).selectExpr(
        f"int(slot div {sequences_per_shard}) AS shard",
        f"slot % {sequences_per_shard} * {sequence_length} + offset AS target",
        "tokens",
    )
    write_fn = functools.partial(
        _write_shard, folder=files.qualify_path(spark, folder), manifest=manifest
    )
    shards_per_wave = max(
        -(-manifest.shards // waves), spark.sparkContext.defaultParallelism
    )
    tokens_written = 0
    for first_shard in range(0, manifest.shards, shards_per_wave):
        num_shards = min(shards_per_wave, manifest.shards - first_shard)
        wave_df = chunks_df.filter(
            F.col("shard").between(first_shard, first_shard + num_shards - 1)
        ).repartitionById(num_shards, "shard")
        with eager_shuffle_cleanup(spark):
            tokens_written += (
                wave_df.mapInArrow(write_fn, "tokens long")
                .agg(F.sum("tokens"))
                .collect()[0][0]
            )
    if tokens_written != total_tokens:
        raise RuntimeError(
            f"The shards in {folder} hold {tokens_written} of {total_tokens} tokens."
        )
    files.create(
        spark, f"{folder}/{_MANIFEST}", json.dumps(asdict(manifest), indent=1).encode()
    )
    return manifest


def _split_at_sequence_boundaries(
    tokens_df: DataFrame, manifest: Manifest
) -> DataFrame:
    """Split documents into one row per ``sequence``: ``length`` tokens from index ``skipped``, placed at ``offset``."""
    seq_len = manifest.sequence_length
    sequence_expr = f"explode(sequence(start div {seq_len}, (start + n_tokens - 1) div {seq_len})) AS sequence"
    start = f"greatest(start, sequence * {seq_len})"
    end = f"least(start + n_tokens, (sequence + 1) * {seq_len})"
    span_exprs = [
        f"{start} - start AS skipped",
        f"int({start} % {seq_len}) AS offset",
        f"int({end} - {start}) AS length",
    ]
    return tokens_df.selectExpr("*", sequence_expr).selectExpr("*", *span_exprs)


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, manifest: Manifest
) -> Iterator[pa.RecordBatch]:
    """Assemble one shard from its chunks, write the file and yield its token count, excluding padding."""
    buffer, num_tokens = None, 0
    for batch in batches:
        if buffer is None:
            shard = batch["shard"][0].as_py()
            num_sequences = min(
                manifest.sequences_per_shard,
                manifest.sequences - shard * manifest.sequences_per_shard,
            )
            buffer = np.full(
                num_sequences * manifest.sequence_length,
                manifest.end_id,
                manifest.dtype,
            )
        for offset, chunk in zip(batch["target"].to_pylist(), batch["tokens"]):
            token_ids = np.frombuffer(chunk.as_buffer(), manifest.dtype)
            buffer[offset : offset + len(token_ids)] = token_ids
            num_tokens += len(token_ids)
    if buffer is not None:
        with files.written_in_task(_shard_file(folder, shard)) as stream:
            stream.write(buffer.view(np.uint8))
    yield pa.record_batch({"tokens": [num_tokens]})


def _read_shard(
    folder: str, manifest: Manifest, shard: int, skip: int = 0
) -> Iterator[np.ndarray]:
    filesystem, path = files.resolve_in_task(folder)
    with filesystem.open_input_file(_shard_file(path, shard)) as file:
        file.seek(skip * manifest.stride)
        while buffer := file.read(_SEQUENCES_PER_BATCH * manifest.stride):
            yield np.frombuffer(buffer, manifest.dtype).reshape(
                -1, manifest.sequence_length
            )


def iterate_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order. Resuming at ``first_slot`` takes a single seek."""
    manifest = Manifest.load(folder)
    first_shard, skip = divmod(
        min(first_slot, manifest.sequences), manifest.sequences_per_shard
    )
    for shard in range(first_shard, manifest.shards):
        for sequences in _read_shard(
            folder, manifest, shard, skip if shard == first_shard else 0
        ):
            yield from sequences


def read_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards as rows of ``slot``, ``shard``, ``byte_offset``, ``sequence`` (stream index) and ``tokens``."""
    folder = files.qualify_path(spark, folder)
    manifest = Manifest.load(folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            first_slot = shard * manifest.sequences_per_shard
            for sequences in _read_shard(folder, manifest, shard):
                slots = first_slot + np.arange(len(sequences))
                tokens = arrays.split_bytes(
                    sequences.ravel(), np.full(len(slots), manifest.sequence_length)
                )
                yield pa.record_batch(
                    {
                        "slot": slots,
                        "sequence": manifest.order.inverse(slots),
                        "tokens": tokens,
                    }
                )
                first_slot += len(slots)

    shards_df = spark.range(manifest.shards, numPartitions=max(1, manifest.shards))
    sequences_per_shard = manifest.sequences_per_shard
    location_exprs = [
        f"int(slot div {sequences_per_shard}) AS shard",
        f"slot % {sequences_per_shard} * {manifest.stride} AS byte_offset",
    ]
    sequences_df = shards_df.mapInArrow(
        read_shards, "slot long, sequence long, tokens binary"
    )
    return sequences_df.selectExpr("slot", *location_exprs, "sequence", "tokens")


def read_document_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents in each ``sequence``: ``doc_id`` and the ``offset`` and ``length`` of its token span."""
    manifest = Manifest.load(files.qualify_path(spark, folder))
    return _split_at_sequence_boundaries(
        spark.read.parquet(f"{folder}/documents"), manifest
    ).select("sequence", "doc_id", "offset", "length")
