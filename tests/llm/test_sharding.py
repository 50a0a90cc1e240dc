"""Tests for index permutation, row sharding and token sharding."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from broadsheet.llm import queries
from broadsheet.llm.permutation import Permutation
from broadsheet.llm.sharding import assign_shards, write_shards
from broadsheet.llm.token_shards import (
    iterate_sequences,
    read_document_spans,
    read_sequences,
    write_training_shards,
)
from broadsheet.llm.token_stream import SPLIT_PATTERN, RankedBpe
from tests.llm.support import (
    create_corpus_df,
    pairs,
    check_passthrough_and_collect,
    generate_text,
    sha256,
    with_edge_case_rows,
    write_corpus,
)
from tests.support import records, read_table_records, values


@pytest.fixture(scope="module")
def bpe():
    return RankedBpe()


@pytest.fixture(scope="module")
def encode(bpe):
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=bpe.ranks(), special_tokens={}
    )
    return lambda text: [*reference_encoding.encode_ordinary(text or ""), bpe.end_id]


@settings(deadline=None, database=None)
@given(st.integers(0, 1100), st.integers())
def test_permutation_is_bijective(size, seed):
    permutation = Permutation(size, seed)
    permuted = permutation.forward(np.arange(size))
    assert sorted(permuted) == list(permutation.inverse(permuted)) == list(range(size))


def test_permutation_shuffles_and_validates_bounds():
    indices = np.arange(5000)
    correlations = np.corrcoef(
        [indices, *(Permutation(5000, seed).forward(indices) for seed in (0, 1))]
    )
    assert abs(correlations[0, 1:]).max() < 0.06
    large_permutation = Permutation(2**63 - 1)
    assert list(
        large_permutation.inverse(large_permutation.forward([0, 2**63 - 2]))
    ) == [0, 2**63 - 2]
    for invalid_index in (-1, 5):
        with pytest.raises(ValueError, match="permuted"):
            Permutation(5).forward([invalid_index])


def test_shards_are_balanced_contiguous_and_independent_of_partitioning(spark):
    rows = with_edge_case_rows(["copy"] * 300)
    assigned = check_passthrough_and_collect(
        assign_shards(create_corpus_df(spark, rows), 7), "shard", "slot"
    )
    assert pairs(assigned) == Counter(rows)
    assert sorted(row["slot"] * 7 + row["shard"] for row in assigned) == list(
        range(len(rows))
    )
    reassigned = records(
        assign_shards(create_corpus_df(spark, rows[::-1]).repartition(5), 7)
    )
    assert sorted(map(repr, reassigned)) == sorted(map(repr, assigned))
    assert assign_shards(create_corpus_df(spark, []), 7).collect() == []


def test_shards_are_written_in_permutation_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(100).toDF("doc_id"), 3, seed=9), str(tmp_path / "out")
    )
    for shard in range(3):
        written_ids = pq.read_table(tmp_path / "out" / f"shard={shard}")[
            "doc_id"
        ].to_pylist()
        assert written_ids == list(Permutation(100, 9).inverse(range(shard, 100, 3)))


def test_assignment_report(spark, tmp_path):
    report_df = queries.shard_assignments(
        spark, write_corpus(tmp_path, [(1, None), (2, "123456789"), (3, "é")])
    )
    assert values(report_df, "size", "text_crc32") == [
        (16, 0),
        (18, 235179326),
        (25, 0xCBF43926),
    ]
    assert values(report_df, "shard", "slot", "law", "grown_shard") == [
        (n, 0, "rows", None) for n in range(3)
    ]


def test_batch_encoding_matches_tiktoken(bpe, encode):
    rng = random.Random(0)
    fragments = [
        *"   \n\t\x85  'sdéà1!漢😀",
        "word",
        "<|",
        "|>",
        "<| |>",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 20)) for n in range(3000)]
    for batch in (texts, [""], ["a"], []):
        ids, counts = bpe.encode(pa.array(batch, pa.string()))
        assert list(ids) == [token_id for text in batch for token_id in encode(text)]
        assert list(counts) == [len(encode(text)) for text in batch]


def test_token_shards_round_trip_and_resume(spark, tmp_path, bpe, encode):
    rows = with_edge_case_rows(generate_text(n, 3 * n) for n in range(60))
    output_dir = str(tmp_path / "a")
    manifest = write_training_shards(
        create_corpus_df(spark, rows),
        output_dir,
        bpe,
        sequence_length=100,
        sequences_per_shard=150,
    )
    sizes = [path.stat().st_size for path in sorted((tmp_path / "a").glob("*.bin"))]
    assert len(sizes) == manifest.shards > 4 and set(sizes[:-1]) == {150 * 200}

    sequences = np.array(list(iterate_sequences(output_dir)))
    stream = sequences[manifest.order.forward(range(len(sequences)))].ravel()
    assert set(stream[manifest.tokens - 1 :]) == {bpe.end_id}
    documents = np.split(
        stream[: manifest.tokens],
        np.flatnonzero(stream[: manifest.tokens - 1] == bpe.end_id) + 1,
    )
    assert Counter(map(tuple, documents)) == Counter(
        tuple(encode(text)) for _, text in rows
    )
    for slot in (1, 150, 377, len(sequences), len(sequences) + 500):
        assert [list(ids) for ids in iterate_sequences(output_dir, slot)] == sequences[
            slot:
        ].tolist()

    spans = values(
        read_document_spans(spark, output_dir).filter("doc_id = 69"),
        "sequence",
        "offset",
        "length",
    )
    assert [
        token_id
        for seq_index, offset, length in spans
        for token_id in stream[100 * seq_index + offset :][:length]
    ] == encode(generate_text(59, 177))

    write_training_shards(
        create_corpus_df(spark, rows[::-1]).repartition(3),
        str(tmp_path / "b"),
        bpe,
        100,
        150,
        waves=1,
    )
    assert np.array_equal(list(iterate_sequences(str(tmp_path / "b"))), sequences)
    with pytest.raises(FileExistsError):
        write_training_shards(create_corpus_df(spark, rows), output_dir, bpe)


def test_empty_corpus_has_no_token_shards(spark, tmp_path, bpe):
    output_dir = str(tmp_path / "out")
    assert (
        write_training_shards(create_corpus_df(spark, []), output_dir, bpe).shards == 0
    )
    assert (
        list(iterate_sequences(output_dir))
        == read_sequences(spark, output_dir).collect()
        == []
    )
    assert read_document_spans(spark, output_dir).collect() == []


def test_corpus_sequences_match_reference(spark, data_dir, bpe, encode):
    documents = sorted(
        (row["doc_id"], encode(row["text"]))
        for row in read_table_records(data_dir, "documents")
    )
    stream = np.array(
        [*(token_id for _, ids in documents for token_id in ids), *[bpe.end_id] * 2048],
        "<u2",
    )
    token_doc_ids = [doc_id for doc_id, ids in documents for _ in ids]
    result = records(queries.training_sequences(spark, data_dir))
    assert sorted(row["slot"] for row in result) == list(
        range(-(-len(token_doc_ids) // 2048))
    )
    for row in result:
        token_slice = slice(2048 * row["sequence"], 2048 * (row["sequence"] + 1))
        assert row["tokens_sha256"] == sha256(stream[token_slice].tobytes())
        assert (row["n_tokens"], row["doc_ids"]) == (
            len(token_doc_ids[token_slice]),
            sorted(set(token_doc_ids[token_slice])),
        )
