"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from broadsheet.llm import bpe, queries
from broadsheet.llm.vocabularies import read_vocabulary
from tests.llm.support import create_corpus_df, sha256, with_edge_case_rows
from tests.support import records, read_table_records

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85 ᠎ 　'sdé1²_!漢😀\U00031350́",
    "  ",
    "\n\n",
    "'ll",
    "word",
]


@pytest.fixture(scope="module")
def model():
    return bpe.ByteLevelBpe()


@pytest.fixture(scope="module")
def library(model):
    return Tokenizer.from_str(model.definition)


def test_encode_matches_reference_tokenizer(spark, model, library):
    rng = random.Random(0)
    rows = with_edge_case_rows(
        "".join(rng.choices([*FRAGMENTS, "<|endoftext|>", "<|"], k=n % 25))
        for n in range(1500)
    )
    encoded = records(
        bpe.encode(
            create_corpus_df(spark, rows),
            model,
            block_words=700,
            bytes_per_shard=30_000,
        )
    )
    expected = Counter(
        (doc_id, tuple(library.encode(text or "", add_special_tokens=False).ids))
        for doc_id, text in rows
    )
    assert Counter((row["doc_id"], tuple(row["ids"])) for row in encoded) == expected
    assert all(
        row["ids_sha256"] == sha256(np.array(row["ids"], "<u4").tobytes())
        for row in encoded
    )


def test_each_distinct_word_is_encoded_once(spark):
    encoded_word_count = spark.sparkContext.accumulator(0)

    class CountingBpe(bpe.ByteLevelBpe):
        def encode_words(self, words):
            encoded_word_count.add(len(words))
            return super().encode_words(words)

    docs = create_corpus_df(
        spark, [(doc_id, "one two three two.") for doc_id in range(600)]
    )
    assert len(records(bpe.encode(docs, CountingBpe(), block_words=100))) == 600
    assert encoded_word_count.value == 4


def test_decode_matches_reference_tokenizer(spark, model, library):
    rng = random.Random(1)
    id_lists = [
        None,
        [],
        [50256],
        [None, 64, 70_000],
        *(rng.choices(range(400), k=n) for n in (*range(60), 1500)),
    ]
    table = pa.table(
        {
            "row": range(len(id_lists)),
            "ids": pa.array(id_lists, pa.list_(pa.int32())),
            "text": ["old"] * 65,
        }
    )
    decoded_df = bpe.decode(spark.createDataFrame(table), model)
    assert decoded_df.columns == ["row", "text"]
    expected = [
        library.decode(
            [n for n in ids or [] if n is not None], skip_special_tokens=False
        )
        for ids in id_lists
    ]
    assert sorted(map(tuple, decoded_df.collect())) == list(enumerate(expected))


def test_corpus_round_trip(spark, data_dir, library):
    result = {
        row["doc_id"]: row for row in records(queries.bpe_round_trip(spark, data_dir))
    }
    for document in read_table_records(data_dir, "documents"):
        ids, row = library.encode(document["text"]).ids, result.pop(document["doc_id"])
        expected = (
            len(ids),
            sha256(np.array(ids, "<u4").tobytes()),
            sha256(document["text"]),
        )
        assert (row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) == expected
    assert not result


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_round_trip_handles_empty_corpus_and_text(spark, rows):
    expected = [(doc_id, 0, sha256(""), sha256("")) for doc_id, _ in rows]
    assert (
        sorted(map(tuple, queries.round_trip(create_corpus_df(spark, rows)).collect()))
        == expected
    )


def test_rejects_non_byte_level_tokenizer(tmp_path):
    (tmp_path / "other.json").write_text(
        read_vocabulary(None, "word_bpe_49k.json"), encoding="utf-8"
    )
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteLevelBpe(str(tmp_path / "other.json"))
