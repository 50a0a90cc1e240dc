"""Tests for streaming and batch article embedding."""

import itertools
import json
import os
from dataclasses import dataclass

import numpy as np
import pytest
import tokenizers
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.functions.models import (
    HashedWords,
    OnnxModel,
    SentenceTransformerModel,
    resolve_model,
)
from broadsheet.jobs import embed
from broadsheet.operators import embedding
from broadsheet.plans import embeddings, search
from broadsheet.sources.logs import ParquetLog
from tests.support import (
    NOW_MS,
    append_parquet_file,
    once,
    records,
    read_table_records,
    l2_normalize,
    values,
    vector,
    write_tables,
)


def build_embedding_text(article):
    description = [article["description"]] if article["description"] else []
    return " ".join([article["title"], *description, article["content"][:2000]])


def test_stream_embeds_similar_texts_as_similar_unit_vectors(spark, data_dir):
    texts = {
        row["id"]: build_embedding_text(row)
        for row in read_table_records(data_dir, "cleaned_articles")
    }
    rows = records(embeddings.embed_stream_job(spark, data_dir))
    assert sorted((row["id"], row["embed_text"]) for row in rows) == sorted(
        texts.items()
    )
    matrix = np.array([row["embedding"] for row in rows])
    assert matrix.shape[1] == 768 and np.allclose(np.linalg.norm(matrix, axis=1), 1)
    word_sets = [set(row["embed_text"].lower().split(" ")) for row in rows]
    cosines = matrix @ matrix.T
    pairs = itertools.combinations(range(len(rows)), 2)
    near_duplicate_cosines = [
        cosines[a, b]
        for a, b in pairs
        if len(word_sets[a] & word_sets[b]) >= 0.9 * len(word_sets[a] | word_sets[b])
    ]
    assert np.mean(near_duplicate_cosines) >= cosines.mean() + 0.5


def test_reembedding_uses_latest_version_regardless_of_batch(spark, data_dir):
    versions = sorted(
        read_table_records(data_dir, "embedded_articles"),
        key=lambda row: row["message_id"],
    )
    latest_by_id = {row["id"]: row for row in versions}
    encode = HashedWords().load()
    rows = records(embeddings.reembed_articles(spark, data_dir))
    assert sorted(row["id"] for row in rows) == sorted(latest_by_id)
    for row in rows:
        article = latest_by_id[row["id"]]
        assert (row["message_id"], row["text_length"]) == (
            article["message_id"],
            len(build_embedding_text(article)),
        )
        assert np.allclose(
            row["embedding"], l2_normalize(encode([build_embedding_text(article)]))[0]
        )


def test_reembedding_rejects_same_input_and_output_path(spark, tmp_path):
    with pytest.raises(ValueError, match="must not be the old one"):
        embed.reembed(spark, str(tmp_path), f"{tmp_path}/")


def test_resolves_models_by_name():
    assert resolve_model("hashed-words-768") == HashedWords()
    assert resolve_model("some/model") == SentenceTransformerModel("some/model")
    assert resolve_model("some/model.onnx") == OnnxModel("some/model.onnx")
    assert HashedWords().load()(["?!"]).any()


def test_failed_articles_are_dead_lettered_and_restart_adds_no_duplicates(
    spark, tmp_path
):
    @dataclass
    class FailingModel:
        name: str = "fussy"

        def load(self):
            def encode(texts):
                assert len(texts) <= 2 and not any(
                    "poison" in text for text in texts
                ), "refused"
                return np.ones((len(texts), 768))

            return encode

    def make_message(message_id, content):
        article = {
            "id": str(message_id),
            "url": "u",
            "title": "",
            "content": content,
            "source": "s",
            "crawlTime": NOW_MS,
        }
        return {
            "message_id": message_id,
            "message_key": str(message_id),
            "payload": json.dumps(article),
        }

    log = ParquetLog(spark, f"{tmp_path}/outgoing")
    for batch in (
        [make_message(n, c) for n, c in enumerate(["fine", "poison", " ", None])],
        [make_message(4, "later")],
    ):
        input_path = append_parquet_file(tmp_path / "incoming", schemas.MESSAGE, batch)
        embed.embed(
            spark,
            input_path,
            log.path,
            once(tmp_path),
            from_log=True,
            model=FailingModel(),
            model_batch_size=2,
        )
    payloads = [
        json.loads(payload)
        for _, payload in values(log.read(), "message_id", "payload")
    ]
    assert [
        (p["id"], p["embedding_model"], round(np.linalg.norm(p["embedding"]), 9))
        for p in payloads
    ] == [
        ("0", "fussy", 1),
        ("2", "fussy", 0),
        ("4", "fussy", 1),
    ]
    failures = values(log.dead_letters(), "message_id", "error")
    assert [(message_id, error.split(":")[0]) for message_id, error in failures] == [
        (1, "AssertionError"),
        (3, "incomplete"),
    ]


def encode_protobuf(*fields):
    """Encode (field number, value) pairs as a protobuf message. Values may be int, str or bytes."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    def encode_field(field_number, value):
        if isinstance(value, int):
            return encode_varint(field_number << 3) + encode_varint(value)
        value = value.encode() if isinstance(value, str) else value
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value

    return b"".join(encode_field(*pair) for pair in fields)


@pytest.fixture(scope="module")
def bilingual_model(tmp_path_factory):
    """Return the path to a synthetic ONNX embedding lookup model in which translations share a vector."""
    word_vectors = {
        "[UNK]": vector(0, 0, 0.1),
        "rain": vector(1),
        "mưa": vector(1),
        "goal": vector(0, 1),
    }
    model_dir = tmp_path_factory.mktemp("model")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({w: n for n, w in enumerate(word_vectors)}, "[UNK]")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(model_dir / "tokenizer.json"))

    def encode_value_info(name, element_type):
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, element_type)))))
        )

    float32, int64 = 1, 7
    weights = np.array(list(word_vectors.values()), "<f4")
    embedding_table = encode_protobuf(
        (1, len(weights)), (1, 768), (2, float32), (8, "table"), (9, weights.tobytes())
    )
    node = encode_protobuf((1, "table"), (1, "input_ids"), (2, "hidden"), (4, "Gather"))
    graph = encode_protobuf(
        (1, node),
        (2, "g"),
        (5, embedding_table),
        (11, encode_value_info("input_ids", int64)),
        (12, encode_value_info("hidden", float32)),
    )
    (model_dir / "model.onnx").write_bytes(
        encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))
    )
    return str(model_dir / "model.onnx")


def test_onnx_model_does_not_truncate_long_texts_and_ignores_padding(bilingual_model):
    encoded = OnnxModel(bilingual_model, window_tokens=4).load()(
        ["rain " * 9 + "goal", "mưa"]
    )
    assert encoded.tolist() == [vector(9, 1), vector(1)]


def test_search_across_languages(spark, bilingual_model, tmp_path):
    input_dir = write_tables(
        tmp_path,
        indexed_articles=[
            {"id": "sport", "title": "late goal"},
            {"id": "weather", "content": "mưa lớn"},
            {"id": "x"},
        ],
        search_requests=[
            {"request_id": n, "query_text": text, "page_size": 1}
            for n, text in enumerate(["rain", ""])
        ],
    )
    hits_df = search.semantic_search_from_text(spark, input_dir, bilingual_model)
    assert values(hits_df, "request_id", "id") == [(0, "weather")]


def test_search_with_word_vectors_table(spark, tmp_path):
    word_vectors = {
        "rain": vector(1),
        "mua": vector(1),
        "goal": vector(0, 1),
        "late": None,
        "lon": vector(0, 9)[:384],
    }
    input_dir = write_tables(
        tmp_path,
        word_vectors=[
            {"token": token, "embedding": vector}
            for token, vector in word_vectors.items()
        ],
        indexed_articles=[
            {"id": "sport", "title": "late goal"},
            {"id": "weather", "content": "Mưa lớn"},
            {"id": "x"},
        ],
        search_requests=[
            {"request_id": n, "query_text": text}
            for n, text in enumerate(["rain", "unheard"])
        ],
    )
    hits_df = search.semantic_search_from_text(spark, input_dir)
    assert values(hits_df, "request_id", "rank", "id", "similarity") == [
        (0, 1, "weather", 1),
        (0, 2, "sport", 0),
    ]


def test_search_matches_last_word_of_long_article(spark, tmp_path):
    # The articles and word vectors are synthetic.
    input_dir = write_tables(
        tmp_path,
        word_vectors=[
            {"token": "rain", "embedding": vector(1)},
            {"token": "goal", "embedding": vector(0, 1)},
        ],
        indexed_articles=[
            {"id": "long", "content": f"{'filler ' * 5000}rain"},
            {"id": "sport", "title": "goal"},
        ],
        search_requests=[{"request_id": 0, "query_text": "rain"}],
    )
    hits_df = search.semantic_search_from_text(spark, input_dir)
    assert values(hits_df, "rank", "id", "similarity") == [
        (1, "long", 1),
        (2, "sport", 0),
    ]


def test_model_loads_once_per_worker_and_wrong_dimension_fails_job(spark, tmp_path):
    @dataclass
    class LoadTrackingModel:
        name: str
        width: int

        def load(self):
            with open(self.name, "a") as log_file:
                print(os.getpid(), file=log_file)
            return lambda texts: np.ones((len(texts), self.width))

    df = spark.range(24, numPartitions=24)
    assert (
        len(
            records(
                embedding.embed(
                    df,
                    F.col("id").cast("string"),
                    LoadTrackingModel(f"{tmp_path}/loads", 768),
                )
            )
        )
        == 24
    )
    worker_pids = (tmp_path / "loads").read_text().split()
    assert len(worker_pids) == len(set(worker_pids))
    with pytest.raises(PythonException, match="768 finite numbers"):
        embedding.embed(
            spark.range(1), F.lit("text"), LoadTrackingModel(f"{tmp_path}/loads", 3)
        ).collect()
