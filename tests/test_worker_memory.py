"""Python worker memory usage must stay bounded regardless of the session's Arrow batch size."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from broadsheet.functions import vectors
from broadsheet.operators import language, vector_index
from broadsheet.operators.embedding import embed
from broadsheet.operators.neighbours import cosine, match, rank_candidates
from broadsheet.session import ARROW_BATCH_ROWS
from broadsheet.sources.tables import Table
from broadsheet.streaming.runner import StreamingQueryGroup
from tests.support import append_parquet_file, once, values

pytestmark = pytest.mark.usefixtures("large_batches")


def create_members_df(spark, start, end):
    vector_expr = "transform(sequence(1, 8), n -> sin(id * n)) AS vector"
    return spark.range(start, end, 1, 1).selectExpr("id AS member", vector_expr)


def test_index_build_and_sync_limit_batch_size(spark, tmp_path, monkeypatch):
    original_pack = vectors.pack.func

    @F.arrow_udf("binary")
    def checked_pack(batch: pa.Array) -> pa.Array:
        if len(batch) > ARROW_BATCH_ROWS:
            raise MemoryError(f"{len(batch)} vectors at once")
        return original_pack(batch)

    monkeypatch.setattr(vectors, "pack", checked_pack)
    vector_index.VectorIndex.build(create_members_df(spark, 0, 1500), str(tmp_path))
    vector_index.synchronize(str(tmp_path), create_members_df(spark, 500, 3000))
    assert vector_index.VectorIndex.load(spark, str(tmp_path)).entries.count() == 2500
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == "10000"


def test_streaming_queries_limit_arrow_batch_size(spark, tmp_path):
    schema = {"id": "bigint"}
    sink = Table(spark, f"{tmp_path}/lengths")
    source = Table(
        spark,
        append_parquet_file(
            tmp_path / "incoming", schema, ({"id": n} for n in range(3000))
        ),
        schema,
    )

    def get_batch_sizes(batches):
        return (pa.record_batch({"length": [len(batch)]}) for batch in batches)

    with StreamingQueryGroup(spark, once(tmp_path)) as streams:
        streams.start(
            "lengths",
            streams.follow(source).mapInArrow(get_batch_sizes, "length bigint"),
            sink,
        )
        streams.run()
    batch_sizes = values(sink.read(), "length")
    assert sum(batch_sizes) == 3000 and max(batch_sizes) <= ARROW_BATCH_ROWS


def test_embedding_udf_splits_oversized_batches(spark, monkeypatch):
    captured_funcs = []
    original_arrow_udf = F.arrow_udf

    def spy_arrow_udf(return_type):
        return lambda func: captured_funcs.append(func) or original_arrow_udf(
            func, return_type
        )

    monkeypatch.setattr(F, "arrow_udf", spy_arrow_udf)
    embed(spark.range(1), F.lit("river"))
    batch_sizes = [
        len(batch) for batch in captured_funcs[0](iter([pa.array(["river"] * 3000)]))
    ]
    assert sum(batch_sizes) == 3000 and max(batch_sizes) <= ARROW_BATCH_ROWS


def test_exact_search_limits_member_batch_size(spark):
    def checked_cosine(batch):
        if len(batch) > ARROW_BATCH_ROWS:
            raise MemoryError(f"{len(batch)} vectors at once")
        return cosine(batch)

    probes_df = create_members_df(spark, 2700, 3000).selectExpr(
        "member AS probe", "vector", "250 AS depth"
    )
    actual = values(
        rank_candidates(
            match(probes_df, create_members_df(spark, 0, 3000), checked_cosine)
        ),
        "probe",
        "rank",
        "member",
    )
    unit_vectors = vectors.normalize_rows(
        vectors.to_matrix(create_members_df(spark, 0, 3000).toArrow()["vector"])
    )
    expected_ids = (
        (-unit_vectors[2700:] @ unit_vectors.T * 1e9)
        .round()
        .argsort(axis=1, kind="stable")[:, :250]
    )
    assert [member for *_, member in actual] == expected_ids.ravel().tolist()


def test_language_profile_training_limits_batch_size(spark, monkeypatch):
    original_count_trigrams = language._count_trigrams

    def checked_count_trigrams(batches):
        for batch in batches:
            if len(batch) > ARROW_BATCH_ROWS:
                raise MemoryError(f"{len(batch)} texts at once")
            yield from original_count_trigrams([batch])

    monkeypatch.setattr(language, "_count_trigrams", checked_count_trigrams)
    training_df = spark.range(0, 3000, 1, 1).selectExpr(
        "'the river rose' AS content", "'en' AS language"
    )
    assert language.train_language_profiles(training_df).languages == ["en"]
