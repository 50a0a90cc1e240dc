"""Embed text as unit vectors with a pluggable model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.models import (
    DEFAULT_MODEL,
    EmbeddingModel,
    Encoder,
    WordVectors,
    resolve_model,
)
from broadsheet.functions.vectors import from_matrix, normalize_rows
from broadsheet.functions.workers import get_or_load
from broadsheet.schemas import EMBEDDING_DIMENSIONS, WORD_VECTOR
from broadsheet.sources.tables import Table

EMBEDDED_CONTENT_LENGTH = 2000
BATCH_SIZE = 32

_SMOKE_TEST_TEXT = "The river rose overnight."
# A vector is far larger than most texts, so input batches are chunked to bound the output batch size.
_TEXTS_PER_CHUNK = 512


def article_text() -> Column:
    """Concatenate an article's title, optional description and full content."""
    return _prepend_title_and_description(F.col("content"))


def truncated_article_text() -> Column:
    """Like ``article_text``, but with truncated content. This is the input text for the embedding table."""
    return _prepend_title_and_description(
        F.substring("content", 1, EMBEDDED_CONTENT_LENGTH)
    )


def _prepend_title_and_description(content: Column) -> Column:
    return F.concat_ws(" ", "title", F.nullif(F.col("description"), F.lit("")), content)


def open_model(spark: SparkSession, model: EmbeddingModel | str) -> EmbeddingModel:
    """Like ``resolve_model``, but load a path ending in ``.parquet`` as a table of word vectors."""
    if isinstance(model, str) and model.rstrip("/").endswith(".parquet"):
        return WordVectors.of(Table(spark, model, WORD_VECTOR).read())
    return resolve_model(model)


def _encode_and_validate(encode: Encoder, texts: list[str]) -> np.ndarray:
    matrix = np.asarray(encode(texts), dtype=np.float64)
    if (
        matrix.shape != (len(texts), EMBEDDING_DIMENSIONS)
        or not np.isfinite(matrix).all()
    ):
        raise ValueError(
            f"The model did not give {EMBEDDING_DIMENSIONS} finite numbers per text."
        )
    return normalize_rows(matrix)


def _load_encoder(model: EmbeddingModel) -> Encoder:
    """Load and smoke-test the model's encoder."""
    encode = model.load()
    _encode_and_validate(encode, [_SMOKE_TEST_TEXT])
    return encode


def _embed_texts(
    encode: Encoder, texts: list[str | None], batch_size: int
) -> pa.StructArray:
    matrix = np.zeros((len(texts), EMBEDDING_DIMENSIONS))
    errors: list[str | None] = [None] * len(texts)
    non_blank_rows = [
        row for row, text in enumerate(texts) if text and not text.isspace()
    ]
    batches = [
        non_blank_rows[start : start + batch_size]
        for start in range(0, len(non_blank_rows), batch_size)
    ]
    while batches:
        rows = batches.pop()
        try:
            matrix[rows] = _encode_and_validate(encode, [texts[row] for row in rows])
        except MemoryError:
            raise
        except Exception as error:
            if len(rows) > 1:
                batches += [[row] for row in rows]
            else:
                errors[rows[0]] = f"{type(error).__name__}: {error}"
    return pa.StructArray.from_arrays(
        [from_matrix(matrix), pa.array(errors, pa.string())], ["vector", "error"]
    )


def embed(
    df: DataFrame,
    text: Column,
    model: EmbeddingModel | str = DEFAULT_MODEL,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Embed ``text``, setting the ``embedding``, ``embedding_model``, ``embedding_time`` and ``error`` columns.

    Blank text gets the zero vector. A text that fails to encode gets a null embedding and an ``error``, without
    affecting the rest of its batch. The job fails if the model cannot be loaded or does not pass the smoke test.
    """
    model = open_model(df.sparkSession, model)
    cache_key = ("embedding", repr(model))
    chunk_size = max(batch_size, _TEXTS_PER_CHUNK)

    @F.arrow_udf("vector array<double>, error string")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = get_or_load(cache_key, lambda: _load_encoder(model))
        for texts in batches:
            for start in range(0, len(texts), chunk_size):
                yield _embed_texts(
                    encode, texts.slice(start, chunk_size).to_pylist(), batch_size
                )

    utc_now = "convert_timezone(current_timezone(), 'UTC', CAST(current_timestamp() AS timestamp_ntz))"
    columns = {
        "embedding": F.expr("IF(encoded.error IS NULL, encoded.vector, NULL)"),
        "embedding_model": F.lit(model.name),
        "embedding_time": F.expr(f"replace(CAST({utc_now} AS string), ' ', 'T')"),
        "error": F.col("encoded.error"),
    }
    return (
        df.withColumn("encoded", encode_batches.asNondeterministic()(text))
        .withColumns(columns)
        .drop("encoded")
    )


def embed_or_fail(
    df: DataFrame, text: Column, model: EmbeddingModel | str
) -> DataFrame:
    """Like ``embed``, but raise on any encoding error. Use when failed rows cannot be quarantined."""
    failure = F.raise_error(F.concat(F.lit("The model failed on a text: "), "error"))
    checked_embedding = F.when(F.col("error").isNull(), F.col("embedding")).otherwise(
        failure
    )
    return (
        embed(df, text, model).withColumn("embedding", checked_embedding).drop("error")
    )
