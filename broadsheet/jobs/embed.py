"""Jobs that generate article embeddings and maintain the embedding table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.functions.models import DEFAULT_MODEL, EmbeddingModel
from broadsheet.functions.vectors import is_nonzero
from broadsheet.jobs.clean import CLEAN_ROW_SCHEMA
from broadsheet.jobs.ingest import read_validated_stream
from broadsheet.operators import embedding
from broadsheet.operators.embedding import BATCH_SIZE
from broadsheet.operators.messages import (
    decode_messages,
    encode_messages,
    get_valid_articles,
)
from broadsheet.operators.ranking import latest_per_key
from broadsheet.sources.logs import open_log
from broadsheet.sources.tables import Table
from broadsheet.streaming.runner import StreamOptions, StreamingQueryGroup


def _decode_article_messages(messages: DataFrame) -> DataFrame:
    """Decode messages into articles. Invalid messages yield a row with no text and the original in ``unreadable``.

    Keeping valid and invalid rows in one stream means the log is read and parsed only once.
    """
    decoded = decode_messages(messages, schemas.CLEAN_PAYLOAD)
    dead_letter = F.when(
        F.col("status") != "valid",
        F.struct(*schemas.MESSAGE, F.col("status").alias("error")),
    )
    return decoded.select("message_id", "article.*", dead_letter.alias("unreadable"))


def _encode_article_messages(articles: DataFrame) -> DataFrame:
    """Encode articles as messages, passing ``unreadable`` messages through with their status as the ``error``."""
    # ``error`` is the only added column excluded from the payload, so it carries both decode and embedding failures.
    encoded = encode_messages(
        articles.withColumn("error", F.struct("error", "unreadable")).drop("unreadable")
    )
    return encoded.select(*schemas.MESSAGE, "error.*").selectExpr(
        *(
            f"IF(unreadable IS NULL, {name}, unreadable.{name}) AS {name}"
            for name in encoded.columns
        )
    )


def embed(
    spark: SparkSession,
    articles: str,
    outgoing: str,
    stream: StreamOptions,
    from_log: bool = False,
    model: str | EmbeddingModel = DEFAULT_MODEL,
    model_batch_size: int = BATCH_SIZE,
    omit_zero_vectors: bool = False,
    whole_content: bool = False,
) -> None:
    """Stream clean articles through an embedding model and publish them with their embeddings.

    ``articles`` is the clean table or, with ``from_log``, the cleaning job's log. Articles that cannot be decoded
    or embedded are written to the outgoing log as dead letters without failing the stream. With
    ``omit_zero_vectors``, all-zero embeddings are replaced with null, as the search table expects.
    Content is truncated to 2,000 code points for the model unless ``whole_content`` is set.
    """
    with StreamingQueryGroup(spark, stream) as streams:
        if from_log:
            clean_articles = _decode_article_messages(
                open_log(spark, articles).read_stream(stream.batch_size)
            )
        else:
            clean_articles = streams.follow(Table(spark, articles, CLEAN_ROW_SCHEMA))
        text = (
            embedding.article_text()
            if whole_content
            else embedding.truncated_article_text()
        )
        embedded = embedding.embed(clean_articles, text, model, model_batch_size)
        if omit_zero_vectors:
            embedded = embedded.withColumn(
                "embedding", F.when(is_nonzero("embedding"), F.col("embedding"))
            )
        messages = (
            _encode_article_messages(embedded)
            if from_log
            else encode_messages(embedded)
        )
        streams.start("log", messages, open_log(spark, outgoing))
        streams.run()


def land_embeddings(
    spark: SparkSession,
    messages: str,
    embedding_table: str,
    quarantine: str,
    stream: StreamOptions,
) -> None:
    """Append every streamed message that has an embedding to the embedding table, without deduplicating."""
    with StreamingQueryGroup(spark, stream) as streams:
        articles = read_validated_stream(
            streams, messages, quarantine, schemas.EMBEDDED_PAYLOAD
        )
        embedded = articles.filter("embedding IS NOT NULL").select(
            *schemas.EMBEDDED_ARTICLE
        )
        streams.start("table", embedded, Table(spark, embedding_table))
        streams.run()


def append_embeddings(spark: SparkSession, messages: str, embedding_table: str) -> None:
    """Append a log of newer messages, including ``cluster_id``, to an embedding table that may lack that column."""
    articles = get_valid_articles(
        decode_messages(open_log(spark, messages).read(), schemas.EMBEDDED_PAYLOAD)
    )
    embedded = articles.filter("embedding IS NOT NULL").select(
        *schemas.EMBEDDED_ARTICLE, "cluster_id"
    )
    Table(spark, embedding_table).append(embedded)


def reembed(
    spark: SparkSession,
    embedding_table: str,
    new_table: str,
    model: str | EmbeddingModel = DEFAULT_MODEL,
    model_batch_size: int = BATCH_SIZE,
) -> None:
    """Re-embed the latest version of every article into a new table, so all vectors share one embedding space.

    Articles that fail to embed are written with a null embedding and an ``error``.
    """
    if new_table.rstrip("/") == embedding_table.rstrip("/"):
        raise ValueError(
            "The new table must not be the old one, which stays in use until the switch."
        )
    schema = {"message_id": "bigint", **schemas.ENRICHED_ARTICLE}
    latest = latest_per_key(
        Table(spark, embedding_table, schema).read(), "id", "message_id"
    )
    Table(spark, new_table).replace(
        embedding.embed(
            latest, embedding.truncated_article_text(), model, model_batch_size
        )
    )
