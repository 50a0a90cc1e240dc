"""Jobs that maintain the search table and its keyword and vector indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.functions.times import DAY_MS, instant_ms
from broadsheet.operators import documents, keyword_index, vector_index
from broadsheet.operators.keyword_index import KeywordIndex
from broadsheet.operators.messages import (
    decode_messages,
    get_rejected_messages,
    get_valid_articles,
)
from broadsheet.operators.ranking import latest_per_key
from broadsheet.operators.search import (
    FILTER_COLUMNS,
    get_request_vectors,
    get_searchable_vectors,
)
from broadsheet.operators.trends import DEFAULT_RULES, TrendRules, get_trending_topics
from broadsheet.operators.vector_index import TARGET_RECALL, VectorIndex
from broadsheet.sources.logs import open_log
from broadsheet.sources.tables import ProgressMarkers, Table
from broadsheet.sources.upserts import delete_before, upsert
from broadsheet.streaming.runner import StreamOptions, StreamingQueryGroup
from broadsheet.workspace import materialize

RETENTION_DAYS = 30

_INDEXED_FIELDS = {
    name: data_type
    for name, data_type in schemas.EMBEDDED_PAYLOAD.items()
    if name in documents.DOCUMENT
}
_VALIDATED_MESSAGE_SCHEMA = {
    **schemas.MESSAGE,
    "status": "string",
    "article": f"struct<{schemas.to_ddl(_INDEXED_FIELDS)}>",
}


def open_search_table(spark: SparkSession, path: str) -> Table:
    """Open the search table, which holds one document per id and is partitioned by crawl date."""
    return Table(spark, path, documents.DOCUMENT)


def _validate_messages(messages: DataFrame) -> DataFrame:
    """Add a validation ``status``, keeping the ``article`` of valid messages and the key and payload of the rest."""
    decoded = decode_messages(messages, schemas.EMBEDDED_PAYLOAD, required=["id"])
    status = F.when(
        documents.has_invalid_embedding("article.embedding"),
        documents.UNUSABLE_EMBEDDING,
    )
    decoded = decoded.withColumn("status", status.otherwise(F.col("status")))
    is_valid = F.col("status") == "valid"
    article = F.when(
        is_valid, F.struct(*(f"article.{name}" for name in _INDEXED_FIELDS))
    )
    raw_columns = {
        name: F.when(~is_valid, F.col(name)) for name in ("message_key", "payload")
    }
    return decoded.withColumns({**raw_columns, "article": article})


def index(
    spark: SparkSession,
    messages: str,
    search_table: str,
    rejected_table: str,
    stream: StreamOptions,
) -> int:
    """Upsert streamed article messages into the search table by id, and return its document count.

    Messages are parsed once into a staging table next to the checkpoint, which feeds the search and rejected tables.
    After each trigger, only the date partitions that its documents are written to or moved from are rewritten.
    """
    table = open_search_table(spark, search_table)
    table.create()

    def upsert_batch(batch_df: DataFrame, progress_markers: ProgressMarkers) -> None:
        changes = documents.as_documents(get_valid_articles(batch_df))
        upsert(
            table,
            changes,
            ["id"],
            F.col("crawl_time"),
            documents.apply_changes,
            progress_markers,
        )

    with StreamingQueryGroup(spark, stream) as streams:
        staging_table = streams.staging("checked", _VALIDATED_MESSAGE_SCHEMA)
        streams.start(
            "messages",
            _validate_messages(
                open_log(spark, messages).read_stream(stream.batch_size)
            ),
            staging_table,
        )
        streams.start_downstream(
            "rejected",
            get_rejected_messages(staging_table.read_stream()),
            Table(spark, rejected_table),
        )
        streams.run(upkeep=lambda: table.take_in(staging_table, upsert_batch))
    return table.read().count()


def bulk_load(
    spark: SparkSession,
    embedding_table: str,
    search_table: str,
    rejected_table: str,
    output: str | None = None,
) -> None:
    """Upsert the embedding table's latest row per id into the search table, in place or into ``output``."""
    incoming = Table(spark, embedding_table, schemas.EMBEDDED_ARTICLE).read()
    rejected = incoming.filter(documents.has_invalid_embedding()).withColumn(
        "status", F.lit(documents.UNUSABLE_EMBEDDING)
    )
    Table(spark, rejected_table).replace(rejected)
    accepted = documents.as_documents(
        incoming.filter(~documents.has_invalid_embedding())
    )
    table = open_search_table(spark, search_table)
    table.create()
    table.rewrite(
        lambda existing: documents.upsert_documents(existing, accepted),
        output,
        F.col("crawl_time"),
    )


def update_scores(
    spark: SparkSession,
    clustered_table: str,
    search_table: str,
    output: str | None = None,
    rules: TrendRules = DEFAULT_RULES,
) -> DataFrame:
    """Update each trending topic's articles in the search table with its peak score, and return those scores.

    The table is rewritten in place, or into ``output``.
    """
    topics = get_trending_topics(
        Table(spark, clustered_table, schemas.CLUSTERED_ARTICLE).read(), rules
    )
    scores = materialize(topics.select("cluster_id", "trending_score"))
    open_search_table(spark, search_table).rewrite(
        lambda existing: documents.update_column(
            existing, scores, "cluster_id", "trending_score"
        ),
        output,
        F.col("crawl_time"),
    )
    return scores


def build_keyword_index(spark: SparkSession, search_table: str, output: str) -> None:
    """Build and store the inverted index of the search table."""
    KeywordIndex.of(open_search_table(spark, search_table).read(spread=True)).save(
        output
    )


def update_keyword_index(spark: SparkSession, articles: str, stored_index: str) -> None:
    """Update a stored inverted index with the latest version of each article in a table of changes."""
    changes = Table(spark, articles, schemas.RAW_ARTICLE).read()
    changes = changes.select("message_id", "id", *schemas.TEXT_FIELDS, *FILTER_COLUMNS)
    keyword_index.update_index(
        stored_index, latest_per_key(changes, "id", "message_id")
    )


def build_vector_index(
    spark: SparkSession,
    search_table: str,
    output: str,
    recall: float = TARGET_RECALL,
    requests: str | None = None,
) -> None:
    """Build and store the vector index of the search table, tuned to the target nearest-neighbour ``recall``.

    If ``requests`` is given, the index is tuned on that table of representative queries.
    """
    query_vectors = (
        get_request_vectors(Table(spark, requests, schemas.SEARCH_REQUEST).read())
        if requests
        else None
    )
    VectorIndex.build(
        get_searchable_vectors(open_search_table(spark, search_table).read()),
        output,
        recall,
        query_vectors,
    )


def synchronize_indexes(
    spark: SparkSession,
    search_table: str,
    keywords: str | None = None,
    vectors: str | None = None,
) -> None:
    """Synchronize stored indexes with the search table, applying any inserts, updates and deletes."""
    articles = open_search_table(spark, search_table).read()
    if keywords:
        keyword_index.sync_index(keywords, articles)
    if vectors:
        vector_index.synchronize(vectors, get_searchable_vectors(articles))


def upkeep(
    spark: SparkSession,
    embedding_table: str,
    search_table: str,
    rejected_table: str,
    keywords: str,
    vectors: str,
    now: str | None = None,
    retention_days: int = RETENTION_DAYS,
) -> None:
    """Merge the embedding table into the search table, delete expired documents, and synchronize the indexes.

    Each step is idempotent and commits independently, so an interrupted run is recovered by the next one.
    """
    bulk_load(spark, embedding_table, search_table, rejected_table)
    cutoff_ms = instant_ms(now) - retention_days * DAY_MS
    delete_before(
        open_search_table(spark, search_table), F.col("crawl_time"), cutoff_ms
    )
    synchronize_indexes(spark, search_table, keywords, vectors)
