"""Inverted index for keyword search, made up of four tables."""

from __future__ import annotations

import functools
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.text import search_tokens, term_counts
from broadsheet.operators.barriers import with_column_barrier
from broadsheet.operators.joins import broadcast_if_small
from broadsheet.schemas import TEXT_FIELDS, to_ddl
from broadsheet.sources.versions import APPEND, REPLACE, VersionStore
from broadsheet.workspace import materialize, materialize_parquet

# Filter columns are denormalized into the postings so that searches never need to join the articles table.
_SCHEMAS = {
    "postings": {
        "field": "string",
        "term": "string",
        "id": "string",
        "term_count": "bigint",
        "field_length": "bigint",
        "source": "string",
        "category": "string",
    },
    "terms": {"field": "string", "term": "string", "document_count": "bigint"},
    "fields": {
        "field": "string",
        "article_count": "bigint",
        "token_count": "bigint",
        "mean_length": "double",
    },
    "documents": {"id": "string", "digest": "bigint"},
    "replaced": {"id": "string"},
}


def build_term_filter(terms: Collection[str]) -> str:
    """Build a SQL predicate on ``term``. Terms are alphanumeric, so they need no escaping."""
    return "term IN ('" + "', '".join(sorted(terms)) + "')"


@dataclass(frozen=True)
class KeywordIndex:
    """An inverted index over article text fields.

    ``postings`` has one row per field, term and article. ``terms`` holds document frequencies, and ``fields`` holds
    field sizes and mean lengths. ``documents`` holds a digest of each article's indexed columns for change detection.
    """

    postings: DataFrame
    terms: DataFrame
    fields: DataFrame
    documents: DataFrame

    @classmethod
    def of(
        cls, articles: DataFrame, only_terms: Collection[str] | None = None
    ) -> KeywordIndex:
        """Index articles with unique ids for the current run. Text is tokenized once and never shuffled.

        If ``only_terms`` is set, other terms get no postings but still count towards field lengths.
        """
        field_structs = ", ".join(
            f"struct('{name}' AS field, {name} AS text)" for name in TEXT_FIELDS
        )
        fields = articles.selectExpr(
            "id", "source", "category", f"inline(array({field_structs}))"
        ).filter("text IS NOT NULL")
        fields = with_column_barrier(fields, "tokens", search_tokens("text")).filter(
            "size(tokens) > 0"
        )
        indexed_tokens = (
            F.col("tokens")
            if only_terms is None
            else F.expr(f"filter(tokens, term -> {build_term_filter(only_terms)})")
        )
        count_cols = {
            "runs": term_counts("kept"),
            "field_length": F.size("tokens").cast("bigint"),
        }
        fields = fields.withColumn("kept", F.sort_array(indexed_tokens)).withColumns(
            count_cols
        )
        fields = materialize_parquet(fields.drop("text", "tokens", "kept"))
        postings = fields.select("*", F.inline("runs")).select(*_SCHEMAS["postings"])
        field_counts = fields.selectExpr(
            "field", "1L AS article_count", "field_length AS token_count"
        )
        return cls(
            postings,
            _count_documents(postings),
            _compute_field_totals(field_counts),
            _compute_digests(articles),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KeywordIndex:
        """Load a stored index with all incremental updates applied."""
        segments = VersionStore(spark, path).live()
        if not segments:
            raise FileNotFoundError(f"There is no keyword index at {path}")
        fields = _read_segments(spark, segments[-1:], "fields").drop("segment")
        postings, terms = _read_segments(spark, segments, "postings"), _read_segments(
            spark, segments, "terms"
        ).drop("segment")
        documents = _read_segments(spark, segments, "documents")
        if len(segments) > 1:
            tombstones = (
                _read_segments(spark, segments[1:], "replaced")
                .groupBy("id")
                .agg(F.max("segment").alias("last_stale"))
            )
            tombstones = broadcast_if_small(materialize(tombstones))
            postings, documents = (
                df.join(tombstones, "id", "left").filter(
                    "last_stale IS NULL OR segment > last_stale"
                )
                for df in (postings, documents)
            )
            terms = _sum_document_counts(terms)
        return cls(
            postings.select(*_SCHEMAS["postings"]),
            terms,
            fields,
            documents.select(*_SCHEMAS["documents"]),
        )

    def save(self, path: str) -> None:
        """Write the index, replacing any existing one. Saving a loaded index compacts its segments."""
        with VersionStore(self.postings.sparkSession, path).commit(REPLACE) as folder:
            _write_segment(self, folder)


def update_index(path: str, articles: DataFrame) -> None:
    """Upsert articles into a stored index, writing only the changes.

    Appends one segment containing the new postings, tombstones that invalidate older postings for the same ids,
    and document count deltas.
    """
    ids = materialize(articles.select("id"))
    segment = _build_segment(
        KeywordIndex.load(articles.sparkSession, path),
        articles,
        broadcast_if_small(ids),
    )
    with VersionStore(articles.sparkSession, path).commit(APPEND) as folder:
        _write_segment(segment, folder)
        ids.write.parquet(f"{folder}/replaced")


def sync_index(path: str, articles: DataFrame) -> None:
    """Rewrite a stored index as one segment containing exactly ``articles``, purging replaced and deleted entries.

    Only articles whose digest has changed are tokenized.
    """
    stored_index = KeywordIndex.load(articles.sparkSession, path)
    current_digests = materialize(_compute_digests(articles))
    unmatched = (
        stored_index.documents.union(current_digests)
        .groupBy("id", "digest")
        .count()
        .filter("count = 1")
    )
    changed_ids = broadcast_if_small(materialize(unmatched.select("id").distinct()))
    segment = _build_segment(
        stored_index, articles.join(changed_ids, "id", "left_semi"), changed_ids
    )
    postings = stored_index.postings.join(changed_ids, "id", "left_anti").unionByName(
        segment.postings
    )
    KeywordIndex(
        postings,
        _sum_document_counts(stored_index.terms.union(segment.terms)),
        segment.fields,
        current_digests,
    ).save(path)


def _build_segment(
    stored_index: KeywordIndex, articles: DataFrame, stale_ids: DataFrame
) -> KeywordIndex:
    """Build a segment with the postings for ``articles``, document count deltas and updated field totals."""
    new_index = KeywordIndex.of(articles)
    stale_postings = materialize(
        stored_index.postings.join(stale_ids, "id", "left_semi")
    )
    term_decrements = _count_documents(stale_postings).withColumn(
        "document_count", -F.col("document_count")
    )
    field_decrements = (
        stale_postings.select("field", "id", "field_length")
        .distinct()
        .selectExpr("field", "-1L", "-field_length")
    )
    totals = _compute_field_totals(
        stored_index.fields.union(new_index.fields)
        .drop("mean_length")
        .union(field_decrements)
    )
    return KeywordIndex(
        new_index.postings,
        _sum_document_counts(new_index.terms.union(term_decrements)),
        totals,
        new_index.documents,
    )


def _compute_digests(articles: DataFrame) -> DataFrame:
    column_hashes = (F.xxhash64(name) for name in (*TEXT_FIELDS, "source", "category"))
    return articles.select("id", F.xxhash64(*column_hashes).alias("digest"))


def get_changed_terms(before: KeywordIndex, after: KeywordIndex) -> DataFrame:
    """Return the terms whose document count differs between two versions of an index."""
    combined = before.terms.selectExpr(
        "field", "term", "document_count AS earlier", "0L AS later"
    )
    combined = combined.union(
        after.terms.selectExpr("field", "term", "0L", "document_count")
    )
    counts = combined.groupBy("field", "term").agg(
        F.sum("earlier").alias("documents_before"),
        F.sum("later").alias("documents_after"),
    )
    return counts.filter("documents_before != documents_after")


def _write_segment(index: KeywordIndex, folder: str) -> None:
    # Sort by term so that searches can skip data using Parquet statistics. A hot term may span multiple files.
    sorted_postings = index.postings.hint("rebalance", "term").sortWithinPartitions(
        "term", "field"
    )
    sorted_postings.write.parquet(f"{folder}/postings")
    index.terms.write.parquet(f"{folder}/terms")
    index.fields.write.parquet(f"{folder}/fields")
    index.documents.write.parquet(f"{folder}/documents")


def _read_segments(spark: SparkSession, segments: list[str], table: str) -> DataFrame:
    segment_dfs = (
        spark.read.schema(to_ddl(_SCHEMAS[table]))
        .parquet(f"{folder}/{table}")
        .withColumn("segment", F.lit(i))
        for i, folder in enumerate(segments)
    )
    return functools.reduce(DataFrame.union, segment_dfs)


def _count_documents(postings: DataFrame) -> DataFrame:
    return postings.groupBy("field", "term").agg(F.count("*").alias("document_count"))


def _sum_document_counts(terms: DataFrame) -> DataFrame:
    totals = terms.groupBy("field", "term").agg(
        F.sum("document_count").alias("document_count")
    )
    return totals.filter("document_count != 0")


def _compute_field_totals(field_counts: DataFrame) -> DataFrame:
    totals = field_counts.groupBy("field").agg(
        *(F.sum(name).alias(name) for name in ("article_count", "token_count"))
    )
    return totals.filter("article_count > 0").withColumn(
        "mean_length", F.expr("token_count / article_count")
    )
