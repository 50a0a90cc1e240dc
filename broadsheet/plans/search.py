"""Queries that index the search table and process search requests in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.models import EmbeddingModel
from broadsheet.jobs import index
from broadsheet.operators import search
from broadsheet.operators.embedding import article_text, embed_or_fail, open_model
from broadsheet.operators.front_page import (
    ARTICLES_PER_TOPIC,
    get_latest_articles_per_topic,
)
from broadsheet.operators.keyword_index import KeywordIndex, get_changed_terms
from broadsheet.operators.vector_index import VectorIndex
from broadsheet.plans.common import AS_OF
from broadsheet.sources.catalog import load, get_table_path
from broadsheet.workspace import materialize, allocate_scratch_dir


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "search_requests")


def _load_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "indexed_articles", spread=True)


def _load_paged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.with_paging(
        _load_requests(spark, data_dir),
        load(spark, data_dir, "indexed_articles").count(),
    )


def _run_keyword_search(spark: SparkSession, data_dir: str, fuzzy: bool) -> DataFrame:
    paged_requests = _load_paged_requests(spark, data_dir)
    articles = _load_articles(spark, data_dir)
    keyword_index = (
        KeywordIndex.of(articles)
        if fuzzy
        else search.build_exact_search_index(paged_requests, articles)
    )
    return search.filter_to_requested_page(
        search.rank_by_keywords(paged_requests, keyword_index, fuzzy), paged_requests
    )


def _run_vector_search(paged_requests: DataFrame, articles: DataFrame) -> DataFrame:
    return search.filter_to_requested_page(
        search.rank_by_vector(paged_requests, articles), paged_requests
    ).withColumnRenamed("score", "similarity")


def _prepare_keyword_index(spark: SparkSession, data_dir: str) -> str:
    index_path = allocate_scratch_dir(spark, "keyword-index")
    index.build_keyword_index(
        spark, get_table_path(data_dir, "indexed_articles"), index_path
    )
    return index_path


def build_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the search table's inverted index, returning each posting with its term's document frequency."""
    keyword_index = KeywordIndex.load(spark, _prepare_keyword_index(spark, data_dir))
    return keyword_index.postings.drop(*search.FILTER_COLUMNS).join(
        keyword_index.terms, ["field", "term"]
    )


def update_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly embedded articles into the stored index and return the terms whose document frequency changed."""
    index_path = _prepare_keyword_index(spark, data_dir)
    previous_index = KeywordIndex.load(spark, index_path)
    index.update_keyword_index(
        spark, get_table_path(data_dir, "embedded_articles"), index_path
    )
    return get_changed_terms(previous_index, KeywordIndex.load(spark, index_path))


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's page of hits, ranked by BM25 over title, description and content."""
    return _run_keyword_search(spark, data_dir, fuzzy=False)


def keyword_search_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's page of hits, ranked by BM25 with fuzzy matching to tolerate typos."""
    return _run_keyword_search(spark, data_dir, fuzzy=True)


def search_result_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keyword hits and result pages for each request."""
    requests = _load_requests(spark, data_dir)
    return search.count_results(
        requests,
        search.build_exact_search_index(requests, _load_articles(spark, data_dir)),
    )


def fuzzy_term_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each query term to its fuzzy matches in the index."""
    return search.expand_terms(
        _load_requests(spark, data_dir),
        KeywordIndex.of(_load_articles(spark, data_dir)),
    )


def search_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword hit's title and content fragments with matching terms highlighted."""
    highlighted = search.highlight(
        keyword_search(spark, data_dir),
        _load_requests(spark, data_dir),
        _load_articles(spark, data_dir),
    )
    return highlighted.select(
        "request_id", "id", "highlight_title", "content_fragments"
    )


def semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's page of hits, ranked by exact cosine similarity between query and article embeddings."""
    return _run_vector_search(
        _load_paged_requests(spark, data_dir), load(spark, data_dir, "indexed_articles")
    )


def semantic_search_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's first page of approximate hits, using a stored vector index to skip most articles."""
    index_path = allocate_scratch_dir(spark, "vector-index")
    sample_requests_path = get_table_path(data_dir, "search_requests")
    index.build_vector_index(
        spark,
        get_table_path(data_dir, "indexed_articles"),
        index_path,
        requests=sample_requests_path,
    )
    ranking = search.rank_by_vector(
        search.with_first_page(_load_requests(spark, data_dir)),
        VectorIndex.load(spark, index_path),
    )
    return ranking.selectExpr("request_id", "id", "rank", "score AS similarity")


def semantic_search_from_text(
    spark: SparkSession, data_dir: str, model: str | EmbeddingModel | None = None
) -> DataFrame:
    """Embed query and article text with the same pretrained model and return each request's page of hits.

    The model defaults to the multilingual ``word_vectors`` table. Texts with no in-vocabulary words are excluded.
    A model error on any text fails the query.
    """
    model = open_model(spark, model or get_table_path(data_dir, "word_vectors"))
    requests = materialize(
        embed_or_fail(_load_paged_requests(spark, data_dir), F.col("query_text"), model)
    )
    return _run_vector_search(
        requests, embed_or_fail(_load_articles(spark, data_dir), article_text(), model)
    )


def search_index_upkeep_job(
    spark: SparkSession, data_dir: str, now: str = AS_OF
) -> DataFrame:
    """Upsert new articles, expire old ones and return keyword and vector search results from the stored indexes."""
    scratch_dir = allocate_scratch_dir(spark, "upkeep")
    search_path, keyword_index_path, vector_index_path = (
        f"{scratch_dir}/{name}" for name in ("search", "keywords", "vectors")
    )
    index.open_search_table(spark, search_path).replace(
        load(spark, data_dir, "indexed_articles")
    )
    index.build_keyword_index(spark, search_path, keyword_index_path)
    index.build_vector_index(
        spark,
        search_path,
        vector_index_path,
        requests=get_table_path(data_dir, "search_requests"),
    )
    index.upkeep(
        spark,
        get_table_path(data_dir, "embedded_articles"),
        search_path,
        f"{scratch_dir}/rejected",
        keyword_index_path,
        vector_index_path,
        now,
    )

    requests = _load_requests(spark, data_dir)
    paged_requests = search.with_paging(
        requests, index.open_search_table(spark, search_path).read().count()
    )
    rankings = {
        "keyword": search.filter_to_requested_page(
            search.rank_by_keywords(
                paged_requests, KeywordIndex.load(spark, keyword_index_path)
            ),
            paged_requests,
        ),
        "vector": search.rank_by_vector(
            search.with_first_page(requests), VectorIndex.load(spark, vector_index_path)
        ),
    }
    keyword_results, vector_results = (
        ranking.select("request_id", F.lit(mode).alias("mode"), "rank", "id", "score")
        for mode, ranking in rankings.items()
    )
    return keyword_results.union(vector_results)


def hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse the fuzzy keyword and vector rankings and return each request's first page of hits."""
    requests = search.with_first_page(_load_requests(spark, data_dir))
    keyword_index = KeywordIndex.of(_load_articles(spark, data_dir))
    return search.rank_hybrid(
        requests, keyword_index, load(spark, data_dir, "indexed_articles")
    )


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return article counts for the source and category facets, plus the total for the search table."""
    return search.compute_facets(load(spark, data_dir, "indexed_articles"))


def articles_by_topic(
    spark: SparkSession, data_dir: str, limit: int = ARTICLES_PER_TOPIC
) -> DataFrame:
    """Return the latest articles for each topic in the search table, including non-trending topics."""
    latest_articles = get_latest_articles_per_topic(
        load(spark, data_dir, "indexed_articles"), limit
    )
    return latest_articles.select(
        "cluster_id", "rank", "id", "title", "source", "publish_time"
    )
