"""Keyword, vector and hybrid search over a table of requests (``schemas.SEARCH_REQUEST``).

The ranking functions take requests with a ``depth``, the number of hits to fetch, and return ``request_id``, ``rank``,
``id`` and ``score``. ``with_paging`` and ``filter_to_requested_page`` translate between pages and depths.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions import highlights, spelling, vectors
from broadsheet.functions.text import search_tokens
from broadsheet.operators import neighbours
from broadsheet.operators.barriers import with_column_barrier
from broadsheet.operators.joins import broadcast_if_small
from broadsheet.operators.keyword_index import KeywordIndex, build_term_filter
from broadsheet.operators.ranking import rounded_score_desc, top_to_depth
from broadsheet.operators.vector_index import VectorIndex
from broadsheet.session import get_shuffle_partitions
from broadsheet.workspace import materialize

PAGE_SIZE = 20
MAX_PAGE_SIZE = 100
FIELD_WEIGHTS = {"title": 3, "description": 2, "content": 1}
BM25_K1 = 1.2
BM25_B = 0.75
RRF_K = 60
FILTER_COLUMNS = ("source", "category")

_MAX_PUSHDOWN_TERMS = 2_000
_SHARDS_PER_TASK = 8


def page_size() -> Column:
    """Return a request's page size, with the default and the cap applied."""
    return F.least(F.coalesce("page_size", F.lit(PAGE_SIZE)), F.lit(MAX_PAGE_SIZE))


def with_paging(requests: DataFrame, article_count: int = 2**63 - 1) -> DataFrame:
    """Add each page's offset (``skipped``) and last rank (``depth``), dropping requests for invalid pages.

    A page that starts beyond the article count is dropped here, before any ranking is done for it.
    """
    offset = F.coalesce(F.col("page_number").cast("bigint"), F.lit(0)) * page_size()
    paged = requests.withColumns({"skipped": offset, "depth": offset + page_size()})
    return paged.filter(
        (page_size() >= 1) & F.col("skipped").between(0, article_count - 1)
    )


def with_first_page(requests: DataFrame) -> DataFrame:
    """Apply ``with_paging`` for the first page, ignoring the requested page number."""
    return with_paging(requests.withColumn("page_number", F.lit(0)))


def filter_to_requested_page(
    ranking: DataFrame, paged_requests: DataFrame
) -> DataFrame:
    """Drop the hits that belong to earlier pages."""
    hits_with_offset = ranking.join(
        paged_requests.select("request_id", "skipped"), "request_id"
    )
    return hits_with_offset.filter("rank > skipped").drop("skipped")


def tokenize_queries(requests: DataFrame) -> DataFrame:
    """Explode each request into one row per distinct ``token`` in its query text."""
    return requests.withColumn(
        "token", F.explode(F.array_distinct(search_tokens("query_text")))
    )


def find_similar_terms(tokens: DataFrame, terms: DataFrame) -> DataFrame:
    """Find every ``term`` within the allowed ``edits`` of each ``token`` by joining on their deletion keys."""
    tokens = tokens.select("token").distinct()
    token_keys = spelling.with_deletion_keys(
        tokens, "token", spelling.allowed_edits(F.length("token"))
    )
    terms = (
        terms.select("term")
        .distinct()
        .repartition(get_shuffle_partitions(terms.sparkSession))
    )
    # A term shorter than the token needs that many fewer deletions, so the edit limit for its own length is enough.
    term_keys = spelling.with_deletion_keys(
        terms, "term", spelling.allowed_edits(F.length("term"))
    )
    candidates = (
        term_keys.join(broadcast_if_small(materialize(token_keys)), "key")
        .select("token", "term")
        .distinct()
    )
    distances = with_column_barrier(
        candidates, "edits", spelling.edit_distance("token", "term")
    )
    return distances.filter(F.col("edits") <= spelling.allowed_edits(F.length("token")))


def _collect_pushdown_terms(df: DataFrame, column: str) -> set[str] | None:
    """Collect a column's values, or return None if there are too many for predicate pushdown."""
    rows = df.select(column).take(_MAX_PUSHDOWN_TERMS + 1)
    return {row[0] for row in rows} if len(rows) <= _MAX_PUSHDOWN_TERMS else None


def _filter_index(index: KeywordIndex, query_terms: DataFrame) -> KeywordIndex:
    """Restrict the index to ``query_terms``. A short list of terms is pushed down to the Parquet scan."""
    terms = _collect_pushdown_terms(query_terms, "term")
    if terms is not None:
        postings, counts = (
            df.filter(build_term_filter(terms)) for df in (index.postings, index.terms)
        )
    else:
        term_lookup = broadcast_if_small(query_terms.select("term"))
        postings, counts = (
            df.join(term_lookup, "term", "left_semi")
            for df in (index.postings, index.terms)
        )
    return dataclasses.replace(index, postings=postings, terms=counts)


def build_exact_search_index(requests: DataFrame, articles: DataFrame) -> KeywordIndex:
    """Build an index for one batch of non-fuzzy searches, which only needs postings for the query tokens."""
    return KeywordIndex.of(
        articles, _collect_pushdown_terms(tokenize_queries(requests), "token")
    )


def expand_terms(requests: DataFrame, index: KeywordIndex) -> DataFrame:
    """Return each query token's fuzzy expansions, with their document frequency across all fields."""
    expansions = materialize(
        find_similar_terms(tokenize_queries(requests), index.terms)
    )
    counts = (
        _filter_index(index, expansions)
        .postings.groupBy("term")
        .agg(F.count_distinct("id").alias("document_count"))
    )
    return expansions.join(counts, "term").select(
        "token", "term", "edits", "document_count"
    )


def _resolve_query_terms(
    requests: DataFrame, index: KeywordIndex, fuzzy: bool
) -> DataFrame:
    """Return one row per request, token and matching ``term``, with their similarity from 0 to 1 as ``closeness``."""
    filters = [
        F.nullif(F.col(name), F.lit("")).alias(f"only_{name}")
        for name in FILTER_COLUMNS
    ]
    tokens = tokenize_queries(requests).select("request_id", "depth", "token", *filters)
    if not fuzzy:
        return tokens.withColumns({"term": F.col("token"), "closeness": F.lit(1.0)})
    closeness = F.expr("1 - edits / least(length(token), length(term))")
    return materialize(
        tokens.join(find_similar_terms(tokens, index.terms), "token").withColumn(
            "closeness", closeness
        )
    )


def _with_weights(query_terms: DataFrame, index: KeywordIndex) -> DataFrame:
    """Return a row per query term and field containing it, with the article-independent BM25 factor as ``weight``."""
    term_stats = query_terms.join(index.terms, "term").join(index.fields, "field")
    idf = F.expr(
        "ln(1 + (article_count - document_count + 0.5D) / (document_count + 0.5D))"
    )
    return term_stats.select(
        *query_terms.columns,
        "field",
        "mean_length",
        (F.col("closeness") * idf).alias("weight"),
    )


def score_keyword_hits(
    requests: DataFrame, index: KeywordIndex, fuzzy: bool = False
) -> DataFrame:
    """Return every article that matches a request, with the BM25 ``score`` of its best weighted field.

    Postings are shuffled once, into shards by article id, before the join with the requests. All scoring then stays
    within a shard, so neither a common term nor a broad request causes skew.
    """
    query_terms = _resolve_query_terms(requests, index, fuzzy)
    index = _filter_index(index, query_terms)
    num_partitions = get_shuffle_partitions(requests.sparkSession)
    shard = F.pmod(F.xxhash64("id"), F.lit(num_partitions * _SHARDS_PER_TASK))
    postings = index.postings.withColumn("shard", shard).repartition(
        num_partitions, "shard"
    )
    matches = postings.join(
        broadcast_if_small(materialize(_with_weights(query_terms, index))),
        ["field", "term"],
    )
    matches = matches.filter(
        " AND ".join(
            f"(only_{name} IS NULL OR only_{name} = {name})" for name in FILTER_COLUMNS
        )
    )
    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * F.col("field_length") / F.col("mean_length")
    )
    term_score = (
        F.col("weight")
        * (BM25_K1 + 1)
        * F.col("term_count")
        / (F.col("term_count") + length_norm)
    )
    hit_keys = ["shard", "request_id", "depth", "id"]
    term_scores = matches.withColumn("gain", term_score)
    if fuzzy:
        term_scores = term_scores.groupBy(*hit_keys, "field", "token").agg(
            F.max("gain").alias("gain")
        )
    field_scores = [
        f"{weight} * sum(IF(field = '{name}', gain, 0))"
        for name, weight in FIELD_WEIGHTS.items()
    ]
    return term_scores.groupBy(*hit_keys).agg(
        F.expr(f"greatest({', '.join(field_scores)}) AS score")
    )


def rank_by_keywords(
    requests: DataFrame, index: KeywordIndex, fuzzy: bool = False
) -> DataFrame:
    """Rank articles by BM25 (Robertson and Zaragoza 2009), with typo tolerance if ``fuzzy``."""
    order_by = [rounded_score_desc("score"), "id"]
    shard_rank = F.row_number().over(
        Window.partitionBy("shard", "request_id").orderBy(*order_by)
    )
    hits = (
        score_keyword_hits(requests, index, fuzzy)
        .withColumn("place", shard_rank)
        .filter("place <= depth")
    )
    return top_to_depth(hits, "request_id", order_by, _get_max_depth(requests)).select(
        "request_id", "rank", "id", "score"
    )


def _get_max_depth(requests: DataFrame) -> int:
    return requests.agg(F.max("depth")).first()[0] or 0


def count_results(requests: DataFrame, index: KeywordIndex) -> DataFrame:
    """Count each request's keyword hits (``total``) and result pages (``total_pages``)."""
    totals = (
        score_keyword_hits(requests.withColumn("depth", F.lit(0)), index)
        .groupBy("request_id")
        .count()
    )
    counts = requests.select("request_id", page_size().alias("page_size")).join(
        totals, "request_id", "left"
    )
    counts = counts.selectExpr("request_id", "coalesce(count, 0) AS total", "page_size")
    return counts.withColumn(
        "total_pages",
        F.expr("IF(page_size >= 1, (total + page_size - 1) DIV page_size, NULL)"),
    )


def highlight(hits: DataFrame, requests: DataFrame, articles: DataFrame) -> DataFrame:
    """Join each hit to its article, adding a title and content fragments with the query tokens highlighted."""
    tokens = requests.select(
        "request_id", F.array_distinct(search_tokens("query_text")).alias("tokens")
    )
    hit_articles = articles.join(broadcast_if_small(materialize(hits)), "id")
    return hit_articles.join(tokens, "request_id").select(
        *hits.columns,
        *(name for name in articles.columns if name != "id"),
        highlights.highlighted("title", "tokens").alias("highlight_title"),
        highlights.highlighted_fragments("content", "tokens").alias(
            "content_fragments"
        ),
    )


def get_searchable_vectors(articles: DataFrame) -> DataFrame:
    """Return the articles with a valid embedding as members of a nearest-neighbour join."""
    return articles.filter(vectors.is_valid_vector("embedding")).selectExpr(
        "id AS member", "embedding AS vector"
    )


def get_request_vectors(requests: DataFrame) -> DataFrame:
    """Return the requests with a valid embedding as probes of a nearest-neighbour join."""
    valid = requests.filter(vectors.is_valid_vector("embedding"))
    return valid.selectExpr(
        "request_id AS probe",
        "embedding AS vector",
        *{"depth"}.intersection(requests.columns),
    )


def rank_by_vector(requests: DataFrame, corpus: DataFrame | VectorIndex) -> DataFrame:
    """Rank by cosine similarity: exactly over a table of articles, or approximately from an index."""
    probes = get_request_vectors(requests)
    if isinstance(corpus, VectorIndex):
        candidates = corpus.match(probes)
    else:
        candidates = neighbours.match(probes, get_searchable_vectors(corpus))
    return neighbours.rank_candidates(
        candidates, deepest=_get_max_depth(requests)
    ).toDF("request_id", "rank", "id", "score")


def rank_hybrid(
    requests: DataFrame, index: KeywordIndex, corpus: DataFrame | VectorIndex
) -> DataFrame:
    """Apply reciprocal rank fusion (Cormack et al. 2009) to unfiltered fuzzy and vector rankings at twice the depth."""
    null_filters = dict.fromkeys(FILTER_COLUMNS, F.lit(None).cast("string"))
    expanded = requests.withColumns({"depth": 2 * F.col("depth"), **null_filters})
    keyword_hits = rank_by_keywords(expanded, index, fuzzy=True).selectExpr(
        "request_id", "id", "rank AS keyword_rank"
    )
    semantic_hits = rank_by_vector(expanded, corpus).selectExpr(
        "request_id", "id", "rank AS semantic_rank"
    )
    rank_cols = ("keyword_rank", "semantic_rank")
    all_hits = keyword_hits.unionByName(semantic_hits, allowMissingColumns=True)
    fused = all_hits.groupBy("request_id", "id").agg(
        *(F.min(name).alias(name) for name in rank_cols)
    )
    rrf_score = F.expr(
        " + ".join(f"coalesce(1 / ({RRF_K} + {name}), 0)" for name in rank_cols)
    )
    scored = fused.withColumn("score", rrf_score).join(
        requests.select("request_id", "depth"), "request_id"
    )
    ranking = top_to_depth(
        scored,
        "request_id",
        [rounded_score_desc("score", 12), "id"],
        _get_max_depth(requests),
    )
    return ranking.select("request_id", "rank", "id", "score", *rank_cols)


def compute_facets(articles: DataFrame) -> DataFrame:
    """Count the articles for each filterable value, and add the total article count as facet 'all'."""
    values = articles.unpivot([], list(FILTER_COLUMNS), "facet", "facet_value").filter(
        "facet_value != ''"
    )
    counts = values.groupBy("facet", "facet_value").agg(
        F.count("*").alias("article_count")
    )
    return counts.union(articles.selectExpr("'all'", "''", "count(*)"))


def fetch_articles(df: DataFrame, articles: DataFrame, join_key: str) -> DataFrame:
    """Left join articles by the id in ``join_key`` and add a ``found`` flag. Every input row appears once."""
    lookup = articles.withColumnRenamed("id", join_key).withColumn("found", F.lit(True))
    joined = df.join(lookup, join_key, "left").fillna({"found": False})
    return joined.select(
        *df.columns, "found", *(name for name in articles.columns if name != "id")
    )
