"""Detect exact and near-duplicate articles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions import vectors
from broadsheet.functions.fingerprints import simhash
from broadsheet.functions.text import word_set
from broadsheet.functions.times import DAY_MS, period_index
from broadsheet.operators.components import with_component
from broadsheet.operators.joins import broadcast_if_small, lookup_join
from broadsheet.operators.matching import (
    build_fingerprint_matcher,
    expand_to_member_pairs,
    hash_word_set,
    build_word_set_matcher,
)
from broadsheet.workspace import materialize, materialize_parquet

TITLE_SIMILARITY = 0.7
CONTENT_SIMILARITY = 0.9
MAX_FINGERPRINT_DISTANCE = 3
DEDUP_WINDOW_MS = DAY_MS


def deduplicate_by_id(messages: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``message_id`` per id, with the id's distinct message count as ``deliveries``."""
    other_cols = [name for name in messages.columns if name != "id"]
    first_rows = messages.groupBy("id").agg(
        F.min_by(F.struct(*other_cols), "message_id").alias("row")
    )
    # Count separately to keep the text columns out of the extra shuffle that a distinct count requires.
    counts = messages.groupBy("id").agg(
        F.count_distinct("message_id").alias("deliveries")
    )
    return first_rows.join(counts, "id").select("id", "row.*", "deliveries")


def deduplicate_by_content(articles: DataFrame) -> DataFrame:
    """Keep the earliest crawled article per exact content, with its ``content_hash`` and number of ``copies``."""
    other_cols = [
        name for name in articles.columns if name not in ("crawl_time", "id", "content")
    ]
    # Group by two independent hashes so the content itself is never shuffled.
    groups = articles.groupBy(
        F.md5("content").alias("content_hash"), F.xxhash64("content")
    )
    earliest = groups.agg(
        F.min(F.struct("crawl_time", "id", *other_cols)).alias("row"),
        F.count("*").alias("copies"),
    )
    return earliest.select("row.*", "content_hash", "copies")


def classify_duplicates(
    messages: DataFrame, threshold: float = TITLE_SIMILARITY
) -> DataFrame:
    """Match each message against all earlier crawled ones by URL, then exact content, then title similarity.

    Returns one row per ``message_id`` with its ``verdict`` and the earliest matching message as ``duplicate_of``.
    """
    content_key = F.when(
        F.col("content") != "", F.struct(F.md5("content"), F.xxhash64("content"))
    )
    match_keys = materialize(
        messages.select(
            F.struct("crawl_time", "message_id").alias("place"),
            "id",
            "url",
            content_key.alias("content"),
            F.coalesce(word_set("title"), F.array()).alias("words"),
        ).distinct()
    )

    def get_earliest_by(column: str) -> DataFrame:
        groups = match_keys.groupBy(column).agg(
            F.min("place").alias("earliest"), F.count("*").alias("count")
        )
        return groups.filter("count > 1").drop("count")

    titles = materialize(
        match_keys.filter("size(words) > 0")
        .groupBy("words")
        .agg(F.min("place").alias("key"))
    )
    titles = titles.join(
        build_word_set_matcher(titles, threshold).smallest_matches(), "key", "left"
    )
    match_rules = {
        "same_url": ("url", get_earliest_by("url")),
        "same_content": ("content", get_earliest_by("content")),
        "similar_title": (
            "words",
            titles.select("words", F.coalesce("smallest", "key").alias("earliest")),
        ),
    }
    result = match_keys.select("place", "id")
    for verdict, (column, earliest) in match_rules.items():
        duplicates = lookup_join(
            match_keys.select("place", column), earliest, column
        ).filter("earliest < place")
        result = result.join(
            duplicates.select("place", F.col("earliest.message_id").alias(verdict)),
            "place",
            "left",
        )
    verdicts = [F.when(F.col(verdict).isNotNull(), verdict) for verdict in match_rules]
    return result.select(
        "place.message_id",
        "id",
        F.coalesce(*verdicts, F.lit("kept")).alias("verdict"),
        F.coalesce(*match_rules).alias("duplicate_of"),
    )


def similar_pairs(articles: DataFrame, text_col: str, threshold: float) -> DataFrame:
    """Return all pairs whose word sets in ``text_col`` have a Jaccard ``similarity`` of at least ``threshold``.

    The remaining article columns are nested in the structs ``a`` and ``b``.
    """
    members = _with_set_key(
        articles.withColumn("words", word_set(text_col)).drop(text_col)
    ).filter("has_words")
    word_sets = (
        members.select("key", "words")
        .distinct()
        .withColumn("words", F.split("words", " "))
    )
    pairs = expand_to_member_pairs(
        members.drop("words", "has_words"),
        build_word_set_matcher(word_sets, threshold).pairs(),
        1.0,
    )
    return pairs.withColumnRenamed("measure", "similarity")


def _with_set_key(df: DataFrame, *extra_key_cols: Column) -> DataFrame:
    """Add a hash ``key`` for ``words`` and materialize the result. Words are joined into one string to save space."""
    concatenated = df.withColumn("words", F.concat_ws(" ", "words")).withColumn(
        "has_words", F.col("words") != ""
    )
    return materialize_parquet(
        concatenated.withColumn("key", hash_word_set("words", *extra_key_cols))
    )


def score_title_pairs_by_cosine(
    articles: DataFrame, threshold: float = TITLE_SIMILARITY
) -> DataFrame:
    """Return pairs with similar titles and their embeddings' ``cosine`` similarity, null unless both are valid."""
    title_pairs = similar_pairs(articles.select("id", "title"), "title", threshold)
    pairs = materialize(
        title_pairs.selectExpr(
            "a.id AS id_a", "b.id AS id_b", "similarity AS title_similarity"
        )
    )
    ids = broadcast_if_small(
        materialize(pairs.selectExpr("explode(array(id_a, id_b)) AS id").distinct())
    )
    valid_articles = articles.join(ids, "id", "left_semi").filter(
        vectors.is_valid_vector("embedding")
    )
    embeddings = materialize(
        valid_articles.select(
            "id", "embedding", vectors.norm("embedding").alias("length")
        )
    )
    for side in "ab":
        pairs = pairs.join(
            embeddings.toDF(f"id_{side}", f"vector_{side}", f"length_{side}"),
            f"id_{side}",
            "left",
        )
    cosine = F.try_divide(
        vectors.dot("vector_a", "vector_b"), F.col("length_a") * F.col("length_b")
    )
    return pairs.select("id_a", "id_b", "title_similarity", cosine.alias("cosine"))


def fingerprint_pairs(
    articles: DataFrame, max_distance: int = MAX_FINGERPRINT_DISTANCE
) -> DataFrame:
    """Return all article pairs whose content SimHashes have a Hamming distance of at most ``max_distance``."""
    members = materialize(articles.select("id", simhash("content").alias("key")))
    matches = build_fingerprint_matcher(
        members.select("key").distinct(), max_distance
    ).pairs()
    return expand_to_member_pairs(members, matches, 0).selectExpr(
        "a.id AS id_a", "b.id AS id_b", "measure AS distance"
    )


def similarity_groups(
    articles: DataFrame, text_col: str, threshold: float, within_ms: int | None = None
) -> DataFrame:
    """Group articles transitively by word set similarity, optionally linking only those crawled ``within_ms``.

    Returns each ``id`` with its group's earliest crawled member (``first_id``), ``group_size`` and ``source_count``.
    """
    # Identical word sets in one period all match, so they can share a node. Texts with no words each get their own.
    period = (
        F.lit(0) if within_ms is None else period_index(F.col("crawl_time"), within_ms)
    )
    bucket = F.when(F.col("has_words"), period.cast("string")).otherwise(
        F.concat(F.lit("alone "), "id")
    )
    members = _with_set_key(
        articles.select(
            "id", "source", "crawl_time", word_set(text_col).alias("words")
        ),
        bucket,
    )
    nodes = members.filter("has_words").groupBy("key", "words")
    nodes = nodes.agg(
        F.min("crawl_time").alias("first_time"), F.max("crawl_time").alias("last_time")
    )
    nodes = nodes.withColumn("words", F.split("words", " "))
    labelled = with_component(
        members.drop("words"),
        build_word_set_matcher(nodes, threshold, within_ms).components(),
    )
    groups = labelled.groupBy("component").agg(
        F.min(F.struct("crawl_time", "id"))["id"].alias("first_id"),
        F.count("*").alias("group_size"),
        F.count_distinct("source").alias("source_count"),
    )
    return lookup_join(labelled.select("id", "component"), groups, "component").drop(
        "component"
    )
