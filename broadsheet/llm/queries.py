"""Queries that run the corpus operators with production settings on ``documents``, ``labels`` and ``benchmark``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.llm import (
    bpe,
    decontamination,
    licenses,
    line_dedup,
    sharding,
    simhash,
    substring_dedup,
    toxicity,
)
from broadsheet.llm.corpus import text_or_empty, words
from broadsheet.llm.token_shards import (
    read_document_spans,
    read_sequences,
    write_training_shards,
)
from broadsheet.llm.token_stream import RankedBpe
from broadsheet.sources import catalog, files
from broadsheet.workspace import allocate_scratch_dir

SHARDS = 40
ROW_OVERHEAD_BYTES = 16
# Phrases whose individual occurrences are counted in the licence report.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")

_MIN_BYTES_PER_CORE = 4 << 20


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table with all its columns."""
    return spark.read.parquet(catalog.get_table_path(data_dir, table_name))


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, repartitioning it if the input files are too small to use all cores."""
    docs = load(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = files.get_content_summary(
        spark, catalog.get_table_path(data_dir, "documents")
    ).bytes
    return (
        docs.repartition(num_cores, "doc_id")
        if size_bytes < num_cores * _MIN_BYTES_PER_CORE
        else docs
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence labels, top score, and the count and position range of base phrase matches."""
    scanned = licenses.scan_licenses(
        load_documents(spark, data_dir).select("doc_id", "text")
    )
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices["start"]).alias("first_word"),
        F.array_max(base_notices["start"]).alias("last_word"),
        licenses.label_list(base_notices).alias("base_labels"),
        licenses.label_list(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def round_trip(
    docs: DataFrame, tokenizer: str | None = None, keep_ids: bool = False
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded text."""
    model = bpe.ByteLevelBpe(tokenizer)
    encoded = bpe.encode(docs, model).withColumn("n_tokens", F.size("ids").cast("long"))
    columns = [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        F.sha2("text", 256).alias("decoded_sha256"),
    ]
    return bpe.decode(encoded, model, keep_ids=keep_ids).select(
        *columns, *(["ids"] if keep_ids else [])
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Run ``round_trip`` on the whole corpus."""
    return round_trip(load_documents(spark, data_dir), tokenizer)


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's size, checksum, shard and slot.

    Shards are balanced by row count, so adding a shard redistributes rows across all of them.
    """
    text_bytes = text_or_empty().cast("binary")
    size = (F.length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size")
    doc_stats = load(spark, data_dir, "documents").select(
        "doc_id", size, F.crc32(text_bytes).alias("text_crc32")
    )
    return sharding.assign_shards(doc_stats, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's original and dropped line counts, and a digest of its deduplicated text."""
    n_lines = F.size(F.split(text_or_empty(), "\n")).cast("long").alias("n_lines")
    docs = load_documents(spark, data_dir).select("doc_id", "text", n_lines)
    return line_dedup.drop_repeated_lines(docs, dropped_column="dropped").select(
        "doc_id",
        "n_lines",
        F.size("dropped").cast("long").alias("n_dropped"),
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage."""
    docs = load_documents(spark, data_dir).select("doc_id", "text")
    return decontamination.flag_contaminated(
        docs, load(spark, data_dir, "benchmark")
    ).drop("text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal fingerprint and the smallest ID in its near-duplicate group."""
    grouped = simhash.group_near_duplicates(
        load_documents(spark, data_dir).select("doc_id", "text")
    )
    return grouped.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.SeverityModel:
    """Train a severity model on the labelled documents, using the ``toxic`` column as the grade."""
    grades = load(spark, data_dir, "labels").selectExpr("doc_id", "toxic AS grade")
    return toxicity.train(load_documents(spark, data_dir), grades)


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's expected severity, grade and toxicity flag."""
    docs = load_documents(spark, data_dir).select("doc_id", "text")
    return toxicity.grade_documents(docs, toxicity_model(spark, data_dir)).drop("text")


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Write the corpus as token shards, then read back each sequence's location, document IDs and digest."""
    output_dir = allocate_scratch_dir(spark, "token-shards")
    write_training_shards(
        load(spark, data_dir, "documents"), output_dir, RankedBpe(tokenizer)
    )
    sequence_metadata = (
        read_document_spans(spark, output_dir)
        .groupBy("sequence")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "doc_id")))["doc_id"].alias(
                "doc_ids"
            ),
        )
    )
    sequences = read_sequences(spark, output_dir).withColumn(
        "tokens_sha256", F.sha2("tokens", 256)
    )
    columns = [
        "slot",
        "shard",
        "byte_offset",
        "sequence",
        "n_tokens",
        "doc_ids",
        "tokens_sha256",
    ]
    return sequences.join(sequence_metadata.hint("merge"), "sequence").select(columns)


def substring_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's original and removed word counts, and a digest of its space-joined remaining words."""
    docs = load_documents(spark, data_dir).select("doc_id", "text")
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    deduplicated = substring_dedup.remove_duplicate_substrings(
        docs, spans_column="spans"
    )
    return deduplicated.select(
        "doc_id", words(text_or_empty()).alias("kept"), n_removed.alias("n_removed")
    ).selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )
