"""Convert raw documents to token ids: remove toxic, duplicate and benchmark content, then tokenize the rest.

Run it with ``spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT``, where the directory
``TABLES`` contains ``documents``, ``labels`` and ``benchmark``. Every stage except the last preserves its input
columns. See each stage's operator for how it handles null, empty and long texts, duplicate rows and empty tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from broadsheet.llm import decontamination, line_dedup, queries, simhash, toxicity
from broadsheet.session import build_session
from broadsheet.workspace import cleanup_scratch_dirs, materialize_parquet


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled ones. Without labels, none are dropped."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicate line only in its first document. Documents left with no lines are kept with empty text."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near duplicates. Documents without words form a single group."""
    return simhash.drop_near_duplicates(docs, shingle=4, max_distance=4)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. If the benchmark is empty, none are dropped."""
    return decontamination.drop_contaminated(
        docs, queries.load(spark, sf_dir, "benchmark")
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids (empty for null or empty text), with digests of the ids and decoded text."""
    return queries.round_trip(docs, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result as Parquet in the shared directory."""
    docs = queries.load_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline over a folder of tables and write its result to a new folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables")
    parser.add_argument("output")
    args = parser.parse_args()
    spark = build_session("broadsheet corpus pipeline")
    try:
        run(spark, args.tables).write.parquet(args.output)
    finally:
        cleanup_scratch_dirs(spark)
        spark.stop()


if __name__ == "__main__":
    main()
