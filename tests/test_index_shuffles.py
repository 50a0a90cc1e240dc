"""Tests for vector index search when the probes span multiple blocks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from broadsheet.operators import neighbours
from broadsheet.operators.cells import train_centroids
from broadsheet.operators.vector_index import VectorIndex
from tests.support import (
    assert_same_rows,
    measure_shuffle_bytes,
    measure_parquet_bytes,
    values,
)
from tests.test_vectors import compute_recall, tables

POINTS = np.random.default_rng(3).normal(size=(600, 768))
MEMBERS = {f"m{n:03d}": point for n, point in enumerate(POINTS.tolist())}


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    """Build an index of unclustered vectors, so that each probe scans most of the cells."""
    return VectorIndex.build(
        tables(spark, MEMBERS, [])[0], str(tmp_path_factory.mktemp("index"))
    )


def assert_probes_shuffled_once(spark, index, probes):
    probes_df = tables(spark, {}, probes)[1]
    results = []

    def search(block_size):
        return values(
            neighbours.rank_candidates(index.match(probes_df, block_size)),
            "probe",
            "rank",
            "member",
            "score",
        )

    assert (
        measure_shuffle_bytes(spark, lambda: results.extend(search(50)))
        < 2 * len(probes) * POINTS[0].nbytes
    )
    assert_same_rows(results, search(len(probes)))
    assert compute_recall(results, dict(enumerate(probes)), MEMBERS) >= 0.9


def test_profile_probe_is_shuffled_once_regardless_of_cells_scanned(spark, index):
    profiles = [
        (POINTS[n : n + 2 + n % 30].mean(axis=0).tolist(), 12 + n % 30)
        for n in range(300)
    ]
    assert_probes_shuffled_once(
        spark, index, [*profiles, (POINTS[:400].mean(axis=0).tolist(), 410)]
    )


def test_article_probe_is_shuffled_once_regardless_of_cells_scanned(spark, index):
    assert_probes_shuffled_once(
        spark, index, [(point, 11) for point in MEMBERS.values()]
    )


def query_self_neighbours(spark, index):
    probes_df = tables(spark, {}, [(point, 1) for point in MEMBERS.values()])[1]
    return [
        member
        for _, member in values(
            neighbours.rank_candidates(index.match(probes_df, 50), 1), "probe", "member"
        )
    ]


def test_search_reads_index_in_place(spark, tmp_path):
    path, results = f"{tmp_path}/100% of stories", []
    VectorIndex.build(tables(spark, MEMBERS, [])[0], path)
    index = VectorIndex.load(spark, path)
    assert (
        measure_parquet_bytes(
            spark, lambda: results.extend(query_self_neighbours(spark, index))
        )
        < POINTS.nbytes / 10
    )
    assert results == list(MEMBERS)


def test_search_supports_index_on_spark_only_filesystem(spark, tmp_path):
    VectorIndex.build(tables(spark, MEMBERS, [])[0], f"{tmp_path}/index")
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.indexes.link./in", tmp_path.as_uri()
    )
    assert query_self_neighbours(
        spark, VectorIndex.load(spark, "viewfs://indexes/in/index")
    ) == list(MEMBERS)


def test_training_shuffle_size_does_not_grow_with_partition_count(spark):
    def measure_training_shuffle(num_partitions):
        vector_expr = (
            "transform(sequence(1, 768), n -> hash(id, n) / 2147483647D) AS vector"
        )
        df = (
            spark.range(0, 600, 1, num_partitions)
            .selectExpr(vector_expr)
            .withColumn("vector_hash", F.xxhash64("vector"))
        )
        return measure_shuffle_bytes(spark, lambda: train_centroids(df))

    parallelism = spark.sparkContext.defaultParallelism
    assert measure_training_shuffle(6 * parallelism) < 1.2 * measure_training_shuffle(
        parallelism
    )
