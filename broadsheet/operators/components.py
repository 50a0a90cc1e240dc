"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.workspace import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, task_edges: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return each node ``key`` in the edges (``key_a``, ``key_b``) with a representative key as its ``component``.

    Each pass contracts every node into its first neighbour under a new random ordering, which shrinks any graph,
    including long chains, by a constant factor (Bögeholz et al. 2020). Once at most ``task_edges`` edges remain, the
    graph is labelled in a single task.
    """
    edges = materialize(edges.select("key_a", "key_b").filter("key_a != key_b"))
    if edges.count() <= task_edges:
        return materialize(
            edges.coalesce(1)
            .mapInArrow(_to_star_edges, edges.schema)
            .toDF("key", "component")
        )

    endpoints = edges.selectExpr(
        "explode(array(key_a, key_b)) AS key", "key_a", "key_b"
    )
    neighbours = endpoints.selectExpr(
        "key", "explode(array(key_a, key_b)) AS neighbour"
    )
    min_neighbour = F.min_by("neighbour", F.xxhash64(F.lit(seed), "neighbour"))
    parents = materialize(neighbours.groupBy("key").agg(min_neighbour.alias("host")))
    relabelled = edges.join(parents.toDF("key_a", "a"), "key_a").join(
        parents.toDF("key_b", "b"), "key_b"
    )
    contracted = relabelled.selectExpr(
        "least(a, b) AS key_a", "greatest(a, b) AS key_b"
    ).distinct()
    labels = connected_components(contracted, task_edges, seed + 1).withColumnRenamed(
        "key", "host"
    )
    return materialize(
        parents.join(labels, "host", "left").selectExpr(
            "key", "coalesce(component, host) AS component"
        )
    )


def spanning_edges(edges: DataFrame, task_edges: int = EDGES_PER_TASK) -> DataFrame:
    """Sparsify edges within each partition, preserving connectivity, so a dense graph is never stored or shuffled."""

    def sparsify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > task_edges:
                buffer = list(_to_star_edges(buffer))
                if 2 * len(buffer[0]) > task_edges:
                    yield buffer.pop()
        yield from _to_star_edges(buffer)

    return edges.mapInArrow(sparsify, edges.schema)


def _to_star_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges with one edge from each node to its component's representative."""
    batches = list(batches)
    if not batches:
        return
    nodes = pa.concat_arrays(
        [batch[side] for side in ("key_a", "key_b") for batch in batches]
    ).dictionary_encode()
    left, right = nodes.indices.to_numpy().reshape(2, -1)
    labels = np.arange(len(nodes.dictionary))
    while (labels[left] != labels[right]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[left], labels[right]),
            np.minimum(labels[left], labels[right]),
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    yield pa.record_batch(
        {"key_a": nodes.dictionary, "key_b": nodes.dictionary.take(labels)}
    )


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``key``. A key with no edges is its own component."""
    return df.join(components, "key", "left").withColumn(
        "component", F.coalesce("component", "key")
    )
