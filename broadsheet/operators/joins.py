"""Join helpers that handle data skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.session import get_shuffle_partitions
from broadsheet.workspace import materialize

MAX_BROADCAST_BYTES = 64 << 20
PAIR_TILE_ROWS = 1024

# Salt buckets are few and expensive, so use extra partitions to avoid hashing several to the same task.
_TASKS_PER_PARTITION = 4
_SAMPLES_PER_SALT_BUCKET = 64

_FIXED_WIDTH_TYPES = ("boolean", "int", "bigint", "double", "date", "timestamp")
_VARIABLE_WIDTH_SIZE_EXPRS = {
    "string": "octet_length({})",
    "binary": "octet_length({})",
    "array<double>": "8L * array_size({})",
}


def has_at_most(df: DataFrame, limit: int) -> bool:
    """Return whether ``df`` has at most ``limit`` rows, scanning only the first partitions of a large table."""
    return len(df.select().take(limit + 1)) <= limit


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Hint a broadcast join if ``df`` fits in ``max_bytes``, otherwise a sort-merge join.

    Estimating the size triggers an extra scan, so ``df`` should be cheap to read twice.
    """
    size_exprs = [
        _VARIABLE_WIDTH_SIZE_EXPRS[dtype].format(f"`{name}`")
        for name, dtype in df.dtypes
        if dtype not in _FIXED_WIDTH_TYPES
    ]
    row_bytes = " + ".join(
        [
            f"{8 * (len(df.columns) + 1)}L",
            *(f"coalesce({size}, 0)" for size in size_exprs),
        ]
    )
    total_bytes = df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
    return F.broadcast(df) if total_bytes <= max_bytes else df.hint("merge")


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed fact table to a lookup table aggregated by the join key.

    Adaptive query execution (AQE) only splits a hot key when both join inputs come directly from a shuffle. A table
    just grouped by the join key would reuse its partitioning and disable skew handling, so it is rebalanced first.
    """
    return fact_df.join(lookup_df.hint("rebalance"), on, how)


def estimate_salt_buckets(
    df: DataFrame, key: str, id_col: str, rows_per_bucket: int
) -> DataFrame:
    """Return keys with more than roughly ``rows_per_bucket`` rows, with their salt bucket count in ``parts``.

    Counts come from a fixed-rate sample, since exact counts would shuffle as much as the join itself.
    The estimate only affects partitioning, never the join result.
    """
    sample_interval = max(1, rows_per_bucket // _SAMPLES_PER_SALT_BUCKET)
    counts = (
        df.filter(F.pmod(F.hash(id_col), F.lit(sample_interval)) == 0)
        .groupBy(key)
        .count()
    )
    return counts.select(
        key, F.ceil(F.col("count") * sample_interval / rows_per_bucket).alias("parts")
    ).filter("parts > 1")


def salt_skewed_keys(
    left: DataFrame,
    right: DataFrame,
    key: str,
    id_cols: tuple[str, str],
    rows_per_bucket: int,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt skewed join keys so that a task gets at most roughly ``rows_per_bucket`` rows per key from each side.

    Rows of a skewed key are hashed into buckets by their side's column in ``id_cols`` (on the right, pass the key
    itself if it is unique). Each bucket is replicated once per bucket on the other side, so every matching pair of
    rows is joined exactly once. Detecting skew by row count also catches keys that AQE misses because their input
    is small and only their output is large.

    Returns both DataFrames and the join keys to use.
    """
    bucket_counts = estimate_salt_buckets(
        left, key, id_cols[0], rows_per_bucket
    ).selectExpr(key, "parts AS left_parts", "1L AS right_parts")
    if id_cols[1] != key:
        bucket_counts = bucket_counts.union(
            estimate_salt_buckets(right, key, id_cols[1], rows_per_bucket).selectExpr(
                key, "1L", "parts"
            )
        )
        bucket_counts = bucket_counts.groupBy(key).agg(
            *(F.max(name).alias(name) for name in ("left_parts", "right_parts"))
        )
    skewed_keys = materialize(bucket_counts)
    if skewed_keys.isEmpty():
        return left, right, [key]
    skewed_keys = broadcast_if_small(skewed_keys)
    join_keys = [key, "left_part", "right_part"]
    num_partitions = get_shuffle_partitions(left.sparkSession) * _TASKS_PER_PARTITION

    def add_salt(df: DataFrame, id_col: str, side: str, other_side: str) -> DataFrame:
        return (
            df.join(skewed_keys, key, "left")
            .selectExpr(
                *df.columns,
                f"pmod(xxhash64(`{id_col}`), coalesce({side}_parts, 1)) AS {side}_part",
                f"explode(sequence(0, coalesce({other_side}_parts, 1) - 1)) AS {other_side}_part",
            )
            .repartition(num_partitions, *join_keys)
        )

    return (
        add_salt(left, id_cols[0], "left", "right"),
        add_salt(right, id_cols[1], "right", "left"),
        join_keys,
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    id_cols: tuple[str, str],
    rows_per_bucket: int = PAIR_TILE_ROWS,
) -> DataFrame:
    """Inner join on ``key``, salting skewed keys to spread them across tasks. See ``salt_skewed_keys``."""
    left, right, join_keys = salt_skewed_keys(
        left, right, key, id_cols, rows_per_bucket
    )
    return left.join(right.hint("merge"), join_keys).drop(*join_keys[1:])
