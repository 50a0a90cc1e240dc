"""Top-k selection and ranking that avoid sending a large group through a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.workspace import materialize

Order = Sequence[Column | str]

# The largest window group limit that Spark applies map-side, before the shuffle.
MAX_SHALLOW_DEPTH = 1000


def rounded_score_desc(score_col: str, decimals: int = 9) -> Column:
    """Return a descending sort on the rounded score, so that floating-point noise does not break ties."""
    return F.rint(F.col(score_col) * 10.0**decimals).desc()


def latest_per_key(df: DataFrame, key: str, version: Column | str) -> DataFrame:
    """Return each key's row with the highest ``version``. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name != key]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*value_cols), version).alias("row"))
    return latest.select(key, "row.*").select(*df.columns)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked from 1. Spark applies the limit map-side before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def top_overall(
    df: DataFrame, order_by: Order, limit: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``limit`` rows, ranked from 1. Only those rows are moved to a single partition for ranking."""
    return (
        df.orderBy(*order_by)
        .limit(max(limit, 0))
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def rank_all(
    df: DataFrame, keys: Sequence[str], order_by: Order, rank_col: str = "rank"
) -> DataFrame:
    """Rank every row from 1 within its group, however large; empty ``keys`` ranks the whole table.

    Rows are range-partitioned and numbered within each partition, then offset by the counts of preceding partitions.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    tagged = materialize(
        partitioned.withColumns(
            {"_group": F.struct(F.lit(0), *keys), "_slice": F.spark_partition_id()}
        )
    )
    preceding = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = tagged.groupBy("_group", "_slice").count()
    offsets = counts.select(
        "_group",
        "_slice",
        F.coalesce(F.sum("count").over(preceding), F.lit(0)).alias("_offset"),
    )
    local_rank = F.row_number().over(
        Window.partitionBy("_group", "_slice").orderBy(*order_by)
    )
    ranked = tagged.withColumn("_place", local_rank).join(offsets, ["_group", "_slice"])
    return ranked.select(
        *df.columns, (F.col("_offset") + F.col("_place")).cast("int").alias(rank_col)
    )


def top_to_depth(
    df: DataFrame, key: str, order_by: Order, max_depth: int | None = None
) -> DataFrame:
    """Return the top rows of each group, up to its ``depth`` column, with their ``rank`` from 1.

    Small depths are limited before the shuffle and large ones use range partitioning, so no task gets a whole group.
    ``max_depth`` is the maximum ``depth``, if the caller knows it.
    """
    if max_depth is None or max_depth > MAX_SHALLOW_DEPTH:
        df = materialize(df)
        max_depth = df.agg(F.max("depth")).first()[0] or 0
    is_shallow = F.col("depth") <= MAX_SHALLOW_DEPTH
    ranked = top_per_group(
        df.filter(is_shallow), [key], order_by, min(max_depth, MAX_SHALLOW_DEPTH)
    )
    if max_depth > MAX_SHALLOW_DEPTH:
        ranked = ranked.unionByName(rank_all(df.filter(~is_shallow), [key], order_by))
    return ranked.filter("rank <= depth")


def collect_in_rank_order(value: Column | str, rank_col: str = "rank") -> Column:
    """Collect a group's values into an array in rank order, for groups already limited by ``top_per_group``."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sort_array(F.collect_list(F.struct(rank_col, value.alias("value"))))[
        "value"
    ]
