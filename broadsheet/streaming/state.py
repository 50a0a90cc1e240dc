"""Shared helpers for stateful operators, whose state is keyed by id, signature or topic in Spark's state store."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState

# Micro-batches are limited in bytes per core, so a fixed number of shards per core also limits the shard size.
_SHARDS_PER_CORE = 4


def with_timeout_watermark(df: DataFrame, time_ms_col: str, lateness: str) -> DataFrame:
    """Add a watermark that drives state timeouts without dropping late rows.

    The operator receives an all-null watermark column, which Spark never treats as late. The column is left as
    NullType because Python converts it for every key, and timestamps cost several times as much as numbers.
    """
    watermarked_df = df.withColumn(
        "clock", F.timestamp_millis(time_ms_col)
    ).withWatermark("clock", lateness)
    null_watermark_col = F.lit(None).alias(
        "clock", metadata=watermarked_df.schema["clock"].metadata
    )
    return watermarked_df.select(*df.columns, null_watermark_col)


def set_state_timeout(state: GroupState, time_ms: int) -> None:
    """Set the key's state to time out once the watermark passes ``time_ms``."""
    state.setTimeoutTimestamp(max(int(time_ms), state.getCurrentWatermarkMs(), 1))


def filter_by_votes(
    df: DataFrame, votes_df: DataFrame, key: str, min_votes: int = 1
) -> DataFrame:
    """Return one row per key with at least ``min_votes`` votes in its micro-batch, joined to the other vote columns.

    This lets an operator work on a few narrow columns, while full articles are shuffled only once, on an evenly
    distributed key.
    """
    vote_columns = [name for name in votes_df.columns if name != key]
    union_df = df.unionByName(
        votes_df.withColumn("vote", F.lit(1)), allowMissingColumns=True
    )
    schema = union_df.drop("vote").schema
    arrow_schema = to_arrow_schema(schema)

    def join_votes(table: pa.Table) -> pa.Table:
        votes = table.filter(pc.is_valid(table["vote"]))
        vote_counts = pc.value_counts(votes[key])
        accepted_keys = vote_counts.field("values").filter(
            pc.greater_equal(vote_counts.field("counts"), min_votes)
        )
        data_rows = table.filter(pc.is_null(table["vote"])).drop_columns(vote_columns)
        result = data_rows.take(
            pc.index_in(accepted_keys, data_rows[key].combine_chunks())
        )
        for name in vote_columns:
            result = result.append_column(
                name,
                votes[name].take(
                    pc.index_in(accepted_keys, votes[key].combine_chunks())
                ),
            )
        return result.select(arrow_schema.names).cast(arrow_schema)

    shard = F.pmod(
        F.xxhash64(key),
        F.lit(_SHARDS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism),
    )
    return (
        union_df.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(join_votes, schema)
    )
