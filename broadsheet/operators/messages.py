"""Serialize and deserialize articles as JSON messages, with strict syntax and type validation."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.operators.barriers import with_column_barrier
from broadsheet.operators.ranking import rank_all
from broadsheet.schemas import (
    PAYLOAD_FIELD_NAMES,
    REQUIRED_FIELDS,
    TEXT_FIELDS,
    Schema,
    to_ddl,
)
from broadsheet.session import get_shuffle_partitions

_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_WRITE_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def get_payload_field_name(column: str) -> str:
    """Return the JSON payload field name for a column."""
    return PAYLOAD_FIELD_NAMES.get(column, column)


def encode_messages(
    df: DataFrame, key: str = "id", timestamp_col: str | None = None
) -> DataFrame:
    """Encode each row as a message keyed by ``key``, with its non-null columns as the JSON payload.

    A ``message_id`` column is used as the log offset; see ``_with_offsets`` for rows without one. The arrival time
    comes from ``timestamp_col`` and defaults to the current time. An ``error`` column is kept outside the payload
    and marks dead-letter messages.
    """
    fields = [
        F.col(name).alias(get_payload_field_name(name))
        for name in df.columns
        if name not in ("message_id", "error")
    ]
    return _with_offsets(df, key).select(
        "message_id",
        F.col(key).cast("string").alias("message_key"),
        F.to_json(F.struct(*fields), _WRITE_OPTIONS).alias("payload"),
        (F.col(timestamp_col) if timestamp_col else F.current_timestamp()).alias(
            "arrived_at"
        ),
        *(["error"] if "error" in df.columns else []),
    )


def _with_offsets(df: DataFrame, key: str) -> DataFrame:
    """Fill in ``message_id`` with deterministic offsets that increase with each key's crawl time.

    The high bits hold the crawl time in seconds. For batch input, the low bits hold the row number within that
    second. Streaming rows cannot be numbered, so they use a 31-bit hash of the key, crawl time and text fields.
    """
    crawl_time = F.col("crawl_time") if "crawl_time" in df.columns else F.lit(0)
    base_offset = F.shiftleft(
        F.least(F.greatest(F.floor(crawl_time / 1000), F.lit(0)), F.lit(2**32 - 1)), 31
    )
    content_hash = F.xxhash64(
        key, crawl_time, *(name for name in TEXT_FIELDS if name in df.columns)
    )
    hashed_offset = base_offset + F.pmod(content_hash, F.lit(2**31))
    if "message_id" in df.columns:
        return df.withColumn("message_id", F.coalesce("message_id", hashed_offset))
    if df.isStreaming:
        return df.withColumn("message_id", hashed_offset)
    keyed = df.withColumns(
        {"message_id": base_offset, "_order": F.struct(crawl_time, key, content_hash)}
    )
    ranked = rank_all(keyed, ["message_id"], ["_order"], "_number")
    return ranked.withColumn("message_id", F.col("message_id") + F.col("_number"))


def with_batch_offsets(df: DataFrame) -> DataFrame:
    """Assign streaming rows a ``message_id`` that increases across micro-batches of up to 2**28 rows each."""
    num_partitions = get_shuffle_partitions(df.sparkSession)

    def assign_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_processed = 0
        for batch in batches:
            offsets = (
                rows_processed + np.arange(len(batch))
            ) * num_partitions + TaskContext.get().partitionId()
            yield batch.set_column(
                batch.num_columns - 1,
                "message_id",
                pc.add(batch["message_id"], offsets),
            )
            rows_processed += len(batch)

    time_bucket = F.shiftright(F.unix_millis(F.current_timestamp()), 7)
    with_base_offset = df.coalesce(num_partitions).withColumn(
        "message_id", F.shiftleft(time_bucket, 28)
    )
    return with_base_offset.mapInArrow(assign_offsets, with_base_offset.schema)


def decode_messages(
    messages: DataFrame, schema: Schema, required: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Validate each message, adding its ``status`` and, if 'valid', its parsed payload as the ``article`` struct.

    The other statuses are 'malformed' (not exactly one JSON object), 'mistyped' (a field's type does not match
    ``schema``) and 'incomplete' (a ``required`` field is missing or null). Unknown fields are ignored.
    """
    # Spark coerces any JSON value to a string, so read strings as variants to preserve the original type.
    read_schema = {
        get_payload_field_name(name): dtype.replace("string", "variant")
        for name, dtype in schema.items()
    }
    parsed = with_column_barrier(messages, "parsed", _parse_payload(read_schema))
    raw_exprs = {
        name: f"get(parsed.items, 0).`{get_payload_field_name(name)}`"
        for name in schema
    }
    cast_exprs = {
        name: f"CAST({raw_exprs[name]} AS {dtype})" for name, dtype in schema.items()
    }

    # The typed parse reports syntax and type errors the same way; reparsing with no fields distinguishes them.
    sentinels = F.coalesce(
        _extract_sentinels(F.col("parsed")), _extract_sentinels(_parse_payload({}))
    )
    is_single_value = F.slice(sentinels, 2, 2).eqNullSafe(F.array(_compute_sentinel()))
    type_errors = [
        "parsed.error IS NOT NULL",
        *filter(
            None,
            (
                _build_type_error_condition(raw_exprs[name], schema[name])
                for name in schema
            ),
        ),
    ]
    status = (
        F.when(~is_single_value | ~F.col("payload").rlike(r"^\s*\{"), "malformed")
        .when(F.expr(" OR ".join(type_errors)), "mistyped")
        .when(
            F.expr(" OR ".join(f"{cast_exprs[name]} IS NULL" for name in required)),
            "incomplete",
        )
        .otherwise("valid")
    )
    article = F.expr(
        f"struct({', '.join(f'{expr} AS `{name}`' for name, expr in cast_exprs.items())})"
    )
    validated = with_column_barrier(
        parsed, "checked", F.struct(status.alias("status"), article.alias("article"))
    )
    article_if_valid = "IF(checked.status = 'valid', checked.article, NULL) AS article"
    return validated.selectExpr(*messages.columns, "checked.status", article_if_valid)


def get_valid_articles(decoded: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the ``message_id``, article fields and any ``extra_cols`` of the valid messages."""
    return decoded.filter("status = 'valid'").select(
        "message_id", "article.*", *extra_cols
    )


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the invalid messages as received, with their ``status``."""
    return decoded.filter("status != 'valid'").drop("article")


def _compute_sentinel() -> Column:
    return F.xxhash64("payload").cast("string")


def _parse_payload(schema: Schema) -> Column:
    """Parse the payload as the first element of an array, followed by a sentinel derived from the payload's hash.

    Spark stops parsing after the first JSON value. Finding the sentinel as the second element confirms that the
    payload has no trailing content.
    """
    wrapped_payload = F.concat(
        F.lit('{"items":['),
        "payload",
        F.lit(',{"_end":"'),
        _compute_sentinel(),
        F.lit('"}]}'),
    )
    item_ddl = to_ddl({**schema, "_end": "string"})
    return F.from_json(
        wrapped_payload, f"items array<struct<{item_ddl}>>, error string", _READ_OPTIONS
    )


def _extract_sentinels(parsed: Column) -> Column:
    return F.when(parsed["error"].isNull(), parsed["items"]["_end"])


def _build_type_error_condition(value: str, dtype: str) -> str | None:
    """Build a SQL predicate for type errors that the parser misses, or return None if no check is needed."""
    return {
        "string": f"schema_of_variant({value}) NOT IN ('STRING', 'VOID')",
        "array<string>": f"exists({value}, item -> schema_of_variant(item) IS DISTINCT FROM 'STRING')",
        "array<double>": f"{value} IS NOT NULL AND array_contains({value}, double('NaN')) IS NULL",
    }.get(dtype)
