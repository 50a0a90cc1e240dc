"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import datetime
import itertools
import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from broadsheet import schemas, workspace
from broadsheet.session import build_session
from broadsheet.sources import catalog
from broadsheet.streaming.runner import StreamOptions

NOW = "2025-03-01T00:00:00Z"
NOW_MS = 1_740_787_200_000
MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def start_session(shared_dir):
    """Start a small local Spark session. A non-UTC time zone and tiny Arrow batches expose code that depends on either."""
    spark = build_session(
        "broadsheet tests",
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(shared_dir),
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "200",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def from_epoch_ms(epoch_ms: int) -> datetime.datetime:
    return datetime.datetime(1970, 1, 1, tzinfo=datetime.UTC) + datetime.timedelta(
        milliseconds=epoch_ms
    )


def create_arrow_table(schema, rows) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def create_df(spark, schema, rows):
    """Create a DataFrame from dicts, filling missing columns with nulls."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def append_parquet_file(folder, schema, rows) -> str:
    """Add a Parquet file to a directory with a later modification time than the existing files."""
    folder = Path(folder)
    folder.mkdir(parents=True, exist_ok=True)
    file_index = len(list(folder.glob("*.parquet")))
    path = folder / f"delivery-{file_index:03d}.parquet"
    pq.write_table(create_arrow_table(schema, rows), path)
    os.utime(path, (NOW_MS / 1000 + file_index,) * 2)
    return str(folder)


def write_tables(folder, **tables) -> str:
    """Write every catalog table to a directory and return its path. Omitted tables are written empty."""
    for name, schema in catalog.TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            catalog.get_table_path(folder, name),
        )
    return str(folder)


def read_table_records(data_dir, name) -> list[dict]:
    return pq.read_table(catalog.get_table_path(data_dir, name)).to_pylist()


def records(df) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df, *columns) -> list:
    """Collect the sorted values of one column, or sorted tuples for multiple columns."""
    rows = [tuple(record.values()) for record in records(df.select(*columns))]
    return [row[0] if len(columns) == 1 else row for row in sorted(rows, key=_sort_key)]


def once(folder, batch_size=None) -> StreamOptions:
    return StreamOptions(f"{folder}/checkpoint", once=True, batch_size=batch_size)


def vector(*leading_values: float) -> list[float]:
    """Build an embedding by zero-padding the given values to the embedding dimension."""
    return [
        *map(float, leading_values),
        *[0.0] * (schemas.EMBEDDING_DIMENSIONS - len(leading_values)),
    ]


def is_valid_embedding(embedding) -> bool:
    if (
        embedding is None
        or len(embedding) != schemas.EMBEDDING_DIMENSIONS
        or None in embedding
    ):
        return False
    return bool(np.isfinite(embedding).all() and np.any(embedding))


def l2_normalize(matrix) -> np.ndarray:
    matrix = np.asarray(matrix, dtype=float)
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def find_connected_components(nodes, has_edge) -> set[frozenset]:
    """Find connected components by brute-force pairwise comparison."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in itertools.combinations(nodes, 2):
        if b not in components[a] and has_edge(a, b):
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return set(components.values())


def run_sql(sql: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for name in catalog.TABLE_SCHEMAS:
            connection.read_parquet(catalog.get_table_path(data_dir, name)).create_view(
                name
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql: str, data_dir) -> int:
    """Assert that a DataFrame matches a SQL query's result, ignoring row order, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
    return len(actual)


def assert_same_rows(actual, expected) -> None:
    """Assert that row tuples match within floating-point tolerance, ignoring row order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected):
        assert _is_close(left, right), f"{str(left)[:600]} != {str(right)[:600]}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def _sort_key(row: tuple) -> list:
    exact_values = [
        (type(value).__name__, value)
        for value in row
        if not isinstance(value, float | list | None)
    ]
    return [exact_values, [value is None for value in row]]


def _is_close(left, right) -> bool:
    if left == right:
        return True
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return False


def measure_shuffle_bytes(spark, action) -> int:
    """Run an action and return the number of shuffle bytes written."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def measure_parquet_bytes(spark, action) -> int:
    """Run an action and return the size in bytes of the Parquet files it adds to the shared directory."""
    shared_dir = Path(workspace.get_shared_dir(spark))
    existing_files = set(shared_dir.rglob("*.parquet"))
    action()
    return sum(
        path.stat().st_size
        for path in set(shared_dir.rglob("*.parquet")) - existing_files
    )


def count_rows_read(spark, action) -> int:
    """Run an action and return the number of rows its stages read from files."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )
