"""Tests that embedding and indexing read each message once. The articles and invalid payloads are synthetic."""

import pytest
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.jobs import embed, index
from broadsheet.sources.logs import ParquetLog
from broadsheet.sources.tables import Table
from broadsheet.sources.upserts import upsert
from broadsheet.streaming.runner import StreamingQueryGroup
from tests.support import (
    DAY_MS,
    NOW_MS,
    assert_same_rows,
    from_epoch_ms,
    append_parquet_file,
    once,
    count_rows_read,
    values,
    vector,
)
from tests.test_streams import make_message

REJECTED_MESSAGES = [
    (
        {
            "message_id": 90,
            "message_key": "torn",
            "payload": "{",
            "arrived_at": from_epoch_ms(NOW_MS - DAY_MS),
        },
        "malformed",
    ),
    (
        {
            "message_id": 90,
            "message_key": "torn",
            "payload": "{",
            "arrived_at": from_epoch_ms(NOW_MS - DAY_MS),
        },
        "malformed",
    ),
    ({"message_id": 91, "message_key": "", "payload": ""}, "malformed"),
    ({}, "malformed"),
    (make_message(92, "tagged", tags=[None]), "mistyped"),
    (make_message(93, None), "incomplete"),
]


def to_expected_dead_letters(rejections):
    return [
        (*(row.get(column) for column in schemas.MESSAGE), status)
        for row, status in rejections
    ]


def test_embedding_reads_log_once_and_dead_letters_invalid_messages_unchanged(
    spark, tmp_path
):
    rows = [
        make_message(1, "a"),
        make_message(1, "a"),
        make_message(None, "b"),
        *(row for row, _ in REJECTED_MESSAGES),
    ]
    input_path = append_parquet_file(tmp_path / "incoming", schemas.MESSAGE, rows)
    log = ParquetLog(spark, f"{tmp_path}/embedded")
    rows_read = count_rows_read(
        spark,
        lambda: embed.embed(spark, input_path, log.path, once(tmp_path), from_log=True),
    )
    assert values(log.read().filter("message_id IS NOT NULL"), "message_key") == [
        "a",
        "a",
        "b",
    ]
    assert_same_rows(
        values(log.dead_letters(), *schemas.MESSAGE, "error"),
        to_expected_dead_letters(REJECTED_MESSAGES),
    )
    assert rows_read == len(rows)


def test_indexing_consumes_log_once_and_records_rejected_messages_unchanged(
    spark, tmp_path
):
    search_table = index.open_search_table(spark, f"{tmp_path}/search")
    rejected_table = Table(spark, f"{tmp_path}/rejected")
    rejections = [
        *REJECTED_MESSAGES,
        (
            {**make_message(94, "a", embedding=vector()), "message_key": "a"},
            "unusable_embedding",
        ),
    ]
    valid_messages = [
        make_message(1, "a"),
        make_message(2, "a", embedding=vector(1)),
        make_message(None, "b"),
        make_message(None, "b"),
    ]
    for batch, expected_count in (
        ([], 0),
        ([row for row, _ in rejections], 0),
        (valid_messages, 2),
        ([REJECTED_MESSAGES[0][0]], 2),
    ):
        input_path = append_parquet_file(tmp_path / "incoming", schemas.MESSAGE, batch)
        assert (
            index.index(
                spark,
                input_path,
                search_table.path,
                rejected_table.path,
                once(tmp_path),
            )
            == expected_count
        )
    assert values(search_table.read(), "id", "embedding", "last_message_id") == [
        ("a", vector(1), 2),
        ("b", None, None),
    ]
    assert rejected_table.read().columns == [*schemas.MESSAGE, "status"]
    assert_same_rows(
        values(rejected_table.read(), *schemas.MESSAGE, "status"),
        to_expected_dead_letters([*rejections, REJECTED_MESSAGES[0]]),
    )
    first_batch_logs = tmp_path.glob("checkpoint/*/sources/*/0")
    assert (
        sum("/incoming/" in log_file.read_text() for log_file in first_batch_logs) == 1
    )


def test_rejections_are_recorded_once_when_interrupted_after_parsing(
    spark, tmp_path, monkeypatch
):
    input_path = append_parquet_file(
        tmp_path / "incoming",
        schemas.MESSAGE,
        [make_message(1, "a"), make_message(2, None)],
    )
    paths = (input_path, f"{tmp_path}/search", f"{tmp_path}/rejected")

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            StreamingQueryGroup,
            "start_downstream",
            lambda query_group, *_: query_group.run(interrupt),
        )
        index.index(spark, *paths, once(tmp_path))
    for _ in range(2):
        assert index.index(spark, *paths, once(tmp_path)) == 1
    assert values(Table(spark, paths[2]).read(), "message_id", "status") == [
        (2, "incomplete")
    ]


def test_upsert_into_new_table_reads_changes_once(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/table", {"id": "string", "crawl_time": "bigint"})
    rows = [
        {"id": "a", "crawl_time": NOW_MS},
        {"id": "a", "crawl_time": NOW_MS - DAY_MS},
        {"id": "undated"},
        {},
    ]
    changes_df = Table(
        spark,
        append_parquet_file(tmp_path / "changes", table.layout, rows),
        table.layout,
    ).read()
    table.create()
    time_col = F.col("crawl_time")
    rows_read = count_rows_read(
        spark,
        lambda: upsert(
            table,
            changes_df,
            ["id"],
            time_col,
            lambda existing_df, new_df: existing_df.union(new_df),
        ),
    )
    assert values(table.read(), *table.layout) == values(changes_df, *table.layout)
    assert rows_read == len(rows)
