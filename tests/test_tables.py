"""Tests for table storage, stream replay and the shared workspace."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from broadsheet import schemas, workspace
from broadsheet.jobs import maintain
from broadsheet.session import temporary_settings
from broadsheet.sources import files
from broadsheet.sources.catalog import get_table_path
from broadsheet.sources.replay import replay_by_period, replay_in_order
from broadsheet.sources.tables import Table
from broadsheet.streaming.runner import StreamingQueryGroup
from tests.support import (
    DAY_MS,
    NOW,
    NOW_MS,
    from_epoch_ms,
    append_parquet_file,
    once,
    values,
    write_tables,
)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(PySparkException, match="halfway"):
        table.rewrite(
            lambda df: df.selectExpr("IF(id = 1, raise_error('halfway'), id) AS id")
        )
    assert values(table.read(), "id") == [0, 1]
    snapshot_df = table.read()
    table.rewrite(lambda df: df.filter("id = 1"))
    assert values(table.read(), "id") == [1] and values(snapshot_df, "id") == [0, 1]
    assert (
        maintain.list_superseded(spark, table.path)
        .splitlines()[0]
        .endswith("000000001-replace")
    )


def test_append_evolves_schema_without_rewriting_files(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(1))
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    table.append(spark.range(1, 2).selectExpr("id", "'new' AS extra"))
    assert values(table.read(), "id", "extra") == [(0, None), (1, "new")]
    assert original_mtimes == {
        path: path.stat().st_mtime_ns for path in original_mtimes
    }


def test_plain_parquet_tables_are_read_only(spark, tmp_path):
    table = Table(
        spark, append_parquet_file(tmp_path, schemas.STOP_WORD, [{"word": "a"}])
    )
    with pytest.raises(ValueError, match="only read"):
        table.replace(spark.range(1))
    assert values(table.read(), "word") == ["a"]
    with pytest.raises(FileNotFoundError):
        Table(spark, f"{tmp_path}/missing", schemas.STOP_WORD).read()


def test_in_place_retention_is_idempotent(spark, tmp_path):
    crawl_times = [NOW_MS - 30 * DAY_MS - 1, NOW_MS - 30 * DAY_MS, None]
    parquet_dir = write_tables(
        tmp_path,
        indexed_articles=[{"crawl_time": crawl_time} for crawl_time in crawl_times],
    )
    lake_dir = f"{tmp_path}/lake"
    for source_dir, output_dir, deleted_count in (
        (parquet_dir, lake_dir, 1),
        (lake_dir, None, 0),
    ):
        report_df = maintain.expire(spark, source_dir, output_dir, NOW)
        rows = values(report_df, *report_df.columns)
        assert rows[2] == (
            "indexed_articles",
            30,
            deleted_count,
            2,
            crawl_times[1],
        ) and rows[4] == ("raw_messages", 7, 0, 0, None)
    assert Path(get_table_path(parquet_dir, "indexed_articles")).exists()


def collect_replay_batches(spark, replay, folder):
    """Run a replay and return its event times in epoch minutes, grouped by micro-batch."""
    output_table = Table(spark, f"{folder}/output")
    with StreamingQueryGroup(spark, once(folder)) as query_group:
        events_df = Table(spark, replay.path, schemas.READER_EVENT).read_stream(
            replay.files_per_batch
        )
        query_group.start(
            "copy",
            events_df.selectExpr(
                "now() AS batch", "unix_seconds(event_time) DIV 60 AS minute"
            ),
            output_table,
        )
        query_group.run()
    rows = values(output_table.read(), "batch", "minute")
    return [
        [minute for row_batch, minute in rows if row_batch == batch]
        for batch in sorted({batch for batch, _ in rows})
    ]


@pytest.fixture
def events(spark, tmp_path):
    rows = [
        {"event_time": from_epoch_ms(minute * 60_000)}
        for minute in (100, 20, 21, 22, 23, 24, -5, 90, 99)
    ]
    return Table(
        spark,
        append_parquet_file(tmp_path / "events", schemas.READER_EVENT, rows),
        schemas.READER_EVENT,
    )


def test_replay_in_order(spark, events, tmp_path):
    batches = collect_replay_batches(
        spark,
        replay_in_order(events, ["event_time"], f"{tmp_path}/replay", 3),
        tmp_path,
    )
    assert len(batches) == 3 and sum(batches, []) == [
        -5,
        20,
        21,
        22,
        23,
        24,
        90,
        99,
        100,
    ]


@pytest.mark.parametrize("keeps_stamps", [True, False])
def test_replay_by_period_preserves_boundaries_of_uneven_batches(
    spark, events, tmp_path, monkeypatch, keeps_stamps
):
    if not keeps_stamps:
        monkeypatch.setattr(files, "set_modified", lambda *_: None)
    with temporary_settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        replay = replay_by_period(events, "event_time", 600_000, f"{tmp_path}/replay")
    assert replay.files_per_batch == 3
    assert collect_replay_batches(spark, replay, tmp_path) == [
        [-5],
        [20, 21, 22, 23, 24],
        [90, 99],
        [100],
    ]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = workspace.materialize(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 3
    )
    assert Path(workspace.allocate_scratch_dir(spark, "x")).parent == checkpoint_dir


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
