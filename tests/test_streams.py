"""Tests for streaming jobs restarted between micro-batches. Malformed payloads are synthetic test data."""

import json
import random
import shutil
from collections import defaultdict
from pathlib import Path

import pytest

from broadsheet import schemas
from broadsheet.jobs import clean, index, ingest, serve, trending
from broadsheet.operators.trends import TRENDING_WINDOW_SCHEMA
from broadsheet.plans import cleaning, cleaning_sql, duplicates_sql, trends_sql
from broadsheet.sources.logs import ParquetLog
from broadsheet.sources.raw_zone import RawZone
from broadsheet.sources.tables import Table
from broadsheet.streaming import dedup
from broadsheet.streaming.history import open_history_table
from broadsheet.streaming.runner import StreamOptions, StreamingQueryGroup
from tests.support import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    NOW_MS,
    assert_matches_sql,
    from_epoch_ms,
    append_parquet_file,
    create_df,
    once,
    values,
    vector,
    write_tables,
)

BODY = "the river rose overnight and closed the northern road " * 3


def make_message(message_id, article_id, **fields):
    article = {
        "id": article_id,
        "url": "u",
        "title": f"v{message_id}",
        "content": BODY,
        "source": "s",
        "crawlTime": NOW_MS,
    }
    return {
        "message_id": message_id,
        "payload": json.dumps({**article, **fields}),
        "arrived_at": from_epoch_ms(NOW_MS),
    }


def read_state_values(spark, checkpoint, expression):
    """Evaluate a SQL expression against a query's state store and return the values."""
    state_df = spark.read.format("statestore").load(str(checkpoint))
    return values(state_df.selectExpr(f"{expression} AS held"), "held")


def test_clean_stream_matches_reference_sql(spark, data_dir):
    clean_df = cleaning.clean_stream_job(spark, data_dir)
    assert (
        assert_matches_sql(
            clean_df.drop("language"),
            cleaning_sql.CLEAN_TABLE_WITHOUT_LANGUAGE,
            data_dir,
        )
        > 0
    )
    languages = values(clean_df, "language")
    assert None not in languages and languages.count("vi") > len(languages) / 2


def test_cleaning_keeps_first_valid_message_across_restarts(spark, tmp_path):
    examples_path = append_parquet_file(
        tmp_path / "examples",
        schemas.CLEAN_ARTICLE,
        [{"content": BODY, "language": "en"}],
    )
    hot_key_messages = [
        make_message(message_id, "hot") for message_id in range(900, 99, -1)
    ]
    first_batch = [
        make_message(1, "stub", content="short"),
        {"message_id": 2, "payload": "{"},
        *hot_key_messages,
    ]
    output_paths = [
        f"{tmp_path}/{name}" for name in ("clean", "outgoing", "quarantine")
    ]
    for batch in (
        first_batch,
        [
            make_message(1000, "hot"),
            make_message(1002, "stub"),
            make_message(1001, "stub"),
        ],
    ):
        clean.clean(
            spark,
            append_parquet_file(tmp_path / "incoming", schemas.MESSAGE, batch),
            examples_path,
            *output_paths,
            once(tmp_path),
        )
    expected = [("hot", "v100", "en"), ("stub", "v1001", "en")]
    assert (
        values(Table(spark, output_paths[0]).read(), "id", "title", "language")
        == expected
    )
    published = values(
        ParquetLog(spark, output_paths[1]).read(), "message_key", "payload"
    )
    assert [
        (key, json.loads(payload)["title"], json.loads(payload)["language"])
        for key, payload in published
    ] == expected
    assert values(
        Table(spark, output_paths[2]).read(), "message_id", "payload", "status"
    ) == [(2, "{", "malformed")]


def test_dedup_accepts_duplicates_after_one_day_and_evicts_expired_state(
    spark, tmp_path
):
    batches = [
        [(2, "a", 0), (1, "a", 0), (1, "a", 0), (3, "b", 0), (4, "a", DAY_MS - 1)]
        + [(n, f"old{n}", 0) for n in range(11, 210)],
        [
            (5, "a", DAY_MS),
            (6, "a", DAY_MS + 1),
            (7, "a", 2 * DAY_MS + 1),
            (8, "a", 2 * DAY_MS + 2),
        ],
        [(9, "a", 3 * DAY_MS), (10, "late", -DAY_MS)],
    ]
    for batch in batches:
        rows = [
            {"message_id": message_id, "id": article_id, "crawl_time": NOW_MS + offset}
            for message_id, article_id, offset in batch
        ]
        input_path = append_parquet_file(
            tmp_path / "incoming", schemas.RAW_ARTICLE, rows
        )
        clean.suppress_repeats(spark, input_path, f"{tmp_path}/kept", once(tmp_path))
    assert values(Table(spark, f"{tmp_path}/kept").read(), "message_id") == [
        1,
        3,
        6,
        8,
        *range(10, 210),
    ]
    assert read_state_values(spark, tmp_path / "checkpoint/kept", "key.id") == ["a"]


def test_dedup_state_input_has_only_id_packed_array_and_void_column(spark, tmp_path):
    articles_df = Table(
        spark,
        append_parquet_file(tmp_path / "incoming", schemas.RAW_ARTICLE, []),
        schemas.RAW_ARTICLE,
    ).read_stream()
    plan_node = (
        dedup.deduplicate_within_window(articles_df)._jdf.queryExecution().analyzed()
    )
    while plan_node.nodeName() != "FlatMapGroupsInPandasWithState":
        plan_node = plan_node.children().last()
    assert (
        plan_node.child().schema().simpleString()
        == "struct<id:string,place:array<bigint>,clock:void>"
    )


def test_dedup_handles_nulls_large_message_ids_and_hot_key(spark, tmp_path):
    large_id = 2**62 + 1
    batches = [
        [
            (None, "unnumbered", 0),
            (1, "unnumbered", 1),
            (2, None, 0),
            (3, None, 1),
            (4, "", 0),
            (5, "undated", None),
        ],
        [],
        [
            (6, "unnumbered", DAY_MS),
            (7, "unnumbered", DAY_MS + 1),
            (8, None, DAY_MS),
            (9, "", DAY_MS + 1),
            (9, "", DAY_MS + 1),
        ],
        [
            (large_id + hour, "hot", (24 + hour) * HOUR_MS)
            for hour in reversed(range(600))
        ]
        * 2,
    ]
    for batch in batches:
        rows = [
            {
                "message_id": message_id,
                "id": article_id,
                "crawl_time": None if offset is None else NOW_MS + offset,
            }
            for message_id, article_id, offset in batch
        ]
        input_path = append_parquet_file(
            tmp_path / "incoming", schemas.RAW_ARTICLE, rows
        )
        clean.suppress_repeats(spark, input_path, f"{tmp_path}/kept", once(tmp_path))
    retained_ids = values(Table(spark, f"{tmp_path}/kept").read(), "message_id")
    assert retained_ids == [None, 2, 4, 7, 9, *range(large_id, large_id + 600, 25)]


def test_near_duplicate_state_persists_across_restarts(spark, tmp_path):
    rng = random.Random(4)
    stories = [[f"word{rng.randrange(10**6)}" for _ in range(150)] for _ in range(4)]
    articles = [
        {
            "id": f"a{n:03d}",
            "source": "s",
            "content": " ".join(rng.choice(stories)[rng.choice([0, 0, 1, 2, 4, 6]) :]),
            "crawl_time": NOW_MS + rng.randrange(40) * 6 * HOUR_MS,
            "process_time": from_epoch_ms(NOW_MS),
        }
        for n in range(200)
    ]
    articles.sort(key=lambda row: (row["crawl_time"], row["id"]))
    for batch in (articles[:101], articles[101:]):
        input_path = append_parquet_file(
            tmp_path / "incoming", schemas.CLEAN_ARTICLE, rng.sample(batch, len(batch))
        )
        clean.drop_near_duplicates(
            spark, input_path, f"{tmp_path}/kept", once(tmp_path)
        )
    deduplicated_df = (
        Table(spark, f"{tmp_path}/kept")
        .read()
        .select("id", "source", "crawl_time", "fingerprint")
    )
    tables_dir = write_tables(tmp_path, cleaned_articles=articles)
    assert (
        4
        < assert_matches_sql(
            deduplicated_df, duplicates_sql.DEDUPLICATED_ARTICLES, tables_dir
        )
        < 150
    )
    oldest_time, *_ = read_state_values(
        spark, tmp_path / "checkpoint/kept", "array_min(value.groupState.times)"
    )
    assert oldest_time >= articles[-1]["crawl_time"] - DAY_MS - HOUR_MS


def test_near_duplicate_state_key_count_is_bounded(spark, tmp_path):
    rng = random.Random(5)
    common_words = [f"common{n}" for n in range(41)] * 3
    bodies = [
        [f"word{rng.randrange(10**6)}" for _ in range(16)] + common_words * (n % 2)
        for n in range(2400)
    ]
    crawl_times = [NOW_MS + rng.randrange(26) * HOUR_MS for _ in bodies]
    articles = [
        {
            "id": f"a{n}",
            "source": "s",
            "content": " ".join(body),
            "crawl_time": crawl_time,
        }
        for n, (body, crawl_time) in enumerate(zip(bodies, crawl_times))
    ]
    input_path = append_parquet_file(
        tmp_path / "incoming", schemas.CLEAN_ARTICLE, articles
    )
    clean.drop_near_duplicates(spark, input_path, f"{tmp_path}/kept", once(tmp_path))
    deduplicated_df = (
        Table(spark, f"{tmp_path}/kept")
        .read()
        .select("id", "source", "crawl_time", "fingerprint")
    )
    tables_dir = write_tables(tmp_path, cleaned_articles=articles)
    assert (
        1200
        < assert_matches_sql(
            deduplicated_df, duplicates_sql.DEDUPLICATED_ARTICLES, tables_dir
        )
        < 2400
    )
    assert len(read_state_values(spark, tmp_path / "checkpoint/kept", "1")) <= 4096


def feed(late_share=0.0):
    """Generate 12 hours of clustered articles in arrival order, with a spike just after the sixth hour."""
    rng = random.Random(9)
    minutes = sorted([*(rng.randrange(720) for _ in range(900)), *[362] * 60])
    return [
        {
            "message_id": message_id,
            "cluster_id": rng.choice([1, 1, 2**40, -3, None]),
            "title": f"t{message_id}",
            "source": rng.choice("abc"),
            "arrived_at": from_epoch_ms(NOW_MS + minute * MINUTE_MS),
            "event_time": from_epoch_ms(
                NOW_MS
                + (minute - (rng.random() < late_share) * rng.randrange(40)) * MINUTE_MS
            ),
        }
        for message_id, minute in enumerate(minutes)
    ]


def run_per_batch(tmp_path, articles, job):
    for is_second_batch in (False, True):
        batch = [
            row
            for row in articles
            if (row["arrived_at"] >= from_epoch_ms(NOW_MS + 6 * HOUR_MS))
            == is_second_batch
        ]
        job(
            append_parquet_file(tmp_path / "incoming", schemas.CLUSTERED_ARTICLE, batch)
        )
    return write_tables(tmp_path, clustered_articles=articles)


def test_trend_windows_are_appended_exactly_once_after_interrupted_run(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, f"{tmp_path}/trending", TRENDING_WINDOW_SCHEMA)
    updates_path = f"{tmp_path}/updates"

    def raise_interrupted(*_):
        raise InterruptedError

    def run_job(input_path):
        trending.trending_stream(
            spark, input_path, table.path, updates_path, once(tmp_path)
        )

    def run_and_fail_before_commit(input_path):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Table, "append", raise_interrupted)
            run_job(input_path)

    runs = iter([run_and_fail_before_commit, run_job])
    tables_dir = run_per_batch(
        tmp_path, feed(), lambda input_path: next(runs)(input_path)
    )
    run_job(f"{tmp_path}/incoming")
    assert (
        assert_matches_sql(
            table.read(), trends_sql.FINALIZED_TRENDING_WINDOWS, tables_dir
        )
        > 0
    )
    assert (
        assert_matches_sql(
            trending.latest_scores(spark, updates_path),
            trends_sql.LATEST_SCORES,
            tables_dir,
        )
        > 0
    )
    counts = defaultdict(list)
    for _, key, payload in values(
        ParquetLog(spark, updates_path).read(), "message_id", "message_key", "payload"
    ):
        update = json.loads(payload)
        assert key == str(update["cluster_id"])
        counts[key, update["window_start"]].append(update["article_count"])
    assert (
        all(series == sorted(set(series)) for series in counts.values())
        and max(map(len, counts.values())) == 2
    )
    assert read_state_values(
        spark, tmp_path / "checkpoint/updates", "key.window.start"
    )[0] > from_epoch_ms(NOW_MS + 330 * MINUTE_MS)
    published_ids = values(ParquetLog(spark, updates_path).read(), "message_id")
    assert len(set(published_ids)) == len(published_ids)


def test_late_articles_count_only_in_open_windows(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/coverage", trending.WINDOW_COVERAGE)

    def count_and_publish(input_path):
        trending.count_coverage(spark, input_path, table.path, once(tmp_path))
        trending.score_updates(
            spark, input_path, f"{tmp_path}/updates", once(tmp_path / "scores")
        )

    tables_dir = run_per_batch(tmp_path, feed(late_share=0.5), count_and_publish)
    assert (
        assert_matches_sql(
            table.read(), trends_sql.COVERAGE_WITH_LATE_ARRIVALS, tables_dir
        )
        > 0
    )
    finalized_df = table.read().where("article_count >= 3 AND source_count >= 2")
    published_df = trending.latest_scores(spark, f"{tmp_path}/updates")
    assert set(values(finalized_df, *finalized_df.columns)) < set(
        values(published_df, *finalized_df.columns)
    )


def test_window_state_uses_flat_key(spark, tmp_path):
    rows = [
        {"cluster_id": 1, "source": "s", "event_time": from_epoch_ms(NOW_MS + offset)}
        for offset in (0, HOUR_MS)
    ]
    input_path = append_parquet_file(
        tmp_path / "incoming", schemas.CLUSTERED_ARTICLE, rows
    )
    trending.count_coverage(spark, input_path, f"{tmp_path}/coverage", once(tmp_path))
    key_types = read_state_values(spark, tmp_path / "checkpoint/windows", "typeof(key)")
    assert key_types == ["struct<window_time(window):timestamp,cluster_id:bigint>"] * 10


@pytest.mark.parametrize("origin", [NOW_MS, MINUTE_MS])
def test_windows_finalize_exactly_at_watermark_with_nulls_and_duplicates(
    spark, tmp_path, origin
):
    table = Table(spark, f"{tmp_path}/coverage", trending.WINDOW_COVERAGE)

    def process_batch(*batch):
        rows = [
            {
                "cluster_id": cluster_id,
                "source": source,
                "event_time": (
                    None if offset is None else from_epoch_ms(origin + offset)
                ),
            }
            for cluster_id, source, offset in batch
        ]
        input_path = append_parquet_file(
            tmp_path / "incoming", schemas.CLUSTERED_ARTICLE, rows
        )
        trending.count_coverage(spark, input_path, table.path, once(tmp_path))
        return values(table.read(), *table.layout)

    first_window = (1, from_epoch_ms(origin - 9 * MINUTE_MS), 3, 1)
    second_window = (1, from_epoch_ms(origin - 8 * MINUTE_MS), 4, 2)
    edge_cases = [(1, "a", 0), (1, "a", 0), (1, "undated", None), (None, "a", DAY_MS)]
    assert process_batch(*edge_cases, (2, "a", 11 * MINUTE_MS - 0.001)) == []
    assert process_batch((1, None, MINUTE_MS - 0.001), (2, "a", 11 * MINUTE_MS)) == [
        first_window
    ]
    assert process_batch() == [first_window]
    assert process_batch((1, "", 0), (2, "a", 12 * MINUTE_MS)) == [
        first_window,
        second_window,
    ]


def test_spike_history_persists_across_restarts(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/alerts", trending.SPIKE_ALERT)
    tables_dir = run_per_batch(
        tmp_path,
        feed(),
        lambda input_path: trending.alert_spikes(
            spark, input_path, table.path, once(tmp_path)
        ),
    )
    assert_matches_sql(table.read(), trends_sql.SPIKE_ALERTS, tables_dir)
    assert (1, from_epoch_ms(NOW_MS + 6 * HOUR_MS)) in values(
        table.read(), "cluster_id", "window_start"
    )


def test_reading_history_deduplicates_events(spark, tmp_path):
    def make_event(event_type, minute, article_id="a"):
        return {
            "user_id": "u",
            "article_id": article_id,
            "event_type": event_type,
            "event_time": from_epoch_ms(minute * MINUTE_MS),
        }

    table = open_history_table(spark, f"{tmp_path}/histories")
    first_batch = [
        make_event("VIEW", 9),
        make_event("VIEW", 9),
        make_event("LIKE", 9, None),
    ]
    second_batch = [make_event("VIEW", 9), make_event("LIKE", 1)]
    for batch in (first_batch, second_batch):
        input_path = append_parquet_file(
            tmp_path / "incoming", schemas.READER_EVENT, batch
        )
        serve.track_reading(spark, input_path, table.path, once(tmp_path))
    for superseded_dir in table.superseded():
        shutil.rmtree(superseded_dir.removeprefix("file:"))
    assert values(table.read(), *table.layout) == [
        ("u", "a", 2, True, from_epoch_ms(MINUTE_MS), from_epoch_ms(9 * MINUTE_MS))
    ]


def test_index_upsert_is_last_write_wins_and_idempotent(spark, tmp_path):
    table = index.open_search_table(spark, f"{tmp_path}/search")
    rejected_path = f"{tmp_path}/rejected"
    table.replace(
        create_df(
            spark,
            schemas.INDEXED_ARTICLE,
            [{"id": article_id, "trending_score": 1.0} for article_id in "ab"],
        )
    )
    older_messages = [
        make_message(1, "a"),
        make_message(2, "b", embedding=vector()),
        make_message(3, None),
        make_message(4, "c", title=None),
    ]
    input_path = append_parquet_file(
        tmp_path / "incoming",
        schemas.MESSAGE,
        [make_message(5, "a", embedding=vector(1)), *older_messages],
    )
    assert (
        index.index(spark, input_path, table.path, rejected_path, once(tmp_path)) == 3
    )
    replay_path = append_parquet_file(
        tmp_path / "replayed", schemas.MESSAGE, older_messages
    )
    for _ in range(2):
        assert (
            index.index(
                spark,
                replay_path,
                table.path,
                f"{rejected_path}-again",
                once(tmp_path / "again"),
            )
            == 3
        )
    append_parquet_file(replay_path, schemas.MESSAGE, [make_message(6, "d")])
    assert (
        index.index(
            spark,
            replay_path,
            table.path,
            f"{rejected_path}-afresh",
            once(tmp_path / "afresh"),
        )
        == 4
    )
    assert values(
        table.read(), "id", "title", "trending_score", "embedding", "last_message_id"
    ) == [
        ("a", "v5", None, vector(1), 5),
        ("b", None, 1.0, None, None),
        ("c", None, None, None, 4),
        ("d", "v6", None, None, 6),
    ]
    rejection_reasons = values(
        Table(spark, rejected_path).read(), "message_id", "status"
    )
    assert rejection_reasons == [(2, "unusable_embedding"), (3, "incomplete")]


def test_archive_preserves_text_and_special_source_names_and_prunes_partitions(
    spark, tmp_path, capsys
):
    content = "line\none\r\x00  📰"
    rows = [
        make_message(n, "a", source=source, content=content)
        for n, source in enumerate(["007", "", "a/b=c"])
    ]
    input_path = append_parquet_file(
        tmp_path / "incoming",
        schemas.MESSAGE,
        [*rows, make_message(9, "a", crawlTime=NOW_MS - 1)],
    )
    for _ in range(2):
        ingest.archive(
            spark,
            input_path,
            f"{tmp_path}/raw",
            f"{tmp_path}/quarantine",
            once(tmp_path),
        )
    archived_df = RawZone(spark, f"{tmp_path}/raw").read()
    assert values(archived_df, "source", "content") == [
        ("", content),
        ("007", content),
        ("a/b=c", content),
        ("s", BODY),
    ]
    (line,) = (
        path.read_text()
        for path in tmp_path.glob("raw/source=s/date=2025-02-28/part-*.json")
    )
    assert json.loads(line)["crawlTime"] == NOW_MS - 1
    partition_df = RawZone(spark, f"{tmp_path}/raw").read(source="s", date="2025-02-28")
    partition_df.explain("formatted")
    assert (
        partition_df.count() == 1
        and "PartitionFilters: [isnotnull(source" in capsys.readouterr().out
    )
    with pytest.raises(ValueError, match="another checkpoint"):
        ingest.archive(
            spark,
            input_path,
            f"{tmp_path}/raw",
            f"{tmp_path}/quarantine",
            once(tmp_path / "afresh"),
        )


def test_continuous_run_performs_maintenance_and_stops_queries_on_error(
    spark, tmp_path
):
    input_path = append_parquet_file(
        tmp_path / "incoming", schemas.STOP_WORD, [{"word": "first"}]
    )
    table = Table(spark, f"{tmp_path}/copy", schemas.STOP_WORD)

    def run_maintenance():
        copied_words = values(table.read(), "word")
        if copied_words == ["first", "second"]:
            raise InterruptedError
        if copied_words and len(list(tmp_path.glob("incoming/*.parquet"))) == 1:
            staging_dir = append_parquet_file(
                tmp_path / "staged", schemas.STOP_WORD, [{"word": "second"}]
            )
            next(Path(staging_dir).iterdir()).rename(f"{input_path}/later.parquet")

    options = StreamOptions(f"{tmp_path}/checkpoint", interval_seconds=0.2)
    with pytest.raises(InterruptedError), StreamingQueryGroup(
        spark, options
    ) as query_group:
        query_group.start(
            "copy", Table(spark, input_path, schemas.STOP_WORD).read_stream(), table
        )
        query_group.run(run_maintenance)
    assert spark.streams.active == []
