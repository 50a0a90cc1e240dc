"""Tests for chained jobs: no records are lost between stages, and replays are idempotent."""

import shutil
from pathlib import Path

import numpy as np
import regex
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.functions.text import fold_case_and_accents
from broadsheet.jobs import chain, clean, cluster, embed, index, ingest, maintain
from broadsheet.operators.keyword_index import KeywordIndex
from broadsheet.operators.vector_index import VectorIndex
from broadsheet.plans import search, search_sql, storage, storage_sql
from broadsheet.sources.catalog import get_table_path
from broadsheet.sources.logs import ParquetLog
from broadsheet.sources.raw_zone import RawZone
from broadsheet.sources.tables import Table
from broadsheet.sources.upserts import delete_before, upsert
from broadsheet.streaming.runner import StreamingQueryGroup
from tests.support import (
    DAY_MS,
    NOW,
    NOW_MS,
    assert_matches_sql,
    from_epoch_ms,
    append_parquet_file,
    create_df,
    is_valid_embedding,
    once,
    records,
    read_table_records,
    l2_normalize,
    values,
    vector,
    write_tables,
)
from tests.test_streams import BODY, make_message
from tests.test_vectors import PROBE_SCHEMA, compute_recall


def make_article(article_id, age_days=0, **overrides):
    defaults = {
        "id": article_id,
        "url": "u",
        "title": article_id,
        "content": BODY,
        "source": "s",
    }
    return {**defaults, "crawl_time": NOW_MS - age_days * DAY_MS, **overrides}


def test_backfill_accepts_all_published_articles(spark, tmp_path):
    table_path = append_parquet_file(
        tmp_path / "table",
        schemas.CLEAN_ARTICLE,
        [make_article(f"a{n}") for n in range(30)],
    )
    for log_name in ("log", "again"):
        clean.publish(spark, table_path, f"{tmp_path}/{log_name}")
    logs = (
        ParquetLog(spark, f"{tmp_path}/{log_name}") for log_name in ("log", "again")
    )
    published, republished = (
        values(log.read(), "message_id", "message_key") for log in logs
    )
    assert published == republished and len(dict(published)) == 30
    ingest.validate(
        spark,
        f"{tmp_path}/log",
        f"{tmp_path}/raw",
        f"{tmp_path}/quarantine",
        once(tmp_path),
    )
    verdicts_df = clean.backfill(
        spark, f"{tmp_path}/raw", f"{tmp_path}/clean", f"{tmp_path}/refused"
    )
    assert values(verdicts_df, "verdict", "count") == [("accepted", 30)]


def test_stream_reads_each_row_exactly_once_across_write_modes(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/clean", clean.CLEAN_ROW_SCHEMA)
    log = ParquetLog(spark, f"{tmp_path}/embedded")

    def append_via_stream(article_id):
        source_table = Table(
            spark,
            append_parquet_file(
                tmp_path / "incoming", table.layout, [make_article(article_id)]
            ),
            table.layout,
        )
        with StreamingQueryGroup(spark, once(tmp_path / "feeder")) as streams:
            streams.start("copy", streams.follow(source_table), table)
            streams.run()

    table.replace(create_df(spark, table.layout, [make_article("replaced")]))
    table.replace(
        create_df(
            spark,
            table.layout,
            [make_article("backfilled"), make_article("expired", 9)],
        )
    )
    embed.embed(spark, table.path, log.path, once(tmp_path))
    append_via_stream("streamed")
    delete_before(table, F.col("crawl_time"), NOW_MS - DAY_MS)
    table.append(create_df(spark, table.layout, [make_article("appended")]))
    append_via_stream("last")
    embed.embed(spark, table.path, log.path, once(tmp_path))
    assert values(log.read(), "message_key") == [
        "appended",
        "backfilled",
        "expired",
        "last",
        "streamed",
    ]
    assert len(set(values(log.read(), "message_id"))) == 5
    embed.embed(spark, table.path, f"{tmp_path}/afresh", once(tmp_path / "second"))
    assert values(
        ParquetLog(spark, f"{tmp_path}/afresh").read(), "message_key"
    ) == values(table.read(), "id")


def test_reindexing_preserves_trending_scores(spark, tmp_path):
    table = index.open_search_table(spark, f"{tmp_path}/search")
    cleaned_path = append_parquet_file(
        tmp_path / "table",
        schemas.CLEAN_ARTICLE,
        [make_article("a"), make_article("b", tags=[None])],
    )
    clean.publish(spark, cleaned_path, f"{tmp_path}/cleaned")
    paths = [
        f"{tmp_path}/{name}"
        for name in ("cleaned", "embedded", "search", "rejected", "embedding")
    ]
    expected_counts = {"documents": 1, "cleaned_messages": 2, "embedding_messages": 1}
    assert chain.rebuild_search(spark, *paths, f"{tmp_path}/first") == expected_counts
    table.rewrite(lambda df: df.withColumn("trending_score", F.lit(7.0)))
    assert chain.rebuild_search(spark, *paths, f"{tmp_path}/second") == expected_counts
    assert values(table.read(), "id", "trending_score") == [("a", 7.0)]


def test_topic_stream_reloads_updated_cluster_assignments(spark, tmp_path, monkeypatch):
    clustered_table = Table(spark, f"{tmp_path}/clustered", schemas.CLUSTERED_ARTICLE)
    original_run = StreamingQueryGroup.run

    def reassign_and_publish(version):
        clustered_table.replace(
            create_df(
                spark, clustered_table.layout, [{"id": "a", "cluster_id": version}]
            )
        )
        return append_parquet_file(
            tmp_path / "incoming", schemas.MESSAGE, [make_message(version, "a")]
        )

    def run_with_cluster_update(streams, until):
        original_run(streams)
        if len(list(tmp_path.glob("incoming/*"))) == 1:
            reassign_and_publish(2)
        return until()

    monkeypatch.setattr(StreamingQueryGroup, "run", run_with_cluster_update)
    cluster.attach_topics(
        spark,
        reassign_and_publish(1),
        clustered_table.path,
        f"{tmp_path}/feed",
        f"{tmp_path}/refused",
        once(tmp_path),
    )
    assert values(
        Table(spark, f"{tmp_path}/feed").read(), "message_id", "cluster_id"
    ) == [(1, 1), (2, 2)]


def test_rebuilt_search_table_matches_cleaned_articles(spark, data_dir):
    word_vectors = {
        row["token"]: row["embedding"]
        for row in read_table_records(data_dir, "word_vectors")
        if is_valid_embedding(row["embedding"])
    }
    rebuilt = {
        row["id"]: row for row in records(storage.search_rebuild_job(spark, data_dir))
    }
    assert len({row["last_message_id"] for row in rebuilt.values()} - {None}) == len(
        rebuilt
    )
    for row in read_table_records(data_dir, "cleaned_articles"):
        document = rebuilt.pop(row["id"])
        assert all(document[name] == row[name] for name in schemas.ENRICHED_ARTICLE)
        text = " ".join(row[name] or "" for name in ("title", "description", "content"))
        matched_vectors = [
            word_vectors[word]
            for word in regex.findall(r"[\p{L}\p{N}]+", fold_case_and_accents(text))
            if word in word_vectors
        ]
        assert (
            np.allclose(
                document["embedding"], l2_normalize(np.sum(matched_vectors, axis=0))
            )
            if matched_vectors
            else not document["embedding"]
        )
    assert not rebuilt


def test_rebuild_embeds_long_articles_without_truncation(spark, tmp_path):
    # The article and word vectors are synthetic.
    input_dir = write_tables(
        tmp_path,
        word_vectors=[
            {"token": "rain", "embedding": vector(1)},
            {"token": "goal", "embedding": vector(0, 1)},
        ],
        cleaned_articles=[make_article("long", content=f"goal {'filler ' * 5000}rain")],
    )
    (document,) = records(storage.search_rebuild_job(spark, input_dir))
    assert np.allclose(document["embedding"], vector(0.5**0.5, 0.5**0.5))


def test_upsert_rewrites_only_affected_partitions_without_metadata_growth(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), {"id": "string", "crawl_time": "bigint"})
    time_col = F.col("crawl_time")

    def upsert_and_get_stats(*rows):
        updates_df = create_df(spark, table.layout, rows)
        upsert(
            table,
            updates_df,
            ["id"],
            time_col,
            lambda existing_df, new_df: existing_df.join(
                new_df, "id", "left_anti"
            ).union(new_df),
        )
        latest_version_dir = Path(table.versions.newest().removeprefix("file:"))
        return (
            len(list(latest_version_dir.glob("day=*"))),
            (latest_version_dir / "_COMMITTED").stat().st_size,
        )

    table.create()
    assert (
        upsert_and_get_stats(
            make_article("old", 5),
            make_article("moved", 3),
            make_article("fresh"),
            {"id": "undated"},
        )[0]
        == 4
    )
    assert (
        len(
            {
                upsert_and_get_stats(make_article("moved")),
                *(upsert_and_get_stats(make_article(f"n{n}")) for n in range(5)),
            }
        )
        == 1
    )
    assert upsert_and_get_stats(make_article("moved"))[0] == 1
    delete_before(table, time_col, NOW_MS - DAY_MS)
    for path in table.superseded():
        shutil.rmtree(path.removeprefix("file:"))
    assert values(table.read(), "id") == [
        "fresh",
        "moved",
        *(f"n{n}" for n in range(5)),
        "undated",
    ]
    assert len(list(tmp_path.glob("*/day=*"))) == 2


def test_streams_resume_after_in_place_retention_cleanup(spark, tmp_path):
    lake_dir = str(tmp_path / "lake")
    log = ParquetLog(spark, get_table_path(lake_dir, "raw_messages"))
    raw_zone = RawZone(spark, f"{lake_dir}/raw_zone")
    table = Table(spark, get_table_path(lake_dir, "raw_articles"), schemas.RAW_ARTICLE)

    def publish_message(message_id, age_days):
        timestamp_ms = NOW_MS - age_days * DAY_MS
        row = {
            **make_message(message_id, f"a{message_id}", crawlTime=timestamp_ms),
            "arrived_at": from_epoch_ms(timestamp_ms),
        }
        log.append(create_df(spark, schemas.MESSAGE, [row]))

    def run_ingestion():
        ingest.archive(
            spark,
            log.path,
            raw_zone.path,
            f"{tmp_path}/quarantine",
            once(tmp_path / "archive"),
        )
        ingest.validate(
            spark,
            log.path,
            table.path,
            f"{tmp_path}/quarantine",
            once(tmp_path / "validate"),
        )

    for message_id, age_days in enumerate([91, 90, 7]):
        publish_message(message_id, age_days)
    run_ingestion()
    publish_message(3, 8)
    report = values(
        maintain.expire(spark, lake_dir, now=NOW), "layer", "rows_deleted", "rows_kept"
    )
    assert report == [
        ("raw_articles", 1, 2),
        ("raw_messages", 3, 1),
        ("raw_zone", 1, 2),
    ]
    for store, expected_count in ((log, 3), (raw_zone, 1)):
        assert (
            len(
                [
                    Path(path.removeprefix("file:")).unlink()
                    for path in store.superseded()
                ]
            )
            == expected_count
        )
    publish_message(4, 0)
    run_ingestion()
    assert values(log.read(), "message_id") == [2, 4]
    assert (
        values(raw_zone.read(), "id")
        == values(table.read(), "id")
        == ["a1", "a2", "a4"]
    )


def test_log_and_raw_zone_retention_matches_sql(spark, data_dir):
    retained_df = storage.log_and_raw_zone_retention_job(spark, data_dir)
    assert assert_matches_sql(retained_df, storage_sql.UNEXPIRED_RECORDS, data_dir) > 0


def test_index_sync_removes_replaced_and_deleted_articles(spark, tmp_path):
    table = index.open_search_table(spark, f"{tmp_path}/search")
    keyword_index_path = f"{tmp_path}/words"
    vector_index_path = f"{tmp_path}/vectors"
    duplicates = [make_article(f"c{n:03d}", embedding=vector(1)) for n in range(140)]
    table.replace(
        create_df(
            spark,
            table.layout,
            [*duplicates, make_article("changed", embedding=vector(0, 1))],
        )
    )
    index.build_keyword_index(spark, table.path, keyword_index_path)
    index.build_vector_index(spark, table.path, vector_index_path)
    current_articles = [
        *duplicates[135:],
        {"id": "changed"},
        make_article("new", embedding=vector(0, 0, 1)),
    ]
    table.replace(create_df(spark, table.layout, current_articles))
    index.synchronize_indexes(spark, table.path, keyword_index_path, vector_index_path)

    synced_index = KeywordIndex.load(spark, keyword_index_path)
    rebuilt_index = KeywordIndex.of(table.read())
    for attr in ("postings", "terms", "fields"):
        columns = getattr(rebuilt_index, attr).columns
        assert values(getattr(synced_index, attr), *columns) == values(
            getattr(rebuilt_index, attr), *columns
        )
    probe_df = create_df(
        spark, PROBE_SCHEMA, [{"probe": 0, "vector": vector(0, 1), "depth": 9}]
    )
    vector_index = VectorIndex.load(spark, vector_index_path)
    expected_ids = [*(row["id"] for row in duplicates[135:]), "new"]
    assert (
        values(vector_index.entries, "member")
        == values(vector_index.match(probe_df), "member")
        == expected_ids
    )


def test_search_results_after_index_maintenance(spark, data_dir, tmp_path):
    documents = {
        row["id"]: row for row in read_table_records(data_dir, "indexed_articles")
    }
    for row in sorted(
        read_table_records(data_dir, "embedded_articles"),
        key=lambda row: row["message_id"],
    ):
        if row["embedding"] is None or is_valid_embedding(row["embedding"]):
            documents[row["id"]] = row
    retained = [
        row
        for row in documents.values()
        if (row["crawl_time"] or NOW_MS) >= NOW_MS - 30 * DAY_MS
    ]
    requests = read_table_records(data_dir, "search_requests")
    reference_dir = write_tables(
        tmp_path, indexed_articles=retained, search_requests=requests
    )

    results_df = search.search_index_upkeep_job(spark, data_dir)
    assert (
        assert_matches_sql(
            results_df.filter("mode = 'keyword'").drop("mode"),
            search_sql.KEYWORD_PAGES,
            reference_dir,
        )
        > 0
    )
    page_sizes = (
        (row, 20 if row["page_size"] is None else max(0, min(row["page_size"], 100)))
        for row in requests
    )
    probes = {
        row["request_id"]: (row["embedding"], size)
        for row, size in page_sizes
        if is_valid_embedding(row["embedding"])
    }
    members = {
        row["id"]: row["embedding"]
        for row in retained
        if is_valid_embedding(row["embedding"])
    }
    assert (
        compute_recall(
            values(
                results_df.filter("mode = 'vector'"),
                "request_id",
                "rank",
                "id",
                "score",
            ),
            probes,
            members,
        )
        >= 0.9
    )
