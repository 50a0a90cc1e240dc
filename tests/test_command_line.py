"""End-to-end CLI tests that run jobs in sequence, each reading the previous job's output."""

import pytest

from broadsheet import cli
from broadsheet.jobs.index import open_search_table
from broadsheet.plans import cleaning_sql, trends_sql
from broadsheet.sources.catalog import get_table_path
from broadsheet.sources.tables import Table
from tests.support import (
    DAY_MS,
    NOW,
    NOW_MS,
    assert_matches_sql,
    records,
    run_sql,
    read_table_records,
    values,
    write_tables,
)


def run(spark, command, **options):
    arguments = [command]
    for name, value in options.items():
        arguments += [
            f"--{name.replace('_', '-')}",
            *(value if isinstance(value, list) else [str(value)]),
        ]
    cli.main(arguments, spark)


@pytest.fixture(scope="module")
def search_table(spark, data_dir, tmp_path_factory):
    """Run the job chain through embedding, rerun it in full, and return the search table path."""
    lake_dir = tmp_path_factory.mktemp("lake")
    examples_path = get_table_path(data_dir, "cleaned_articles")
    inputs = {
        "messages": get_table_path(data_dir, "raw_messages"),
        "language_examples": examples_path,
    }
    run(spark, "run-chain", **inputs, lake=lake_dir, stages=["clean", "embed"])
    run(spark, "run-chain", **inputs, lake=lake_dir, now=NOW)
    return get_table_path(lake_dir, "indexed_articles")


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_chain_indexes_every_clean_article_once(spark, data_dir, search_table):
    columns = ["id", "title", "content", "tags", "source", "crawl_time", "word_count"]
    reference_sql = f"SELECT {', '.join(columns)} FROM ({cleaning_sql.CLEAN_TABLE_WITHOUT_LANGUAGE})"
    assert (
        assert_matches_sql(
            open_search_table(spark, search_table).read().select(*columns),
            reference_sql,
            data_dir,
        )
        > 0
    )


def test_chain_assigns_cluster_and_max_trending_score_to_recent_articles(
    spark, search_table, tmp_path
):
    documents = records(open_search_table(spark, search_table).read().drop("embedding"))
    assert all(
        (row["cluster_id"] is not None) == (row["crawl_time"] > NOW_MS - DAY_MS)
        for row in documents
    )
    windows = run_sql(
        trends_sql.TRENDING_WINDOWS,
        write_tables(tmp_path, clustered_articles=documents),
    )
    max_scores = {
        row["cluster_id"]: row["trending_score"]
        for row in windows.sort_by("trending_score").to_pylist()
    }
    assert max_scores and all(
        row["trending_score"] == max_scores.get(row["cluster_id"]) for row in documents
    )


def test_search_from_stored_indexes(spark, search_table, tmp_path):
    article = max(
        records(Table(spark, search_table).read().select("id", "title", "content")),
        key=str,
    )
    request = {"request_id": 1, "query_text": article["content"], "page_size": 3}
    requests_dir = write_tables(tmp_path, search_requests=[request])
    index_paths = {
        "keyword_index": tmp_path / "words",
        "vector_index": tmp_path / "vectors",
    }
    run(
        spark,
        "build-keyword-index",
        search_table=search_table,
        output=index_paths["keyword_index"],
    )
    run(
        spark,
        "build-vector-index",
        search_table=search_table,
        output=index_paths["vector_index"],
    )
    options = {
        "requests": get_table_path(requests_dir, "search_requests"),
        "mode": "hybrid",
        "model": "hashed-words-768",
    }
    run(
        spark,
        "search",
        search_table=search_table,
        output=tmp_path / "hits",
        **options,
        **index_paths,
    )
    hits = {row["id"]: row for row in records(Table(spark, f"{tmp_path}/hits").read())}
    assert len(hits) == 3 and "<em>" in hits[article["id"]]["content_fragments"][0]
    assert None not in (
        hits[article["id"]]["keyword_rank"],
        hits[article["id"]]["semantic_rank"],
    )


def test_recommends_articles_for_every_user(spark, data_dir, tmp_path):
    inputs = {
        "histories": get_table_path(data_dir, "reader_events"),
        "search_table": get_table_path(data_dir, "indexed_articles"),
    }
    run(spark, "recommend", **inputs, output=tmp_path, limit=2)
    user_ids = sorted(
        {event["user_id"] for event in read_table_records(data_dir, "reader_events")}
    )
    recommendations_df = Table(spark, str(tmp_path)).read()
    assert values(recommendations_df, "user_id", "rank") == [
        (user_id, rank) for user_id in user_ids for rank in (1, 2)
    ]


def test_named_query(spark, data_dir, capsys):
    run(spark, "query", name="search_facets", data_dir=data_dir)
    assert "facet_value" in capsys.readouterr().out
    with pytest.raises(ValueError, match="Unknown query"):
        run(spark, "query", name="nothing", data_dir=data_dir)
