"""Test the pipeline stages in sequence on a corpus with one test case per stage."""

import pytest

import corpus_pipeline
from broadsheet.llm import queries
from broadsheet.workspace import materialize_parquet
from tests.llm.support import (
    check_passthrough_and_collect,
    generate_text,
    sha256,
    with_edge_case_rows,
    write_corpus,
)
from tests.support import values


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # "grr" is a synthetic toxic term.
    footer = "a footer on many pages"
    benchmark_text = generate_text(1000, 30)
    original = generate_text(1001, 4000)
    rows = [
        (n, f"{generate_text(n, 30)}{' grr' * (n % 5 == 0)}\n{footer}")
        for n in range(100, 200)
    ]
    rows += [
        (200, original),
        (201, f"{original} again"),
        (202, f"{generate_text(1002, 50)} {benchmark_text}"),
        *with_edge_case_rows([]),
    ]
    data_dir = write_corpus(
        tmp_path,
        rows,
        [(n, int(n % 5 == 0)) for n in range(100, 180)],
        [(1, benchmark_text)],
    )

    docs_df, stage_outputs = queries.load(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_parquet(stage(spark, docs_df, data_dir))
        stage_outputs.append(
            {
                row["doc_id"]: row["text"] or ""
                for row in check_passthrough_and_collect(docs_df)
            }
        )
    assert {n for n, _ in rows} - stage_outputs[0].keys() == set(range(100, 200, 5))
    assert [n for n, text in stage_outputs[1].items() if footer in text] == [101]
    assert stage_outputs[1].keys() - stage_outputs[2].keys() == {201, 2, 3, None}
    assert stage_outputs[2].keys() - stage_outputs[3].keys() == {202}

    expected = sorted(
        (n, sha256(text or "")) for n, text in values(docs_df, "doc_id", "text")
    )
    assert (
        values(corpus_pipeline.run(spark, data_dir), "doc_id", "decoded_sha256")
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_and_null_only_tables(spark, tmp_path, rows):
    assert values(
        corpus_pipeline.run(spark, write_corpus(tmp_path, rows)), "n_tokens"
    ) == [0] * len(rows)
