"""Test line deduplication against an in-memory reference implementation."""

import random
from collections import Counter

import pytest

from broadsheet.llm import queries, queries_sql
from broadsheet.llm.corpus import ASCII_WHITESPACE, select_keyed_text
from broadsheet.llm.line_dedup import drop_repeated_lines, find_candidate_lines
from tests.llm.support import (
    ascii_lower,
    create_corpus_df,
    pairs,
    check_passthrough_and_collect,
    generate_text,
    rank,
    with_edge_case_rows,
)
from tests.support import assert_matches_sql

LINES = [
    "",
    "nine char",
    "ten chars!",
    " TEN CHARS!\r",
    " ten chars!",
    "école maternelle",
    "École maternelle",
]


def reference_line_dedup(rows):
    first_rank_by_line = {}
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        for line in ascii_lower(text).split("\n"):
            first_rank_by_line.setdefault(line.strip(ASCII_WHITESPACE), rank(doc_id))
    for doc_id, text in rows:
        keyed_lines = [
            (ascii_lower(line).strip(ASCII_WHITESPACE), line)
            for line in (text or "").split("\n")
        ]
        retained_lines = (
            line
            for key, line in keyed_lines
            if len(key) < 10 or first_rank_by_line[key] == rank(doc_id)
        )
        yield doc_id, text and "\n".join(retained_lines)


@pytest.mark.parametrize(
    "settings", [{}, {"max_broadcast_cells": 0}, {"lines_per_cell": 10_000}]
)
def test_keeps_repeated_line_only_in_first_document(spark, settings):
    rng = random.Random(0)
    line_pool = [
        *LINES * 40,
        "😀" * 9,
        "😀" * 10,
        *(generate_text(n, 4) for n in range(900)),
    ]
    texts = ["\n".join(rng.choices(line_pool, k=6)) for _ in range(400)]
    rows = with_edge_case_rows(["twice in the first\ntwice in the first"] * 2 + texts)
    result = check_passthrough_and_collect(
        drop_repeated_lines(create_corpus_df(spark, rows), **settings)
    )
    assert pairs(result) == Counter(reference_line_dedup(rows))
    assert all(row["n_chars"] == len(row["text"] or "") for row in result)


def test_candidate_lines_have_few_false_positives(spark):
    docs_df = create_corpus_df(
        spark,
        [
            (n, f"{generate_text(n, 6)}\nthe line that is everywhere")
            for n in range(2000)
        ],
    )
    assert (
        2000
        <= find_candidate_lines(select_keyed_text(docs_df), 10, 4, 1 << 20).count()
        < 2100
    )


def test_empty_corpus(spark):
    assert drop_repeated_lines(create_corpus_df(spark, [])).collect() == []


def test_report_matches_sql(spark, data_dir):
    assert assert_matches_sql(
        queries.line_dedup_report(spark, data_dir), queries_sql.LINE_DEDUP_SQL, data_dir
    )
