"""Test suffix-tree substring deduplication against a brute-force sliding-window reference."""

from collections import Counter

import numpy as np
import pytest

from broadsheet.llm import queries, queries_sql
from broadsheet.llm.corpus import select_keyed_text
from broadsheet.llm.substring_dedup import (
    find_hot_prefixes,
    materialize_word_hashes,
    remove_duplicate_substrings,
)
from broadsheet.llm.suffix_tree import Suffixes, find_full_depth_nodes, suffix_dtype
from tests.llm.support import (
    split_ascii_words,
    create_corpus_df,
    pairs,
    check_passthrough_and_collect,
    generate_text,
    rank,
    with_edge_case_rows,
)
from tests.support import assert_matches_sql, records


def reference_substring_dedup(rows, width):
    first_rank_by_ngram = {}
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        words = split_ascii_words(text)
        for i in range(len(words) - width + 1):
            first_rank_by_ngram.setdefault(tuple(words[i : i + width]), rank(doc_id))
    for doc_id, text in rows:
        words = split_ascii_words(text)
        starts = [
            i
            for i in range(len(words) - width + 1)
            if first_rank_by_ngram[tuple(words[i : i + width])] < rank(doc_id)
        ]
        duplicate_positions = {i + k for i in starts for k in range(width)}
        yield doc_id, (
            " ".join(
                word for i, word in enumerate(words) if i not in duplicate_positions
            )
            if duplicate_positions
            else text
        )


@pytest.mark.parametrize(
    ("width", "group_suffixes", "waves"),
    [(13, 750_000, 6), (13, 2500, 2), (1, 9000, 1)],
)
def test_substring_dedup_matches_reference(spark, width, group_suffixes, waves):
    passage = generate_text(1, 20)
    texts = [
        *(generate_text(n, 60, vocabulary=2) for n in range(60)),
        *(
            f"{generate_text(n + 100, n % 3)} {passage} {generate_text(n + 900, n % 2)}"
            for n in range(450)
        ),
        *(
            "same " * 500,
            "same " * 13,
            "same " * 12,
            passage.upper(),
            passage.replace(" ", "\n\t"),
            generate_text(2, 15) * 2,
        ),
    ]
    rows = with_edge_case_rows(texts)
    result = check_passthrough_and_collect(
        remove_duplicate_substrings(
            create_corpus_df(spark, rows),
            width,
            group_suffixes=group_suffixes,
            waves=waves,
        )
    )
    assert pairs(result) == Counter(reference_substring_dedup(rows, width))


def test_removed_spans_are_maximal_and_include_source_id(spark):
    rows = [(1, "a b c d"), (2, "x y z"), (3, "p b c d x y z q a b c")]
    [row] = records(
        remove_duplicate_substrings(
            create_corpus_df(spark, rows), 3, spans_column="cut"
        ).filter("doc_id = 3")
    )
    assert (row["text"], row["n_chars"]) == ("p q", 3)
    assert row["cut"] == [
        {"start": 1, "end": 7, "source_id": 1},
        {"start": 8, "end": 11, "source_id": 1},
    ]


def test_hot_prefixes_are_extended_until_groups_fit_limit(spark):
    word_hashes_df = materialize_word_hashes(
        select_keyed_text(
            create_corpus_df(
                spark,
                [
                    (n, " of the ".join(generate_text(n, 30).split()))
                    for n in range(100)
                ],
            )
        )
    )
    hot_prefixes = find_hot_prefixes(word_hashes_df, 5, limit=30)
    suffixes = Suffixes(word_hashes_df.toArrow().combine_chunks().to_batches()[0], 5)
    prefixes, unsplit = suffixes.shortest_uncrowded(hot_prefixes)
    assert (hot_prefixes.longest, len(unsplit)) == (2, 0)
    assert max(Counter(prefixes).values()) <= 30


def test_label_collisions_do_not_merge_distinct_suffixes():
    suffixes = np.zeros(4, suffix_dtype(3))
    suffixes["digest"] = [7, 8, 7, 9]
    leaves, sizes = find_full_depth_nodes(suffixes)
    assert (sorted(leaves), list(sizes)) == ([0, 2], [2])


def test_empty_corpus(spark):
    assert remove_duplicate_substrings(create_corpus_df(spark, [])).collect() == []


def test_report_matches_sql(spark, data_dir):
    report_df = queries.substring_dedup_report(spark, data_dir)
    assert assert_matches_sql(report_df, queries_sql.SUBSTRING_DEDUP_SQL, data_dir)
