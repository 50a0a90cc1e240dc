"""Tests for spaced-seed decontamination against a brute-force comparison of all alignments."""

import random

import numpy as np
import pytest

from broadsheet.llm import queries
from broadsheet.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.support import (
    assert_native_plan,
    create_corpus_df,
    pairs,
    check_passthrough_and_collect,
    generate_text,
    with_edge_case_rows,
)
from tests.support import create_df, read_table_records, values


def create_benchmark_df(spark, items):
    return create_df(
        spark,
        {"item_id": "bigint", "text": "string"},
        [{"item_id": item_id, "text": text} for item_id, text in items],
    )


def compute_best_alignment(text, item):
    match_matrix = np.array(text.split())[:, None] == np.array(item.split())
    diagonals = (
        np.diagonal(match_matrix, offset)
        for offset in range(1 - len(match_matrix), match_matrix.shape[1])
    )
    return max(np.convolve(diagonal, np.ones(16, int)).max() for diagonal in diagonals)


@pytest.mark.parametrize("screen_cells", [1 << 21, 1])
def test_overlaps_match_brute_force_alignment(spark, screen_cells):
    rng, texts = random.Random(0), []
    min_matches = {7: 7, 8: 8, 9: 9, 10: 9, 12: 11, 13: 11, 15: 13, 16: 13, 30: 13}
    items = {length: generate_text(length, length) for length in min_matches}
    for n in range(270):
        words = rng.choice(list(items.values())).split()[rng.choice([0, 0, 1, 3]) :][
            :18
        ]
        for position in rng.sample(range(len(words)), rng.randrange(5)):
            words[position] = "other"
        texts.append(
            (
                n,
                f"{generate_text(n + 50, n % 4)} {' '.join(words)} {generate_text(n + 500, n % 3)}",
            )
        )
    scores = (
        (n, length, compute_best_alignment(text, item))
        for n, text in texts
        for length, item in items.items()
    )
    expected = [row for row in scores if row[2] >= min_matches[row[1]]]
    overlaps_df = find_overlaps(
        create_corpus_df(spark, texts),
        create_benchmark_df(spark, items.items()),
        screen_cells=screen_cells,
    )
    assert values(overlaps_df, "doc_id", "item_id", "matched") == expected
    assert 40 < len(expected) < 200


def test_detects_fully_quoted_short_items_at_any_position(spark):
    items = {length: generate_text(length, length) for length in range(1, 8)}
    texts = [generate_text(30, 5)]
    for item in items.values():
        truncated = item.rpartition(" ")[0]
        texts += [
            item,
            f"{item} after",
            f"before {item}",
            f"{generate_text(99, 40)}, {item.upper()}! {generate_text(98, 40)}",
        ]
        texts += [truncated, f"{truncated} other", f"{item}x"]
    docs = create_corpus_df(spark, enumerate(texts))
    benchmark_df = create_benchmark_df(
        spark, [*items.items(), (30, generate_text(30, 30))]
    )
    expected = [
        (7 * (length - 1) + k, length, length) for length in items for k in range(1, 5)
    ]
    assert (
        values(find_overlaps(docs, benchmark_df), "doc_id", "item_id", "matched")
        == expected
    )
    clean_ids = set(range(len(texts))) - {row[0] for row in expected}
    assert values(drop_contaminated(docs, benchmark_df), "doc_id") == sorted(clean_ids)


def test_flag_and_drop_handle_edge_case_rows(spark):
    item = generate_text(1, 30)
    benchmark_df = create_benchmark_df(
        spark,
        [
            (1, item),
            (1, item),
            (None, item),
            (2, None),
            (3, ""),
            (4, generate_text(-5, 40)),
        ],
    )
    docs = create_corpus_df(
        spark,
        with_edge_case_rows(
            [
                f"{generate_text(2, 20_000)} {item.upper().replace(' ', ', ')}",
                generate_text(1, 12),
            ]
        ),
    )
    result_df = flag_contaminated(docs, benchmark_df)
    flagged = check_passthrough_and_collect(
        result_df, "contaminated", "n_items", "matched"
    )
    hits = sorted(
        (row["doc_id"], row["n_items"], row["matched"])
        for row in flagged
        if row["contaminated"]
    )
    assert hits == [(5, 1, 16), (5, 1, 16), (10, 2, 16)]
    assert pairs(
        check_passthrough_and_collect(drop_contaminated(docs, benchmark_df))
    ) == pairs(r for r in flagged if not r["contaminated"])
    assert_native_plan(result_df)


def test_handles_empty_benchmark_or_corpus(spark):
    result_df = flag_contaminated(
        create_corpus_df(spark, [(1, generate_text(1, 20))]),
        create_benchmark_df(spark, []),
    )
    assert values(result_df, "contaminated") == [False]
    assert (
        flag_contaminated(
            create_corpus_df(spark, []),
            create_benchmark_df(spark, [(1, generate_text(1, 20))]),
        ).collect()
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("111111",))


def test_report_flags_documents_containing_benchmark_items(spark, data_dir):
    items = [
        " ".join(row["text"].split())
        for row in read_table_records(data_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: " ".join(row["text"].split())
        for row in read_table_records(data_dir, "documents")
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = set(
        values(
            queries.contamination_report(spark, data_dir).filter("contaminated"),
            "doc_id",
        )
    )
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )
