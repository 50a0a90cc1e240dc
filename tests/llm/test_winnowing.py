"""Test winnowing against a reference implementation and verify its match detection guarantee."""

import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from broadsheet.llm.winnowing import (
    format_fingerprint,
    fingerprint_similarity,
    shared_positions,
    window_minima,
    winnow,
)
from tests.llm.support import (
    assert_native_plan,
    create_corpus_df,
    check_passthrough_and_collect,
    generate_text,
    with_edge_case_rows,
)
from tests.support import create_df, records


def reference_winnow(text, gram, window):
    words = regex.findall(r"[漢字かな]|[\p{L}\p{N}\p{M}]+", (text or "").lower())
    normalized_text = " ".join(words) or "".join((text or "").lower().split())
    char_hashes = (
        select_min_hashes(normalized_text, 3, 2) if len(words) < gram + window else []
    )
    end_relative_hashes = [
        {**entry, "position": entry["position"] - len(normalized_text)}
        for entry in char_hashes
    ]
    return end_relative_hashes + select_min_hashes(words, gram, window)


def select_min_hashes(tokens, gram, window):
    token_hashes = [xxhash.xxh64_intdigest(token.encode(), 42) for token in tokens]
    ngram_hashes = []
    for start in range(max(len(token_hashes) - gram + 1, min(len(token_hashes), 1))):
        value = 0
        for k, token_hash in enumerate(token_hashes[start : start + gram]):
            value ^= (
                token_hash << (gram - 1 - k) | token_hash >> (65 - gram + k)
            ) % 2**64
        ngram_hashes.append(value - (value >> 63 << 64))
    starts = range(max(len(ngram_hashes) - window + 1, min(len(ngram_hashes), 1)))
    min_positions = {
        min(
            range(len(ngram_hashes))[start : start + window],
            key=lambda i: (ngram_hashes[i], -i),
        )
        for start in starts
    }
    return [{"position": i, "hash": ngram_hashes[i]} for i in sorted(min_positions)]


@pytest.mark.parametrize(("gram", "window"), [(4, 8), (1, 3), (7, 1)])
def test_fingerprints_match_reference(spark, gram, window):
    rows = with_edge_case_rows(
        [
            *(generate_text(n, n, vocabulary=3) for n in range(45)),
            "same " * 40,
            "?! 😀 -- 🎉",
            "-=" * 40,
        ]
    )
    result_df = create_corpus_df(spark, rows).withColumn(
        "print", winnow(F.col("text"), gram, window)
    )
    for row in check_passthrough_and_collect(result_df, "print"):
        assert row["print"] == reference_winnow(row["text"], gram, window)
    assert_native_plan(result_df)
    assert create_corpus_df(spark, []).select(winnow(F.col("text"))).collect() == []


def test_ties_select_rightmost_minimum(spark):
    minima = window_minima(F.lit([10, 10, 26, 10, 27, 26, 26]).cast("array<long>"), 3)
    assert (
        spark.range(1).select(format_fingerprint(minima)).first()[0] == "1:A 3:A 6:1A"
    )


def test_detects_shared_eleven_word_passage_at_correct_position(spark):
    schema = {"n": "int", "a": "string", "b": "string"}
    rows = [
        {
            "n": n,
            "a": f"{generate_text(n + 100, n)} {generate_text(n, 11)} end",
            "b": f"{generate_text(n + 200, 9)}, {generate_text(n, 11).upper()}!",
        }
        for n in range(60)
    ]
    fingerprints_df = create_df(spark, schema, rows).select(
        "n", winnow(F.col("a")).alias("a"), winnow(F.col("b")).alias("b")
    )
    for row in records(
        fingerprints_df.select(
            "n", shared_positions(F.col("a"), F.col("b")).alias("shared")
        )
    ):
        assert row["shared"]
        assert all(
            0 <= match["first"] - row["n"] == match["second"] - 9 <= 7
            for match in row["shared"]
        )


def compute_similarities(spark, cases):
    pairs_df = create_df(
        spark, {"a": "string", "b": "string"}, [{"a": a, "b": b} for a, b in cases]
    )
    fingerprints_df = pairs_df.select(
        winnow(F.col("a")).alias("a"), winnow(F.col("b")).alias("b")
    )
    return [
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity(F.col("a"), F.col("b"))
        ).collect()
    ]


def test_edited_short_texts_have_partial_similarity(spark):
    cases = [
        (generate_text(n, n), f"{generate_text(n, n - 1)} other") for n in range(3, 12)
    ]
    assert all(0.3 < score < 1 for score in compute_similarities(spark, cases))


def test_distinguishes_symbol_only_texts(spark):
    cases = [
        ("?!?!", "?! ?!"),
        ("?!?!", "😀🎉"),
        ("?!?!", ""),
        ("?!?!", generate_text(1, 40)),
        ("+-*/=<>()[]", "+-*/=<>({}#"),
    ]
    *scores, partial_score = compute_similarities(spark, cases)
    assert scores == [1, 0, 0, 0] and 0 < partial_score < 1


def test_compares_short_and_long_texts_by_word_hashes(spark):
    assert (
        min(
            compute_similarities(
                spark, [(generate_text(n, 11), generate_text(n, 12)) for n in range(20)]
            )
        )
        >= 0.5
    )


def test_fingerprint_similarity(spark):
    text = generate_text(1, 400)
    cases = [
        (text, text),
        (None, ""),
        (text, None),
        (text, generate_text(2, 400)),
        (text, f"{text} {generate_text(3, 400)}"),
    ]
    assert compute_similarities(spark, cases) == [
        1,
        1,
        0,
        0,
        pytest.approx(0.5, abs=0.1),
    ]
