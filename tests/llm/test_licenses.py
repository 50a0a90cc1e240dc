"""Tests for license scanning against a brute-force search of all positions."""

import re

import pytest

from broadsheet.llm import queries, queries_sql
from broadsheet.llm.license_templates import TEMPLATES, LicenseTemplate
from broadsheet.llm.licenses import WORD, compute_idf, scan_licenses, template_words
from tests.llm.support import (
    ascii_lower,
    assert_native_plan,
    create_corpus_df,
    check_passthrough_and_collect,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_matches_sql

TEXTS = [
    "Released under the MIT License.",
    "UNDER\nthe -- mit_license",
    "cc by nc " * 300,
    "nc by cc. the mit license. license version 2",
    "under the new MIT license; Apache License, Version 20; cc by ncé",
    "GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    f"GNU General Public License {generate_text(1, 80)} either version 3",
    f"{generate_text(2, 20_000)} Licensed under the Apache License, Version 2.0",
    *(
        f"{' '.join(template.key_phrases)} {generate_text(3, 5)}"
        for template in TEMPLATES
    ),
]


def reference_license_search(text):
    words = re.findall(WORD, ascii_lower(text))
    matches = []
    for template in TEMPLATES:
        first_phrase, *other_phrases = map(template_words, template.key_phrases)
        context_size = len(
            template_words(" ".join([template.wording, *template.key_phrases]))
        )
        for start in (
            start
            for start in range(len(words))
            if words[start : start + len(first_phrase)] == first_phrase
        ):
            passage = f" {' '.join(words[max(0, start - context_size) : start + len(first_phrase) + context_size])} "
            if all(f" {' '.join(phrase)} " in passage for phrase in other_phrases):
                matches.append((start, template.label))
    return len(words), sorted(matches)


@pytest.mark.parametrize("anchors", [1, 2, 5])
def test_detects_all_license_notices(spark, anchors):
    rows = with_edge_case_rows(TEXTS)
    result_df = scan_licenses(create_corpus_df(spark, rows), anchors=anchors)
    scanned = check_passthrough_and_collect(result_df, "n_words", "notices")
    assert len(scanned) == len(rows)
    for row in scanned:
        assert (
            row["n_words"],
            [(n["start"], n["label"]) for n in row["notices"]],
        ) == reference_license_search(row["text"])
    notices = {row["doc_id"]: row["notices"] for row in scanned}
    assert notices[10][0]["score"] == 1 > notices[11][0]["score"] > 0.5
    assert [notice["label"] for notice in notices[15]] == ["gpl-3"]
    assert notices[13] == notices[14] == notices[16] == []
    assert_native_plan(result_df)


def test_idf_is_higher_for_rare_words(spark):
    words_df = spark.sql(
        "VALUES (array('a', 'a', 'b')), (array('a')), (array()) AS rows(words)"
    )
    idf = compute_idf(words_df, ["a", "b", "c"])
    assert idf == pytest.approx({"a": 1.287682, "b": 1.693147, "c": 2.386294})


def test_handles_empty_corpus_and_rejects_invalid_templates(spark):
    assert scan_licenses(create_corpus_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="key phrases"):
        scan_licenses(
            create_corpus_df(spark, []), [LicenseTemplate("none", ("...",), "")]
        )


def test_report_matches_sql(spark, data_dir):
    report_df = queries.license_report(spark, data_dir).drop("labels", "score")
    assert (
        assert_matches_sql(report_df, queries_sql.BASE_LICENSE_POSITIONS_SQL, data_dir)
        > 0
    )
