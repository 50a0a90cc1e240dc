"""Tests for text cleaning, sentence splitting, tokenization and timestamp parsing."""

import unicodedata

import pytest
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.functions import text, times
from broadsheet.operators.cleaning import validate_archive
from broadsheet.session import temporary_settings
from tests.support import create_df, records, values


def apply_to_inputs(spark, column_fn, inputs):
    input_df = create_df(
        spark,
        {"place": "int", "text": "string"},
        ({"place": n, "text": value} for n, value in enumerate(inputs)),
    )
    results = records(
        input_df.select("place", column_fn(F.col("text")).alias("result"))
    )
    return {inputs[row["place"]]: row["result"] for row in results}


def assert_cases(spark, column_fn, cases):
    assert apply_to_inputs(spark, column_fn, list(cases)) == cases


def test_normalize_text(spark):
    # The mojibake and control characters are synthetic test data.
    cases = {
        None: None,
        "": "",
        "<p>a<b>b</b></p>": "a b",
        "1 <> 2 < 3": "1 <> 2 < 3",
        "&amp;lt;i&amp;gt; &amp;nbsp; &copy; &AMP;": "<i> &nbsp; &copy; &AMP;",
        "&ldquo;a&rsquo;s&rdquo;&nbsp;&ndash;&mdash;&hellip;": '"a\'s" –—...',
        unicodedata.normalize("NFD", "Việt"): "Việt",
        "a\rb\x07c\x0bd\x7f": "abcd",
        " a\t\n b​ ﻿ c\nd\te ": "a b c d e",
        "a  b": "a  b",
        "Ä'i Äi Æ°Æ¡": "đi đi ươ",
        "null": "null",
    }
    assert_cases(spark, text.normalize_text, cases)


def test_strip_editorial_markup(spark):
    cases = {
        None: None,
        "a [x] b {y} c": "a  b  c",
        "[a [b] c]": "c]",
        "open [\nclose ]": "open [\nclose ]",
        "a (Ảnh: X) (Nguồn: Y) (ảnh: Z)": "a   (ảnh: Z)",
        "a >> more b Xem thêm: c\r\nd": "a  b \r\nd",
        "\x01\t a \n": "a ",
    }
    assert_cases(spark, text.strip_editorial_markup, cases)


def test_sentence_splitting(spark):
    cases = {
        "Exactly 10. Eleven long!? It cost 3.5 million dong": [
            "Eleven long",
            "5 million dong",
        ],
        "...": [],
        "📰📰📰📰📰📰.": [],
    }
    assert_cases(spark, text.sentences, cases)


def test_search_tokens_ignore_case_accents_and_unicode_composition(spark):
    decomposed = unicodedata.normalize("NFD", "ĐƯỜNG phố")
    cases = {
        decomposed: ["duong", "pho"],
        "Đường_phố 17.5%": ["duong", "pho", "17", "5"],
        "Straße": ["straße"],
    }
    assert_cases(spark, text.search_tokens, {**cases, "!?": [], None: None})


def test_detects_vietnamese_letters(spark):
    assert len(set(text.VIETNAMESE_LETTERS)) == 67
    assert_cases(
        spark,
        text.has_vietnamese_letters,
        {"ĐI": True, "café": True, "é": False, "grün": False, "": False},
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_publish_timestamps(spark, ansi):
    expected_ms = times.instant_ms("2024-12-10T08:30:00Z")
    cases = {
        "Thứ ba, 10/12/2024, 15:30 (GMT+7)": expected_ms,
        "10/12/2024 15:30": expected_ms,
        "15:30 - 10/12/2024": expected_ms,
        "2024-12-10 15:30:07": expected_ms + 7000,
        "2024-12-10T15:30:00+07:00": expected_ms,
        "2024-12-10T15:30+0700": expected_ms,
        "1/1/2020 1:00, updated 2024-12-10T08:30:00.250Z": expected_ms + 250,
        "1/3/2025 7:05": times.instant_ms("2025-03-01T00:05:00"),
        "31/02/2025 10:00": None,
        "10/12/2024 25:30": None,
        "two hours ago": None,
        None: None,
    }
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_cases(
            spark,
            lambda column: times.iso_to_millis(times.extract_timestamp(column)),
            cases,
        )


def test_validate_archive_assigns_status_per_message(spark):
    def make_message(message_id, article_id, title="t", content="x" * 100):
        return {
            "message_id": message_id,
            "id": article_id,
            "title": title,
            "content": content,
        }

    raw_messages = [
        make_message(1, "a", content="<b>" + "x" * 99),
        make_message(2, "a"),
        make_message(2, "a"),
        make_message(3, "a"),
        make_message(4, "b", title=None),
        make_message(5, "c", content="x" * 50_001),
        make_message(6, "d", title="New VIDEO: cats"),
        make_message(7, "e", title="[video: cut] cats", content="x" * 50_000),
    ]
    assert values(
        validate_archive(create_df(spark, schemas.RAW_ARTICLE, raw_messages)),
        "message_id",
        "verdict",
    ) == list(
        enumerate(
            [
                "too_short",
                "accepted",
                "repeat",
                "incomplete",
                "too_long",
                "blocked_title",
                "accepted",
            ],
            start=1,
        )
    )
