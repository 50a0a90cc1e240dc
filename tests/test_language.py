"""Tests for language detection, evaluated on held-out text."""

import unicodedata
from collections import Counter, defaultdict

import regex

from broadsheet.jobs import clean
from broadsheet.operators.language import (
    count_ngrams,
    cross_validate,
    train_language_profiles,
    load_profiles,
    with_language,
)
from broadsheet.plans import cleaning
from broadsheet.sources.tables import Table
from tests.support import (
    assert_same_rows,
    append_parquet_file,
    create_df,
    records,
    read_table_records,
    values,
)

TEXT_SCHEMA = {"id": "int", "content": "string", "language": "string"}
ENGLISH = "the weather in the north will be colder than in the south this weekend "
VIETNAMESE = "thời tiết ở miền bắc sẽ lạnh hơn ở miền nam vào cuối tuần này "


def create_texts_df(spark, *labelled_texts):
    return create_df(
        spark,
        TEXT_SCHEMA,
        (dict(zip(TEXT_SCHEMA, (n, *pair))) for n, pair in enumerate(labelled_texts)),
    )


def test_language_detection_edge_cases(spark):
    training_df = create_texts_df(
        spark,
        (ENGLISH, "en"),
        (VIETNAMESE, "vi"),
        (ENGLISH, "unknown"),
        (None, "fr"),
        (ENGLISH, None),
    )
    cases = [
        ("THE SOUTH WILL BE COLDER", "en"),
        ("<p class='the weather'>cuối tuần này sẽ lạnh</p>", "vi"),
        (ENGLISH * 15 + VIETNAMESE * 200, "en"),
        ("the weather will be", "unknown"),
        ("1234567890 1234567890 !!!", "unknown"),
        ("погода на севере холоднее", "unknown"),
        (None, "unknown"),
    ]
    detected_df = with_language(
        create_texts_df(spark, *cases), train_language_profiles(training_df)
    )
    assert values(detected_df, "id", "language") == [
        (n, language) for n, (_, language) in enumerate(cases)
    ]


def test_empty_training_set_predicts_unknown(spark):
    profiles = train_language_profiles(create_texts_df(spark))
    assert values(
        with_language(create_texts_df(spark, (ENGLISH, None)), profiles), "language"
    ) == ["unknown"]


def test_cross_validation_does_not_leak_duplicates_across_folds(spark):
    duplicates_df = create_texts_df(spark, *[(VIETNAMESE, "vi")] * 20)
    assert set(
        values(cross_validate(duplicates_df, "content", "language"), "predicted")
    ) == {"unknown"}


def test_held_out_accuracy(spark, data_dir):
    documents = {
        row["doc_id"]: row
        for row in read_table_records(data_dir, "documents")
        if row["lang"] is not None
    }
    results = records(cleaning.language_model_validation(spark, data_dir))
    assert sorted(row["doc_id"] for row in results) == sorted(documents)
    long_text_results = [
        row for row in results if len(documents[row["doc_id"]]["text"] or "") >= 100
    ]
    assert sum(row["is_correct"] for row in long_text_results) >= 0.95 * len(
        long_text_results
    )


def test_detected_language_matches_word_majority_vote(spark, data_dir):
    languages_by_word = defaultdict(set)
    for row in read_table_records(data_dir, "cleaned_articles"):
        for word in (
            row["content"].lower().split() if row["language"] != "unknown" else ()
        ):
            languages_by_word[word].add(row["language"])
    predictions = dict(
        values(cleaning.detect_language(spark, data_dir), "message_id", "language")
    )
    outcomes = []
    for row in read_table_records(data_dir, "raw_articles"):
        words = (row["content"] or "")[:1000].lower().split()
        votes = Counter(
            min(languages_by_word[word])
            for word in words
            if len(languages_by_word[word]) == 1
        )
        majority_languages = [
            language
            for language, count in votes.items()
            if len(words) >= 20 and 2 * count > len(words)
        ]
        outcomes += [
            predictions[row["message_id"]] == language
            for language in majority_languages
        ]
    assert outcomes and sum(outcomes) >= 0.95 * len(outcomes)


def test_stored_profiles_count_all_ngrams(spark, data_dir):
    counts, totals = Counter(), Counter()
    for row in (
        row
        for row in read_table_records(data_dir, "cleaned_articles")
        if row["language"] != "unknown"
    ):
        for word in regex.findall(
            r"[\p{L}\p{M}]+", unicodedata.normalize("NFC", row["content"]).lower()
        ):
            ngrams = [
                f"_{word}_"[start : start + n]
                for n in (1, 2, 3)
                for start in range(len(word) + 3 - n)
            ]
            counts.update((row["language"], ngram) for ngram in ngrams if ngram != "_")
            totals.update(
                (row["language"], len(ngram)) for ngram in ngrams if ngram != "_"
            )
    expected = [
        (label, ngram, len(ngram), n, n / totals[label, len(ngram)])
        for (label, ngram), n in counts.items()
    ]
    profiles_df = cleaning.build_language_profiles(spark, data_dir)
    assert_same_rows(values(profiles_df, *profiles_df.columns), expected)


def test_detection_requires_only_stored_profiles(spark, tmp_path):
    training_df = create_texts_df(
        spark, (ENGLISH, "en"), (VIETNAMESE, "vi"), ("123", "none")
    )
    Table(spark, f"{tmp_path}/profiles").replace(count_ngrams(training_df))
    loaded = load_profiles(Table(spark, f"{tmp_path}/profiles").read())
    trained = train_language_profiles(training_df)
    assert (
        loaded.languages == trained.languages
        and (loaded.weights == trained.weights).all()
    )
    articles_path = append_parquet_file(
        tmp_path / "articles",
        {"content": "string"},
        [{"content": "the south will be colder"}],
    )
    clean.detect_languages(
        spark, articles_path, f"{tmp_path}/profiles", f"{tmp_path}/detected"
    )
    assert values(Table(spark, f"{tmp_path}/detected").read(), "language") == ["en"]
