"""Language identification using naive Bayes over hashed character trigrams.

Trigrams are counted in Spark, so training scales to any amount of labelled text. Feature hashing fixes each language
profile at ``NUM_HASH_BUCKETS`` weights, so the model can be broadcast and applied per row, including on streams.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from broadsheet.functions.text import normalize_nfc
from broadsheet.operators.joins import lookup_join
from broadsheet.session import limit_arrow_batches
from broadsheet.workspace import materialize

UNKNOWN = "unknown"
VIETNAMESE = "vi"
MIN_LENGTH = 20
DETECTION_PREFIX_LENGTH = 1000
MAX_LANGUAGES = 128

_HASH_BITS = 16
NUM_HASH_BUCKETS = 1 << _HASH_BITS
_SMOOTHING = 0.01
_MIN_LOG_ODDS = math.log(10)
_BATCH_SIZE = 1000


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language weights for each trigram hash bucket, as log-odds relative to an unseen trigram."""

    languages: list[str]
    weights: np.ndarray

    @classmethod
    def untrained(cls) -> LanguageProfiles:
        """Return empty profiles with no languages."""
        return cls([], np.zeros((0, NUM_HASH_BUCKETS), np.float32))

    @classmethod
    def from_counts(cls, languages: list[str], counts: np.ndarray) -> LanguageProfiles:
        """Build profiles from a matrix of counts by language and hash bucket.

        Smoothing gives an unseen trigram the same small probability in every language, regardless of training size.
        """
        has_counts = counts.any(axis=1)
        frequencies = counts[has_counts] / counts[has_counts].sum(axis=1, keepdims=True)
        weights = np.log1p(
            frequencies * NUM_HASH_BUCKETS * (1 - _SMOOTHING) / _SMOOTHING
        )
        return cls(
            [name for name, is_trained in zip(languages, has_counts) if is_trained],
            weights.astype(np.float32),
        )

    def identify(self, texts: list[str]) -> np.ndarray:
        """Predict each normalized text's language, or 'unknown' if none is at least ten times as likely as the next."""
        row_indices, buckets = _hash_trigrams(texts)
        language_scores = [
            np.bincount(row_indices, weights[buckets], len(texts))
            for weights in self.weights
        ]
        scores = np.stack([np.zeros(len(texts))] * 2 + language_scores)
        second_best, best = np.sort(scores, axis=0)[-2:]
        label_indices = np.where(
            best - second_best >= _MIN_LOG_ODDS, scores.argmax(axis=0), 0
        )
        return np.array([UNKNOWN, UNKNOWN, *self.languages], dtype=object)[
            label_indices
        ]


def _normalize_text(text: Column) -> Column:
    """Lowercase and pad the text, collapsing markup, digits, punctuation and whitespace into single spaces."""
    padded = F.concat(F.lit(" "), F.lower(normalize_nfc(text)), F.lit(" "))
    return F.regexp_replace(padded, r"(?:<[^<>]*+>|&\w++;|\P{L})++", " ")


def _hash_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every trigram that does not span two words."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    row_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) for text in texts]
    )
    hashes = (
        (code_points[:-2] * 1_000_003 + code_points[1:-1]) * 8191 + code_points[2:]
    ) * 2_654_435_761
    within_word = (row_indices[:-2] == row_indices[2:]) & (
        code_points[1:-1] != ord(" ")
    )
    return row_indices[2:][within_word], (hashes >> (32 - _HASH_BITS))[within_word]


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the trigrams in one partition, yielding ``profile``, ``slot`` (hash bucket) and ``count`` columns."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for profile_id in pc.unique(batch["profile"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["profile"], profile_id))
            for start in range(0, len(texts), _BATCH_SIZE):
                _, buckets = _hash_trigrams(
                    texts[start : start + _BATCH_SIZE].to_pylist()
                )
                totals[profile_id] = totals.get(profile_id, 0) + np.bincount(
                    buckets, minlength=NUM_HASH_BUCKETS
                )
    for profile_id, counts in totals.items():
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "profile": np.full(len(buckets), profile_id),
                "slot": buckets,
                "count": counts[buckets],
            }
        )


def _collect_labels(rows: DataFrame, label: str) -> list[str]:
    languages = sorted(
        row[0] for row in rows.select(label).distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {label} has over {MAX_LANGUAGES} values; it does not hold language codes."
        )
    return languages


def _count_trigrams_by_fold(
    examples: DataFrame, text: str, label: str, folds: int
) -> tuple[list[str], np.ndarray]:
    """Return the languages and the trigram counts of the full texts, indexed by fold, language and hash bucket."""
    labelled = examples.filter(F.col(label) != UNKNOWN)
    languages = _collect_labels(labelled, label)
    counts = np.zeros((folds * len(languages), NUM_HASH_BUCKETS))
    if languages:
        profile_id = (
            _assign_fold(F.col(text), folds) * len(languages)
            + F.array_position(F.lit(languages), F.col(label))
            - 1
        )
        normalized = labelled.dropna(subset=text).select(
            profile_id.alias("profile"), _normalize_text(F.col(text)).alias("text")
        )
        partial_counts = normalized.mapInArrow(
            _count_trigrams, "profile bigint, slot bigint, count bigint"
        )
        with limit_arrow_batches(examples.sparkSession):
            profile_ids, buckets, totals = (
                partial_counts.groupBy("profile", "slot").sum("count").toArrow().columns
            )
        counts[profile_ids.to_numpy(), buckets.to_numpy()] = totals.to_numpy()
    return languages, counts.reshape(folds, len(languages), NUM_HASH_BUCKETS)


def _assign_fold(text: Column, folds: int) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(folds)) if folds > 1 else F.lit(0)


def _predict_language(
    spark: SparkSession, profiles: list[LanguageProfiles], text: Column
) -> Column:
    """Predict the language of each text using the profiles for its fold."""
    broadcast_profiles = spark.sparkContext.broadcast(
        [(model.languages, model.weights) for model in profiles]
    )

    @F.arrow_udf(StringType())
    def predict(texts: pa.Array, folds: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), UNKNOWN, dtype=object)
        for fold, model_params in enumerate(broadcast_profiles.value):
            row_indices = np.flatnonzero(
                (folds.to_numpy() == fold)
                & texts.is_valid().to_numpy(zero_copy_only=False)
            )
            for start in range(0, len(row_indices), _BATCH_SIZE):
                batch_indices = row_indices[start : start + _BATCH_SIZE]
                predictions[batch_indices] = LanguageProfiles(*model_params).identify(
                    texts.take(batch_indices).to_pylist()
                )
        return pa.array(predictions, pa.string())

    prefix = F.substring(text, 1, DETECTION_PREFIX_LENGTH)
    return predict(
        F.when(F.length(prefix) >= MIN_LENGTH, _normalize_text(prefix)),
        _assign_fold(text, len(profiles)),
    )


def train_language_profiles(
    examples: DataFrame, text: str = "content", label: str = "language"
) -> LanguageProfiles:
    """Train a profile for every label except 'unknown'."""
    languages, counts = _count_trigrams_by_fold(examples, text, label, folds=1)
    return LanguageProfiles.from_counts(languages, counts[0])


def count_ngrams(
    examples: DataFrame, text: str = "content", label: str = "language"
) -> DataFrame:
    """Count character n-grams for every label except 'unknown', producing profiles that can be stored.

    Each ``gram`` has a count and a ``share``, its relative frequency among that language's n-grams of the same length.
    N-grams are one to three code points of a lowercased word padded with '_' on both sides, excluding '_' alone.
    Words are aggregated first, so each is split into n-grams only once per language.
    """
    words = F.regexp_extract_all(
        F.lower(normalize_nfc(F.col(text))), F.lit(r"[\p{L}\p{M}]+"), 0
    )
    labelled = examples.filter(F.col(label) != UNKNOWN)
    occurrences = labelled.select(
        F.col(label).alias("language"), F.explode(words).alias("word")
    )
    word_counts = (
        occurrences.groupBy("language", "word")
        .count()
        .withColumn("letters", F.expr("split('_' || word || '_', '')"))
    )
    ngrams_expr = "transform(sequence(1, size(letters) - n + 1), start -> array_join(slice(letters, start, n), ''))"
    ngrams = word_counts.selectExpr(
        "language",
        "count",
        f"explode(flatten(transform(sequence(1, 3), n -> {ngrams_expr}))) AS gram",
    )
    counts = (
        ngrams.filter("gram != '_'")
        .groupBy("language", "gram")
        .agg(F.sum("count").alias("gram_count"))
    )
    counts = materialize(counts.withColumn("gram_length", F.length("gram")))
    totals = counts.groupBy("language", "gram_length").agg(
        F.sum("gram_count").alias("total")
    )
    return lookup_join(counts, totals, ["language", "gram_length"]).selectExpr(
        "language", "gram", "gram_length", "gram_count", "gram_count / total AS share"
    )


def load_profiles(ngrams: DataFrame) -> LanguageProfiles:
    """Build language profiles from the stored output of ``count_ngrams``."""

    @F.arrow_udf("bigint")
    def hash_to_bucket(trigrams: pa.Array) -> pa.Array:
        return pa.array(_hash_trigrams(trigrams.to_pylist())[1], pa.int64())

    languages = _collect_labels(ngrams, "language")
    counts = np.zeros((len(languages), NUM_HASH_BUCKETS))
    buckets = ngrams.filter("gram_length = 3").withColumn(
        "slot", hash_to_bucket(F.translate("gram", "_", " "))
    )
    labels, buckets, totals = (
        buckets.groupBy("language", "slot").sum("gram_count").toArrow().columns
    )
    counts[
        pc.index_in(labels, pa.array(languages, pa.string())).to_numpy(),
        buckets.to_numpy(),
    ] = totals.to_numpy()
    return LanguageProfiles.from_counts(languages, counts)


def with_language(
    rows: DataFrame, profiles: LanguageProfiles, text: str = "content"
) -> DataFrame:
    """Add ``language``, detected from the first ``DETECTION_PREFIX_LENGTH`` characters. Short texts are 'unknown'."""
    if not profiles.languages:
        return rows.withColumn("language", F.lit(UNKNOWN))
    return rows.withColumn(
        "language", _predict_language(rows.sparkSession, [profiles], F.col(text))
    )


def cross_validate(
    examples: DataFrame, text: str, label: str, folds: int = 5
) -> DataFrame:
    """Add out-of-fold predictions as ``predicted``. Identical texts share a fold to prevent data leakage."""
    languages, counts = _count_trigrams_by_fold(examples, text, label, folds)
    profiles = [
        LanguageProfiles.from_counts(languages, counts.sum(axis=0) - held_out)
        for held_out in counts
    ]
    return examples.withColumn(
        "predicted", _predict_language(examples.sparkSession, profiles, F.col(text))
    )
