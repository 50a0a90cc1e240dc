"""Grade text toxicity using ordinal regression on bag-of-words features."""

from __future__ import annotations

import itertools
import json
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm import arrays, ordinal
from broadsheet.llm.corpus import unique_column_name, terms, text_or_empty
from broadsheet.operators.barriers import with_column_barrier
from broadsheet.workspace import materialize

# Select a word if its documents exceed some grade threshold at a rate this many standard errors above the base rate.
_MIN_Z_SCORE = 3.5
# The z-score at which a word's ridge penalty is 1. The penalty scales as 1 / z**2, so weak features shrink the most.
_REFERENCE_Z_SCORE = 10.0
_MIN_WEIGHT = 0.01
# Featureless pseudo-counts added across the grades, as a fraction of the sample size, to keep the thresholds finite.
_SMOOTHING = 0.02


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with shared word ``weights`` and a threshold between each adjacent pair of ascending ``grades``."""

    grades: list[int]
    thresholds: list[float]
    weights: dict[str, float]

    def to_json(self) -> str:
        """Serialize the model to JSON so it can be reused on other corpora."""
        return json.dumps(asdict(self), ensure_ascii=False)

    @classmethod
    def from_json(cls, text: str) -> SeverityModel:
        """Deserialize a model written by ``to_json``."""
        return cls(**json.loads(text))

    def score(self, text: Column) -> Column:
        """Sum the weights of a text's distinct words."""
        serialized_weights = ",".join(
            f"{word}:{weight!r}" for word, weight in self.weights.items()
        )
        weight_map = F.str_to_map(F.lit(serialized_weights)).cast("map<string, double>")
        return F.aggregate(
            _extract_vocabulary_terms(text, list(self.weights)),
            F.lit(0.0),
            lambda acc, word: acc + weight_map[word],
        )

    def expected_grade(self, score: Column) -> Column:
        """Return the probability-weighted mean grade."""
        increments = (
            (higher - lower) / (1 + F.exp(threshold - score))
            for threshold, (lower, higher) in zip(
                self.thresholds, itertools.pairwise(self.grades)
            )
        )
        return sum(increments, F.lit(float(self.grades[0])))

    def median_grade(self, score: Column) -> Column:
        """Return the grade above the highest threshold that ``score`` exceeds."""
        num_exceeded = sum(
            ((score > threshold).cast("int") for threshold in self.thresholds), F.lit(0)
        )
        return F.lit(self.grades)[num_exceeded]


def _extract_vocabulary_terms(text: Column, vocabulary: list[str]) -> Column:
    return F.sort_array(
        F.array_distinct(F.filter(terms(text), lambda word: word.isin(vocabulary)))
    )


def train(
    docs: DataFrame,
    grades: DataFrame,
    max_examples: int = 40_000,
    max_features: int = 4096,
) -> SeverityModel:
    """Train a model on the documents labeled in ``grades`` (``doc_id`` and an integer ``grade``, 0 for non-toxic).

    Up to ``max_examples`` distinct texts are sampled by hash. Words are counted in Spark, and only the
    ``max_features`` most predictive are collected for fitting. Classes are weighted equally regardless of frequency.
    Words can only raise a score, so benign padding cannot mask toxicity. Null ids and grades are ignored, and a text
    with several labels takes the highest. With only one grade the model always predicts it; with none it predicts 0.
    """
    texts_df = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        F.xxhash64(text_or_empty()).alias("digest"),
    )
    labeled_df = texts_df.drop("text").join(
        grades.filter("grade IS NOT NULL").select("doc_id", "grade"), "doc_id"
    )
    deduped_df = labeled_df.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.max("grade").cast("int").alias("grade")
    )
    sampled_df = materialize(deduped_df.orderBy("digest").limit(max_examples))
    grade_counts = dict(sampled_df.groupBy("grade").count().collect())
    levels = sorted(grade_counts)
    if len(levels) < 2:
        return SeverityModel(levels or [0], [], {})

    examples_df = texts_df.join(F.broadcast(sampled_df), ["doc_id", "digest"])
    z_scores = _select_predictive_words(examples_df, grade_counts, max_features)
    patterns_df = examples_df.groupBy(
        "grade", _extract_vocabulary_terms(F.col("text"), list(z_scores)).alias("held")
    ).count()
    sample = _build_training_sample(
        patterns_df.orderBy("grade", "held").toArrow(), levels, list(z_scores)
    )
    weights, thresholds = ordinal.fit(
        sample, (_REFERENCE_Z_SCORE / np.array(list(z_scores.values()))) ** 2
    )
    word_weights = {
        word: weight
        for word, weight in zip(z_scores, weights.round(6).tolist())
        if weight >= _MIN_WEIGHT
    }
    return SeverityModel(levels, thresholds.round(6).tolist(), word_weights)


def _select_predictive_words(
    examples_df: DataFrame, grade_counts: dict[int, int], limit: int
) -> dict[str, float]:
    """Return the words most associated with high grades, mapped to their z-scores."""
    total = sum(grade_counts.values())
    base_rates = {
        cutoff: sum(n for grade, n in grade_counts.items() if grade > cutoff) / total
        for cutoff in sorted(grade_counts)[:-1]
    }
    words_df = examples_df.select(
        "grade", F.explode(F.array_distinct(terms(F.col("text")))).alias("word")
    )
    z_scores = (
        (F.count_if(F.col("grade") > cutoff) - F.count("*") * rate)
        / F.sqrt(F.count("*") * rate * (1 - rate))
        for cutoff, rate in base_rates.items()
    )
    stats_df = words_df.groupBy("word").agg(
        F.count("*").alias("n"), F.greatest(F.lit(0.0), *z_scores).alias("evidence")
    )
    predictive_df = stats_df.filter(f"n > 1 AND evidence >= {_MIN_Z_SCORE}").drop("n")
    return dict(predictive_df.orderBy(F.desc("evidence"), "word").take(limit))


def _build_training_sample(
    patterns: pa.Table, levels: list[int], vocabulary: list[str]
) -> ordinal.Sample:
    word_lists = patterns["held"].combine_chunks()
    counts = patterns["count"].to_numpy()
    level_indices = np.searchsorted(levels, patterns["grade"].to_numpy())
    level_totals = np.bincount(level_indices, counts)
    pseudo_counts = np.full(len(levels), _SMOOTHING * counts.sum() / (len(levels) - 1))
    return ordinal.Sample(
        rows=np.repeat(np.arange(len(word_lists)), arrays.lengths(word_lists)),
        features=pc.index_in(
            word_lists.flatten(), pa.array(vocabulary, pa.string())
        ).to_numpy(),
        levels=np.concatenate([level_indices, np.arange(len(levels))]),
        counts=np.concatenate(
            [counts * level_totals.max() / level_totals[level_indices], pseudo_counts]
        ),
    )


def grade_documents(
    docs: DataFrame, model: SeverityModel, min_toxic_grade: int = 1
) -> DataFrame:
    """Add ``severity`` (expected grade), ``grade`` (median grade) and ``toxic`` (``grade >= min_toxic_grade``).

    Scoring is a column expression over the full text and needs no shuffle. Null and empty texts score the same as
    non-toxic ones, and a score equal to a threshold gets the lower grade. See ``corpus`` for other edge cases.
    """
    score_col = unique_column_name(docs, "score")
    grade = model.median_grade(F.col(score_col))
    predictions = {
        "severity": model.expected_grade(F.col(score_col)),
        "grade": grade,
        "toxic": grade >= min_toxic_grade,
    }
    return (
        with_column_barrier(docs, score_col, model.score(text_or_empty()))
        .withColumns(predictions)
        .drop(score_col)
    )


def drop_toxic(
    docs: DataFrame, model: SeverityModel, min_toxic_grade: int = 1
) -> DataFrame:
    """Filter out documents that ``grade_documents`` would flag as toxic, leaving the rest unchanged."""
    score_col = unique_column_name(docs, "score")
    scored_df = with_column_barrier(docs, score_col, model.score(text_or_empty()))
    return scored_df.filter(
        model.median_grade(F.col(score_col)) < min_toxic_grade
    ).drop(score_col)
