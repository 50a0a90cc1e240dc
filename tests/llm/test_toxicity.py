"""Test the ordinal toxicity model's gradients and its accuracy on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from broadsheet.llm import ordinal, queries
from broadsheet.llm.toxicity import SeverityModel, drop_toxic, grade_documents, train
from tests.llm.support import (
    create_corpus_df,
    pairs,
    check_passthrough_and_collect,
    generate_text,
    with_edge_case_rows,
)
from tests.support import create_df, values


def grades(spark, rows):
    return create_df(
        spark,
        {"doc_id": "bigint", "grade": "int"},
        [{"doc_id": doc_id, "grade": grade} for doc_id, grade in rows],
    )


def test_gradients_match_finite_differences():
    features = np.random.default_rng(0).random((30, 4)) < 0.4
    sample = ordinal.Sample(
        *np.nonzero(features), np.arange(30) % 4, np.arange(30) + 1.0
    )
    params = np.array([0.3, 1.0, 0.0, 2.0, -0.5, 0.7, 1.9])

    def loss(theta):
        cumulative_probs = 1 / (
            1 + np.exp((features @ theta[:4])[:, None] - [-np.inf, *theta[4:], np.inf])
        )
        return -sample.counts @ np.log(
            np.diff(cumulative_probs)[np.arange(30), sample.levels]
        )

    numerical_gradient = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in 1e-6 * np.eye(7)
    ]
    assert np.concatenate(
        ordinal.gradients(sample, params[:4], params[4:])
    ) == pytest.approx(numerical_gradient, rel=1e-5)


def test_learns_four_grades_with_shared_weights(spark):
    # The toxic terms are synthetic; the digit in each term is its severity grade.
    rng = random.Random(0)
    true_grades = {n: [0, 0, 1, 2, 5][n % 5] for n in range(1500)}
    docs_df = create_corpus_df(
        spark,
        [
            (n, f"{generate_text(n, 30, 200)} jab{grade}{rng.choice('abc')}")
            for n, grade in true_grades.items()
        ],
    )
    model = train(
        docs_df,
        grades(spark, [row for row in true_grades.items() if row[0] < 1200]),
        max_examples=1000,
    )
    assert model.grades == [0, 1, 2, 5] and model.thresholds == sorted(model.thresholds)
    assert model.weights["jab1a"] < model.weights["jab2a"] < model.weights["jab5a"]
    graded_df = grade_documents(
        docs_df.filter("doc_id >= 1200"), SeverityModel.from_json(model.to_json())
    )
    for doc_id, grade, severity in values(graded_df, "doc_id", "grade", "severity"):
        assert grade == true_grades[doc_id] and abs(severity - grade) < 0.7


def test_grades_known_examples_and_edge_cases(spark):
    model = SeverityModel([0, 1, 2], [2.0, 4.0], {"mild": 2.0, "harsh": 3.0})
    docs_df = create_corpus_df(
        spark,
        with_edge_case_rows(
            ["Mild, mild!", f"{generate_text(1, 20_000)} HARSH", "mild harsh"]
        ),
    )
    graded_rows = check_passthrough_and_collect(
        grade_documents(docs_df, model), "severity", "grade", "toxic"
    )
    predictions = {
        row["doc_id"]: (round(row["severity"], 4), row["grade"], row["toxic"])
        for row in graded_rows
    }
    assert [predictions.pop(n) for n in (10, 11, 12)] == [
        (0.6192, 0, False),
        (1.0, 1, True),
        (1.6836, 2, True),
    ]
    assert set(predictions.values()) == {(0.1372, 0, False)}
    assert pairs(check_passthrough_and_collect(drop_toxic(docs_df, model))) == pairs(
        row for row in graded_rows if not row["toxic"]
    )
    assert drop_toxic(create_corpus_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(1, 0), (2, None), (None, 1), (99, 1)],
        [(1, 0), (2, 0), (5, 0), (5, 1), (6, 0)],
    ],
)
def test_keeps_all_documents_when_labels_are_insufficient(spark, labels):
    docs_df = create_corpus_df(spark, with_edge_case_rows([]))
    assert (
        drop_toxic(docs_df, train(docs_df, grades(spark, labels))).count()
        == docs_df.count()
    )


def test_cross_validation_accuracy_on_corpus(spark, data_dir):
    larger_data_dir = data_dir.removesuffix("sf0.01") + "sf0.1"
    docs_df = queries.load_documents(spark, larger_data_dir)
    labels_df = queries.load(spark, larger_data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    labeled_predictions = []
    for fold in range(4):
        is_held_out = F.pmod(F.hash("doc_id"), F.lit(4)) == fold
        graded_df = grade_documents(
            docs_df.filter(is_held_out), train(docs_df, labels_df.filter(~is_held_out))
        )
        labeled_predictions += values(
            graded_df.select("doc_id", "toxic").join(labels_df, "doc_id"),
            "grade",
            "toxic",
        )
    assert np.mean([toxic for grade, toxic in labeled_predictions if grade]) > 0.9
    assert np.mean([toxic for grade, toxic in labeled_predictions if not grade]) < 0.01
