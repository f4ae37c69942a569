"""Tests for the toxicity model. The toxic words used here are synthetic."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from omicweave.llm.arrays import Ragged
from omicweave.llm.ordinal_regression import fit_ordinal
from omicweave.llm.queries import read_corpus_table
from omicweave.llm.toxicity import SeverityModel
from tests.builders import get_executed_plan, frame
from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    random_adversarial_text,
    random_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id BIGINT, grade INT"
TOXIC_WORDS_BY_GRADE = [
    [],
    ["dweezil", "fribble"],
    ["gronkly", "snarfle"],
    ["vorplax", "zugzorp"],
]


def make_graded_text(rng: random.Random, grade: int) -> str:
    return " ".join(
        [
            random_text(rng, 40, 300),
            *(
                rng.choice(TOXIC_WORDS_BY_GRADE[grade])
                for _ in range(3 if grade else 0)
            ),
        ]
    )


@pytest.fixture(scope="module")
def model(spark) -> SeverityModel:
    rng = random.Random(0)
    grades = [
        (doc_id, rng.choices(range(4), [27, 1, 1, 1])[0]) for doc_id in range(3_000)
    ]
    docs = documents(
        spark, [(doc_id, make_graded_text(rng, grade)) for doc_id, grade in grades]
    )
    return SeverityModel.fit(
        docs, frame(spark, LABELS_SCHEMA, grades), n_grades=4, max_rows=2_500
    )


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([1.5, -1.0, 0.5])
    thresholds = np.array([-1.0, 0.5, 2.0])
    values = rng.normal(size=(20_000, 3))
    grades = np.searchsorted(thresholds, values @ weights + rng.logistic(size=20_000))
    features = Ragged.of_sizes(np.tile(np.arange(3), 20_000), np.full(20_000, 3))
    fitted = fit_ordinal(
        features, values.ravel(), grades, n_features=3, n_grades=4, ridge=0.1
    )
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.06)


def test_features_and_scores_match_reference_implementation(spark):
    rng = random.Random(5)
    grades = rng.choices(range(4), [12, 1, 1, 1], k=600)
    texts = [
        f"{make_graded_text(rng, grade).title()}, {random_adversarial_text(rng, 5)}"
        for grade in grades
    ]
    words_per_doc = [
        [word.encode() for word in brute_force.split_alphanumeric(text)]
        for text in texts
    ]
    feature_counts = [
        Counter((size, word[:size]) for word in doc_words for size in (None, 4, 6))
        for doc_words in words_per_doc
    ]
    z_scores_by_feature = defaultdict(list)
    for doc_counts, z_score in zip(
        feature_counts, (grades - np.mean(grades)) / np.std(grades)
    ):
        for feature in doc_counts:
            z_scores_by_feature[feature].append(z_score)
    selected_features = [
        feature
        for feature, z_scores in z_scores_by_feature.items()
        if len(z_scores) >= 2 and sum(z_scores) >= 4 * len(z_scores) ** 0.5
    ]
    values = np.sqrt(
        [
            [doc_counts[feature] for feature in selected_features]
            for doc_counts in feature_counts
        ]
    )
    values /= (
        np.array([[1 + len(doc_words) / 100] for doc_words in words_per_doc]) ** 0.25
    )
    dense_indices = Ragged.of_sizes(
        np.tile(np.arange(len(selected_features)), 600),
        np.full(600, len(selected_features)),
    )
    weights, thresholds = fit_ordinal(
        dense_indices, values.ravel(), np.array(grades), len(selected_features), 4, 0.1
    )
    expected = sum(
        1 / (1 + np.exp(threshold - values @ weights)) for threshold in thresholds
    )

    docs = documents(spark, list(enumerate(texts)))
    scored = (
        SeverityModel.fit(
            docs, frame(spark, LABELS_SCHEMA, enumerate(grades)), n_grades=4
        )
        .score(docs)
        .collect()
    )
    assert [row.severity for row in sorted(scored)] == pytest.approx(expected, abs=0.01)


def test_predicts_grade_and_expected_severity_for_unseen_texts(spark, model):
    rng = random.Random(1)
    scored = model.score(
        documents(
            spark,
            [(doc_id, make_graded_text(rng, doc_id % 4)) for doc_id in range(200)],
        )
    ).collect()
    assert (np.diff(model.thresholds) > 0).all()
    assert np.mean([row.grade == row.doc_id % 4 for row in scored]) >= 0.95
    for row in scored:
        assert min(row.probabilities) >= 0 and sum(row.probabilities) == pytest.approx(
            1
        )
        assert row.severity == pytest.approx(np.dot(range(4), row.probabilities))


def test_held_out_recall_and_false_positive_rate(spark, sample_dir):
    larger_dir = sample_dir.replace("sf0.01", "sf0.1")
    docs, labels = (
        read_corpus_table(spark, larger_dir, name) for name in ("documents", "labels")
    )
    fitted = SeverityModel.fit(
        docs, labels.filter("doc_id % 4 != 0").selectExpr("doc_id", "toxic AS grade"), 2
    )
    held_out = fitted.score(docs.join(labels, "doc_id").filter("doc_id % 4 = 0"))
    y_true, y_pred = np.array(held_out.select("toxic", "grade").collect()).T
    assert y_pred[y_true == 1].mean() >= 0.9 and y_pred[y_true == 0].mean() <= 0.01


def test_learns_rare_words_in_large_toxic_vocabulary(spark):
    rng = random.Random(2)
    common_words, rare_words = (
        [f"{n:04}zorp" for n in numbers] for numbers in (range(400), range(400, 800))
    )
    toxic_texts = [
        " ".join(vocab[n : n + 10])
        for vocab in [common_words] * 5 + [rare_words] * 3
        for n in range(0, 400, 10)
    ]
    rows = list(
        enumerate([*toxic_texts, *(random_text(rng, 10, 300) for _ in range(3_000))])
    )
    labels = frame(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id, _ in rows],
    )
    fitted = SeverityModel.fit(documents(spark, rows), labels, n_grades=2)
    unseen_docs = documents(
        spark, [(doc_id, " ".join(rng.sample(rare_words, 10))) for doc_id in range(100)]
    )
    assert (len(fitted.features), fitted.drop_toxic(unseen_docs).count()) == (
        3 * 800,
        0,
    )


def test_edge_case_rows(spark, model):
    toxic_text = "Vorplax, ZUGZORP!"
    rows = [
        (None, toxic_text),
        (1, None),
        (2, ""),
        (3, "w1"),
        (3, "w1"),
        (4, f"{'calm ' * 300_000}{toxic_text * 9_000}"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    scored = model.score(docs).collect()
    non_toxic = model.drop_toxic(docs).collect()
    assert_rows_equal(
        [(row.doc_id, row.grade > 0) for row in scored],
        [(n, n in (None, 4)) for n, _ in rows],
    )
    assert_rows_equal([row[:2] for row in non_toxic], rows[1:-1])
    assert_columns_preserved(scored, replaced=("severity", "grade"))
    assert_columns_preserved(non_toxic)
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "labels, severity",
    [
        ([], 1 / 2),
        ([(1, 0), (2, 0), (2, 0), (None, 1), (1, None), (1, 7), (9, 1)], 1 / 4),
        ([(1, 0), (1, 1)], 2 / 3),
    ],
)
def test_degenerate_labels_fall_back_to_class_priors(spark, labels, severity):
    docs = documents(spark, [(1, None), (2, "a"), (2, "b"), (None, "c")])
    fitted = SeverityModel.fit(
        with_conflicting_columns(docs), frame(spark, LABELS_SCHEMA, labels), 2
    )
    assert [row.severity for row in fitted.score(docs).collect()] == pytest.approx(
        [severity] * 4, abs=1e-3
    )


def test_filter_runs_in_single_pass_without_shuffle(spark, model):
    plan = get_executed_plan(model.drop_toxic(documents(spark, [(1, "a")])))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
