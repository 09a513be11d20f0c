"""Toxicity model tests. The insults are synthetic nonsense words."""

import random

import numpy as np
import pytest

from quaymark.llm import jobs, ordinal
from quaymark.llm.toxicity import ToxicityModel
from tests.llm.support import (
    make_documents,
    random_prose,
    evaluate_on_texts,
    with_clashing_columns,
)
from tests.support import as_multiset, frame, sample_data_dir

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = {0: [], 1: ["zwurf", "xnarp"], 2: ["vlerk", "ygrot"], 5: ["wzzak", "chrax"]}


def graded_text(seed, grade):
    rng = random.Random(seed)
    insults = [stem + rng.choice(["", "s", "ing", "ed"]) for stem in INSULTS[grade]]
    return " ".join(
        [random_prose(seed, rng.randint(5, 150)), *insults, random_prose(-seed, 10)]
    )


@pytest.fixture(scope="module")
def model(spark):
    grades = [0, 0, 0, 1, 2, 5] * 100
    documents = make_documents(
        spark, [graded_text(*pair) for pair in enumerate(grades)] + [None]
    )
    labels = frame(
        spark,
        LABEL_SCHEMA,
        [*enumerate(grades), (0, 0), (600, 0), (1, None), (None, 5)],
    )
    return ToxicityModel.fit(with_clashing_columns(documents), labels, max_labels=500)


def test_predicts_grades_of_held_out_texts(spark, model):
    grades = list(INSULTS) * 20
    texts = [graded_text(seed, grade) for seed, grade in enumerate(grades, 1000)]
    predictions = evaluate_on_texts(spark, texts, model.assess("text"))
    assert (np.diff(model.cutpoints) > 0).all()
    assert [prediction.grade for prediction in predictions] == grades
    for prediction in predictions:
        assert sum(prediction.probabilities) == pytest.approx(1)
        assert prediction.severity == pytest.approx(
            np.dot(prediction.probabilities, list(INSULTS))
        )


def test_classifies_held_out_sample_documents(spark):
    data_dir = sample_data_dir("sf0.1")
    documents, labels = (
        jobs.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    fitted_model = ToxicityModel.fit(documents, labels.where(~jobs.is_held_out()))
    held_out_df = documents.join(labels.where(jobs.is_held_out()), "doc_id")
    confusion_matrix = as_multiset(
        held_out_df.select("toxic", fitted_model.assess("text")["grade"])
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_drop_toxic_scores_full_text_of_edge_case_rows(spark, model):
    long_text = random_prose(0, 200_000)
    clean_rows = [(1, None), (2, ""), (3, long_text), (None, "fine"), (None, "fine")]
    df = frame(
        spark,
        "doc_id bigint, text string",
        [*clean_rows, (4, f"{long_text} WZZAKISH chrax!")],
    )
    documents = with_clashing_columns(df)
    assert as_multiset(model.drop_toxic(documents)) == as_multiset(
        documents.where("NOT doc_id <=> 4")
    )
    assert model.drop_toxic(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(("labels", "grade"), [([], 0), ([(0, 3)], 3)])
def test_prediction_is_constant_with_fewer_than_two_grades(spark, labels, grade):
    fitted_model = ToxicityModel.fit(
        make_documents(spark, ["some text"]), frame(spark, LABEL_SCHEMA, labels)
    )
    assert evaluate_on_texts(spark, ["other"], fitted_model.assess("text")) == [
        (grade, grade, [1.0])
    ]


def test_ordinal_fit_recovers_true_weights_and_cutpoints():
    rng = np.random.default_rng(0)
    dense = rng.poisson(0.5, (8000, 3))
    weights = [1.5, 0.0, 0.7]
    cutpoints = [0.5, 1.5, 3.0]
    ranks = np.searchsorted(cutpoints, dense @ weights + rng.logistic(size=8000))
    features = ordinal.CooMatrix(*dense.nonzero(), dense[dense.nonzero()], dense.shape)
    fitted_params = ordinal.fit_cumulative_link(
        features, ranks, np.zeros(3), np.zeros(3)
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *cutpoints], abs=0.12
    )
