import numpy as np
import pytest

from quaymark.llm import jobs
from quaymark.llm.quality import (
    FEATURE_NAMES,
    QualityModel,
    document_features,
    score_quality,
)
from tests.llm.support import (
    make_documents,
    random_prose,
    evaluate_on_texts,
    with_clashing_columns,
)
from tests.support import as_multiset, frame, sample_data_dir

LABEL_SCHEMA = "doc_id bigint, quality int"


def junk(seed):
    """Generate deliberately corrupted text to use as a low-quality example."""
    words = random_prose(seed, 80).split()
    return ["!! ".join(words).upper(), "### ".join(words), f"{words[0]} " * 80][
        seed % 3
    ]


def test_classifies_held_out_documents(spark):
    data_dir = sample_data_dir("sf0.01")
    scored_df = jobs.compute_quality_scores(spark, data_dir).where("held_out")
    rows = scored_df.join(
        jobs.read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.9
        )


def test_scores_match_regularized_gaussian_posterior(spark):
    rng = np.random.default_rng(0)
    num_features = len(FEATURE_NAMES)
    classes = [
        rng.normal(0.3, 1.3, (30, num_features)),
        rng.normal(0, 1, (50, num_features)),
    ]
    labelled = [
        (point.tolist(), label)
        for label, points in enumerate(classes)
        for point in points
    ]
    train_df = frame(spark, "statistics array<double>, label int", labelled)
    model = QualityModel.fit(train_df, pooling=0.2, shrinkage=0.3)

    priors = [31 / 82, 51 / 82]
    covariances = [np.cov(points.T, bias=True) for points in classes]
    pooled = priors[0] * covariances[0] + priors[1] * covariances[1]
    diagonal = np.diag(np.vstack(classes).var(axis=0))

    def joint_density(point, label):
        covariance = 0.7 * (0.8 * covariances[label] + 0.2 * pooled) + 0.3 * diagonal
        offset = point - classes[label].mean(axis=0)
        mahalanobis_sq = offset @ np.linalg.solve(covariance, offset)
        return (
            priors[label]
            * np.exp(-mahalanobis_sq / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    for point, score in train_df.select(
        "statistics", model.score("statistics")
    ).collect():
        negative = joint_density(point, 0)
        positive = joint_density(point, 1)
        assert score == pytest.approx(positive / (negative + positive), abs=1e-5)


def test_edge_case_rows_get_valid_scores(spark):
    texts = [
        *[random_prose(seed, 30 + 9 * seed) for seed in range(60)],
        *map(junk, range(30)),
    ]
    labels = [(index, int(index < 60)) for index in range(90)] + [
        (None, 1),
        (100, None),
        (101, 7),
    ]
    edge_cases = [
        (100, None),
        (101, ""),
        (102, random_prose(1, 200_000)),
        (None, random_prose(99, 300)),
    ]
    edge_cases += [(103, junk(40))] * 2
    documents = frame(
        spark, "doc_id bigint, text string", [*enumerate(texts), *edge_cases]
    )
    scored_rows = score_quality(
        with_clashing_columns(documents), frame(spark, LABEL_SCHEMA, labels)
    ).collect()

    scores = dict(scored_rows)
    assert len(scored_rows) == 96 and all(0 <= score <= 1 for _, score in scored_rows)
    assert scores[100] == scores[101]
    assert scores[None] > 0.7 > scores[103]
    assert as_multiset(map(tuple, scored_rows))[103, scores[103]] == 2


@pytest.mark.parametrize(("labels", "prior"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, prior):
    documents = make_documents(spark, [random_prose(0, 50), random_prose(1, 70), "x"])
    scores = score_quality(documents, frame(spark, LABEL_SCHEMA, labels)).collect()
    assert [score for _, score in scores] == pytest.approx([prior] * 3)


def test_empty_input_returns_no_scores(spark):
    assert (
        score_quality(
            make_documents(spark, []), frame(spark, LABEL_SCHEMA, [(1, 1)])
        ).collect()
        == []
    )


def test_features_include_end_of_long_text(spark):
    texts = [random_prose(0, 50_000), random_prose(0, 50_000) + " #", None]
    plain, with_symbol, empty = evaluate_on_texts(
        spark, texts, document_features("text")
    )
    symbols_index = FEATURE_NAMES.index("symbols")
    assert plain[symbols_index] == 0 < with_symbol[symbols_index]
    assert empty == [0] * len(FEATURE_NAMES)
