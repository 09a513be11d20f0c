"""Compare learned rules and scores with plain Python, and predictions with holdout labels."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from quaymark.learning.column_rules import ColumnRules
from quaymark.learning.outliers import MultivariateStats
from quaymark.learning.record_matching import match_records
from quaymark.learning.text_labels import suggest_labels
from quaymark.rental.predictions import jobs
from quaymark.rental.project import open_tables
from tests import awkward_tables
from tests.support import (
    assert_same_rows,
    as_multiset,
    connect_duckdb,
    frame,
    sample_data_dir,
)


def films(spark, data_dir):
    tables = open_tables(spark, data_dir)
    return tables.read("raw_film").collect(), tables.read("film").collect()


def test_column_rules(spark, any_dir):
    landed_rows, source_rows = films(spark, any_dir)
    watermark = max(
        (row.film_id for row in landed_rows if row.film_id is not None),
        default=-math.inf,
    )
    new_rows = [
        row
        for row in source_rows
        if row.film_id is not None and row.film_id > watermark
    ]
    expected = []
    for column in (*jobs.FILM_NUMERIC_COLUMNS, *jobs.FILM_CATEGORICAL_COLUMNS):
        train_values, new_values = (
            sorted(r[column] for r in rows if r[column] is not None)
            for rows in (landed_rows, new_rows)
        )
        if not train_values:
            expected.append((column, None, None, None, len(new_values), 0))
        elif column in jobs.FILM_NUMERIC_COLUMNS:
            q1, q3 = (
                train_values[math.ceil(len(train_values) * quantile) - 1]
                for quantile in (0.25, 0.75)
            )
            low, high = q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)
            expected.append(
                (
                    column,
                    low,
                    high,
                    None,
                    len(new_values),
                    sum(not low <= v <= high for v in new_values),
                )
            )
        else:
            accepted = {
                value
                for value, count in Counter(train_values).items()
                if count * 100 >= len(train_values)
            }
            failures = sum(value not in accepted for value in new_values)
            expected.append(
                (column, None, None, len(accepted), len(new_values), failures)
            )
    assert as_multiset(jobs.learned_column_rules(spark, any_dir)) == as_multiset(
        expected
    )


def test_column_rules_expose_accepted_values(spark):
    df = frame(spark, "code string", ["a"] * 197 + ["b", "b", "rare", None])
    rules = ColumnRules.learn(df, numbers=[], codes=["code"])
    assert as_multiset(rules.accepted) == as_multiset([("code", "a"), ("code", "b")])
    assert as_multiset(
        rules.check(df).select("values_checked", "failures")
    ) == as_multiset([(200, 1)])


def test_outlier_scores(spark, any_dir):
    landed_rows, source_rows = (
        [
            (row.film_id, *(row[column] for column in jobs.FILM_NUMERIC_COLUMNS))
            for row in rows
        ]
        for rows in films(spark, any_dir)
    )
    train_features = np.array(
        [row[1:] for row in landed_rows if None not in row[1:]], dtype=float
    )
    scored_rows = jobs.film_outlier_scores(spark, any_dir).collect()
    assert as_multiset(row[:4] for row in scored_rows) == as_multiset(
        {row for row in source_rows if None not in row[1:]}
    )
    for row in scored_rows:
        centered = np.array(row[1:4], dtype=float) - train_features.mean(axis=0)
        score = centered @ np.linalg.solve(np.cov(train_features.T), centered)
        assert (row.score, row.is_outlier) == (pytest.approx(score), score > 16.27)


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([(1, Decimal(1)), (2, Decimal(5))], id="too few"),
        pytest.param([(n, Decimal("0.10")) for n in range(9)], id="constant"),
        pytest.param([(n, Decimal("0.07") * n + 3) for n in range(9)], id="collinear"),
    ],
)
def test_score_is_null_when_covariance_is_singular(spark, rows):
    df = frame(spark, "length int, price decimal(6,2)", rows)
    distance = MultivariateStats.learn(df, df.columns).distance()
    assert set(as_multiset(df.select(distance))) == {None}


def test_suggested_categories_beat_majority_class_baseline_on_holdout(spark):
    data_dir = sample_data_dir("sf0.01")
    labels = defaultdict(set)
    from_clause = "film_category SEMI JOIN category USING (category_id) SEMI JOIN film USING (film_id)"
    valid_film_categories = connect_duckdb(data_dir).sql(
        f"SELECT film_id, category_id FROM {from_clause}"
    )
    for film_id, label in valid_film_categories.fetchall():
        labels[film_id].add(label)
    train_label_counts = Counter(
        label for film_id in labels if film_id % 5 for label in labels[film_id]
    )
    ((majority_label, _),) = train_label_counts.most_common(1)

    suggestions = jobs.suggest_missing_category(spark, data_dir).collect()
    holdout_predictions = {
        row[0]: row.suggested_category_id for row in suggestions if row[1] == "holdout"
    }
    assert set(holdout_predictions) == {
        film_id for film_id in labels if film_id % 5 == 0
    }
    assert all(
        row[2] in train_label_counts and 0 <= row.confidence <= 1 for row in suggestions
    )
    gain = sum(
        (label in labels[film_id]) - (majority_label in labels[film_id])
        for film_id, label in holdout_predictions.items()
    )
    assert gain / len(holdout_predictions) > 0.4


def test_holdout_labels_do_not_leak_into_suggestions(
    spark, awkward, awkward_dir, tmp_path
):
    category_ids = {row[0] for row in awkward["category"]} - {None}
    relabelled = [
        (
            film_id,
            (
                min(category_ids)
                if film_id is not None and film_id % 5 == 0 and label in category_ids
                else label
            ),
            updated_at,
        )
        for film_id, label, updated_at in awkward["film_category"]
    ]
    relabelled_dir = awkward_tables.write(
        tmp_path, awkward | {"film_category": relabelled}
    )
    before, after = (
        jobs.suggest_missing_category(spark, d).collect()
        for d in (awkward_dir, relabelled_dir)
    )
    assert before and all(row.suggested_category_id in category_ids for row in before)
    assert_same_rows(after, before)


def test_suggestions_are_null_without_training_data(spark, awkward, tmp_path):
    data_dir = awkward_tables.write(tmp_path, awkward | {"film_category": []})
    film_ids = {row[0] for row in awkward["film"]} - {None}
    suggestions_df = jobs.suggest_missing_category(spark, data_dir)
    assert as_multiset(suggestions_df) == as_multiset(
        (film_id, "unlabelled", None, None) for film_id in film_ids
    )


def test_injected_duplicates_match_and_outrank_name_only_matches(spark):
    rng = random.Random(6)

    # Synthetic names.
    def generate_name():
        return "".join(rng.choices("abcdefghij", k=7))

    first_names = [generate_name() for _ in range(30)]
    people = [(key, rng.choice(first_names), generate_name()) for key in range(1500)]
    roles = {key: rng.sample(range(600), 4) for key in range(1500)}
    for key, first, last in people[:90]:
        people.append((key + 2000, first.upper(), last + "x" if key % 3 == 0 else last))
        roles[key + 2000] = [*roles[key][:2], rng.randrange(600)] if key < 80 else [999]
    people += [(None, "a", "b"), (3000, None, ""), people[0]]

    pairs = match_records(
        frame(spark, "id bigint, first string, last string", people),
        "id",
        ["first", "last"],
        frame(
            spark,
            "id bigint, film bigint",
            [(key, f) for key in roles for f in roles[key]],
        ),
        "film",
    ).pairs.collect()
    ranks = {(pair.id_a, pair.id_b): pair.match_rank for pair in pairs}
    duplicate_pairs, name_only_pairs = (
        {(key, key + 2000) for key in keys} for keys in (range(80), range(80, 90))
    )
    likely_matches = {
        (pair.id_a, pair.id_b) for pair in pairs if pair.match_probability > 0.9
    }
    assert len(ranks) == len(pairs)
    assert duplicate_pairs <= likely_matches <= duplicate_pairs | name_only_pairs
    assert max(map(ranks.get, duplicate_pairs)) < min(map(ranks.get, name_only_pairs))


def match_people(spark, people, roles):
    people = frame(spark, "id bigint, first string, last string", people)
    roles = frame(spark, "id bigint, film bigint", roles)
    return match_records(people, "id", ["first", "last"], roles, "film")


def test_similar_names_in_same_film_become_candidate_pairs(spark):
    people = [(1, "Bob", "aaaa"), (2, "Bob", "smithson"), (3, "Bob", "smtihson")]
    people += [(4, "Ann", "Lee"), (5, "Ann", "Lee"), (6, "Ann", "Lee")]
    people += [(7, "Al", "Ray"), (7, "Zed", "Zed"), (8, "Al", "Fox"), (8, "Zoe", "Zoe")]
    matches = match_people(
        spark, people, [(1, 9), (2, 9), (3, 9), (5, 8), (6, 8), (7, 7), (8, 7)]
    )
    pair_features = {
        row[:2]: (row.last_agreement, row.shared_links)
        for row in matches.pairs.collect()
    }
    assert pair_features[2, 3] == ("close", 1)
    assert pair_features[5, 6] == ("same", 1) and pair_features[4, 5] == ("same", 0)
    assert pair_features[7, 8] == ("different", 1)
    assert as_multiset(
        matches.groups.where("value = 'bob' AND item = 9").select("id")
    ) == as_multiset([1, 2, 3])
    assert matches.patterns.count() == 64


def test_candidate_pairs_are_bounded_for_common_name_and_placeholder_key(
    spark, as_if_large
):
    # Synthetic names.
    people = [
        (key, "Jo", "Doe" if key % 3 == 0 else f"n{key}n{key}") for key in range(900)
    ]
    people += [(-1, "Jo", f"p{i}p{i}") for i in range(300)]
    roles = [(key, key // 2) for key in range(900)] + [
        (-1, film_id) for film_id in range(100)
    ]
    matches = match_people(spark, people, roles)
    assert matches.pairs.where("name_group = 'jo doe'").count() == 299
    assert matches.pairs.where("id_a = -1").count() == 200
    assert matches.pairs.count() < 1200 and matches.groups.count() < 1500


def test_every_same_name_pair_is_scored_or_shares_a_name_group(spark, any_dir):
    ids_by_name = defaultdict(set)
    ids_by_name_group = defaultdict(set)
    for key, *name_parts, _ in open_tables(spark, any_dir).read("actor").collect():
        name_parts = [(part or "").strip(" ").lower() for part in name_parts]
        if key is not None and all(name_parts):
            ids_by_name[" ".join(name_parts)].add(key)
    for pair in jobs.learned_actor_matching(spark, any_dir).collect():
        assert pair.actor_id_a < pair.actor_id_b and 0 <= pair.match_probability <= 1
        ids_by_name_group[pair.name_group] |= {pair.actor_id_a, pair.actor_id_b}
    ids_by_name_group.pop(None, None)
    assert ids_by_name_group == {
        name: keys for name, keys in ids_by_name.items() if len(keys) > 1
    }


def test_true_duplicates_outrank_pairs_rejected_in_manual_review(spark):
    read_table = open_tables(spark, sample_data_dir("sf0.01")).read
    people_df, roles_df = (
        read_table(name).union(read_table(f"imported_{name}"))
        for name in ("actor", "film_actor")
    )
    pairs_df = match_records(
        people_df, "actor_id", ["first_name", "last_name"], roles_df, "film_id"
    ).pairs
    probabilities = {
        (pair.id_a, pair.id_b): pair.match_probability for pair in pairs_df.collect()
    }
    probabilities_by_label = defaultdict(list)
    for _, *keys, same_person, _ in read_table("actor_review").dropna().collect():
        probabilities_by_label[same_person].append(
            probabilities.get(tuple(sorted(keys)), 0)
        )
    assert (
        np.greater.outer(
            probabilities_by_label[True], probabilities_by_label[False]
        ).mean()
        > 0.85
    )


def test_reviews_improve_match_probabilities_on_holdout_pairs(spark):
    read_table = open_tables(spark, sample_data_dir("sf0.01")).read
    people_df, roles_df = (
        read_table(name).union(read_table(f"imported_{name}"))
        for name in ("actor", "film_actor")
    )
    reviews_df = read_table("actor_review").select(
        "actor_id", "other_actor_id", "same_person"
    )
    is_holdout = "pmod(hash(actor_id + other_actor_id), 2) = 0"
    holdout_rows = reviews_df.where(is_holdout).dropna().collect()

    def compute_brier_score(train_reviews_df):
        name_columns = ["first_name", "last_name"]
        pairs = match_records(
            people_df, "actor_id", name_columns, roles_df, "film_id", train_reviews_df
        ).pairs.collect()
        probabilities = {
            (pair.id_a, pair.id_b): pair.match_probability for pair in pairs
        }
        errors = [
            probabilities.get(tuple(sorted(keys)), 0) - same_person
            for *keys, same_person in holdout_rows
        ]
        return np.square(errors).mean()

    baseline_score = compute_brier_score(None)
    calibrated_score = compute_brier_score(reviews_df.where(f"NOT {is_holdout}"))
    assert calibrated_score < 0.8 * baseline_score


def test_labels_without_token_overlap_are_still_scored(spark):
    train_df = frame(
        spark, "text string, label int", [("a b", 1), ("c d", 2), ("c e", 2)]
    )
    unlabelled_df = frame(spark, "id int, text string", [(1, "a unheard"), (2, None)])
    label_1_score = 1 * 1.5 / (2 + 2.5)
    label_2_score = 2 * 0.5 / (4 + 2.5)
    expected = [(1, 1, label_1_score / (label_1_score + label_2_score)), (2, 2, 2 / 3)]
    assert_same_rows(suggest_labels(train_df, unlabelled_df).collect(), expected)
