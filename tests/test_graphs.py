"""Compare parent chains, clusters and cascades with iterative reference implementations."""

import random
from collections import Counter

import pytest

from quaymark.operators import graphs
from quaymark.operators.spelling import find_one_edit_pairs
from quaymark.rental.cleansing.jobs import cascade_quarantine
from quaymark.rental.project import SOURCE_TABLES, open_tables
from tests.support import as_multiset, frame


@pytest.fixture
def passes(monkeypatch):
    """Record the DataFrames that the graph operators materialize."""
    materialized_dfs = []
    original_materialize = graphs.materialize

    def materialize_spy(df, *args):
        materialized_dfs.append(df)
        return original_materialize(df, *args)

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    return materialized_dfs


def follow_parent_chain(parents, start):
    path, node = {}, start
    while node not in path:
        if node not in parents:
            return "broken", node, len(path)
        if parents[node] is None:
            return "rooted", node, len(path)
        path[node] = len(path)
        node = parents[node]
    return "cyclic", min(list(path)[path[node] :]), None


def test_deep_parent_chains_resolve_in_few_passes(spark, passes):
    rng = random.Random(2)
    cycle = rng.sample(range(5000, 5300), 300)
    parents = {
        n: rng.choice([None, 999, *[rng.randrange(200)] * 30]) for n in range(200)
    }
    parents |= {n: n + 1 for n in range(1000, 1500)}
    parents |= dict(zip(cycle, cycle[1:] + cycle[:1], strict=True))
    parents |= {-n: -n + 1 for n in range(2, 200)} | {-1: cycle[0], 7000: 7000}
    chains_df = graphs.resolve_parent_chains(
        frame(spark, "id bigint, up bigint", parents.items()), "id", "up"
    )
    assert as_multiset(chains_df) == as_multiset(
        (start, *follow_parent_chain(parents, start)) for start in parents
    )
    assert len(passes) < 16


def test_unsatisfied_dependencies_propagate_along_long_and_branching_chains(
    spark, passes
):
    rng = random.Random(3)
    links = [(rng.randrange(150), rng.randrange(220)) for _ in range(200)] + [(5, None)]
    links += [(n, n + 1) for n in range(1000, 1600)] + [(1300, 1302), (1100, 1100)]
    links += [(n, 2000 + (n + 1) % 50) for n in range(2000, 2050)]
    satisfiable, previous = {node for node, _ in links}, None
    while satisfiable != previous:
        previous, satisfiable = satisfiable, {
            node for node, dep in links if dep is None or dep in satisfiable
        }
    assert as_multiset(
        graphs.find_satisfiable_ids(frame(spark, "id bigint, needs bigint", links))
    ) == as_multiset(satisfiable)
    assert len(passes) < 25


def test_resolved_links_are_excluded_from_later_passes(spark, monkeypatch):
    link_counts = []
    original_advance_links = graphs._advance_links

    def advance_links_spy(links_df):
        link_counts.append(links_df.count())
        return original_advance_links(links_df)

    monkeypatch.setattr(graphs, "_advance_links", advance_links_spy)
    links = [(n, None) for n in range(500)] + [(n, n + 1) for n in range(1000, 1016)]
    assert (
        graphs.find_satisfiable_ids(
            frame(spark, "id bigint, needs bigint", links)
        ).count()
        == 500
    )
    assert len(link_counts) > 3 and max(link_counts[1:]) <= 16


def test_clustering_by_shared_value_finds_connected_components(spark, passes):
    rng = random.Random(4)
    path = rng.sample(range(1000, 1400), 400)
    rows = [
        (key, f"step {i + offset}") for i, key in enumerate(path) for offset in (0, 1)
    ]
    rows += [
        (rng.randrange(100), rng.choice([None, str(rng.randrange(80))]))
        for _ in range(200)
    ]
    rows += [(key, "hot") for key in range(-200, 0)]
    components = {key: {key} for key, _ in rows}
    for value in {value for _, value in rows} - {None}:
        merged = set().union(
            *(components[key] for key, row_value in rows if row_value == value)
        )
        components |= dict.fromkeys(merged, merged)
    df = frame(
        spark, "id bigint, name string", [*rows, (None, "hot"), (None, "step 1")]
    )
    clusters_df = graphs.cluster_by_shared_value(df, "id", "name")
    assert as_multiset(clusters_df) == as_multiset(
        (key, min(members), len(members)) for key, members in components.items()
    )
    assert len(passes) < 16


def test_finds_single_edit_at_any_position_in_long_text(spark):
    text = "".join(random.Random(5).choices("ab🎬", k=3000))
    variants = ["x" + text, text[:1500] + "y" + text[1501:], text + "z"]
    pairs_df = find_one_edit_pairs(
        frame(spark, "text string", [text, text.upper(), *variants]), "text"
    )
    assert as_multiset(pairs_df.select("text_a", "text_b")) == as_multiset(
        tuple(sorted([text, v])) for v in variants
    )


def surviving_rows(tables):
    """Repeatedly drop rows that violate a constraint until no violations remain."""

    def get_keys(name):
        return {row[0] for row in tables[name]} - {None}

    while True:
        film_ids, actor_ids, categorised_film_ids, credited_actor_ids = map(
            get_keys, ("film", "actor", "film_category", "film_actor")
        )
        language_ids, category_ids = get_keys("film_language") | {None}, get_keys(
            "category"
        )
        filtered_tables = tables | {
            "film": [
                row
                for row in tables["film"]
                if 1901 <= (row.release_year or 0) <= 2024
                and row.language_id in language_ids
                and (row.prequel_id is None or row.prequel_id in film_ids)
                and row.film_id in categorised_film_ids
            ],
            "film_category": [
                r
                for r in tables["film_category"]
                if r[0] in film_ids and r[1] in category_ids
            ],
            "actor": [
                r
                for r in tables["actor"]
                if r[1:3] != (None, None) and r[0] in credited_actor_ids
            ],
            "film_actor": [
                r
                for r in tables["film_actor"]
                if r[0] in actor_ids and r[1] in film_ids
            ],
            "inventory": [
                row for row in tables["inventory"] if row.film_id in film_ids
            ],
        }
        if filtered_tables == tables:
            return filtered_tables
        tables = filtered_tables


def test_cascade_quarantine_keeps_largest_valid_subset(spark, warehouse, any_dir):
    tables = {
        name: open_tables(spark, any_dir).read(name).collect() for name in SOURCE_TABLES
    }
    valid_tables = surviving_rows(tables)
    expected = []
    for name in tables:
        before, after = (
            Counter(row[0] for row in snapshot[name])
            for snapshot in (tables, valid_tables)
        )
        expected += [
            (name, key, dropped_count, after[key])
            for key, dropped_count in (before - after).items()
        ]

    assert as_multiset(cascade_quarantine(spark, any_dir, warehouse)) == as_multiset(
        expected
    )
    assert as_multiset(warehouse.read("clean_film")) == as_multiset(
        map(tuple, valid_tables["film"])
    )
