"""Probabilistic record linkage for people, trained with or without manually reviewed pairs.

Implements the Fellegi-Sunter model (1969). Each pair is reduced to an agreement pattern. Random
pairs estimate how often each agreement occurs by chance (u probabilities). Expectation
maximization over the candidate patterns then estimates how often it occurs between true duplicates
(m probabilities). Only pattern counts are collected to the driver, and there are at most 4^n
patterns for n compared fields.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from math import prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    concat_ws,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    nullif,
    pmod,
    struct,
    when,
    xxhash64,
)

from quaymark.functions.frames import create_literal_df, union_with_label
from quaymark.functions.rows import all_of
from quaymark.functions.text import normalize_text, is_one_typo_apart
from quaymark.learning.record_groups import (
    BLOCKING_KEY,
    generate_candidate_pairs,
    assign_blocks,
    filter_multi_key_blocks,
)
from quaymark.operators.skew import skew_join
from quaymark.sources.scratch import materialize

AgreementPattern = tuple[str, ...]
ReviewCounts = dict[AgreementPattern, tuple[float, int]]

UNKNOWN = "unknown"
NAME_LEVELS = ("same", "close", "different", UNKNOWN)
LINK_LEVELS = ("several", "one", "none", UNKNOWN)
NUM_KNOWN_LEVELS = 3
FIT_ITERATIONS = 100
# When blended with review labels, a pattern's fitted probability counts as this many reviews.
FITTED_WEIGHT = 2


@dataclass(frozen=True)
class MatchResult:
    """Scored `pairs`, plus the `groups` and `patterns` needed to derive all other pairs.

    `pairs` has one row per `id_a` < `id_b` with both names, the agreement level of each name part,
    `shared_links`, `match_probability` and `match_rank`. Equally likely pairs share a rank. Keys
    with an identical name have that name as `name_group` and are each paired with the group's
    first key. Two keys that share several names have one row per name.

    `groups` lists the member `id`s of each block, keyed by `field`, `value` and a nullable `item`.
    All members of a block share that value and item. `patterns` holds the probability and rank of
    every agreement pattern.
    """

    pairs: DataFrame
    groups: DataFrame
    patterns: DataFrame


def match_records(
    people: DataFrame,
    key_col: str,
    name_parts: Sequence[str],
    links: DataFrame,
    item_col: str,
    reviews: DataFrame | None = None,
) -> MatchResult:
    """Score likely duplicates in `people` using names and each key's `item_col` values in `links`.

    The model assumes independent fields, so it overestimates matches between relatives and people
    with the same name. Optional `reviews` (two keys in either order and a match label) correct
    this by shifting each pattern's probability toward the match rate of its reviewed pairs. Each
    pair counts once however often it was reviewed, and reviews containing nulls are ignored.
    """
    parts = [nullif(normalize_text(part), lit("")).alias(part) for part in name_parts]
    records = materialize(
        people.select(F.col(key_col).alias("id"), *parts).dropna(subset="id").distinct()
    )
    links = materialize(
        links.select(key_col, item_col).toDF("id", "item").dropna().distinct()
    )
    record_count = records.count()
    members = materialize(assign_blocks(records, name_parts, links, record_count))
    multi_key_members = materialize(filter_multi_key_blocks(members))

    pairs_by_source = {
        "candidate": generate_candidate_pairs(members, multi_key_members, name_parts),
        "random": _sample_random_pairs(records, record_count),
    }
    pairs = union_with_label(pairs_by_source, "drawn").where("a.id <> b.id")
    pairs = pairs.select(
        "drawn", least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    comparisons = materialize(
        _compare_pairs(materialize(pairs.distinct()), name_parts, links)
    )

    level_cols = [*(f"{part}_agreement" for part in name_parts), "link_agreement"]
    candidates = comparisons.where(F.col("drawn") == "candidate")
    review_counts = (
        {} if reviews is None else _count_reviews(candidates, level_cols, reviews)
    )
    patterns = _score_patterns(
        comparisons, level_cols, record_count * (record_count - 1) // 2, review_counts
    )
    scored = candidates.join(broadcast(patterns), level_cols)
    groups = multi_key_members.select(*BLOCKING_KEY, "record.id").distinct()
    return MatchResult(_select_best_per_pair(scored, level_cols[:-1]), groups, patterns)


def _select_best_per_pair(
    scored: DataFrame, name_level_cols: Sequence[str]
) -> DataFrame:
    """Keep one row per shared name for each key pair, or the best match if no name is shared."""
    name_group = when(
        all_of(F.col(col) == "same" for col in name_level_cols), F.col("name_a")
    )
    detail_cols = [
        "name_a",
        "name_b",
        *name_level_cols,
        "shared_links",
        "match_probability",
        "match_rank",
    ]
    shared_name_count = F.count("name_group").over(Window.partitionBy("id_a", "id_b"))
    return (
        scored.groupBy("id_a", "id_b", name_group.alias("name_group"))
        .agg(
            min_by(
                struct(*detail_cols), struct("match_rank", "name_a", "name_b")
            ).alias("best")
        )
        .withColumn("shared_names", shared_name_count)
        .where("name_group IS NOT NULL OR shared_names = 0")
        .select("id_a", "id_b", "best.*", "name_group")
    )


def _count_reviews(
    candidates: DataFrame, level_cols: Sequence[str], reviews: DataFrame
) -> ReviewCounts:
    """Count the confirmed and reviewed pairs for each agreement pattern."""
    labels = (
        reviews.toDF("one", "other", "is_same")
        .dropna()
        .groupBy(
            least("one", "other").alias("id_a"), greatest("one", "other").alias("id_b")
        )
        .agg(avg(F.col("is_same").cast("int")).alias("verdict"))
    )
    reviewed = skew_join(candidates, labels, ["id_a", "id_b"], "inner")
    deduplicated = reviewed.select(*labels.columns, *level_cols).distinct()
    totals = (
        deduplicated.groupBy(*level_cols).agg(F.sum("verdict"), F.count("*")).collect()
    )
    return {tuple(pattern): (confirmed, count) for *pattern, confirmed, count in totals}


def _score_patterns(
    comparisons: DataFrame,
    level_cols: Sequence[str],
    total_pairs: int,
    review_counts: ReviewCounts,
) -> DataFrame:
    """Return one row per possible agreement pattern, with its match probability and rank."""
    pattern_counts: dict[str, Counter[AgreementPattern]] = defaultdict(Counter)
    for source, *pattern, count in (
        comparisons.groupBy("drawn", *level_cols).count().collect()
    ):
        pattern_counts[source][tuple(pattern)] = count
    all_patterns = product(*[NAME_LEVELS] * (len(level_cols) - 1), LINK_LEVELS)
    candidate_counts = Counter(
        {pattern: pattern_counts["candidate"][pattern] for pattern in all_patterns}
    )
    match_probs = _fit_patterns(candidate_counts, pattern_counts["random"], total_pairs)
    for pattern, (confirmed, count) in review_counts.items():
        match_probs[pattern] = (confirmed + FITTED_WEIGHT * match_probs[pattern]) / (
            count + FITTED_WEIGHT
        )

    observed_probs = {match_probs[pattern] for pattern in pattern_counts["candidate"]}
    rows = [
        (*pattern, prob, 1 + sum(other > prob for other in observed_probs))
        for pattern, prob in match_probs.items()
    ]
    fields = [
        *map("{} string".format, level_cols),
        "match_probability double",
        "match_rank int",
    ]
    return create_literal_df(comparisons.sparkSession, rows, ", ".join(fields))


def _fit_patterns(
    candidate_counts: Counter[AgreementPattern],
    random_counts: Counter[AgreementPattern],
    total_pairs: int,
) -> dict[AgreementPattern, float]:
    """Estimate each candidate pattern's match probability with EM, ignoring unknown levels."""
    u_probs = _pattern_likelihoods(random_counts, candidate_counts)
    match_probs = dict.fromkeys(candidate_counts, 0.5)
    for _ in range(FIT_ITERATIONS):
        match_counts = {
            pattern: n * match_probs[pattern]
            for pattern, n in sorted(candidate_counts.items())
        }
        expected_matches = sum(match_counts.values())
        for pattern, m_prob in _pattern_likelihoods(
            match_counts, candidate_counts
        ).items():
            match_mass = expected_matches * m_prob
            non_match_mass = max(total_pairs - expected_matches, 1) * u_probs[pattern]
            match_probs[pattern] = match_mass / (match_mass + non_match_mass)
    return match_probs


def _pattern_likelihoods(
    counts: dict[AgreementPattern, float], patterns: Counter[AgreementPattern]
) -> dict[AgreementPattern, float]:
    """Estimate the likelihood of each pattern from `counts`, assuming independent fields."""
    level_counts: Counter[tuple[int, str]] = Counter()
    field_counts: Counter[int] = Counter()
    for pattern, count in counts.items():
        for field, level in _known_agreements(pattern):
            level_counts[field, level] += count
            field_counts[field] += count
    return {
        pattern: prod(
            (level_counts[field, level] + 1 / NUM_KNOWN_LEVELS)
            / (field_counts[field] + 1)
            for field, level in _known_agreements(pattern)
        )
        for pattern in patterns
    }


def _known_agreements(pattern: AgreementPattern) -> list[tuple[int, str]]:
    return [(field, level) for field, level in enumerate(pattern) if level != UNKNOWN]


def _sample_random_pairs(records: DataFrame, record_count: int) -> DataFrame:
    """Sample about one pair per three records, using hashes so the result is deterministic."""
    record = struct(*records.columns)
    sort_key = xxhash64(lit("draw"), *records.columns)
    return (
        records.groupBy(pmod(xxhash64(*records.columns), lit(record_count // 2 + 1)))
        .agg(min_by(record, sort_key).alias("a"), max_by(record, sort_key).alias("b"))
        .select("a", "b")
    )


def _compare_pairs(
    pairs: DataFrame, name_parts: Sequence[str], links: DataFrame
) -> DataFrame:
    """Return the names and agreement levels of each record pair."""
    pairs = pairs.withColumns({"id_a": F.col("a.id"), "id_b": F.col("b.id")})
    n_shared = F.col("shared_links")
    link_agreement = (
        when(n_shared.isNull(), UNKNOWN)
        .when(n_shared > 1, "several")
        .when(n_shared == 1, "one")
    ).otherwise("none")
    return skew_join(pairs, _count_shared_links(pairs, links), ["id_a", "id_b"]).select(
        "drawn",
        "id_a",
        "id_b",
        *[
            concat_ws(" ", *[f"{side}.{p}" for p in name_parts]).alias(f"name_{side}")
            for side in "ab"
        ],
        *[
            _agreement_level(part, name_parts).alias(f"{part}_agreement")
            for part in name_parts
        ],
        link_agreement.alias("link_agreement"),
        coalesce(n_shared, lit(0)).alias("shared_links"),
    )


def _agreement_level(part: str, name_parts: Sequence[str]) -> Column:
    """Return a name part's agreement level. One typo or reversed name order counts as close."""
    left, right = F.col("a")[part], F.col("b")[part]
    swapped_parts = zip(name_parts, reversed(name_parts), strict=True)
    is_reversed = all_of(
        F.col("a")[part_a] == F.col("b")[part_b] for part_a, part_b in swapped_parts
    )
    return (
        when(left.isNull() | right.isNull(), UNKNOWN)
        .when(left == right, "same")
        .when(is_reversed | is_one_typo_apart(left, right), "close")
        .otherwise("different")
    )


def _count_shared_links(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Count shared items for pairs in which both keys have at least one link.

    Only the items of the key with fewer links are looked up. This avoids join fan-out when a
    placeholder key is linked to every item.
    """
    link_counts = links.groupBy("id").count()
    key_pairs = pairs.select("id_a", "id_b").distinct()
    for side in "ab":
        side_counts = link_counts.toDF(f"id_{side}", f"size_{side}")
        key_pairs = skew_join(
            key_pairs, side_counts, [f"id_{side}"], "inner", keys_from=pairs
        )
    a_is_smaller = F.col("size_a") <= F.col("size_b")
    smaller = when(a_is_smaller, F.col("id_a")).otherwise(F.col("id_b"))
    larger = when(a_is_smaller, F.col("id_b")).otherwise(F.col("id_a"))
    probe_keys = materialize(
        key_pairs.select("id_a", "id_b", smaller.alias("id"), larger.alias("other"))
    )
    link_lookup = links.select(
        F.col("id").alias("other"), "item", lit(True).alias("held")
    )
    # Both sides are skewed: a common name's first record is a hot key in `probe_keys`, and a
    # placeholder is a hot key in `links`.
    probe_links = skew_join(
        links, probe_keys.select("id").distinct(), ["id"], "left_semi"
    )
    return (
        skew_join(
            materialize(skew_join(probe_keys, probe_links, ["id"], "inner")),
            link_lookup,
            ["other", "item"],
        )
        .groupBy("id_a", "id_b")
        .agg(F.count("held").alias("shared_links"))
    )
