import random
from itertools import pairwise

from quaymark.operators import reconcile
from tests.support import as_multiset, frame

LOWEST, HIGHEST = -(2**63), 2**63 - 1


def test_finds_key_gaps_across_block_boundaries_and_full_bigint_range(spark):
    rng = random.Random(7)
    target_keys = {key for key in range(-300, 300) if rng.random() < 0.9} - {
        *range(60, 200),
        -64,
        255,
    }
    target_keys |= {LOWEST, HIGHEST - 1, HIGHEST}
    source_keys = [*range(-310, 310, 2), 100, LOWEST + 1]
    gaps_df = reconcile.find_key_gaps(
        frame(spark, "id bigint", [*source_keys, None]),
        frame(spark, "id bigint", [*target_keys, None]),
        "id",
    )
    assert as_multiset(gaps_df) == as_multiset(
        (low + 1, high - 1, sum(low < key < high for key in set(source_keys)))
        for low, high in pairwise(sorted(target_keys))
        if high - low > 1
    )


def test_range_comparison_detects_differences_despite_equal_row_counts(spark):
    cases = {
        LOWEST: ([("a", "b"), (None, None)], [(None, None), ("a", "b")], "equal"),
        -1: ([("a", None)], [(None, "a")], "different"),
        0: ([("", "a")], [(None, "a")], "different"),
        100: ([("ab", "c")], [("a", "bc")], "different"),
        HIGHEST: ([("a", "a")] * 2, [("b", "b")] * 2, "different"),
    }
    source_df, target_df = (
        frame(
            spark,
            "id bigint, left string, right string",
            [(key, *row) for key, case in cases.items() for row in case[side]],
        )
        for side in (0, 1)
    )
    states_df = reconcile.compare_key_ranges(source_df, target_df, "id", 100).select(
        "range_no", "state"
    )
    assert as_multiset(states_df) == as_multiset(
        (key // 100, state) for key, (_, _, state) in cases.items()
    )
