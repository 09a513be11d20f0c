from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, shiftrightunsigned, xxhash64

from quaymark.llm import jobs
from quaymark.llm.mixing import MixPlan
from tests.llm.support import with_clashing_columns
from tests.support import as_multiset, frame, get_physical_plan

SIZES = "doc_id bigint, source string, size bigint"
WEIGHTS = "source string, weight double"


def test_excess_budget_of_capped_sources_is_redistributed_by_weight(spark):
    # By code point "B" < "a" < "é" < null, so the weights are 1, 2, 3 and 1.
    source_sizes = {"B": 500, "a": 100, "é": 10, None: 390}
    rows = [
        (source, "w\tw\u00a0w\r\n")
        for source, size in source_sizes.items()
        for _ in range(size // 2)
    ]
    rows += [("B", None), ("a", ""), ("é", " \n")]
    schema = "doc_id bigint, source string, text string"
    documents_df = frame(
        spark, schema, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )
    mix_plan, sizes_df = jobs.plan_source_mix(documents_df)
    mixed_df = mix_plan.with_copies(sizes_df)

    assert "Python" not in get_physical_plan(mixed_df)
    totals_df = mixed_df.groupBy("source", "source_size", "target").agg(
        expr("sum(size * copies)")
    )
    assert as_multiset(totals_df) == as_multiset(
        [
            ("B", 500, 335, 336),
            ("a", 100, 300, 300),
            ("é", 10, 30, 30),
            (None, 390, 335, 336),
        ]
    )
    assert mixed_df.agg(count("*"), F.max("copies")).first() == (len(rows), 3)


def test_threshold_samples_match_full_sort_and_are_nested_across_budgets(
    spark, as_if_large
):
    rows = [
        (n, "hot" if n % 3 else f"cold{n % 2}", 1 + n * 7919 % 300)
        for n in range(12_000)
    ]
    sizes_df = frame(spark, SIZES, rows)
    weights_df = frame(spark, WEIGHTS, [("hot", 1.0), ("cold0", 1.0), ("cold1", 2.0)])
    mix_plan = MixPlan.plan(sizes_df, weights_df, budgets=[0.1, 0.6])

    previous_copies = Counter()
    for budget in mix_plan.budgets:
        sort_key = shiftrightunsigned(xxhash64(lit(0), "doc_id"), 4)
        cumulative_sizes, copies = Counter(), Counter()
        for row in mix_plan.with_copies(sizes_df, budget).orderBy(sort_key).collect():
            epochs, remainder = divmod(row.target, row.source_size)
            assert row.copies == epochs + (
                cumulative_sizes[row.source] + row.size / 2 <= remainder
            )
            cumulative_sizes[row.source] += row.size
            copies[row.doc_id] = row.copies
        assert previous_copies < copies
        previous_copies = copies


def test_handles_edge_case_rows_and_extra_columns(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", None),
        (2, "unweighted", 10),
        (3, "blank", 0),
    ]
    documents_df = with_clashing_columns(
        frame(spark, SIZES, rows).withColumn("copies", lit("old"))
    )
    weights_df = frame(
        spark, WEIGHTS, [("a", 1.0), ("a", 1.0), ("blank", 5.0), ("absent", None)]
    )
    mix_plan = MixPlan.plan(documents_df, weights_df)

    sampled_df = mix_plan.take(documents_df)
    assert sampled_df.columns == documents_df.columns
    assert as_multiset(sampled_df) == as_multiset(
        documents_df.where("source = 'a'").collect() * 2
    )
    unknown_source_df = frame(spark, SIZES, [(9, "new", 1)])
    assert [
        row.copies for row in mix_plan.with_copies(unknown_source_df).collect()
    ] == [0]
    with pytest.raises(ValueError, match="not among the planned"):
        mix_plan.take(documents_df, 0.5)


def test_empty_input_returns_empty_mix(spark):
    documents_df = frame(spark, "doc_id bigint, source string, text string", [])
    mix_plan, _ = jobs.plan_source_mix(documents_df)
    assert mix_plan.take(documents_df).collect() == []
