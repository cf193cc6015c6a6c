from collections import Counter
from itertools import cycle, product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cdcmart.llm.knapsack import solve_bounded_knapsack, fit_budget
from cdcmart.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from cdcmart.session import with_settings
from tests.llm.support import table, with_conflicting_columns

DOCS_SCHEMA = "doc_id long, text string, source string"


@given(
    st.lists(st.tuples(st.integers(1, 30), st.integers(0, 5)), max_size=4),
    st.integers(0, 200),
    st.integers(0, 9),
)
@settings(deadline=None)
def test_knapsack_finds_sum_closest_to_budget(items, budget, seed):
    lengths = [item[0] for item in items]
    counts = [item[1] for item in items]
    reachable_sums = {
        np.dot(lengths, selection)
        for selection in product(*(range(count + 1) for count in counts))
    }
    selected_counts = solve_bounded_knapsack(lengths, counts, budget, seed)
    assert all(
        0 <= selected <= count for selected, count in zip(selected_counts, counts)
    )
    assert np.dot(lengths, selected_counts) == min(
        reachable_sums, key=lambda total: (abs(total - budget), total)
    )


def test_large_budget_is_met_exactly_and_balanced_across_lengths():
    lengths = list(range(3, 400))
    counts = [10**9] * 397
    budget = 31_234_567_890_123
    selected_counts = fit_budget(lengths, counts, budget)
    assert np.dot(lengths, selected_counts) == budget
    assert max(selected_counts) - min(selected_counts) < 10**5


def test_targets_are_capped_redistributed_and_met_regardless_of_partitioning(spark):
    sizes_by_source = {
        "a": [1, 2, 3, 4],
        "b": [2] * 900 + [1, 9],
        "c": [7] * 20,
        None: [10, 30],
    }
    texts = [
        (source, "w " * size)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ] + [("a", None), ("b", "")]
    docs_df = with_conflicting_columns(
        table(
            spark,
            DOCS_SCHEMA,
            [(doc_id, text, source) for doc_id, (source, text) in enumerate(texts)],
        )
    )
    assert dict(assign_cyclic_weights(docs_df).collect()) == {
        "a": 5,
        "b": 2,
        "c": 1,
        None: 5,
    }

    plan = sorted(plan_mix(docs_df, assign_cyclic_weights(docs_df)).collect())
    totals_by_source = Counter()
    for row in plan:
        totals_by_source[row.source] += row["size"] * row.copies
    assert (
        {row.source: row.target for row in plan}
        == totals_by_source
        == {"a": 20, "b": 2620, "c": 280, None: 80}
    )
    assert len(plan) == len(texts) and {row.copies for row in plan if row["size"]} == {
        1,
        2,
    }
    assert (
        sorted(
            plan_mix(docs_df.repartition(3), assign_cyclic_weights(docs_df)).collect()
        )
        == plan
    )


def test_weights_cycle_in_source_order_across_range_partitions(spark):
    sources = [*sorted(f"{letter}{i}" for letter in "Aaé😀" for i in range(251)), None]
    docs_df = table(
        spark, DOCS_SCHEMA, [(None, None, source) for source in sources[::-1] * 2]
    )
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert dict(assign_cyclic_weights(docs_df).collect()) == dict(
            zip(sources, cycle([5, 2, 1]))
        )


def test_sampling_uses_seed_and_custom_sizes(spark):
    docs_df = table(spark, DOCS_SCHEMA, [(doc_id, None, "a") for doc_id in range(40)])
    plans = [
        plan_mix(
            docs_df, assign_cyclic_weights(docs_df), 0.5, size=lit(3), seed=seed
        ).filter("copies = 1")
        for seed in (0, 1)
    ]
    first_ids, second_ids = (
        {row.doc_id for row in plan_df.collect()} for plan_df in plans
    )
    assert len(first_ids) == len(second_ids) == 20 and first_ids != second_ids


def test_mix_upsamples_rows_and_excludes_unweighted_sources(spark):
    long_text = "w " * 100_000
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, long_text, "x"),
        (2, None, "x"),
        (3, long_text, "unweighted"),
    ]
    weights_df = table(spark, "source string, weight double", [("x", 1.0)])
    mixed_df = mix_sources(
        with_conflicting_columns(table(spark, DOCS_SCHEMA, rows)), weights_df
    )
    expected = [(1, copy, "mine") for copy in (1, 2, 3, 4)] + [
        (None, copy, "mine") for copy in (1, 2)
    ]
    assert Counter(
        (row.doc_id, row["copy"], row.copies) for row in mixed_df.collect()
    ) == Counter(expected)


def test_empty_input_returns_empty_mix(spark):
    docs_df = table(spark, DOCS_SCHEMA, [])
    assert mix_sources(docs_df, assign_cyclic_weights(docs_df)).collect() == []
