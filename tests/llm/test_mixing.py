import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col

from ledgerspark.llm import queries
from ledgerspark.llm.flow import compute_capped_targets, min_cost_max_flow
from ledgerspark.llm.mixing import Mixer, explode_epochs
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    sample,
    table,
    with_conflicting_columns,
    words,
)
from tests.support.comparing import values
from tests.support.sessions import get_query_plan

DOC_SIZES_SCHEMA = "doc_id long, sources array<string>, words long"


def make_mixer(docs_df, **options):
    return Mixer(docs_df, col("sources"), col("words"), **options)


def score_allocation(supply, allocation):
    """Return (total tokens, negated cost), where a token in epoch e costs e squared. Higher is better."""
    return sum(allocation.values()), -sum(
        (1 + i // supply[p]) ** 2 for p in allocation for i in range(allocation[p])
    )


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_max_flow_matches_brute_force(seed):
    rng = random.Random(seed)
    supply = {
        p: rng.randrange(3)
        for p in rng.sample([*combinations("abc", 1), *combinations("abc", 2)], 4)
    }
    quotas = {source: rng.randrange(5) for source in "abc"}

    def enumerate_allocations(source):
        patterns = [pattern for pattern in supply if source in pattern]
        splits = product(range(quotas[source] + 1), repeat=len(patterns))
        return [
            Counter(dict(zip(patterns, split)))
            for split in splits
            if sum(split) <= quotas[source]
        ]

    plans = (
        sum(choice, Counter())
        for choice in product(*map(enumerate_allocations, quotas))
    )
    best_score = max(
        score_allocation(supply, plan)
        for plan in plans
        if all(plan[p] <= 2 * supply[p] for p in plan)
    )
    flow = min_cost_max_flow(supply, quotas, max_epochs=2)
    assert (
        score_allocation(
            supply,
            {pattern: sum(outflow.values()) for pattern, outflow in flow.items()},
        )
        == best_score
    )
    assert all(
        sum(outflow.get(source, 0) for outflow in flow.values()) <= quotas[source]
        for source in quotas
    )


def test_capped_targets_redistribute_excess_until_within_caps():
    targets = compute_capped_targets(
        {"a": 1, "b": 10, "c": 89, None: 0}, {"a": 3, "b": 1, "c": 1, None: 2}, 100, 3
    )
    assert targets == {"a": 3, "b": 30, "c": 67, None: 0}


def test_overlapping_sources_meet_targets_with_minimal_repetition(spark):
    rng = random.Random(0)
    patterns = [["web"], ["web", "code"], ["code", "web", "code"], [None]]
    rows = [(n, patterns[n % 4], rng.randrange(1, 200)) for n in range(400)]
    rows += [
        (400, None, 9),
        (401, [], 9),
        (402, ["web"], None),
        (403, ["web"], -5),
        (None, [None], 7),
        rows[3],
    ]
    docs_df = with_conflicting_columns(table(spark, DOC_SIZES_SCHEMA, rows))
    mixer = make_mixer(docs_df)
    sizes = mixer.source_sizes()
    assert list(sizes) == ["code", "web", None]
    targets = {
        "code": sizes["code"],
        "web": (sizes["web"] - sizes["code"]) // 2,
        None: 5 * sizes[None] // 2,
    }

    mixed_df = mixer.mix(targets, whole_documents=False)
    assert "hashpartitioning" not in get_query_plan(mixed_df)
    results = mixed_df.collect()
    assert len(results) == len(rows)
    assert sum((Counter(dict(row.draws)) for row in results), Counter()) == targets
    for row in results:
        assert row.taken == sum(tokens for _, tokens in row.draws)
        assert {source for source, _ in row.draws} <= set(row.sources or [])
        assert (
            2 * row.size <= row.taken <= 3 * row.size
            if row.sources == [None]
            else row.taken <= row.size
        )
    assert_conflicting_columns_preserved(results)

    whole_docs = values(mixer.mix(targets), "doc_id", "size", "taken")
    assert all(taken % max(size, 1) == 0 for _, size, taken in whole_docs)
    assert abs(sum(taken for *_, taken in whole_docs) - sum(targets.values())) <= 200
    assert (
        values(
            make_mixer(docs_df.repartition(5)).mix(targets), "doc_id", "size", "taken"
        )
        == whole_docs
    )
    assert (
        values(make_mixer(docs_df, seed=1).mix(targets), "doc_id", "size", "taken")
        != whole_docs
    )


def test_unreachable_target_is_capped_at_max_epochs(spark):
    docs_df = table(
        spark, DOC_SIZES_SCHEMA, [(1, ["a"], 10**10), (2, ["b"], 4), (3, ["c"], 4)]
    )
    mixed_df = make_mixer(docs_df).mix(
        {"a": 10**12, "b": 6}, max_epochs=2, whole_documents=False
    )
    expected = [(1, 0, 10**10), (1, 1, 10**10), (2, 0, 4), (2, 1, 2)]
    assert values(explode_epochs(mixed_df), "doc_id", "epoch", "tokens") == expected


def test_raises_when_max_patterns_is_exceeded(spark):
    with pytest.raises(ValueError, match="max_patterns"):
        make_mixer(
            table(spark, DOC_SIZES_SCHEMA, [(1, ["a"], 1), (2, ["b"], 1)]),
            max_patterns=1,
        )


def test_source_mix_meets_all_targets_on_sample_data(spark, small_data):
    docs = sample(small_data)
    results = queries.source_mix(spark, small_data).collect()
    assert {row.doc_id: row.size for row in results} == {
        doc["doc_id"]: len(words(doc["text"])) for doc in docs
    }
    targets_per_weight = set()
    for index, source in enumerate(sorted({doc["source"] for doc in docs})):
        source_rows = [row for row in results if row.source == source]
        ((size, target),) = {(row.source_size, row.target) for row in source_rows}
        assert size == sum(row.size for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        targets_per_weight |= (
            {round(target / (index % 3 + 1), 6)} if target < 3 * size else set()
        )
    assert len(targets_per_weight) == 1
    assert all(row.taken <= 3 * row.size for row in results)


def test_empty_input_returns_no_rows(spark):
    assert make_mixer(table(spark, DOC_SIZES_SCHEMA, [])).mix({"a": 5}).collect() == []
