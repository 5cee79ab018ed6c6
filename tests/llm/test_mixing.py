"""Test source mixing against an iterative reference implementation of budget allocation."""

import re
from collections import Counter

import pytest

from lakeload.llm import mixing
from lakeload.runtime.frames import create_local_df
from tests.llm.support import documents, with_clashing_columns
from tests.support import to_multiset, physical_plan


def redistribute_targets(sizes, weights):
    targets, uncapped_sources = {}, set(sizes)
    while uncapped_sources:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, uncapped_sources)
        )
        capped_sources = {
            name
            for name in uncapped_sources
            if budget_per_weight * weights[name] > 3 * sizes[name]
        }
        if not capped_sources:
            return targets | {
                name: budget_per_weight * weights[name] for name in uncapped_sources
            }
        targets |= {name: 3 * sizes[name] for name in capped_sources}
        uncapped_sources -= capped_sources
    return targets


def build_mix_plan(docs_df):
    return mixing.plan_mix(
        mixing.with_round_robin_weights(mixing.compute_source_sizes(docs_df))
    )


def test_targets_are_capped_and_excess_is_redistributed(spark):
    sizes = {"": 900, "B": 5, "a": 70, "b": 0, "￿": 130, "𝔸": 2000, None: 40}
    weights = dict(zip(sizes, [1, 2, 3] * 3, strict=False))
    rows = [(1, "word\n" * size, source) for source, size in sizes.items()] + [
        (2, None, "b")
    ]
    plan_rows = build_mix_plan(documents(spark, rows, ", source string")).collect()
    assert {row.source: row.weight for row in plan_rows} == weights
    expected_targets = redistribute_targets(sizes, weights)
    assert {row.source: row.target for row in plan_rows} == pytest.approx(
        expected_targets
    )


def test_zero_or_null_weight_gives_zero_sampling_rate(spark):
    rows = [("a", 10, 0.0), ("b", 10, None), ("c", 10, 2.0), ("d", 10, 6.0)]
    sources_df = create_local_df(
        spark, rows, "source string, source_size long, weight double"
    )
    plan_df = mixing.plan_mix(sources_df)
    assert to_multiset(plan_df.select("source", "rate")) == to_multiset(
        zip("abcd", [0.0, 0.0, 1.0, 3.0], strict=True)
    )


def test_copy_counts_match_sampling_rates_regardless_of_partitioning(spark):
    sources = ["a"] * 6000 + ["b"] * 2500 + [None] * 100
    rows = [(doc_id, "two words", source) for doc_id, source in enumerate(sources)] + [
        (None, None, None)
    ]
    docs_df = documents(spark, rows, ", source string")
    docs_df = with_clashing_columns(docs_df, "rate", "copies", "copy")
    plan_df = build_mix_plan(docs_df)
    mixed_df = mixing.mix(docs_df, plan_df)
    row_counts = Counter(mixed_df.select("doc_id", "source", "rate").collect())
    assert mixed_df.columns == docs_df.columns and {row.rate for row in row_counts} == {
        "other"
    }
    for source, rate, target in plan_df.select("source", "rate", "target").collect():
        copy_counts = [
            count for row, count in row_counts.items() if row.source == source
        ]
        assert 2 * sum(copy_counts) == pytest.approx(target, rel=0.04)
        assert all(abs(count - rate) < 1 for count in copy_counts)
    assert to_multiset(mixing.mix(docs_df.repartition(5), plan_df)) == to_multiset(
        mixed_df
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(mixed_df))


@pytest.mark.parametrize("rows", [[], [(1, "", "a"), (1, "", "a"), (2, None, None)]])
def test_corpus_without_words_returns_no_rows(spark, rows):
    docs_df = documents(spark, rows, ", source string")
    assert mixing.mix(docs_df, build_mix_plan(docs_df)).collect() == []
