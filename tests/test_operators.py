"""Test the generic operators against simple Python reference implementations."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from lakeload.operators import multiset, skew
from lakeload.operators.components import connected_components
from lakeload.operators.periods import build_validity_periods
from lakeload.operators.ranking import greatest_per_key
from lakeload.operators.sampling import sample_by_key
from lakeload.runtime.frames import create_local_df
from tests.support import (
    to_multiset,
    find_connected_components,
    largest_partition_share,
    physical_plan,
    values,
)


@pytest.fixture
def plain_shuffles(configure):
    """Force shuffle joins with a fixed partition count to simulate joining two large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    return spark.range(30_000, numPartitions=64).selectExpr("id", key_expr)


class TestRanking:
    def test_returns_entire_top_row_and_ranks_nulls_lowest(self, spark):
        rows = [
            (1, None, "z"),
            (1, 2, None),
            (1, 1, "y"),
            (None, 1, "a"),
            (None, 1, "b"),
        ]
        df = create_local_df(spark, rows, "key int, rank int, note string")
        top_rows_df = greatest_per_key(
            df, ["key"], ["rank"], {"rows": F.count(F.lit(1))}
        )
        assert to_multiset(top_rows_df) == to_multiset(
            [(1, 2, None, 3), (None, 1, "b", 2)]
        )
        assert "partial_max" in physical_plan(top_rows_df)


class TestSkew:
    def test_profile_breaks_ties_by_smallest_key_with_nulls_last(self, spark):
        df = create_local_df(
            spark, [(None,), (None,), (5,), (5,), (3,), (3,), (1,)], "key int"
        )
        profile_df = skew.key_skew_profile(df, "key")
        assert to_multiset(profile_df) == to_multiset([(4, 1.75, 0.5, 1, 2, 3, 2 / 7)])
        assert to_multiset(skew.key_skew_profile(df.limit(0), "key")) == to_multiset(
            [(0, *[None] * 6)]
        )

    def test_finds_hot_keys_when_cardinality_exceeds_tracking_capacity(self, spark):
        key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS key"
        (hot_key,) = skew.find_hot_keys(
            spark.range(400_000).selectExpr(key_expr), "key"
        ).collect()
        assert (hot_key.key, hot_key.total_rows) == (-1, 400_000)
        assert hot_key.estimated_rows == pytest.approx(4000, abs=1000)

    @pytest.mark.parametrize(
        "columns", [("id", "key"), ("key",)], ids=["distinct", "copies"]
    )
    def test_salted_join_matches_left_join_and_balances_partitions(
        self, spark, plain_shuffles, skewed, columns
    ):
        facts_df = skewed.select(*columns)
        lookup_df = create_local_df(
            spark, [(7, "a"), (7, "b"), (4, "c"), (None, "d")], "key long, v string"
        )
        joined_df = skew.salted_left_join(facts_df, lookup_df, "key")
        assert to_multiset(joined_df) == to_multiset(
            facts_df.join(lookup_df, "key", "left").select(*columns, "v")
        )
        assert largest_partition_share(joined_df) < 0.15

    def test_only_repartition_evenly_splits_hot_keys(self, skewed):
        assert (
            largest_partition_share(skew.repartition_by_key(skewed, ["key"], 32)) > 0.33
        )
        assert largest_partition_share(skew.repartition_evenly(skewed, "key", 32)) < 0.1


class TestMultiset:
    def test_difference_counts_duplicates_and_is_null_safe(self, spark):
        old_df, new_df = (
            create_local_df(
                spark, [(value,) for value in column_values], "value string"
            )
            for column_values in (["a", "a", "a", None, "b"], ["a", None, "", ""])
        )
        changes_df = multiset.expand_copies(
            multiset.add_change_type(multiset.difference(old_df, new_df))
        )
        assert to_multiset(changes_df) == {
            ("delete", "a"): 2,
            ("delete", "b"): 1,
            ("insert", ""): 2,
        }

    def test_expand_copies_distributes_one_row_across_partitions(self, spark):
        counts_df = create_local_df(
            spark, [("a", 160_001), ("b", 10_000)], "value string, copies bigint"
        )
        expanded_df = multiset.expand_copies(counts_df)
        assert dict(expanded_df.groupBy("value").count().collect()) == {
            "a": 160_001,
            "b": 10_000,
        }
        assert largest_partition_share(expanded_df) < 0.25

    def test_expand_copies_does_not_recompute_difference(self, spark):
        old_df = spark.range(5)
        new_df = spark.range(30_000).selectExpr("least(id, 9) AS id")
        changes_df = multiset.expand_copies(
            multiset.add_change_type(multiset.difference(old_df, new_df))
        )
        assert len(changes_df.collect()) == 29_995
        assert "ReusedExchange" in physical_plan(changes_df)


class TestPeriods:
    @staticmethod
    def replay(changes):
        for _, key_changes in groupby(sorted(changes), key=lambda change: change[0]):
            starts = [
                next(run)
                for _, run in groupby(key_changes, key=lambda change: change[3])
            ]
            ends = [change[1] for change in starts[1:]] + [None]
            yield from (
                (*start, end)
                for start, end in zip(starts, ends)
                if start[3] is not None
            )

    @pytest.mark.parametrize("slices", [None, 2, 7, 60, 400])
    def test_periods_are_independent_of_change_log_partitioning(self, spark, slices):
        choice = random.Random(slices or 0).choice
        states = ["a"] * 5 + ["b", None]
        changes = [
            (choice([1, 1, 1, 2, 3]), choice(range(40)), n, choice(states))
            for n in range(300)
        ]
        df = create_local_df(
            spark, changes, "key int, time int, serial int, state string"
        )
        periods_df = build_validity_periods(
            df, "key", "time", ["serial"], F.col("state"), slices
        )
        assert to_multiset(periods_df) == to_multiset(self.replay(changes))

    def test_distributes_single_key_and_timestamp_across_partitions(
        self, spark, plain_shuffles
    ):
        changes_df = spark.range(50_000).selectExpr("1 AS key", "0 AS time", "id")
        periods_df = build_validity_periods(
            changes_df, "key", "time", ["id"], F.col("id")
        )
        assert periods_df.count() == 50_000
        assert physical_plan(periods_df).count(") Exchange") == 1
        assert largest_partition_share(periods_df) < 0.2


class TestComponents:
    def components(self, spark, edges):
        components_df = connected_components(
            create_local_df(spark, edges, "a bigint, b bigint")
        )
        members_df = components_df.groupBy("component").agg(F.collect_list("node"))
        return sorted(sorted(nodes) for _, nodes in members_df.collect())

    def test_random_graph_with_self_loops_duplicate_edges_and_extreme_ids(self, spark):
        choice = random.Random(1).choice
        nodes = [-(2**63), 2**63 - 1, *range(-100, 100)]
        edges = [(choice(nodes), choice(nodes)) for _ in range(120)] + [
            (500, 500),
            tuple(nodes[:2]),
        ]
        assert self.components(
            spark, [*edges, *edges[:9], (1, None)]
        ) == find_connected_components(edges)

    def test_long_chain_forms_single_component(self, spark):
        assert self.components(spark, [(n, n + 1) for n in range(2000)]) == [
            list(range(2001))
        ]

    def test_empty_graph_has_no_components(self, spark):
        assert self.components(spark, []) == []


class TestSampling:
    def test_sample_depends_only_on_key_and_seed(self, spark):
        keys_df = spark.range(2000).selectExpr("nullif(id, 0) AS key")
        string_keys_df = keys_df.repartition(5).selectExpr("string(key) AS key")
        sampled_keys = values(sample_by_key(keys_df, "key", 0.1, seed=3), "key")
        assert (
            sorted(
                map(
                    int,
                    values(sample_by_key(string_keys_df, "key", 0.1, seed=3), "key"),
                )
            )
            == sampled_keys
        )
        assert values(sample_by_key(keys_df, "key", 0.1, seed=4), "key") != sampled_keys
        assert 140 < len(sampled_keys) < 260
        assert sample_by_key(keys_df, "key", 1).count() == 1999
