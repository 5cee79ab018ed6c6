"""Test each built-in query against its SQL equivalent, or against its invariants if it has none."""

import math
from bisect import bisect_left, bisect_right

import pytest

from lakeload.registry import get_equivalent_sql, get_builtin_queries
from lakeload.schemas import CUSTOMER
from lakeload.sources.archive import Archive, parse_csv_records, parse_json_records
from lakeload.sources.parsing import explode_lines
from tests.support import assert_matches_sql, to_multiset, run_sql

QUERIES = get_builtin_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_equivalent_sql(query)
]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def large_data_dir(data_root):
    return str(data_root / "sf0.1")


def count_rows_per_customer(feed, data_dir):
    counts = run_sql(f"SELECT customer_id, count(*) FROM {feed} GROUP BY ALL", data_dir)
    return dict(row.values() for row in counts.to_pylist())


def area_under_curve(scores, labels):
    negatives = sorted(score for score, label in zip(scores, labels) if not label)
    positives = [score for score, label in zip(scores, labels) if label]
    twice_u_statistic = sum(
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score in positives
    )
    return twice_u_statistic / (2 * len(positives) * len(negatives))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_equivalent_sql(QUERIES[name]), data_dir
    )


def test_preview(spark, data_dir):
    preview_rows = to_multiset(QUERIES["preview"](spark, data_dir))
    assert preview_rows.total() == 20
    assert preview_rows <= to_multiset(Archive(spark, data_dir).feed("order_feed"))


def test_read_csv(spark, data_dir):
    df = QUERIES["read_csv"](spark, data_dir)
    expected_types = {
        "zip_code": "int",
        "registration_date": "date",
        "is_active": "boolean",
    }
    assert df.columns == list(CUSTOMER)
    assert (expected_types | {"amount": "double", "city": "string"}).items() <= dict(
        df.dtypes
    ).items()
    lines_df = explode_lines(Archive(spark, data_dir).exports("tidy"))
    assert df.count() == parse_csv_records(lines_df).count()


def test_read_json_lines(spark, data_dir):
    df = QUERIES["read_json_lines"](spark, data_dir)
    nested_types = {
        "tags": "array<string>",
        "loyalty": "struct<points:bigint,tier:string>",
    }
    assert set(df.columns) == {*CUSTOMER, *nested_types, "_corrupt_record"}
    assert nested_types.items() <= dict(df.dtypes).items()
    expected_df = parse_json_records(Archive(spark, data_dir).feed("json_feed"))
    assert to_multiset(df.select("city")) == to_multiset(expected_df.select("city"))


def test_run_metrics(spark, data_dir):
    stage_metrics = QUERIES["run_metrics"](spark, data_dir).collect()
    loads = run_sql(get_equivalent_sql(QUERIES["ingest_sources"]), data_dir).to_pylist()
    assert {(row.source_system, row.stage): row.row_count for row in stage_metrics} == {
        (load["source_system"], stage): load["rows_read"]
        for load in loads
        for stage in ("read", "transform", "load")
    }
    for row in stage_metrics:
        assert row.duration_ms > 0 and row.size_bytes > 0 and row.skew_ratio >= 1
        mean_rows = row.row_count / row.partition_count
        assert row.min_partition_rows <= mean_rows <= row.max_partition_rows


def test_repartition_by_key(spark, data_dir):
    key_distribution = QUERIES["repartition_by_key"](spark, data_dir).collect()
    expected_counts = count_rows_per_customer("order_feed", data_dir)
    assert {
        row.customer_id: row.row_count for row in key_distribution
    } == expected_counts
    assert {
        (row.partitions_holding, row.partition_count) for row in key_distribution
    } == {(1, 200)}
    keys_per_partition = to_multiset(row.partition_no for row in key_distribution)
    assert set(keys_per_partition) <= set(range(200))
    assert max(keys_per_partition.values()) <= 0.05 * len(key_distribution)


def test_repartition_evenly(spark, data_dir):
    key_distribution = QUERIES["repartition_evenly"](spark, data_dir).collect()
    expected_counts = count_rows_per_customer("order_feed", data_dir)
    assert {
        row.customer_id: row.row_count for row in key_distribution
    } == expected_counts
    assert max(key_distribution, key=lambda row: row.row_count).partitions_holding > 1
    assert {
        row.partitions_holding for row in key_distribution if row.row_count < 50
    } == {1}


def test_sample_for_testing(spark, data_dir):
    sampled_rows = QUERIES["sample_for_testing"](spark, data_dir).collect()
    customer_counts, order_counts = (
        count_rows_per_customer(feed, data_dir)
        for feed in ("parquet_feed", "order_feed")
    )
    for key, customer_rows, order_rows in sampled_rows:
        assert (customer_rows, order_rows) == (
            customer_counts.get(key, 0),
            order_counts.get(key, 0),
        )
    ids = sorted({*customer_counts, *order_counts} - {None})
    for id_subset in (ids, ids[: len(ids) // 2], ids[len(ids) // 2 :]):
        sampled_count = len({row.customer_id for row in sampled_rows} & set(id_subset))
        assert (
            abs(sampled_count - len(id_subset) / 10)
            <= 1.5 * math.sqrt(len(id_subset)) + 1
        )


def test_approx_hot_keys(spark, large_data_dir):
    exact_counts = count_rows_per_customer(
        "order_feed WHERE customer_id IS NOT NULL", large_data_dir
    )
    total = sum(exact_counts.values())
    estimates = QUERIES["approx_hot_keys"](spark, large_data_dir).collect()
    hot_keys = {key for key in exact_counts if exact_counts[key] >= 0.01 * total}
    assert hot_keys <= {row.customer_id for row in estimates}
    for key, estimate, total_rows in estimates:
        assert total_rows == total
        assert exact_counts[key] >= 0.005 * total
        assert abs(estimate - exact_counts[key]) <= 0.0025 * total


def test_approx_distinct_keys(spark, large_data_dir):
    exact_counts = run_sql(
        """
        SELECT day, count(*) FILTER (landed_at::DATE = day),
               count(DISTINCT customer_id) FILTER (landed_at::DATE = day),
               count(DISTINCT customer_id), count(DISTINCT order_id)
        FROM (SELECT DISTINCT landed_at::DATE AS day FROM order_feed)
        JOIN order_feed ON landed_at::DATE <= day GROUP BY day ORDER BY day
        """,
        large_data_dir,
    )
    estimates = sorted(QUERIES["approx_distinct_keys"](spark, large_data_dir).collect())
    for estimated_row, exact_row in zip(
        estimates, exact_counts.to_pylist(), strict=True
    ):
        day, row_count, *distinct_counts = exact_row.values()
        assert estimated_row[:2] == (day, row_count)
        assert list(estimated_row[2:]) == pytest.approx(
            distinct_counts, rel=0.03, abs=2
        )


def test_approx_amount_quantiles(spark, large_data_dir):
    amounts_by_day = {}
    orders_df = (
        Archive(spark, large_data_dir).orders().select("amount", "load_dt").dropna()
    )
    for amount, day in sorted(orders_df.collect()):
        amounts_by_day.setdefault(day, []).append(amount)
    estimates = QUERIES["approx_amount_quantiles"](spark, large_data_dir).collect()
    assert len(estimates) == 5 * len(amounts_by_day)
    for day, percentile, count, amount in estimates:
        min_rank = bisect_left(amounts_by_day[day], amount) + 1
        max_rank = bisect_right(amounts_by_day[day], amount)
        tolerance = 0.005 * count + 1
        assert count == len(amounts_by_day[day]) and min_rank <= max_rank
        assert min_rank - tolerance <= percentile / 100 * count <= max_rank + tolerance


def test_predict_active_flag(spark, large_data_dir):
    predictions = QUERIES["predict_active_flag"](spark, large_data_dir).collect()
    expected_counts = count_rows_per_customer(
        "parquet_feed WHERE customer_id IS NOT NULL", large_data_dir
    )
    assert to_multiset(row.customer_id for row in predictions) == expected_counts
    assert all(0 <= row.p_active <= 1 for row in predictions)

    holdout_rows = [
        row for row in predictions if row.is_holdout and row.is_active is not None
    ]
    scores = [row.p_active for row in holdout_rows]
    labels = [row.is_active for row in holdout_rows]
    amount_baseline = run_sql(
        "SELECT coalesce(TRY_CAST(amount AS DECIMAL(18, 2)), -1e18), is_active FROM parquet_feed "
        "WHERE customer_id % 5 = 0 AND is_active IS NOT NULL",
        large_data_dir,
    )
    assert abs(sum(scores) - sum(labels)) / len(holdout_rows) < 0.03
    baseline_auc = area_under_curve(*amount_baseline.to_pydict().values())
    assert area_under_curve(scores, labels) > baseline_auc + 0.04


def test_match_similar_customers(spark, data_dir):
    pairs = QUERIES["match_similar_customers"](spark, data_dir).collect()
    records = set(
        to_multiset(
            Archive(spark, data_dir).customers()[
                "customer_id", "customer_name", "address"
            ]
        )
    )
    assert len({(row.customer_id, row.duplicate_of) for row in pairs}) == len(pairs) > 0
    for row in pairs:
        assert row.duplicate_of < row.customer_id and row.name_similarity >= 0.5
        assert (row.customer_id, row.customer_name, row.address) in records
        assert (row.duplicate_of, row.other_name, row.other_address) in records
