"""Test queries with no SQL equivalent on a small archive with nulls, duplicates and extreme values.

All records, including the malformed ones, are synthetic test data.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from lakeload.registry import get_builtin_queries
from lakeload.sources.archive import FEEDS, Archive
from tests.support import to_multiset, make_df

MAX_BIGINT = 2**63 - 1
FIRST = datetime(2026, 2, 1, 23, 59, 59)
SECOND = datetime(2026, 2, 3)

ORDERS = [
    {
        "order_id": order_id,
        "customer_id": customer_id,
        "amount": amount,
        "landed_at": landed_at,
    }
    for order_id, customer_id, amount, landed_at in [
        *[(1, 7, "5", FIRST)] * 3,
        (2, -1, "-0.005", FIRST),
        (None, None, "NaN", FIRST),
        (1, 7, None, SECOND),
        (3, MAX_BIGINT, "", SECOND),
    ]
]
CUSTOMERS = [
    *[{"customer_id": 7, "customer_name": "Mara Tolvik", "address": "1 Quay Row"}] * 2,
    {"customer_id": 8, "is_active": True, "amount": float("inf")},
    {
        "customer_id": 9,
        "is_active": False,
        "amount": -1.0,
        "registration_date": date.min,
    },
    {"customer_id": -5, "is_active": True},
    {},
]


def make_line_records(*lines):
    return [
        {"file_id": -1, "line_no": line_no, "landed_at": FIRST, "line_text": text}
        for line_no, text in enumerate(lines, 1)
    ]


def make_schema_drift_records(*file_texts):
    return [
        {"file_id": file_id, "folder": "drift", "landed_at": FIRST, "file_text": text}
        for file_id, text in enumerate(file_texts)
    ]


ROWS_BY_FEED = {
    "order_feed": ORDERS,
    "parquet_feed": CUSTOMERS,
    "csv_feed": make_line_records(
        "", '20,"Tolvik, Mara",,,1 Quay Row', " ", "bad,Mara Tolvik,,,1 Quay Row"
    ),
    "json_feed": make_line_records(
        '{"customer_id": 21, "customer_name": "Mara Tolvik"}', "{", ""
    ),
    "bulk_feed": [
        {"email": "a@example.com", "is_active": "true", "delivered_on": date.min}
    ]
    * 5,
    "export_files": make_schema_drift_records(
        "x,y\nb@example.com,true\n,true", "y,x\ntrue,c@example.com", "x", ""
    ),
}


def write_archive(spark, archive_dir, rows_by_feed):
    for feed, rows in rows_by_feed.items():
        make_df(spark, FEEDS[feed], rows).write.parquet(
            Archive(spark, str(archive_dir)).path(feed)
        )
    return str(archive_dir)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    archive_dir = write_archive(spark, tmp_path_factory.mktemp("archive"), ROWS_BY_FEED)
    return lambda name, **kwargs: get_builtin_queries()[name](
        spark, archive_dir, **kwargs
    )


def test_preview_returns_all_rows_of_small_table(spark, run):
    assert to_multiset(run("preview")) == to_multiset(
        make_df(spark, FEEDS["order_feed"], ORDERS)
    )


@pytest.mark.parametrize("name", ["repartition_by_key", "repartition_evenly"])
def test_repartition_preserves_all_rows_including_null_keys(run, name):
    counts_df = run(name, partitions=4)["customer_id", "row_count"]
    assert dict(counts_df.collect()) == to_multiset(
        order["customer_id"] for order in ORDERS
    )


def test_full_sample_includes_all_rows_with_non_null_id(run):
    assert to_multiset(run("sample_for_testing", fraction=1)) == to_multiset(
        [(7, 2, 4), (8, 1, 0), (9, 1, 0), (-5, 1, 0), (-1, 0, 1), (MAX_BIGINT, 0, 1)]
    )


def test_estimates_are_exact_on_small_input(run):
    assert to_multiset(run("approx_hot_keys")) == to_multiset(
        [(7, 4, 6), (-1, 1, 6), (MAX_BIGINT, 1, 6)]
    )
    assert to_multiset(run("approx_distinct_keys")) == to_multiset(
        [(FIRST.date(), 5, 2, 2, 2), (SECOND.date(), 2, 2, 3, 3)]
    )
    expected_quantiles = {
        1: Decimal("-0.01"),
        25: Decimal("-0.01"),
        50: 5,
        75: 5,
        99: 5,
    }
    assert to_multiset(run("approx_amount_quantiles")) == to_multiset(
        (FIRST.date(), percentile, 4, amount)
        for percentile, amount in expected_quantiles.items()
    )


def test_metrics_count_malformed_records_and_skip_blank_lines(run):
    counts = to_multiset(run("run_metrics")["source_system", "row_count"])
    assert counts == {("csv", 2): 3, ("json", 2): 3, ("parquet", len(CUSTOMERS)): 3}


def test_customer_matching_requires_id_name_and_address(run):
    assert to_multiset(
        run("match_similar_customers")["customer_id", "duplicate_of"]
    ) == to_multiset([(20, 7)])


def test_holdout_labels_do_not_affect_scores(spark, tmp_path, run):
    relabeled_rows = [
        row | {"is_active": False} if row.get("customer_id") == -5 else row
        for row in CUSTOMERS
    ]
    relabeled_dir = write_archive(spark, tmp_path, {"parquet_feed": relabeled_rows})
    rescored_df = get_builtin_queries()["predict_active_flag"](spark, relabeled_dir)
    scores = to_multiset(run("predict_active_flag").drop("is_active"))
    assert scores == to_multiset(rescored_df.drop("is_active"))
    assert sorted(scores.values()) == [1, 1, 1, 2]
