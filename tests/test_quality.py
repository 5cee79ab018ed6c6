"""Test data quality reports on small tables whose results can be verified by hand."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from lakeload.quality import columns, keys, loads, sketches
from lakeload.runtime.frames import create_local_df
from lakeload.schemas import MONEY
from lakeload.tables.catalog import read_table
from tests.support import to_multiset, physical_plan


def day(number):
    return date(2026, 2, 1) + timedelta(number)


def test_column_statistics_compare_values_by_native_type(spark):
    rows = [
        (10, "", True, Decimal("9.5"), None),
        (9, "B", False, Decimal(10), None),
        (9, "a", None, None, None),
    ]
    df = create_local_df(
        spark, rows, f"id bigint, name string, flag boolean, amount {MONEY}, day date"
    )
    assert to_multiset(columns.compute_column_statistics(df)) == to_multiset(
        [
            ("id", 3, 0, 2, "9", "10"),
            ("name", 3, 0, 3, "", "a"),
            ("flag", 3, 1, 2, "false", "true"),
            ("amount", 3, 1, 2, "9.50", "10.00"),
            ("day", 3, 3, 0, None, None),
        ]
    )
    assert to_multiset(
        columns.compute_column_statistics(df[["id"]].limit(0))
    ) == to_multiset([("id", 0, 0, 0, None, None)])


def test_most_common_cast_failure_is_untrimmed_with_ties_broken_by_smallest_value(
    spark,
):
    raw_values = ["x", "x", " x", " x", "", "1", None]
    raw_df = create_local_df(
        spark, [(value, "1") for value in raw_values], "bad string, good string"
    )
    assert to_multiset(
        columns.count_cast_failures(raw_df, {"bad": "bigint", "good": "boolean"})
    ) == to_multiset([("bad", 7, 1, 5, " x", 2), ("good", 7, 0, 0, None, 0)])


def test_load_summary_distinguishes_null_group_from_grand_total(spark):
    df = create_local_df(
        spark,
        [("a", day(1)), (None, day(1)), (None, day(3))],
        "land string, load_dt date",
    )
    assert to_multiset(loads.summarize_loads(df, ["land"])) == to_multiset(
        [
            (False, "a", 1, day(1), day(1), 1),
            (False, None, 2, day(1), day(3), 2),
            (True, None, 3, day(1), day(3), 2),
        ]
    )
    assert to_multiset(loads.summarize_loads(df.limit(0), ["land"])) == to_multiset(
        [(True, None, 0, None, None, 0)]
    )


def test_load_summary_prunes_columns_and_scans_once(spark, tmp_path):
    df = spark.range(9).selectExpr(
        "id", "id % 2 AS land", "DATE '2026-02-01' AS load_dt"
    )
    df.write.parquet(str(tmp_path / "rows"))
    summary_df = loads.summarize_loads(
        spark.read.parquet(str(tmp_path / "rows")), ["land"]
    )
    summary_df.collect()
    assert "ReadSchema: struct<land:bigint,load_dt:date>" in physical_plan(summary_df)
    assert "ReusedExchange" in physical_plan(summary_df)


def test_lateness_can_be_negative_and_completeness_reaches_one(spark):
    rows = [
        (day(2), day(1)),
        (day(2), day(5)),
        (day(2), day(5)),
        (day(2), day(5)),
        (None, day(5)),
    ]
    orders_df = create_local_df(spark, rows, "ordered date, load_dt date")
    assert to_multiset(
        loads.summarize_late_arrivals(orders_df, "ordered")
    ) == to_multiset([(day(2), day(1), -1, 1, 1, 0.25), (day(2), day(5), 3, 3, 4, 1.0)])


def test_volume_baseline_uses_other_loaded_days_on_same_weekday(spark):
    volumes = {0: 10, 1: 3, 7: 4, 21: 11, 28: 16}
    rows = [(day(offset),) for offset, volume in volumes.items() for _ in range(volume)]
    anomalies_df = loads.detect_volume_anomalies(
        create_local_df(spark, rows, "load_dt date")
    )
    results_by_day = {row[0]: row[1:] for row in anomalies_df.collect()}
    assert len(results_by_day) == 29
    assert [results_by_day[day(offset)] for offset in (0, 1, 2, 7, 14, 28)] == [
        (10, 11, "ok"),
        (3, None, "unknown"),
        (0, None, "missing"),
        (4, 11, "low"),
        (0, 10.5, "missing"),
        (16, 10, "high"),
    ]


def test_reconciliation_detects_missing_row(spark):
    lines_df = create_local_df(
        spark, enumerate(["", "a", " \t", "b"], 1), "line_no int, line_text string"
    )
    landed_counts = loads.count_landed_rows(lines_df, has_header=True)
    assert to_multiset(
        loads.reconcile(landed_counts, 2, 2, spark.range(2))
    ) == to_multiset([(4, 1, 1, 2, 2, 2, True)])
    assert not loads.reconcile(landed_counts, 2, 2, spark.range(1)).first().is_balanced
    assert (
        loads.reconcile(landed_counts, None, None, spark.range(2)).first().is_balanced
        is False
    )


def test_duplicate_keys_distinguish_exact_duplicates_from_distinct_versions(spark):
    rows = [
        (1, None, day(1)),
        (1, None, day(2)),
        (1, None, day(2)),
        (2, "", day(1)),
        (2, None, day(1)),
    ]
    rows += [(3, "a", day(1)), (None, "a", day(1)), (None, "a", day(1))]
    df = create_local_df(spark, rows, "id int, name string, delivered_on date")
    assert to_multiset(keys.find_duplicate_keys(df, "id", ["name"])) == to_multiset(
        [(1, 3, 1, 2, day(1), day(2)), (2, 2, 2, 1, day(1), day(1))]
    )


def test_orphan_detection_ignores_null_customer_ids(spark):
    noon = datetime(2026, 2, 1, 12)
    rows = [(1, 1, noon), (2, 5, noon), (2, 5, noon), (2, None, noon), (None, 6, noon)]
    orders_df = create_local_df(
        spark, rows, "customer_id long, order_id long, landed_at timestamp_ntz"
    )
    customers_df = create_local_df(spark, [(1,), (1,), (None,)], "customer_id long")
    assert to_multiset(keys.find_orphan_buyers(orders_df, customers_df)) == to_multiset(
        [(2, 3, 1, noon, noon)]
    )


def test_sketches_accumulate_across_runs_and_count_reprocessed_days_once(
    spark, database
):
    rows = [
        (day(1), 1, 10),
        (day(1), 2, 11),
        (day(2), 2, 11),
        (day(2), 3, None),
        (day(3), None, None),
    ]
    orders_df = create_local_df(
        spark, rows, "load_dt date, customer_id long, order_id long"
    )
    table = database.table("sketches")
    for day_offsets in ([2], [1, 2], [3]):
        sketches.record_key_sketches(
            orders_df.filter(orders_df.load_dt.isin([*map(day, day_offsets)])), table
        )
    assert to_multiset(
        sketches.estimate_cumulative_distinct_keys(read_table(spark, table))
    ) == to_multiset([(day(1), 2, 2, 2, 2), (day(2), 2, 2, 3, 2), (day(3), 1, 0, 3, 2)])


def test_quantiles_preserve_decimal_precision_and_skip_days_without_amounts(spark):
    max_amount = Decimal("9999999999999999.99")
    rows = [(day(1), max_amount), (day(1), -max_amount), (day(1), None), (day(2), None)]
    quantiles_df = sketches.estimate_amount_quantiles(
        create_local_df(spark, rows, f"load_dt date, amount {MONEY}"), [1, 99]
    )
    assert to_multiset(quantiles_df) == to_multiset(
        [(day(1), 1, 2, -max_amount), (day(1), 99, 2, max_amount)]
    )
