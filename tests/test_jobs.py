"""End-to-end tests for load jobs. All records, including the corrupt ones, are synthetic."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload import LoadPlan, Rules, Source
from lakeload.jobs import incremental, resumable, upserts, warehouse
from lakeload.jobs.deliveries import summarize_deliveries, append_deliveries
from lakeload.jobs.gate import load_with_quality_gate
from lakeload.jobs.ingest import LoadError, consolidate, ingest, ingest_and_verify
from lakeload.jobs.ledger import CheckpointLedger
from lakeload.jobs.metrics import load_with_metrics
from lakeload.jobs.quarantine import load_with_quarantine
from lakeload.runtime.frames import create_local_df
from lakeload.schemas import (
    CUSTOMER,
    CUSTOMER_CHANGE,
    MONEY,
    ORDER_TYPES,
    RAW_ORDER,
    to_string_schema,
)
from lakeload.sources.csv_files import parse_csv_lines
from lakeload.sources.json_files import parse_json_lines
from lakeload.tables import catalog
from lakeload.tables.catalog import read_table
from tests.support import to_multiset, list_data_files, make_df, values, write_files

RUN_DATE = date(2026, 3, 1)
SCHEMA = {"customer_id": "bigint", "email": "string"}


def february(day, hour=None):
    return date(2026, 2, day) if hour is None else datetime(2026, 2, day, hour)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_before_recording(monkeypatch, ledger, failing_key):
    original_record = ledger.record

    def record_or_crash(checkpoint_keys):
        checkpoint_keys = list(checkpoint_keys)
        if failing_key in checkpoint_keys:
            raise SimulatedCrash
        original_record(checkpoint_keys)

    monkeypatch.setattr(ledger, "record", record_or_crash)


@pytest.fixture
def plan(database, tmp_path):
    landing_files = {
        "csv/a.csv": "customer_id,email\n1, a@example.com \n1,\nbad,x\n",
        "json/a.json": '{"customer_id": 2}\n{"broken\n',
    }
    sources = {
        f"from_{name}": Source(name, name, name, to_string_schema(SCHEMA))
        for name in ("csv", "json")
    }
    root = write_files(tmp_path / "landing", landing_files)
    return LoadPlan(sources, database, run_date=RUN_DATE, storage_root=root)


@pytest.fixture
def daily_plan(database, tmp_path):
    landing_files = {
        f"2026/02/{day:02}/f.csv": f"customer_id\n{day}\n{day}\n"
        for day in (1, 2, 4, 5)
    }
    source = Source(
        "ids", "csv", "{year}/{month}/{day}", to_string_schema(["customer_id"])
    )
    root = write_files(tmp_path / "landing", landing_files)
    return LoadPlan(
        {"ids": source}, database, partition_by=["load_dt"], storage_root=root
    )


class TestIngest:
    def test_ingest_is_idempotent(self, spark, plan):
        for _ in range(2):
            reports = ingest(spark, plan)
            assert [(report.status, report.rows_read) for report in reports] == [
                ("loaded", 3),
                ("loaded", 2),
            ]
            assert to_multiset(
                read_table(spark, plan.table("from_csv"))
            ) == to_multiset(
                [
                    (1, "a@example.com", RUN_DATE),
                    (1, None, RUN_DATE),
                    (None, "x", RUN_DATE),
                ]
            )

    def test_bad_sources_do_not_affect_existing_data_or_other_sources(
        self, spark, plan
    ):
        ingest(spark, plan)
        files_before = list_data_files(plan.database.location)
        sources = {
            "from_csv": Source("missing", "csv", "absent"),
            "from_json": Source("corrupt", "parquet", "json", SCHEMA),
            "fresh": plan.sources["from_csv"],
        }
        reports = ingest(spark, replace(plan, sources=sources))
        assert [report.status for report in reports] == ["skipped", "failed", "loaded"]
        assert (
            "a.json" in reports[1].error_text
            and "not a Parquet file" in reports[1].error_text
        )
        assert files_before.items() <= list_data_files(plan.database.location).items()
        with pytest.raises(LoadError, match="corrupt"):
            ingest(spark, replace(plan, sources=sources), strict=True)

    def test_empty_source_loads_into_partitioned_table(self, spark, plan):
        write_files(plan.storage_root, {"empty/a.csv": "customer_id,email\n"})
        sources = {"nobody": Source("empty", "csv", "empty", to_string_schema(SCHEMA))}
        (report,) = ingest(
            spark, replace(plan, sources=sources, partition_by=["email"])
        )
        assert (report.status, report.rows_read, report.error_text) == (
            "loaded",
            0,
            None,
        )

    def test_ignore_mode_skips_existing_table(self, spark, plan):
        statuses = [
            ingest(spark, replace(plan, mode="ignore"))[0].status for _ in range(2)
        ]
        assert statuses == ["loaded", "skipped"]

    def test_steps_run_after_rules_and_can_drop_rows(self, spark, plan):
        report, _ = ingest(
            spark,
            replace(plan, steps=[lambda df: df.filter("customer_id = 1").limit(1)]),
        )
        assert (report.rows_read, report.rows_transformed) == (3, 1)

    def test_consolidation_keeps_every_record_and_skips_missing_sources(
        self, spark, plan
    ):
        sources = {**plan.sources, "gone": Source("gone", "csv", "absent")}
        consolidate(
            spark,
            replace(plan, sources=sources, partition_by=["load_dt"]),
            "everyone",
            SCHEMA,
        )
        consolidated_df = read_table(spark, plan.table("everyone")).select(
            "customer_id", "source_system"
        )
        assert to_multiset(consolidated_df) == to_multiset(
            [(1, "csv"), (1, "csv"), (None, "csv"), (2, "json"), (None, "json")]
        )

    def test_ingest_and_verify_trims_only_listed_columns(self, spark, plan):
        args = (spark, "CSV", plan.source("from_csv").path, plan.database, "raw")
        ingest_and_verify(*args)
        loaded_df = ingest_and_verify(*args, mode="append", trim="notes, email")
        assert values(loaded_df.dropna(), "email") == [
            " a@example.com ",
            "a@example.com",
            "x",
            "x",
        ]

    def test_ingest_and_verify_rejects_unsupported_formats_and_missing_paths(
        self, spark, plan
    ):
        ingest(spark, plan)
        with pytest.raises(ValueError, match="orc"):
            ingest_and_verify(spark, "orc", plan.storage_root, plan.database, "raw")
        with pytest.raises(LoadError):
            ingest_and_verify(
                spark, "csv", f"{plan.storage_root}/absent", plan.database, "from_csv"
            )


class TestDailyLoads:
    def loaded_days(self, spark, plan):
        rows = read_table(spark, plan.table("ids")).collect()
        assert all(row.customer_id == row.load_dt.day for row in rows)
        return sorted(row.load_dt.day for row in rows)

    def test_appends_daily_partitions_in_any_order(self, spark, daily_plan):
        incremental.load_days(spark, daily_plan, "ids", february(2), february(4))
        assert (
            incremental.load_days(spark, daily_plan, "ids", february(3)).outcome
            == "skipped"
        )
        incremental.load_days(spark, daily_plan, "ids", february(1))
        assert self.loaded_days(spark, daily_plan) == [1, 1, 2, 2, 4, 4]

    def test_rejects_table_without_daily_partitions(self, spark, daily_plan):
        with pytest.raises(ValueError, match="partitioned"):
            incremental.load_days(
                spark, replace(daily_plan, partition_by=[]), "ids", february(1)
            )

    def test_reload_overwrites_only_target_partition(self, spark, daily_plan):
        incremental.load_days(spark, daily_plan, "ids", february(1), february(2))
        raw_df = create_local_df(spark, [("#2",)], "customer_id string")

        def clean_customer_id(df):
            return df.withColumn("customer_id", F.translate("customer_id", "#", ""))

        for _ in range(2):
            incremental.reload_day(
                raw_df, daily_plan, "ids", february(2), clean_customer_id
            )
        assert self.loaded_days(spark, daily_plan) == [1, 1, 2]


class TestResuming:
    def test_backfill_reprocesses_only_incomplete_days(
        self, spark, monkeypatch, daily_plan
    ):
        checkpoint_table = daily_plan.database.table("progress")
        ledger = CheckpointLedger(spark, checkpoint_table)
        crash_before_recording(monkeypatch, ledger, "2026-02-04")
        with pytest.raises(SimulatedCrash):
            resumable.backfill(spark, daily_plan, "ids", ledger, days_per_step=2)
        completed_files = list_data_files(
            f"{daily_plan.table('ids').location}/load_dt=2026-02-01"
        )
        for table in (checkpoint_table, daily_plan.table("ids")):
            catalog.drop_table(spark, table)

        runs = [
            resumable.backfill(
                spark, daily_plan, "ids", CheckpointLedger(spark, checkpoint_table)
            )
            for _ in "ab"
        ]
        assert runs == [[february(4), february(5)], []]
        assert values(read_table(spark, daily_plan.table("ids")), "customer_id") == [
            1,
            1,
            2,
            2,
            4,
            4,
            5,
            5,
        ]
        assert values(
            CheckpointLedger(spark, checkpoint_table).entries(), "attempt"
        ) == [1, 1, 2, 2]
        assert (
            completed_files.items()
            <= list_data_files(daily_plan.table("ids").location).items()
        )

    def test_retry_loads_each_source_once_per_run_date(self, spark, monkeypatch, plan):
        checkpoint_table = plan.database.table("progress")
        ledger = CheckpointLedger(spark, checkpoint_table)
        crash_before_recording(
            monkeypatch, ledger, resumable.source_checkpoint_key(RUN_DATE, "json")
        )
        with pytest.raises(SimulatedCrash):
            resumable.append_sources_once(spark, plan, "everyone", SCHEMA, ledger)

        runs = [
            resumable.append_sources_once(
                spark,
                run_plan,
                "everyone",
                SCHEMA,
                CheckpointLedger(spark, checkpoint_table),
            )
            for run_plan in (plan, plan, replace(plan, run_date=date(2026, 3, 2)))
        ]
        assert runs == [["json"], [], ["csv", "json"]]
        assert read_table(spark, plan.table("everyone")).count() == 10


class TestUpserts:
    def test_merge_applies_latest_change_regardless_of_batch_order(
        self, spark, database
    ):
        def make_change(change_id, customer_id, change_type, hour, city=None):
            timestamps = {"changed_at": february(1, hour), "landed_at": february(2, 0)}
            return {
                "change_id": change_id,
                "change_type": change_type,
                "customer_id": customer_id,
                "city": city,
                **timestamps,
            }

        seed_rows = [
            {"customer_id": key, "city": "old"} for key in (1, 1, 2, 3, 3, None)
        ]
        batches = [
            [
                make_change(1, 1, "delete", 5),
                make_change(2, 2, "delete", 1),
                make_change(3, None, "insert", 1),
            ],
            [
                make_change(4, 1, "update", 4, "late"),
                make_change(5, 2, "update", 1),
                make_change(6, 4, "Delete", 1),
            ],
        ]
        for index, ordered_batches in enumerate(permutations(batches)):
            table = upserts.get_merge_target(database, f"customers_{index}")
            upserts.seed_customers(make_df(spark, CUSTOMER, seed_rows), table)
            for batch in (*ordered_batches, ordered_batches[0]):
                upserts.merge_customer_changes(
                    make_df(spark, CUSTOMER_CHANGE, batch), table
                )
            current_df = upserts.read_current_customers(spark, table).select(
                "customer_id", "city", "change_id"
            )
            assert to_multiset(current_df) == to_multiset(
                [
                    (2, None, 5),
                    (3, "old", None),
                    (3, "old", None),
                    (4, None, 6),
                    (None, "old", None),
                ]
            )

    def test_order_merge_keeps_latest_update_and_earliest_load_date(
        self, spark, database
    ):
        def make_order(order_id, updated_at, landed_at, amount):
            return {
                "order_id": order_id,
                "updated_at": updated_at,
                "landed_at": landed_at,
                "amount": amount,
            }

        batches = {
            "second": [make_order(1, february(3, 0), february(4, 0), Decimal(2))],
            "first": [
                make_order(1, None, february(1, 0), Decimal(9)),
                make_order(None, None, february(1, 0), None),
            ],
            "third": [make_order(1, february(2, 0), february(9, 0), Decimal(7))],
        }
        table = upserts.get_merge_target(database, "orders")
        null_key_table = database.table("unkeyed")
        for batch_id in (*batches, "first"):
            batch_df = make_df(spark, {**RAW_ORDER, **ORDER_TYPES}, batches[batch_id])
            upserts.merge_orders(batch_df, batch_id, table, null_key_table)
        current_df = upserts.read_current_orders(spark, table).select(
            "amount", "first_load_dt"
        )
        assert to_multiset(current_df) == to_multiset([(2, february(1))])
        assert read_table(spark, null_key_table).count() == 1


def test_quarantines_records_with_first_applicable_reason(spark, database):
    schema = {"customer_id": "bigint", "amount": MONEY}
    csv_cases = {
        "1,": None,
        "2,3.5": None,
        "x": "malformed",
        "x,y": "bad_id",
        ",1": "bad_id",
        "3, ": "bad_value",
    }
    json_cases = {
        '{"customer_id": 4}': None,
        '{"customer_id": 5, "amount": ""}': "bad_value",
        "[]": "malformed",
    }

    def make_lines_df(lines):
        rows = [(1, line_no, text) for line_no, text in enumerate([*lines, " "])]
        return create_local_df(
            spark, rows, "file_id bigint, line_no bigint, line_text string"
        )

    sources = {
        "csv": parse_csv_lines(make_lines_df(csv_cases), schema),
        "json": parse_json_lines(make_lines_df(json_cases), schema),
    }
    table = database.table("sound")
    quarantine_table = database.table("quarantine")
    load_with_quarantine(
        sources, schema, "customer_id", table, quarantine_table, RUN_DATE
    )
    assert values(read_table(spark, table), "customer_id") == [1, 2, 4]
    assert dict(
        read_table(spark, quarantine_table).select("line_text", "reason").collect()
    ) == {text: reason for text, reason in (csv_cases | json_cases).items() if reason}


def test_quality_gate_quarantines_day_only_above_ten_percent_invalid_rows(
    spark, database
):
    valid_row = ("2026-01-01", None)
    invalid_row = ("soon", "")
    rows_by_day = {
        february(1): [valid_row] * 9 + [invalid_row],
        february(2): [valid_row] * 8 + [invalid_row],
    }
    raw_df = create_local_df(
        spark,
        [(*row, day) for day, rows in rows_by_day.items() for row in rows],
        "order_date string, amount string, load_dt date",
    )
    table = database.table("orders", partition_by=["load_dt"])
    quarantine_table = database.table("held")
    report_df = load_with_quality_gate(raw_df, ORDER_TYPES, table, quarantine_table)
    assert to_multiset(report_df) == to_multiset(
        [(february(1), 10, 1, "published"), (february(2), 9, 1, "held")]
    )
    assert values(read_table(spark, table), "load_dt") == [february(1)] * 10
    assert to_multiset(
        read_table(spark, quarantine_table).drop("load_dt")
    ) == to_multiset(rows_by_day[february(2)])


def test_metrics_record_row_counts_per_source_and_stage(spark, plan):
    write_files(plan.storage_root, {"empty/a.csv": "customer_id,email\n"})
    sources = {
        name: Source(name, "csv", name, to_string_schema(SCHEMA))
        for name in ("csv", "empty", "gone")
    }
    metrics_table = plan.database.table("metrics")
    load_with_metrics(
        spark, replace(plan, sources=sources, steps=[DataFrame.dropna]), metrics_table
    )
    assert to_multiset(
        read_table(spark, metrics_table)["source_system", "stage", "row_count"]
    ) == to_multiset(
        (name, stage, row_count)
        for name, counts in {"csv": (3, 1, 1), "empty": (0, 0, 0)}.items()
        for stage, row_count in zip(("read", "transform", "load"), counts)
    )


def test_append_metrics_exclude_existing_files(spark, plan):
    metrics_table = plan.database.table("metrics")
    ingest(spark, plan)
    load_with_metrics(spark, replace(plan, mode="append"), metrics_table)
    counts = to_multiset(read_table(spark, metrics_table)["source_system", "row_count"])
    assert set(counts.values()) == {3}


def test_delivery_summary_counts_customer_as_new_only_once(spark, database):
    rows = [
        ("007", "1", february(9)),
        (" 7", "x", february(2)),
        ("?", None, february(2)),
    ]
    deliveries_df = create_local_df(
        spark, rows, "customer_id string, amount string, delivered_on date"
    )
    append_deliveries(deliveries_df, Rules(), database.table("bulk"))
    assert to_multiset(
        summarize_deliveries(read_table(spark, database.table("bulk")))
    ) == to_multiset([(february(2), 2, 2, 1, None), (february(9), 1, 3, 0, 1)])


def test_warehouse_setup_is_idempotent_and_verify_is_read_only(spark, database):
    assert to_multiset(
        warehouse.verify_warehouse(spark, database, ["t"])
    ) == to_multiset([("t", False, *[None] * 3)])
    assert not Path(database.location).exists()
    existing_df = make_df(
        spark, {**CUSTOMER, "load_dt": "date"}, [{"load_dt": RUN_DATE}]
    )
    existing_df.write.parquet(database.table("customer_json").location)
    files_before = list_data_files(database.location)

    for _ in range(2):
        warehouse.create_warehouse(spark, database, versioned_format="orc")
    assert warehouse.describe_warehouse(spark, database).count() == 66
    assert list_data_files(database.location) == files_before
    report_df = warehouse.verify_warehouse(
        spark, database, ["customer_json", "customer_delta"]
    )
    assert to_multiset(report_df) == to_multiset(
        [
            ("customer_json", True, 1, RUN_DATE, RUN_DATE),
            ("customer_delta", True, 0, None, None),
        ]
    )
