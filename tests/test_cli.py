"""Tests for TOML plan parsing and for CLI commands run against the example plans."""

from datetime import date
from pathlib import Path

import pytest

from lakeload import Rules, read_plan
from lakeload.cli import main
from lakeload.customers.masking import hash_email
from lakeload.sources.archive import Archive
from tests.support import values, write_files

EXAMPLES = Path(__file__).parents[1] / "examples"
DATABASE_TOML = '[database]\nname = "db"\nwarehouse = "w"\n'


def read_plan_from_text(tmp_path, text, **environment):
    return read_plan(
        Path(write_files(tmp_path, {"plan.toml": text}), "plan.toml"), environment
    )


def run_cli(*args):
    return main([str(arg) for arg in args])


@pytest.fixture
def archive(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setenv("LANDING_ROOT", str(tmp_path / "landing"))
    monkeypatch.setenv("WAREHOUSE_ROOT", str(tmp_path / "warehouse"))
    yield Archive(spark, str(data_root / "sf0.001"))
    for name in ("customers", "sales", "analysts"):
        spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


class TestPlanFiles:
    def test_parses_env_variables_rules_and_steps(self, tmp_path):
        text = f"""
            mode = "${{MODE:-append}}"
            run_date = "${{DAY}}"
            steps = ["lakeload.customers.masking:hash_email"]
            rules = {{ trim = "all", casts = {{}}, stamp = false }}
            sources.people = {{ format = "CSV", path = "s3a://${{BUCKET:-b}}/in", schema = ["id"] }}
            {DATABASE_TOML}
        """
        plan = read_plan_from_text(tmp_path, text, DAY="2026-03-01", BUCKET="lake")
        assert (plan.mode, plan.run_date, plan.steps) == (
            "append",
            date(2026, 3, 1),
            [hash_email],
        )
        assert plan.rules == Rules(trim=None, casts={}, stamp=None)
        source = plan.source("people")
        assert (source.name, source.path, source.schema) == (
            "people",
            "s3a://lake/in",
            {"id": "string"},
        )

    @pytest.mark.parametrize(
        ("line", "complaint"),
        [
            ('write_mode = "append"', "write_mode"),
            ('mode = "apend"', "apend"),
            ('mode = "${MODE}"', "MODE"),
            ('rules.trim = "email"', "trim"),
        ],
    )
    def test_rejects_invalid_config(self, tmp_path, line, complaint):
        with pytest.raises(ValueError, match=complaint):
            read_plan_from_text(tmp_path, f"{line}\n{DATABASE_TOML}")


def test_customer_table_lifecycle(spark, archive, tmp_path, capsys):
    plan = EXAMPLES / "customers.toml"
    landing = tmp_path / "landing" / "customers"
    archive.land_customers(str(landing))
    assert run_cli("verify", plan) == 1
    assert (
        run_cli("setup", plan)
        == run_cli("ingest", plan, "--run-date", "2026-03-01")
        == 0
    )
    assert "skipped" in capsys.readouterr().out
    row_count = (
        spark.table("customers.customer_csv").filter("load_dt = '2026-03-01'").count()
    )

    assert (
        run_cli("ingest", plan, "--mode", "APPEND")
        == run_cli("compact", plan, "customer_csv")
        == 0
    )
    assert spark.table("customers.customer_csv").count() == 2 * row_count > 0
    assert (
        run_cli("consolidate", plan, "everyone")
        == run_cli("measure", plan, "metrics")
        == 0
    )
    for command in ("describe", "preview", "truncate", "drop"):
        assert run_cli(command, plan, "customer_json") == 0
    assert run_cli("describe", plan, "absent") == 1

    write_files(landing, {"parquet/part-0": "made up, and not Parquet"})
    assert run_cli("ingest", plan) == 1


def test_consolidate_appends_to_table_created_by_setup(spark, archive, tmp_path):
    plan = EXAMPLES / "customers.toml"
    landing = tmp_path / "landing" / "customers"
    archive.land_customers(str(landing))
    archive.feed("parquet_feed").write.parquet(str(landing / "parquet"))
    assert run_cli("setup", plan) == 0
    assert (
        run_cli("consolidate", plan, "customer_consolidated", "--mode", "append") == 0
    )
    assert (
        spark.table("customers.customer_consolidated").count()
        == archive.customers().count()
    )


def test_versioned_plan_retains_previous_versions(spark, archive, tmp_path, capsys):
    plan = EXAMPLES / "versioned_customers.toml"
    landing = tmp_path / "landing" / "customers"
    for email in ("first@example.com", "second@example.com"):
        write_files(landing, {"csv/export.csv": f"id,name,email\n1,Made Up,{email}\n"})
        assert run_cli("ingest", plan) == 0
    assert (
        run_cli("ingest", plan, "--mode", "error")
        == run_cli("ingest", EXAMPLES / "customers.toml")
        == 1
    )
    for name in ("customer_csv", "customer_csv_commits"):
        spark.sql(f"DROP TABLE customers.{name}")
    capsys.readouterr()

    db_args = ("--database", "customers", "--warehouse", tmp_path / "warehouse")
    assert run_cli("tables", *db_args) == 0
    assert capsys.readouterr().out.split()[:-1] == ["customer_csv", "versioned"]
    assert run_cli("history", "customer_csv", *db_args) == 0
    assert capsys.readouterr().out.count("overwrite") == 2
    for as_of_args, name in [
        (("--version", 0), "first"),
        (("--at", "2999-01-01"), "second"),
    ]:
        assert (
            run_cli(
                "snapshot",
                "customer_csv",
                *db_args,
                *as_of_args,
                "--output",
                tmp_path / name,
            )
            == 0
        )
        assert values(spark.read.parquet(str(tmp_path / name)), "email") == [
            f"{name}@example.com"
        ]


def test_ingest_supports_custom_table_location(spark, archive, tmp_path):
    archive.land_customers(str(tmp_path / "landing" / "customers"))
    ingest_args = ("ingest", EXAMPLES / "customers.toml", "--location")
    assert run_cli(*ingest_args, "customer_csv=customers") == 1
    assert run_cli(*ingest_args, "customer_csv=curated/csv") == 0
    assert spark.read.parquet(str(tmp_path / "landing" / "curated" / "csv")).count() > 0
    assert not (tmp_path / "warehouse" / "customers" / "customer_csv").exists()


def test_daily_loads(spark, archive, tmp_path):
    plan = EXAMPLES / "daily_orders.toml"
    archive.land_orders(str(tmp_path / "landing" / "orders"))
    assert (
        run_cli("daily", plan, "order_updates", "2026-02-01", "--through", "2026-02-02")
        == 0
    )
    assert run_cli("backfill", plan, "order_updates", "--through", "2026-12-31") == 0
    assert run_cli("reload", plan, "order_updates", "2026-02-03") == 0
    assert run_cli("reload", plan, "order_updates", "1999-01-01") == 1
    assert (
        spark.table("sales.order_updates").count() == archive.feed("order_feed").count()
    )


@pytest.mark.parametrize("feed", ["csv", "json"])
def test_stream_loads_each_file_exactly_once(spark, archive, tmp_path, feed):
    archive.land_customers(str(tmp_path / "landing" / "customers"))
    table = f"customer_{feed}"
    checkpoint_dir = tmp_path / "progress"
    for _ in range(2):
        assert (
            run_cli(
                "stream",
                EXAMPLES / "customers.toml",
                table,
                "--checkpoint",
                checkpoint_dir,
            )
            == 0
        )
    expected_df = archive.customers().filter(f"source_system = '{feed}'")
    assert spark.table(f"customers.{table}").count() == expected_df.count()


def test_query_accepts_cli_parameters(spark, archive, tmp_path):
    query_args = ("query", "filter_load_date", archive.folder)
    output_path = str(tmp_path / "result")
    assert run_cli(*query_args, "--output", output_path, "--set", "day=2026-02-01") == 0
    assert set(values(spark.read.parquet(output_path), "load_dt")) == {date(2026, 2, 1)}
    assert run_cli(*query_args, "--set", "month=2") == 1


def test_query_output_can_be_ingested_and_loaded(spark, archive, tmp_path):
    customers_path = tmp_path / "landing" / "customers" / "parquet"
    assert (
        run_cli("query", "read_parquet", archive.folder, "--output", customers_path)
        == 0
    )
    assert run_cli("ingest", EXAMPLES / "masked_customers.toml") == 0
    assert "email" not in spark.table("analysts.customer_masked").columns
    db_args = ("--database", "analysts", "--warehouse", tmp_path / "warehouse")
    assert (
        run_cli("load", "parquet", customers_path, "raw", *db_args, "--trim", "email")
        == 0
    )
    assert spark.table("analysts.raw").count() == archive.feed("parquet_feed").count()
