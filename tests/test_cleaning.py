"""Tests for trimming, lenient casts and load dates. The malformed values here are synthetic."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeload.functions.casts import month_first_to_iso, to_date
from lakeload.operators.cleaning import (
    Rules,
    add_load_date,
    apply_steps,
    cast_columns,
    select_declared,
    standardize,
    trim_columns,
)
from lakeload.runtime.frames import create_local_df
from lakeload.schemas import MONEY
from tests.support import to_multiset, physical_plan

DAY = date(2026, 3, 1)

CAST_CASES = {
    "bigint": {
        "007": 7,
        " \t+12\r\n": 12,
        "12.7": 12,
        "-12.7": -12,
        ".5": 0,
        "-.5": 0,
        "12.": 12,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.9": -(2**63),
        **dict.fromkeys(
            ["", ".", "-", "1e3", "1 2", "1.2.3", "9223372036854775808", "١٢"]
        ),
        **dict.fromkeys(["\xa012", "12 ", "\x0112", "0x10", None]),
    },
    "date": {
        "2024": date(2024, 1, 1),
        "2024-2": date(2024, 2, 1),
        " 2024-2-29\t": date(2024, 2, 29),
        "2024-01-05 junk\nand more": date(2024, 1, 5),
        "2024-01-05T": date(2024, 1, 5),
        **dict.fromkeys(
            ["2023-02-29", "0000-01-01", "20240105", "01/05/2024", "2024-01 x", ""]
        ),
        **dict.fromkeys(
            ["+2024-01-05", "12024-01-05", "2024-01-05x", "2024-001-05", "2024-"]
        ),
    },
    "boolean": {
        **dict.fromkeys(["t", "TRUE", " y ", "Yes", "1"], True),
        **dict.fromkeys(["F", "false", "n", "\tNO\n", "0"], False),
        **dict.fromkeys(["on", "2", "-1", "", "yeſ", "1.0", "true\xa0"]),
    },
    MONEY: {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        " +1.5e2 ": Decimal("150.00"),
        ".5": Decimal("0.50"),
        "5.": Decimal("5.00"),
        "5e-3": Decimal("0.01"),
        "9999999999999999.994": Decimal("9999999999999999.99"),
        **dict.fromkeys(["0e50", "1e-999999999", "-0.0e99999"], Decimal("0.00")),
        **dict.fromkeys(
            ["9999999999999999.995", "1e16", "1e999999999", "NaN", "Infinity", ""]
        ),
        **dict.fromkeys(["$5", "1,200.50", "1e", "e5", "1d", "１２"]),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("type_name", CAST_CASES)
def test_casts_strings_to_target_type_or_null(spark, configure, type_name, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    raw_df = create_local_df(
        spark, [(raw, raw) for raw in CAST_CASES[type_name]], "raw string, x string"
    )
    typed_df = cast_columns(raw_df.repartition(2), {"x": type_name})
    assert dict(typed_df.collect()) == CAST_CASES[type_name]


def test_casts_double_using_shortest_string_representation(spark):
    doubles = [(1.005,), (-2.675,), (1e17,), (float("nan"),), (float("inf"),), (None,)]
    typed_df = cast_columns(
        create_local_df(spark, doubles, "amount double"), {"amount": MONEY}
    )
    assert [row.amount for row in typed_df.collect()] == [
        Decimal("1.01"),
        Decimal("-2.68"),
        *[None] * 4,
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.decimals(-(10**15), 10**15, places=5), min_size=1, max_size=50))
def test_numeric_casts_match_exact_decimal_arithmetic(spark, numbers):
    raw_df = create_local_df(
        spark, [(f"{number:f}",) * 2 for number in numbers], "id string, amount string"
    )
    assert to_multiset(
        cast_columns(raw_df, {"id": "bigint", "amount": MONEY})
    ) == to_multiset(
        (int(number), number.quantize(Decimal("0.01"), ROUND_HALF_UP))
        for number in numbers
    )


def test_invalid_cast_rules_warn_once_and_valid_rules_still_apply(spark, caplog):
    df = create_local_df(
        spark, [("x", ["a"], "7")], "city string, tags array<string>, id string"
    )
    typed_df = cast_columns(
        df, {"city": "WORDS", "tags": "DATE", "absent": "DATE", "id": "INT"}
    )
    assert to_multiset(typed_df) == to_multiset([("x", ["a"], 7)])
    warned_columns = [
        record.args[0]
        for record in caplog.records
        if record.name.startswith("lakeload")
    ]
    assert warned_columns == ["city", "tags"]


def test_trims_only_spaces_in_top_level_columns(spark):
    rows = [
        ("  a  b ", [" x "], 1),
        ("\ta\xa0 ", [], 2),
        ("   ", None, None),
        (None, None, 4),
    ]
    df = create_local_df(spark, rows, "`first.name` string, tags array<string>, n int")
    assert to_multiset(trim_columns(df)) == to_multiset(
        [("a  b", [" x "], 1), ("\ta\xa0", [], 2), ("", None, None), (None, None, 4)]
    )


def test_trim_column_list_is_case_sensitive_and_casts_numbers_to_string(spark):
    df = create_local_df(spark, [(" a ", 12)], "city string, id bigint")
    assert to_multiset(trim_columns(df, ["City", "id", "notes"])) == to_multiset(
        [(" a ", "12")]
    )
    assert to_multiset(trim_columns(df, [])) == to_multiset(df)


def test_load_date_overwrites_column_in_place_and_defaults_to_today(spark):
    df = create_local_df(spark, [(date(2020, 1, 1), 1)], "load_dt date, id int")
    assert to_multiset(add_load_date(df, DAY)) == to_multiset([(DAY, 1)])
    assert add_load_date(df).filter(F.col("load_dt") == F.current_date()).count() == 1


def test_casts_and_load_date_can_be_disabled(spark):
    df = create_local_df(spark, [(" 1 ", " a ")], "customer_id string, email string")
    assert to_multiset(standardize(df, Rules(casts={}, stamp=None))) == to_multiset(
        [(" 1 ", "a")]
    )
    assert to_multiset(standardize(df, Rules(), DAY)) == to_multiset([(1, "a", DAY)])


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.none() | st.text(" \t-.0123456789ety", max_size=8)] * 4),
        max_size=30,
    )
)
def test_standardize_preserves_row_count_and_is_idempotent(spark, rows):
    df = create_local_df(
        spark, rows, "customer_id string, amount string, is_active string, note string"
    )
    standardized_df = standardize(df, Rules(trim=None), DAY)
    assert to_multiset(standardized_df).total() == len(rows)
    assert to_multiset(
        standardize(standardized_df, Rules(trim=None), DAY)
    ) == to_multiset(standardized_df)


def test_standardize_plan_has_no_shuffle_or_python_udf(spark):
    df = spark.range(10).selectExpr("string(id) AS customer_id", "string(id) AS amount")
    plan = physical_plan(standardize(df, Rules(trim=None), DAY))
    assert "Exchange" not in plan and "Python" not in plan


def test_select_declared_orders_casts_and_adds_missing_columns(spark):
    df = create_local_df(spark, [("x", "1")], "surplus string, ID string")
    conformed_df = select_declared(df, {"absent": "date", "id": "bigint"})
    assert conformed_df.dtypes == [("absent", "date"), ("id", "bigint")]
    assert to_multiset(conformed_df) == to_multiset([(None, 1)])


def test_steps_run_in_order(spark):
    steps = [
        lambda df: df.selectExpr("id + 1 AS id"),
        lambda df: df.selectExpr("id * 10 AS id"),
    ]
    assert to_multiset(apply_steps(spark.range(1), steps)) == to_multiset([(10,)])


def test_month_first_parsing_requires_exact_format_and_valid_date(spark):
    raw_dates = [
        ("02/17/2026",),
        ("2026-02-16",),
        ("2/17/2026",),
        (" 02/17/2026",),
        ("02/30/2026",),
    ]
    parsed_df = create_local_df(spark, raw_dates, "day string").select(
        to_date(month_first_to_iso(F.col("day")))
    )
    assert [day for (day,) in parsed_df.collect()] == [
        date(2026, 2, 17),
        date(2026, 2, 16),
        *[None] * 3,
    ]


def test_decimal_overflow_depends_on_magnitude_not_exponent(spark):
    zeros = "0" * 10_000
    amounts = {
        f"5{zeros}e-10000": 5,
        f" -0.{zeros}7E+10001 ": -7,
        "0e99999999999999999999": 0,
    }
    amounts |= {
        "1e-99999999999999999999": 0,
        "1e99999999999999999999": None,
        "00.0250e2": 2.5,
    }
    raw_df = create_local_df(
        spark, [(text, text) for text in amounts], "text string, amount string"
    )
    assert dict(cast_columns(raw_df, {"amount": "decimal(18,2)"}).collect()) == amounts
