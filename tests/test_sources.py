"""Test the source readers. All records, including the malformed ones, are synthetic test data."""

import json
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeload import Source, read
from lakeload.runtime.frames import create_local_df
from lakeload.schemas import CUSTOMER_EXTRAS, MONEY, to_string_schema
from lakeload.sources import dated, inference, landing
from lakeload.sources.csv_files import parse_csv_lines
from lakeload.sources.json_files import _quote_members, parse_json_lines
from lakeload.sources.source import read_if_present
from tests.support import to_multiset, physical_plan, write_files

ABC_SCHEMA = to_string_schema("abc")

# Maps each CSV line to its parsed fields and a malformed flag (field count is not three).
CSV_LINES = {
    "1,007, x ": ("1", "007", " x ", False),
    '2,"a, \\"b\\"",""': ("2", 'a, "b"', None, False),
    ",,": (None, None, None, False),
    "#3,short": ("#3", "short", None, True),
    "4,b,c,": ("4", "b", "c", True),
    '5,"left open, to the end': ("5", "left open, to the end", None, True),
    "6" + "," * 30_000: ("6", None, None, True),
    '7,"a,b",c' + "," * 1_100_000: ("7", "a,b", "c", True),
    '8,"': ("8", None, None, True),
    '9,b,"ends with,"': ("9", "b", "ends with,", False),
}

JSON_VALUES = st.text('a:"\\ 1.5,}é\n') | st.floats(
    allow_nan=False, allow_infinity=False
)

DEEPLY_NESTED_JSON = '{"a":1.50,"b":[' * 40 + "]}" * 40

MALFORMED_JSON = [
    '{"a": 1, "b":',
    '{"a": 1} and more',
    '{"a": 1}{"a": 2}',
    '{"a": 1}, {"a": 2}',
    '{"a": 1}]}',
    '{"a": 1}, null',
    '{"a": 2},null]} junk',
    '{"a": 2}]}} junk',
    '{"a": 2}],"other":[',
    '{"a": [1,, 2.50]}',
    '[{"a": 1}]',
    "[]",
    "null",
    '"text"',
    "17",
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": 01.5}',
    '{"a": 1.}',
    '{"a": "bad \\x escape"}',
    '{"a": 1, "ignored": [1, }',
]


def make_lines_df(spark, lines):
    return create_local_df(spark, [(line,) for line in lines], "line_text string")


def make_files_df(spark, file_texts):
    return create_local_df(
        spark, enumerate(file_texts), "file_id bigint, file_text string"
    )


class TestCsv:
    def test_file_reader_and_line_parser_return_same_fields(self, spark, tmp_path):
        text = "\n".join(["x,y,z", "", *CSV_LINES, " \t"])
        input_dir = write_files(
            tmp_path, {"one.csv": text, "header_only.csv": "x,y,z\n"}
        )
        from_files_df = read(spark, Source("s", "csv", input_dir, ABC_SCHEMA))
        from_lines_df = parse_csv_lines(
            make_lines_df(spark, [*CSV_LINES, "", " \t"]), ABC_SCHEMA
        )
        assert to_multiset(from_files_df) == to_multiset(
            fields[:3] for fields in CSV_LINES.values()
        )
        assert to_multiset(from_lines_df.drop("line_text")) == to_multiset(
            CSV_LINES.values()
        )

    def test_infers_types_without_schema(self, spark, tmp_path):
        input_dir = write_files(
            tmp_path, {"f": "id,score,day\n1,NaN,2026-01-02\n2,,\n"}
        )
        inferred_df = read(spark, Source("s", "csv", input_dir))
        assert [dtype for _, dtype in inferred_df.dtypes] == ["int", "double", "date"]
        raw_df = read(
            spark, Source("s", "csv", input_dir, options={"INFERSCHEMA": False})
        )
        assert {dtype for _, dtype in raw_df.dtypes} == {"string"}

    def test_supports_custom_delimiter_and_null_and_nan_tokens(self, spark, tmp_path):
        text = 'NULL;n.a.\r\n"a;b"; 1e2\r\n\r\n"";NaN\r\n NULL;1d\r\nn.a.;NULL\r\n'
        options = {"header": False, "sep": ";", "nullValue": "NULL", "nanValue": "n.a."}
        input_dir = write_files(tmp_path, {"f": text})
        df = read(
            spark,
            Source("s", "csv", input_dir, {"a": "string", "b": "double"}, options),
        )
        assert to_multiset(df) == to_multiset(
            [
                (None, float("nan")),
                ("a;b", 100.0),
                (None, None),
                (" NULL", None),
                ("n.a.", None),
            ]
        )

    def test_supports_multiline_quoted_fields(self, spark, tmp_path):
        text = "id,note\n1,'two\n\nlines, /'quoted/''\n\n  \nunknown,kept\n'  '\n"
        options = {"multiLine": True, "quote": "'", "escape": "/"}
        schema = {"id": "bigint", "note": "string"}
        input_dir = write_files(tmp_path, {"f": text})
        df = read(spark, Source("s", "csv", input_dir, schema, options))
        assert to_multiset(df) == to_multiset(
            [(1, "two\n\nlines, 'quoted'"), (None, "kept"), (None, None)]
        )
        assert df.count() == 3
        assert to_multiset(df.select("id")) == to_multiset([(1,), (None,), (None,)])


class TestJson:
    def test_preserves_original_text_of_values(self, spark):
        expected_by_line = {
            '{"a": 12345678.0, "b": 1e3, "c": true}': ("12345678.0", "1e3", "true"),
            '{"c": -0, "a": 9999999999999999.99}': ("9999999999999999.99", None, "-0"),
            '{"a": ": 1.50, ", "b": "\\": 2.50", "A": 3}': (
                ": 1.50, ",
                '": 2.50',
                None,
            ),
            '{"a": 1, "a": 2, "b": 1, "b": null, "c": ""}': ("2", None, ""),
            ' {"other": {"a": 1.5}} ': (None, None, None),
            '{"a": {"x": [1.5, "y"], "z": 2.5}}': (
                '{"x": [1.5, "y"], "z": 2.5}',
                None,
                None,
            ),
            '{"\\u0061": [1,\t2.50, 1e3, "]\\""]}': (
                '[1,\t2.50, 1e3, "]\\""]',
                None,
                None,
            ),
            f'{{"a": {DEEPLY_NESTED_JSON}, "other": {DEEPLY_NESTED_JSON}, "b": 2.50}}': (
                DEEPLY_NESTED_JSON,
                "2.50",
                None,
            ),
        }
        df = parse_json_lines(
            make_lines_df(spark, [*expected_by_line, "", " \x0c"]), ABC_SCHEMA
        )
        assert to_multiset(df) == to_multiset(
            (line, *fields, False) for line, fields in expected_by_line.items()
        )

    def test_timestamp_does_not_trigger_rewrite_and_reparse_of_flat_record(self, spark):
        expected_rewrites = {
            '{"a": 1, "b": "2026-02-23 05:38:51.000000"}': None,
            '{"a": 2.5, "b": "2026-02-23T05:38:51.250Z"}': None,
            '{"a": "scale 1:0.5", "b": "price: 2.50"}': None,
            '{"a" :\t2.50, "b": "05:38:51.250"}': '{"a" :\t"2.50", "b": "05:38:51.250"}',
            '{"a": [1], "b": "05:38:51.250"}': '{"a": "[1]", "b": "05:38:51.250"}',
        }
        rewritten_col = _quote_members(F.col("line_text"), ABC_SCHEMA, depth=1)
        assert to_multiset(
            make_lines_df(spark, expected_rewrites).select("*", rewritten_col)
        ) == to_multiset(expected_rewrites.items())

    def test_time_string_does_not_affect_other_fields_or_malformed_record_detection(
        self, spark
    ):
        time = "05:38:51.250"
        literals = [
            "7",
            "2.5",
            "1234567.12345678",
            "2.50",
            "1e3",
            "-0",
            "[1, 2.50]",
            '{"x": 1}',
        ]
        expected_by_literal = {literal: literal for literal in literals} | {
            "null": None,
            '""': "",
            '": 1.0"': ": 1.0",
        }
        valid_rows = [
            (
                f'{{"a"{whitespace}:{whitespace}{literal}, "b": "{time}"}}',
                value,
                time,
                None,
                False,
            )
            for literal, value in expected_by_literal.items()
            for whitespace in ("", " \t\r\n")
        ]
        malformed_rows = [
            (line.replace("{", f'{{"b": "{time}", ', 1), None, None, None, True)
            for line in [
                *MALFORMED_JSON,
                "{a: 2.50}",
                '{"a": 1}]},"lists":{"text":[{"a": 2}',
            ]
        ]
        expected = [*valid_rows, *malformed_rows] * 2
        lines = [*(row[0] for row in expected), None, ""]
        assert to_multiset(
            parse_json_lines(make_lines_df(spark, lines), ABC_SCHEMA)
        ) == to_multiset(expected)

    def test_malformed_line_yields_single_row_of_nulls(self, spark, tmp_path):
        source = Source(
            "s",
            "json",
            write_files(tmp_path, {"f": "\n".join(MALFORMED_JSON)}),
            ABC_SCHEMA,
        )
        assert to_multiset(read(spark, source)) == to_multiset(
            (None, None, None, line) for line in MALFORMED_JSON
        )

    @settings(max_examples=10, deadline=None, database=None)
    @given(st.lists(st.dictionaries(st.sampled_from("abcd"), JSON_VALUES)))
    def test_arbitrary_objects_round_trip(self, spark, objects):
        df = parse_json_lines(
            make_lines_df(spark, map(json.dumps, objects)), ABC_SCHEMA
        ).select(*ABC_SCHEMA)
        expected = (
            [str(obj[key]) if key in obj else None for key in ABC_SCHEMA]
            for obj in objects
        )
        assert to_multiset(df) == to_multiset(expected)

    def test_long_line_is_not_truncated(self, spark):
        text = 'x\\"' * 200_000
        (record,) = parse_json_lines(
            make_lines_df(spark, [f'{{"a": "{text}", "b": 1.50}}']), ABC_SCHEMA
        ).collect()
        assert (len(record.a), record.b) == (400_000, "1.50")

    def test_nested_columns_preserve_structure_or_become_null_on_type_mismatch(
        self, spark
    ):
        expected_by_line = {
            '{"tags": [" a", "", " a"], "loyalty": {"points": 3, "x": 1}}': (
                [" a", "", " a"],
                (None, 3),
            ),
            '{"tags": [], "loyalty": {}}': ([], (None, None)),
            '{"tags": "[\\"a\\"]", "loyalty": {"tier": "gold", "points": "many"}}': (
                None,
                ("gold", None),
            ),
            '{"tags": {"a": 1}, "loyalty": [1]}': (None, None),
            '{"tags": ["a"], "tags": 5, "loyalty": null}': (None, None),
        }
        df = parse_json_lines(make_lines_df(spark, expected_by_line), CUSTOMER_EXTRAS)
        assert to_multiset(df) == to_multiset(
            (line, *fields, False) for line, fields in expected_by_line.items()
        )

    def test_multiline_document_yields_all_objects_or_one_corrupt_record(
        self, spark, tmp_path
    ):
        valid_documents = {
            "object": '{\n  "id": "7",\n  "amount": 1.005, "tags": ["a"]\n}',
            "list": '[{"id": 8, "tags": []}, {"id": 8, "amount": "bad"}, {}]',
            "empty_list": "[]",
            "blank": " \n",
        }
        malformed_documents = [
            '[{"id": 1}, {"id"',
            '[{"id": 1}, 2]',
            '[{"id": 1}, null]',
            "{}, {}",
            "[{}] x",
            '[{"id": 1}],null]}',
            "3",
        ]
        input_dir = write_files(
            tmp_path,
            valid_documents
            | {f"broken{n}": text for n, text in enumerate(malformed_documents)},
        )
        schema = {"id": "bigint", "amount": MONEY, "tags": "array<string>"}
        df = read(spark, Source("s", "json", input_dir, schema, {"multiLine": True}))
        valid_rows = [
            (7, Decimal("1.01"), ["a"]),
            (8, None, []),
            (8, None, None),
            (None, None, None),
        ]
        assert to_multiset(df) == to_multiset(
            [
                *((*row, None) for row in valid_rows),
                *((None, None, None, text) for text in malformed_documents),
            ]
        )

    def test_downstream_filters_do_not_reparse_json(self, spark, tmp_path):
        source = Source(
            "s",
            "json",
            write_files(tmp_path, {"f": "{}"}),
            {"a": "bigint", "b": "date"},
        )
        filtered_df = read(spark, source).filter("a > 0 AND b IS NOT NULL")
        assert physical_plan(filtered_df).count("from_json") == 1


class TestFormats:
    def test_unknown_format_is_logged_and_falls_back_to_parquet(
        self, spark, tmp_path, caplog
    ):
        spark.range(3).write.parquet(str(tmp_path / "rows"))
        assert read(spark, Source("s", "columnar", str(tmp_path / "rows"))).count() == 3
        assert "Unknown format 'columnar'" in caplog.text

    def test_missing_connector_raises_error(self, spark, tmp_path):
        spark.range(3).write.parquet(str(tmp_path / "rows"))
        with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND"):
            read(spark, Source("s", "Delta", str(tmp_path / "rows")))

    def test_read_if_present_returns_none_only_for_missing_path(self, spark, tmp_path):
        write_files(tmp_path, {"in/a.csv": "a\n1\n"})
        existing_source = Source("s", "csv", "in/*.csv").under(str(tmp_path))
        assert read_if_present(spark, existing_source).count() == 1
        assert (
            read_if_present(spark, Source("s", "csv", "out").under(str(tmp_path)))
            is None
        )
        with pytest.raises(Exception, match="nowhere"):
            read_if_present(
                spark, Source("s", "csv", "nowhere://bucket/in").under(str(tmp_path))
            )


class TestDatedFolders:
    @pytest.mark.parametrize(
        "layout", ["{year}/{month}/{day}", "d-{day}.{month}.{year}/in"]
    )
    @pytest.mark.parametrize(
        ("source_format", "text"), [("csv", "a\n{}\n"), ("json", '{{"a": {}}}')]
    )
    def test_reads_only_requested_days(
        self, spark, tmp_path, layout, source_format, text
    ):
        days = [date(2026, 1, 31), date(2026, 2, 1), date(2026, 2, 3)]
        contents = {
            f"{dated.format_day_path(layout, day)}/f": text.format(day.day)
            for day in days
        }
        root = write_files(tmp_path / "2020" / "01" / "01" / "my orders", contents)
        source = Source("s", source_format, layout, {"a": "int"}).under(root)

        df = dated.read_days(spark, source, dated.day_range(days[1], days[2]))
        assert dated.list_available_days(spark, source.path) == days
        assert to_multiset(df.select("a", "folder_day")) == to_multiset(
            [(1, days[1]), (3, days[2])]
        )
        assert len(df.inputFiles()) == 2

    def test_path_template_supports_wildcards(self, spark, tmp_path):
        contents = {"eu/2026/02/01/f": "a\n1\n", "americas/2026/02/20/f": "a\n20\n"}
        root = write_files(tmp_path, contents)
        source = Source("s", "csv", "*/{year}/{month}/{day}", {"a": "int"}).under(root)
        df = dated.read_days(
            spark, source, dated.day_range(date(2026, 1, 1), date(2026, 3, 1))
        )
        assert to_multiset(df) == to_multiset(
            [(1, date(2026, 2, 1)), (20, date(2026, 2, 20))]
        )

    def test_missing_day_returns_empty_dataframe(self, spark, tmp_path, caplog):
        source = Source("s", "parquet", landing.DAY_FOLDERS, {"a": "int"}).under(
            str(tmp_path)
        )
        df = dated.read_day(spark, source, date(2026, 2, 11))
        assert (df.dtypes, df.count()) == ([("a", "int")], 0)
        assert "Skipping 2026-02-11" in caplog.text

    def test_missing_day_infers_schema_from_another_day(self, spark, tmp_path):
        root = write_files(tmp_path, {"2026/02/01/f": "a\n1\n"})
        source = Source("s", "csv", landing.DAY_FOLDERS).under(root)
        df = dated.read_day(spark, source, date(2026, 2, 11))
        assert (df.dtypes, df.count()) == ([("a", "int")], 0)

    def test_path_template_requires_year_month_and_day_placeholders(self, spark):
        with pytest.raises(ValueError, match="placeholders"):
            dated.list_available_days(spark, "orders/{year}/{month}")


class TestInference:
    def test_single_incompatible_value_widens_csv_column_type(self, spark):
        columns = {
            "int": ["007", "-2147483648"],
            "bigint": ["1", "2147483648"],
            "double": ["9223372036854775808", "NaN"],
            "date": ["2024-02-29", None],
            "boolean": ["TRUE", "false"],
            "string padded": [" 1", "2"],
            "string mixed": ["1", "true"],
            "string unreal": ["2023-02-29", None],
            "string empty": [None, None],
        }
        raw_df = create_local_df(
            spark, zip(*columns.values()), ", ".join(f"`{c}` string" for c in columns)
        )
        for row in inference.infer_csv_schema(raw_df).collect():
            non_null_count = sum(
                value is not None for value in columns[row.column_name]
            )
            assert row[2:] == (2, non_null_count, row.column_name.split()[0])

    def test_infers_json_field_types_from_last_non_null_values(self, spark):
        lines = [
            '{"id": 1, "mixed": 1, "big": 1, "flag": true, "list": [], "same": "x", "same": 2}',
            '{"id": -2, "mixed": "1", "big": 9223372036854775808, "object": {}, "none": null}',
            '{"ID": 1.0, "flag": true, "flag": null, "text": "[1]"}',
            "{}",
            *MALFORMED_JSON,
            " ",
        ]
        fields_df = inference.infer_json_schema(make_lines_df(spark, lines))
        assert {row[0]: row[1:] for row in fields_df.collect()} == {
            "id": (4, 2, "bigint"),
            "mixed": (4, 2, "string"),
            "big": (4, 2, "double"),
            "flag": (4, 1, "boolean"),
            "list": (4, 1, "array"),
            "same": (4, 1, "bigint"),
            "object": (4, 1, "struct"),
            "none": (4, 0, "string"),
            "ID": (4, 1, "double"),
            "text": (4, 1, "string"),
        }


def test_unpacked_csv_has_one_header_per_file(spark, tmp_path):
    archived_df = spark.range(1, 21, numPartitions=4).select(
        F.col("id").alias("line_no"), F.col("id").cast("string").alias("line_text")
    )
    landing.unpack_csv(archived_df, str(tmp_path / "csv"), ["n"])
    df = read(spark, Source("s", "csv", str(tmp_path / "csv"), {"n": "int"}))
    assert to_multiset(df) == to_multiset((line_no,) for line_no in range(2, 21))
