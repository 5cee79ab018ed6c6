"""Tests for write modes, partition maintenance, merges and compaction."""

import re
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lakeload import Table, load
from lakeload.operators.ranking import greatest_per_key
from lakeload.runtime import storage
from lakeload.runtime.frames import create_local_df
from lakeload.tables import catalog, compaction, partitions, rewriting, swap
from lakeload.tables.catalog import read_table
from lakeload.tables.erasure import erase_keys
from lakeload.tables.merge import (
    append_unseen,
    merge_into,
    merge_lazily,
    read_merged_rows,
)
from lakeload.tables.migration import migrate
from lakeload.tables.writer import WRITE_MODES, LoadResult, TableExistsError
from tests.support import to_multiset, failing, list_data_files, physical_plan, values

MONDAY, TUESDAY, WEDNESDAY = (date(2026, 2, day) for day in (2, 3, 4))


@pytest.fixture(params=["external", "partitioned", "managed", "managed_partitioned"])
def table(request, database):
    make_table = (
        database.managed_table if "managed" in request.param else database.table
    )
    return make_table(
        "rows", partition_by=["day"] if "partitioned" in request.param else []
    )


@pytest.fixture(params=["external", "managed"])
def daily(request, database):
    make_table = (
        database.managed_table if request.param == "managed" else database.table
    )
    return make_table("rows", partition_by=["day"])


@pytest.fixture
def batch(spark):
    return lambda *rows: create_local_df(spark, rows, "id bigint, day date")


@contextmanager
def stopping_in_the_swap(monkeypatch, table, stop, lost_files=100):
    """Make the next rewrite delete up to ``lost_files`` data files and then raise ``stop``."""
    original_put_back = rewriting._put_back

    def delete_files_and_raise(*_):
        monkeypatch.setattr(rewriting, "_put_back", original_put_back)
        for path in list(list_data_files(table.folder))[:lost_files]:
            path.unlink()
        raise stop("made up stop")

    monkeypatch.setattr(rewriting, "_put_back", delete_files_and_raise)
    with pytest.raises(stop, match="made up stop"):
        yield


class TestLoad:
    @pytest.mark.parametrize("mode", WRITE_MODES)
    def test_every_mode_creates_missing_table(self, spark, database, batch, mode):
        table = database.table("rows")
        assert load(batch((1, MONDAY)), table, mode.upper()) == LoadResult("loaded", 1)
        assert to_multiset(read_table(spark, table)) == to_multiset([(1, MONDAY)])

    def test_overwrite_replaces_rows_partitions_and_schema(
        self, spark, configure, table, batch
    ):
        configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
        load(batch((1, MONDAY)), table)
        load(
            create_local_df(
                spark, [("a", True, TUESDAY)], "id string, new boolean, day date"
            ),
            table,
        )
        assert to_multiset(read_table(spark, table)) == to_multiset(
            [("a", True, TUESDAY)]
        )
        assert load(batch(), table) == LoadResult("loaded", 0)
        assert read_table(spark, table).count() == 0

    def test_failed_overwrite_preserves_existing_rows(self, spark, table, batch):
        load(batch((1, MONDAY)), table)
        with pytest.raises(Exception, match="made up"):
            load(failing(batch((2, TUESDAY))), table)
        assert to_multiset(read_table(spark, table)) == to_multiset([(1, MONDAY)])
        assert [path.name for path in Path(table.database.location).iterdir()] == [
            "rows"
        ]

    @pytest.mark.parametrize(
        "fatal", ["replacing_rows$", "/data .*/rows$", "replaced/", "declare"]
    )
    def test_failure_at_any_swap_step_preserves_existing_rows(
        self, spark, monkeypatch, table, batch, fatal
    ):
        load(batch((1, MONDAY)), table)
        original_move = storage.move
        new_df = batch((2, TUESDAY)).withColumn("id", F.lit("new"))

        def fail_or_move(spark, source, target):
            assert not re.search(fatal, f"{source} {target}"), "made up"
            original_move(spark, source, target)

        with monkeypatch.context() as patch, pytest.raises(
            (AssertionError, ZeroDivisionError)
        ):
            patch.setattr(storage, "move", fail_or_move)
            if fatal == "declare":
                patch.setattr(catalog, "declare_table", lambda *_: 1 / 0)
            load(new_df, table)
        assert to_multiset(read_table(spark, table)) == to_multiset([(1, MONDAY)])
        load(new_df, table)
        assert to_multiset(read_table(spark, table)) == to_multiset([("new", TUESDAY)])

    def test_restores_backup_after_interrupted_swap(self, spark, table, batch):
        load(batch((1, MONDAY)), table)
        Path(table.folder).rename(Path(table.folder).with_name("_replacing_rows"))
        load(batch((2, MONDAY)), table, "append")
        assert values(read_table(spark, table), "id") == [1, 2]

    def test_overwrite_moves_directories_and_preserves_metadata(
        self, spark, monkeypatch, database
    ):
        table = database.table("rows")
        moves = []
        original_move = storage.move
        load(spark.range(1), replace(table, comment="Rows", properties={"feed": "x"}))
        metadata_before = to_multiset(catalog.table_metadata(spark, table))
        monkeypatch.setattr(
            storage, "move", lambda *args: moves.append(original_move(*args))
        )
        load(spark.range(20, numPartitions=20), table)
        assert (len(moves), len(swap.list_replaced_folders(spark, table))) == (3, 1)
        assert to_multiset(catalog.table_metadata(spark, table)) == metadata_before

    @pytest.mark.parametrize("storage_format", ["parquet", "orc", "json", "csv"])
    def test_values_round_trip_in_every_format(self, spark, database, storage_format):
        timestamp = datetime(2026, 2, 2, 3, 4, 5, 678901)
        texts = [" padded\t", "", None, "two\nlines", "a\r\nb\rc", "#", "NULL"]
        texts += ['a "b", \\"c\\', '""']
        df = create_local_df(
            spark, [(text, timestamp) for text in texts], "a string, b timestamp_ntz"
        )
        df = df.withColumn("c", F.col("b").cast("timestamp"))
        for table in (database.table("rows"), database.managed_table("managed")):
            for mode in ("overwrite", "append"):
                load(df, replace(table, format=storage_format), mode)
            assert to_multiset(read_table(spark, table)) == to_multiset(df.union(df))

    @pytest.mark.parametrize(
        ("storage_format", "value"),
        [("orc", "array(struct(DATE '1582-10-10'))"), ("csv", "'␀'")],
    )
    def test_rejects_values_that_cannot_round_trip(
        self, spark, database, storage_format, value
    ):
        with pytest.raises(Exception, match="cannot store"):
            load(
                spark.sql(f"SELECT {value} AS a"),
                database.table("rows", format=storage_format),
            )

    def test_failed_initial_load_can_be_retried(self, spark, table, batch):
        with pytest.raises(Exception, match="made up"):
            load(failing(batch((1, MONDAY))), table, "ignore", clustered=True)
        assert load(batch((1, MONDAY)), table, "ignore").outcome == "loaded"

    def test_overwrite_can_read_from_target_table(self, spark, table, batch):
        load(batch((1, MONDAY), (2, TUESDAY)), table)
        load(read_table(spark, table).filter("id = 2"), table)
        assert to_multiset(read_table(spark, table)) == to_multiset([(2, TUESDAY)])

    def test_append_matches_columns_by_name(self, spark, table, batch):
        load(batch((1, MONDAY)), table, "append")
        load(batch((1, MONDAY), (2, None)).select("day", "id"), table, "append")
        assert to_multiset(read_table(spark, table)) == to_multiset(
            [(1, MONDAY), (1, MONDAY), (2, None)]
        )
        with pytest.raises(AnalysisException):
            load(batch((3, MONDAY)).withColumnRenamed("id", "other"), table, "append")

    def test_ignore_and_error_modes_treat_empty_table_as_existing(
        self, spark, table, batch
    ):
        load(batch(), table, "ignore")
        assert load(batch((1, MONDAY)), table, "ignore") == LoadResult("skipped")
        with pytest.raises(TableExistsError):
            load(batch((1, MONDAY)), table, "error")
        assert read_table(spark, table).count() == 0

    @pytest.mark.parametrize("storage_format", ["parquet", "orc", "json", "csv"])
    def test_unregistered_files_count_as_existing_table(
        self, spark, database, storage_format
    ):
        table = database.table("rows", format=storage_format, partition_by=["zip_code"])
        df = create_local_df(spark, [(1, "007")], "id bigint, zip_code string")
        load(df, table)
        catalog.drop_table(spark, table)
        files_before = list_data_files(table.location)

        assert load(df, table, "ignore").outcome == "skipped"
        with pytest.raises(TableExistsError):
            load(df, table, "error")
        load(df, table, "append")
        assert to_multiset(read_table(spark, table)) == to_multiset([(1, "007")] * 2)
        assert files_before.items() <= list_data_files(table.location).items()

    def test_append_uses_existing_partitioning(self, spark, database, batch):
        load(batch((1, MONDAY)), database.table("rows", partition_by=["day"]))
        table = database.table("rows")
        catalog.drop_table(spark, table)
        with pytest.raises(ValueError, match="partitioned by"):
            load(batch((2, MONDAY)), replace(table, partition_by=["id"]), "append")
        load(batch((2, TUESDAY)), table, "append")
        assert len(partitions.list_partitions(spark, table)) == 2

    def test_temporary_files_from_killed_job_are_not_committed(
        self, spark, database, batch
    ):
        table = database.table("rows")
        load(batch((1, MONDAY)), table)
        batch((99, MONDAY)).write.parquet(f"{table.location}/_temporary/0/task_made_up")
        load(batch((2, MONDAY)), table, "append")
        assert values(read_table(spark, table), "id") == [1, 2]

    def test_rejects_invalid_arguments_before_writing(self, database, batch):
        with pytest.raises(ValueError, match="write mode"):
            load(batch((1, MONDAY)), database.table("rows"), "apend")
        with pytest.raises(ValueError, match="region"):
            load(batch((1, MONDAY)), database.table("rows", partition_by=["region"]))
        assert not Path(database.location).exists()

    def test_rejects_overwrite_of_warehouse_root(self, spark, database, batch):
        load(batch((1, MONDAY)), database.table("rows"))
        with pytest.raises(ValueError, match="erase"):
            load(batch((2, MONDAY)), Table(database, "misplaced", database.warehouse))
        assert values(read_table(spark, database.table("rows")), "id") == [1]

    def test_unavailable_format_fails_without_fallback(self, spark, database, batch):
        table = database.table("rows", format="delta")
        with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND"):
            load(batch((1, MONDAY)), table)
        assert not catalog.table_exists(spark, table)

    def test_skewed_partition_is_split_across_tasks(self, spark, configure, database):
        configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
        df = spark.range(90_000, numPartitions=8).selectExpr(
            "id", "if(id % 900 = 0, 1, 0) AS part"
        )
        table = database.table("rows", partition_by=["part"])
        load(df, table)
        assert len(list_data_files(f"{table.location}/part=0")) > 3
        assert len(list_data_files(f"{table.location}/part=1")) == 1


class TestCatalog:
    def test_metadata_separates_columns_from_table_details(self, spark, database):
        table = database.table(
            "rows", comment="It's a \\ test", properties={"feed": "a'b"}
        )
        for _ in range(2):
            load(create_local_df(spark, [("x",)], "type string"), table)
        catalog.refresh_statistics(spark, table)
        assert set(to_multiset(catalog.table_metadata(spark, table))) == {
            ("column", "type", "string"),
            ("detail", "type", "external"),
            ("detail", "format", "parquet"),
            ("detail", "comment", "It's a \\ test"),
            ("property", "feed", "a'b"),
            ("statistic", "rows", "1"),
        }

    def test_drop_deletes_files_only_for_managed_tables(self, spark, table, batch):
        load(batch((1, MONDAY)), table)
        assert catalog.list_tables(spark, table.database) == ["rows"]
        assert catalog.drop_table(spark, table)
        assert bool(list_data_files(table.database.location)) == bool(table.location)
        assert not catalog.drop_table(spark, table)
        with pytest.raises(AnalysisException):
            catalog.drop_table(spark, table, missing_ok=False)

    def test_recovers_externally_written_partitions(
        self, spark, database, tmp_path, batch
    ):
        table = Table(
            database, "rows", str(tmp_path / "some where"), partition_by=["day"]
        )
        catalog.declare_table(spark, table, {"id": "bigint", "day": "date"})
        batch((1, MONDAY), (2, None)).write.parquet(table.location, "append", "day")
        assert partitions.list_partitions(spark, table) == []
        catalog.recover_partitions(spark, table)
        assert partitions.list_partitions(spark, table) == [
            {"day": "2026-02-02"},
            {"day": None},
        ]
        assert values(read_table(spark, table), "id") == [1, 2]

    def test_list_tables_is_empty_for_missing_database(self, spark, database):
        assert catalog.list_tables(spark, database) == []


class TestPartitions:
    @pytest.mark.parametrize("session_mode", ["static", "dynamic"])
    def test_truncate_preserves_definition(
        self, spark, configure, table, batch, session_mode
    ):
        configure("spark.sql.sources.partitionOverwriteMode", session_mode)
        load(batch((1, MONDAY), (2, None)), table)
        partitions.truncate_table(spark, table)
        assert read_table(spark, table).count() == 0
        load(batch((3, MONDAY)), table, "append")
        assert to_multiset(read_table(spark, table)) == to_multiset([(3, MONDAY)])

    def test_replace_leaves_other_partitions_untouched(self, spark, daily, batch):
        partitions.replace_partitions(batch((1, MONDAY), (2, TUESDAY)), daily)
        monday_dir = Path(daily.database.location, "rows", "day=2026-02-02")
        files_before = list_data_files(monday_dir)
        for _ in range(2):
            partitions.replace_partitions(
                batch((3, TUESDAY), (4, None)).select("day", "id"), daily
            )
        assert values(read_table(spark, daily), "id") == [1, 3, 4]
        assert list_data_files(monday_dir) == files_before != {}

    def test_empty_replacement_permanently_clears_partition(self, spark, daily, batch):
        load(batch((1, MONDAY), (2, TUESDAY)), daily)
        partitions.replace_partition(batch(), daily, {"day": MONDAY})
        catalog.recover_partitions(spark, daily)
        assert values(read_table(spark, daily), "id") == [2]

    def test_registers_partition_locations_for_any_column_type(self, spark, database):
        table = database.table("rows", partition_by=["flag", "at", "note"])
        df = spark.range(4).selectExpr(
            "id",
            "id % 2 = 0 AS flag",
            "timestamp_millis(id * 100) AS at",
            "if(id < 3, 'a/b=c%', '') AS note",
        )
        for min_id in (3, 0, 0):
            partitions.replace_partitions(df.filter(f"id >= {min_id}"), table)
        assert values(read_table(spark, table), "id") == [0, 1, 2, 3]
        assert len(partitions.list_partitions(spark, table)) == 4

    def test_replace_rejects_schema_mismatch(self, spark, daily, batch):
        load(batch((1, MONDAY)), daily)
        with pytest.raises(ValueError, match="surplus"):
            partitions.replace_partitions(
                batch((2, MONDAY)).withColumn("surplus", F.lit(1)), daily
            )
        with pytest.raises(AnalysisException):
            partitions.replace_partitions(
                batch((2, MONDAY)).withColumn("id", F.lit("x")), daily
            )
        assert values(read_table(spark, daily), "id") == [1]

    def test_load_date_filter_prunes_partitions(self, spark, daily, batch):
        load(batch((1, MONDAY), (2, TUESDAY)), daily)
        filtered_df = partitions.filter_by_load_date(
            read_table(spark, daily), TUESDAY, "day"
        )
        assert values(filtered_df, "id") == [2]
        assert "PartitionFilters: [isnotnull(day" in physical_plan(filtered_df)

    def test_files_in_pruned_partitions_are_not_read(self, spark, daily, batch):
        load(batch((1, MONDAY), (2, TUESDAY), (3, None)), daily)
        for path in list_data_files(f"{daily.database.location}/rows/day={MONDAY}"):
            path.write_text("deliberately corrupted for the test")
        predicate = partitions.in_partitions([{"day": TUESDAY}, {"day": None}])
        assert values(read_table(spark, daily).filter(predicate), "id") == [2, 3]

    def test_filter_matches_only_requested_partitions(self, spark):
        df = create_local_df(
            spark, [(a, b) for a in (1, 2, None) for b in (1, 2, None)], "a int, b int"
        )
        existing = [(1, 1), (1, None), (None, 2)]
        missing = [(a, 1) for a in range(3, 3000)]
        predicate = partitions.in_partitions(
            {"a": a, "b": b} for a, b in existing + missing
        )
        assert to_multiset(df.filter(predicate)) == to_multiset(existing)


class TestMerge:
    newest = staticmethod(partial(greatest_per_key, keys=["id"], order=["version"]))

    @pytest.fixture
    def versions(self, spark):
        def make_versions_df(*rows):
            return create_local_df(spark, rows, "id int, version int").withColumn(
                "part", F.expr("id % 2")
            )

        return make_versions_df

    def test_rewrites_only_partitions_containing_batch_keys(
        self, spark, database, versions
    ):
        table = database.table("rows", partition_by=["part"])
        merge_into(versions((1, 1), (2, 1), (4, 5), (6, 1)), table, "id", self.newest)
        files_before = list_data_files(f"{table.location}/part=1")
        merge_into(versions((2, 2), (2, 3), (4, 1), (8, 1)), table, "id", self.newest)
        merge_into(versions(), table, "id", self.newest)
        assert dict(read_table(spark, table).drop("part").collect()) == {
            1: 1,
            2: 3,
            4: 5,
            6: 1,
            8: 1,
        }
        assert list_data_files(f"{table.location}/part=1") == files_before

    def test_write_failure_leaves_table_unchanged(self, spark, database, versions):
        table = database.table("rows", partition_by=["part"])
        merge_into(versions((1, 1), (2, 1)), table, "id", self.newest)
        transforms = iter([self.newest, failing])
        with pytest.raises(Exception, match="made up"):
            merge_into(versions((1, 2)), table, "id", lambda df: next(transforms)(df))
        assert dict(read_table(spark, table).drop("part").collect()) == {1: 1, 2: 1}

    @pytest.mark.parametrize("stop", [OSError, KeyboardInterrupt])
    def test_recovers_from_interrupted_swap(
        self, spark, monkeypatch, database, versions, stop
    ):
        table = database.table("rows", partition_by=["part"])
        merge_into(versions((1, 1), (3, 1)), table, "id", self.newest)
        with stopping_in_the_swap(monkeypatch, table, stop):
            merge_into(versions((1, 2)), table, "id", self.newest)
        if stop is OSError:
            assert dict(read_table(spark, table).drop("part").collect()) == {1: 1, 3: 1}
        merge_into(versions((1, 2)), table, "id", self.newest)
        assert dict(read_table(spark, table).drop("part").collect()) == {1: 2, 3: 1}

    def test_noop_merge_does_not_rewrite_files(self, database, versions):
        table = database.table("rows", partition_by=["part"])
        merge_into(versions((1, 2), (2, 2)), table, "id", self.newest)
        files_before = list_data_files(table.location)
        merge_into(versions((1, 2), (2, 1)), table, "id", self.newest)
        assert list_data_files(table.location) == files_before

    def test_lazy_merge_defers_rewrite_until_threshold(self, spark, database, versions):
        table = database.table("rows", partition_by=["part"])
        merge_lazily(
            versions(*((key, 1) for key in range(30_000))), table, "id", self.newest
        )
        files_before = list_data_files(table.location)

        def summarize(df):
            return dict(df.filter("version > 1").drop("part").collect()), df.count()

        merge_lazily(versions((1, 2), (29_998, 2), (5, 0)), table, "id", self.newest)
        assert list_data_files(table.location) == files_before
        assert summarize(read_merged_rows(spark, table, "id", self.newest)) == (
            {1: 2, 29_998: 2},
            30_000,
        )
        merge_lazily(versions((1, 3)), table, "id", self.newest, fold_share=0)
        assert summarize(read_table(spark, table)) == ({1: 3, 29_998: 2}, 30_000)
        assert read_table(spark, table.sibling("_pending")).count() == 0

    def test_append_unseen_skips_only_exact_duplicates(self, spark, database):
        noon = datetime(2026, 2, 2, 12)
        rows = [("a", None, noon, 1), (None, "a", noon, 1), ("a", "", noon, None)]
        later_row = ("a", None, noon.replace(microsecond=1), 1)
        table = database.table("rows", partition_by=["part"])
        for batch_rows in (rows * 2, [*rows, later_row], []):
            schema = "x string, y string, at timestamp_ntz, part int"
            append_unseen(
                create_local_df(spark, batch_rows, schema), table, narrow_by="x"
            )
        assert to_multiset(read_table(spark, table).drop("row_digest")) == to_multiset(
            [*rows, later_row]
        )


class TestErasure:
    def test_erases_keys_from_all_files_and_skips_unaffected_partitions(
        self, spark, daily, batch
    ):
        load(
            batch(
                (1, MONDAY), (1, MONDAY), (None, MONDAY), (1, TUESDAY), (2, WEDNESDAY)
            ),
            daily,
        )
        files_before = list_data_files(f"{daily.folder}/day={WEDNESDAY}")
        keys_df = batch((1, None), (None, None)).select("id")
        assert dict(erase_keys(keys_df, daily).collect()) == {
            MONDAY: 2,
            TUESDAY: 1,
            WEDNESDAY: 0,
        }
        on_disk_df = spark.read.parquet(
            *map(str, list_data_files(daily.database.location))
        )
        assert to_multiset(on_disk_df.select("id")) == to_multiset([(None,), (2,)])
        assert list_data_files(f"{daily.folder}/day={WEDNESDAY}") == files_before
        assert set(values(erase_keys(keys_df, daily), "rows_erased")) == {0}

    def test_retry_after_interruption_preserves_other_keys(
        self, spark, monkeypatch, table, batch
    ):
        load(batch((1, MONDAY), (2, MONDAY)), table)
        with stopping_in_the_swap(monkeypatch, table, KeyboardInterrupt):
            erase_keys(spark.range(2), table)
        erase_keys(spark.range(2), table)
        assert values(read_table(spark, table), "id") == [2]


def test_migration_is_idempotent_and_rejects_implicit_column_drops(spark, daily):
    load(
        create_local_df(spark, [(" 7", MONDAY), ("?", TUESDAY)], "id string, day date"),
        daily,
    )
    with pytest.raises(ValueError, match="drop"):
        migrate(spark, daily, {"other": "int", "day": "date"})
    target_schema = {"id": "BIGINT", "note": "string", "day": "date"}
    assert migrate(spark, daily, target_schema) == [
        ("id", "string", "bigint"),
        ("note", None, "string"),
    ]
    assert to_multiset(read_table(spark, daily)) == to_multiset(
        [(7, None, MONDAY), (None, None, TUESDAY)]
    )
    migrated_files = list_data_files(daily.folder)
    assert (
        migrate(spark, daily, target_schema) == []
        and list_data_files(daily.folder) == migrated_files
    )


class TestCompaction:
    @pytest.fixture
    def rows(self, spark):
        day_col = F.get(F.lit([MONDAY, TUESDAY, None]), (F.col("id") % 3).cast("int"))
        return spark.range(6000, numPartitions=6).select(
            F.xxhash64("id").alias("id"), day_col.alias("day")
        )

    def file_counts(self, spark, table):
        return values(compaction.get_partition_sizes(spark, table), "file_count")

    def test_compacts_each_small_partition_to_one_file(self, spark, table, rows):
        load(rows, table, clustered=True)
        sizes_before_df = compaction.compact(spark, table)
        assert set(values(sizes_before_df, "file_count")) == {6}
        assert set(self.file_counts(spark, table)) == {1}
        assert to_multiset(read_table(spark, table)) == to_multiset(rows)
        assert [path.name for path in Path(table.database.location).iterdir()] == [
            "rows"
        ]

    def test_splits_large_partitions_and_skips_compacted_ones(
        self, spark, daily, rows, batch
    ):
        load(rows, daily, clustered=True)
        load(batch((1, WEDNESDAY)), daily, "append")
        wednesday_dir = Path(daily.database.location, "rows", "day=2026-02-04")
        files_before = list_data_files(wednesday_dir)
        max_partition_bytes = max(
            values(compaction.get_partition_sizes(spark, daily), "size_bytes")
        )
        compaction.compact(spark, daily, file_bytes=int(0.6 * max_partition_bytes))
        assert self.file_counts(spark, daily) == [1, 2, 2, 2]
        assert list_data_files(wednesday_dir) == files_before

    @pytest.mark.parametrize("lost_files", [1, 100])
    def test_recovers_from_interrupted_swap(
        self, spark, monkeypatch, table, rows, lost_files
    ):
        load(rows, table, clustered=True)
        with stopping_in_the_swap(monkeypatch, table, KeyboardInterrupt, lost_files):
            compaction.compact(spark, table)
        compaction.compact(spark, table)
        assert to_multiset(read_table(spark, table)) == to_multiset(rows)
        assert set(self.file_counts(spark, table)) == {1}

        partitions.truncate_table(spark, table)
        compaction.compact(spark, table)
        assert read_table(spark, table).count() == 0
        assert len(list(Path(table.database.location).glob("_rewriting_*"))) == 1

    def test_rejects_rewrite_that_would_duplicate_partitions(
        self, spark, database, rows
    ):
        table = database.table("rows")
        rows.withColumn("month", F.lit("02")).write.parquet(
            table.location, partitionBy="month"
        )
        with pytest.raises(ValueError, match="02"):
            compaction.compact(spark, table)
        assert read_table(spark, table).count() == rows.count()

    def test_preserves_format_and_metadata(self, spark, database, rows):
        table = database.table("rows", format="orc")
        load(rows, replace(table, comment="Rows", properties={"feed": "x"}))
        metadata_before = to_multiset(catalog.table_metadata(spark, table))
        compaction.compact(spark, table)
        assert self.file_counts(spark, table) == [1]
        assert to_multiset(catalog.table_metadata(spark, table)) == metadata_before
