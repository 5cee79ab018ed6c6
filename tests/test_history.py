"""Tests for versioned tables, checked against a pure-Python replay of the commit log."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from lakeload import Source, read
from lakeload.history import as_of, snapshots
from lakeload.history.replica import Replica, ReplicaMismatchError
from lakeload.history.versioned import Batch, VersionedTable
from lakeload.runtime.frames import create_local_df
from lakeload.schemas import COMMIT, to_ddl
from lakeload.tables import catalog
from tests.support import to_multiset, failing, list_data_files, physical_plan, values

START = datetime(2026, 2, 1)
COLUMNS = ["key", "value"]

# The log starts with an append and has version gaps, an unknown mode, a timestamp tie and an
# out-of-order timestamp. Versions 5 and 8 wrote no rows; 0, 4 and 12 never committed.
COMMITS = [
    (version, START + timedelta(hours=hours), mode)
    for version, hours, mode in [
        (1, 5, "append"),
        (2, 30, "Overwrite"),
        (3, 31, "overwrite"),
        (5, 31, "append"),
        (6, 120, "append"),
        (7, 100, "append"),
        (8, 130, "overwrite"),
        (9, 140, "append"),
        (10, 168, "overwrite"),
        (11, 170, "append"),
    ]
]
_random_choice = random.Random(0).choice
ROWS = [
    (version, _random_choice([1, 2, 3, None]), _random_choice(["a", "b", "", None]))
    for version in (0, 1, 2, 3, 4, 6, 7, 9, 10, 11, 12)
    for _ in range(6)
]


def expected_snapshot(version):
    """Return the stored rows that are visible as of the given version."""
    visible_rows = []
    for commit_version, _, mode in COMMITS:
        if commit_version <= version:
            visible_rows = [] if mode == "overwrite" else visible_rows
            visible_rows = visible_rows + [
                row for row in ROWS if row[0] == commit_version
            ]
    return visible_rows


def content(version):
    return to_multiset(row[1:] for row in expected_snapshot(version))


def version_at(timestamp):
    return max(
        (version for version, committed_at, _ in COMMITS if committed_at <= timestamp),
        default=None,
    )


@pytest.fixture
def rows(spark):
    return create_local_df(spark, ROWS, "load_version bigint, key bigint, value string")


@pytest.fixture
def commits(spark):
    return create_local_df(spark, COMMITS, to_ddl(COMMIT))


class TestSnapshots:
    def test_snapshot_matches_replay_at_every_version(self, rows, commits):
        for version in range(14):
            assert to_multiset(
                snapshots.snapshot(rows, commits, version)
            ) == to_multiset(expected_snapshot(version))
        assert to_multiset(snapshots.snapshot(rows, commits)) == to_multiset(
            expected_snapshot(11)
        )
        assert snapshots.snapshot(rows, commits.limit(0)).count() == 0

    @pytest.mark.parametrize("hours", [0, 5, 31, 110, 500])
    def test_time_travel_selects_highest_version_as_of_timestamp(
        self, rows, commits, hours
    ):
        timestamp = START + timedelta(hours=hours)
        snapshot_df = snapshots.snapshot_at_time(rows, commits, timestamp)
        assert to_multiset(snapshot_df) == to_multiset(
            expected_snapshot(version_at(timestamp) or 0)
        )

    def test_version_filter_is_pushed_down_to_scan(
        self, spark, tmp_path, rows, commits
    ):
        rows.write.parquet(str(tmp_path / "rows"))
        plan = physical_plan(
            snapshots.snapshot(spark.read.parquet(str(tmp_path / "rows")), commits, 7)
        )
        assert (
            "GreaterThanOrEqual(load_version,3), LessThanOrEqual(load_version,7)"
            in plan
        )

    @pytest.mark.parametrize("limit", [0, 1000])
    def test_broadcasts_commit_log_only_within_row_limit(
        self, configure, monkeypatch, rows, commits, limit
    ):
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
        monkeypatch.setattr(snapshots, "BROADCAST_LOG_ROWS", limit)
        snapshot_df = snapshots.snapshot(rows, commits, 7)
        assert ("BroadcastHashJoin" in physical_plan(snapshot_df)) == bool(limit)
        assert to_multiset(snapshot_df) == to_multiset(expected_snapshot(7))

    def test_load_history_row_counts_reconcile(self, rows, commits):
        row_count = 0
        for load in sorted(snapshots.build_load_history(rows, commits).collect()):
            assert load.snapshot_rows == len(expected_snapshot(load.load_version))
            assert (
                load.snapshot_rows == row_count - load.rows_removed + load.rows_written
            )
            row_count = load.snapshot_rows
        assert row_count == len(expected_snapshot(11))

    @pytest.mark.parametrize(
        ("old", "new"), [(0, 2), (3, 7), (7, 3), (2, 11), (7, 8), (6, 6)]
    )
    def test_diff_returns_net_inserts_and_deletes(self, rows, commits, old, new):
        changes = snapshots.diff_snapshots(rows, commits, old, new, COLUMNS).collect()
        assert to_multiset(row[1:] for row in changes if row[0] == "insert") == content(
            new
        ) - content(old)
        assert to_multiset(row[1:] for row in changes if row[0] == "delete") == content(
            old
        ) - content(new)


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_as_of_join_uses_snapshot_at_event_time(
    spark, monkeypatch, rows, commits, broadcast_limit
):
    monkeypatch.setattr(snapshots, "BROADCAST_LOG_ROWS", broadcast_limit)
    timestamps = [
        None,
        *(START + timedelta(hours=hours) for hours in (-50, 5, 31, 99, 125, 135, 900)),
    ]
    events = [
        (key, timestamp) for key in (1, 1, 2, 3, 4, None) for timestamp in timestamps
    ]

    def get_expected_row(key, timestamp):
        version = timestamp and version_at(timestamp)
        matches = [
            row
            for row in expected_snapshot(version or 0)
            if key is not None and row[1] == key
        ]
        latest_row = max(
            matches,
            key=lambda row: (row[0], row[2] is not None, row[2] or ""),
            default=[None] * 3,
        )
        return key, timestamp, version, latest_row[0], latest_row[2]

    events_df = create_local_df(spark, events, "key bigint, at timestamp_ntz")
    joined_df = as_of.join_as_of(events_df, "at", rows, commits, "key", ["value"])
    assert to_multiset(joined_df) == to_multiset(
        get_expected_row(*event) for event in events
    )


class TestVersionedTable:
    @pytest.fixture(params=["external", "managed"])
    def table(self, request, database):
        return (
            database.table if request.param == "external" else database.managed_table
        )("items")

    def test_uncommitted_load_is_not_visible_and_retry_is_idempotent(
        self, spark, monkeypatch, table
    ):
        batches = [
            Batch("a", spark.range(2), "overwrite"),
            Batch("b", spark.range(2, 4), "append"),
        ]
        versioned_table = VersionedTable(spark, table)
        versioned_table.load_batches(batches[:1])
        with pytest.raises(Exception, match="made up"):
            versioned_table.load(failing(spark.range(5)), "overwrite")
        monkeypatch.setattr(versioned_table, "commit", lambda *_: None)
        versioned_table.load_batches(batches)
        assert values(versioned_table.snapshot(), "id") == [0, 1]

        reopened_table = VersionedTable(spark, table)
        assert (
            reopened_table.load_batches(batches),
            reopened_table.load_batches(batches),
        ) == ([1], [])
        assert values(reopened_table.snapshot(), "id") == [0, 1, 2, 3]
        assert values(reopened_table.snapshot(0), "id") == [0, 1]

    def test_empty_load_does_not_expose_uncommitted_rows(
        self, spark, table, rows, commits
    ):
        versioned_table = VersionedTable(spark, table)
        versioned_table.adopt(rows, commits)
        assert versioned_table.load(rows.limit(0), "append") == 12
        assert to_multiset(versioned_table.snapshot().select(COLUMNS)) == content(11)

    def test_restore_commits_old_snapshot_as_new_version(
        self, spark, table, rows, commits
    ):
        versioned_table = VersionedTable(spark, table)
        versioned_table.adopt(rows, commits)
        assert versioned_table.restore(7) == 13
        assert to_multiset(versioned_table.snapshot().select(COLUMNS)) == content(7)
        assert to_multiset(versioned_table.snapshot(11).select(COLUMNS)) == content(11)

    def test_expire_deletes_only_data_unreferenced_by_retained_snapshots(
        self, spark, table, rows, commits
    ):
        versioned_table = VersionedTable(spark, table)
        versioned_table.adopt(rows, commits)
        statuses = dict(
            versioned_table.expire(timedelta(hours=50)).drop("row_count").collect()
        )
        assert statuses == {
            **dict.fromkeys([0, 4], "abandoned"),
            **dict.fromkeys([1, 2, 7], "expired"),
            **dict.fromkeys([3, 5, 6, 8, 9, 10, 11], "kept"),
            12: "pending",
        }
        partitions = {
            path.parent.name
            for path in list_data_files(f"{table.database.location}/items")
        }
        assert partitions == {
            f"load_version={version}" for version in (3, 6, 9, 10, 11, 12)
        }
        for version in (6, 9, 11):
            assert to_multiset(
                versioned_table.snapshot(version).select(COLUMNS)
            ) == content(version)

    def test_snapshot_and_restore_reject_expired_version(
        self, spark, table, rows, commits
    ):
        versioned_table = VersionedTable(spark, table)
        versioned_table.adopt(rows, commits)
        versioned_table.expire(timedelta(hours=50))
        for operation in (
            versioned_table.snapshot,
            VersionedTable(spark, table).restore,
        ):
            with pytest.raises(ValueError, match="expired"):
                operation(7)

    def test_time_travel_handles_any_time_zone(self, spark, database):
        versioned_table = VersionedTable(spark, database.table("items"))
        versioned_table.load(spark.range(2), "overwrite")
        between_commits = datetime.now(timezone(timedelta(hours=9)))
        versioned_table.load(spark.range(3), "append")
        assert versioned_table.snapshot_at_time(datetime.min).count() == 0
        assert versioned_table.snapshot_at_time(between_commits).count() == 2
        assert values(versioned_table.history(), "snapshot_rows") == [2, 5]

    def test_table_is_accessible_by_path_without_catalog_entry(
        self, spark, database, rows, commits
    ):
        table = database.table("items")
        VersionedTable(spark, table).adopt(rows, commits)
        for name in catalog.list_tables(spark, database):
            catalog.drop_table(spark, database.table(name))
        assert to_multiset(
            read(spark, Source("items", "versioned", table.location))
        ) == content(11)
        assert VersionedTable(spark, table).load(rows.limit(1), "append") == 12


class TestReplica:
    def test_sync_applies_net_changes_up_to_target_version(
        self, spark, database, rows, commits
    ):
        for target_version in (0, 2, 3, 7, 7, 8, None):
            replica = Replica(spark, database.table("copy"), COLUMNS)
            replica.sync(rows, commits, target_version)
            if target_version != 0:
                assert to_multiset(replica.read()) == content(target_version or 11)
        replica.verify(rows, commits)

        run_by_version = {1: 1, 2: 1, 3: 2, 5: 3, 6: 3, 7: 3, 8: 4, 9: 5, 10: 5, 11: 5}
        assert to_multiset(replica.report(commits)) == to_multiset(
            (
                version,
                (content(version) - content(version - 1)).total(),
                (content(version - 1) - content(version)).total(),
                run,
                content(version).total(),
            )
            for version, run in run_by_version.items()
        )

    def test_verify_raises_on_replica_mismatch(self, spark, database, rows, commits):
        replica = Replica(spark, database.table("copy"), COLUMNS)
        replica.sync(rows, commits)
        with pytest.raises(ReplicaMismatchError):
            replica.verify(rows.filter("load_version != 11"), commits)
