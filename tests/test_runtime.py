"""Test scratch directories, storage checks and concurrent jobs."""

from types import SimpleNamespace

import pytest

from lakeload import Database
from lakeload.runtime import storage
from lakeload.runtime.scratch import ScratchDir, get_checkpoint_dir
from lakeload.runtime.threads import run_concurrently
from tests.support import write_files


def make_fake_cluster_session(conf):
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=sc)


def test_cluster_requires_configured_checkpoint_dir():
    configured_session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///work"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///work"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_cluster_session({}))


def test_scratch_cleanup_removes_only_its_own_directory(spark, tmp_path):
    write_files(tmp_path, {"precious": "data"})
    with pytest.raises(KeyError), ScratchDir(spark, str(tmp_path)) as scratch:
        assert scratch.store(spark.range(3)).count() == 3
        raise KeyError
    assert [path.name for path in tmp_path.iterdir()] == ["precious"]


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    write_files(tmp_path, {"table/file": "old"})
    with pytest.raises(OSError), ScratchDir(spark, str(tmp_path)) as scratch:
        write_files(scratch.folder, {"file": "new"})
        scratch.publish(str(tmp_path / "table"))
    assert (tmp_path / "table" / "file").read_text() == "old"


@pytest.mark.parametrize("name", ["", "..", "a/b", "/"])
def test_table_name_validation_rejects_path_traversal(name):
    with pytest.raises(ValueError, match="valid name"):
        Database("db", "warehouse").table(name)


def test_has_data_files_ignores_markers_and_temporary_files(spark, tmp_path):
    table_dir = write_files(
        tmp_path, {"_SUCCESS": "", "_temporary/part-0": "x", "day=1/.crc": "x"}
    )
    assert not storage.has_data_files(spark, table_dir)
    assert not storage.has_data_files(spark, f"{table_dir}/absent")
    assert storage.has_data_files(spark, write_files(tmp_path, {"day=1/part-0": "x"}))


def test_concurrent_jobs_inherit_caller_job_group(spark):
    sc = spark.sparkContext
    job_group_key = "spark.jobGroup.id"
    sc.setLocalProperty(job_group_key, "nightly")
    try:
        results = run_concurrently(
            spark, lambda: sc.getLocalProperty(job_group_key), lambda: 2
        )
    finally:
        sc.setLocalProperty(job_group_key, None)
    assert results == ["nightly", 2]
