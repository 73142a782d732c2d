"""Tests for intermediate storage locations and cleanup."""

from __future__ import annotations

from unittest.mock import Mock, patch

import pytest

from barmill.schemas import RAW_BY_DAY
from barmill.storage import Folder, Scratch, work_folder
from barmill.tables import Warehouse
from tests.support import assert_rows_equal, at, make_df


def mock_cluster_session(spark, checkpoint_dir):
    """Wrap the SparkSession in a mock that reports a YARN master."""
    return Mock(
        wraps=spark,
        conf={"spark.checkpoint.dir": checkpoint_dir},
        sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None),
    )


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_spark_and_python_resolve_same_path(spark, tmp_path, prefix):
    folder = Folder.at(spark, f"{prefix}{tmp_path}/a b%20é/")
    spark.range(3).write.parquet((folder / "table").uri)
    assert folder.subfolders() == ["table"]
    assert (tmp_path / "a b%20é" / "table").is_dir()


def test_tables_and_scratch_support_hadoop_only_filesystem(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.test.link./shared"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    input_df = make_df(spark, [(1, "A", at(0), at(0), *[1.0] * 5)], RAW_BY_DAY.schema)

    with Scratch(mock_cluster_session(spark, "viewfs://test/shared")) as scratch:
        for _ in range(2):
            table = Warehouse(spark, "viewfs://test/shared/warehouse").table(
                "raw", RAW_BY_DAY
            )
            table.append(scratch.save(input_df))

    with_date_df = input_df.selectExpr("*", "date(datetime)")
    assert_rows_equal(table.read(), with_date_df.union(with_date_df))
    assert [path.name for path in tmp_path.iterdir()] == ["warehouse"]


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark, tmp_path):
    (tmp_path / "another job").mkdir()
    with Scratch(mock_cluster_session(spark, tmp_path.as_uri())) as scratch:
        saved_df = scratch.save(spark.range(3))
        assert all(str(tmp_path) in uri for uri in saved_df.inputFiles())
    assert [path.name for path in tmp_path.iterdir()] == ["another job"]


def test_local_session_removes_temp_dir_at_exit(spark, tmp_path):
    local_session = mock_cluster_session(spark, None)
    local_session.sparkContext.master = "local[2]"
    with patch("tempfile.tempdir", str(tmp_path)), patch(
        "atexit.register"
    ) as mock_register:
        work_folder(local_session, "work").write("note", b"")
    (cleanup, temp_dir), kwargs = mock_register.call_args
    assert [str(path) for path in tmp_path.iterdir()] == [temp_dir]
    cleanup(temp_dir, **kwargs)
    assert not list(tmp_path.iterdir())
