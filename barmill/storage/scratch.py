"""Materialize intermediate results in the cluster's shared checkpoint directory."""

from __future__ import annotations

import atexit
import shutil
import tempfile

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from barmill.storage.folders import Folder, OwnFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """A new folder under ``spark.checkpoint.dir``, which outlives any executor.

    A local session without that setting gets a temporary folder, which goes when Python exits.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="barmill-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return Folder.at(spark, checkpoint_dir).new_subfolder(f"{prefix}-")


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that uses small pages and row groups if the rows contain file content.

    Spark reads thousands of rows from a row group at once, regardless of their uncompressed size.
    """
    if "content" not in df.columns:
        return df.write
    prefix = "parquet.page.size.row.check"
    options = {
        f"{prefix}.min": 1,
        f"{prefix}.max": 4,
        "parquet.block.row.count.limit": 64,
    }
    return df.write.options(**options)


class Scratch:
    """Store a job's intermediate results as Parquet in the shared checkpoint directory.

    A saved DataFrame is computed once, survives executor loss and has accurate size statistics for
    broadcast join planning. Files are deleted when the ``with`` block exits. Omit the ``with`` block
    to keep them when a lazily evaluated result still depends on them.
    """

    def __init__(self, spark: SparkSession):
        self._folder = work_folder(spark, "scratch")

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error: object) -> None:
        self._folder.remove()

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back, cleaning up its upstream shuffle files."""
        spark = df.sparkSession
        uri = self._folder.new_subfolder().uri
        previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            parquet_writer(df).parquet(uri, compression="zstd")
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        return spark.read.schema(df.schema).parquet(uri)
