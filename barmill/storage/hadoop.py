"""Access small files using Spark's Hadoop connectors and credentials."""

from __future__ import annotations

import io
from contextlib import closing

from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql import SparkSession


class HadoopFiles:
    """Adapt any Hadoop file system to the subset of Arrow's file system API used by ``Folder``."""

    def __init__(self, spark: SparkSession, uri: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(uri).getFileSystem(spark._jsc.hadoopConfiguration())

    def get_file_info(
        self, path_or_selector: str | FileSelector
    ) -> FileInfo | list[FileInfo]:
        if isinstance(path_or_selector, FileSelector):
            folder = self._path(path_or_selector.base_dir)
            statuses = (
                self._files.listStatus(folder) if self._files.exists(folder) else []
            )
            return [_to_file_info(status) for status in statuses]
        if not self._files.exists(self._path(path_or_selector)):
            return FileInfo(path_or_selector, FileType.NotFound)
        return _to_file_info(self._files.getFileStatus(self._path(path_or_selector)))

    def create_dir(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def open_input_file(self, path: str) -> io.BytesIO:
        with closing(self._files.open(self._path(path))) as source:
            return io.BytesIO(source.readAllBytes())

    def open_output_stream(self, path: str, compression: None):
        return closing(self._files.create(self._path(path)))

    def move(self, source: str, target: str) -> None:
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def delete_file(self, path: str) -> None:
        self._files.delete(self._path(path), False)

    def delete_dir(self, path: str) -> None:
        self._files.delete(self._path(path), True)


def _to_file_info(status) -> FileInfo:
    file_type = FileType.Directory if status.isDirectory() else FileType.File
    return FileInfo(status.getPath().getName(), file_type)
