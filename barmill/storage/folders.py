"""File system abstraction for listing, reading and writing files by literal name."""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession

from barmill.storage.hadoop import HadoopFiles

_URI = re.compile(r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<host>[^/]*))?(?P<path>/.*)?")
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Folder:
    """A folder accessible from Spark via ``uri`` and from Python via these methods.

    Spark's file sources skip empty files and names starting with ``_`` or ``.``, and interpret
    brackets as glob patterns. This class treats all names literally.
    """

    def __init__(self, uri: str, filesystem: fs.FileSystem | HadoopFiles, path: str):
        self.uri = uri
        self._filesystem = filesystem
        self._path = path

    @classmethod
    def at(cls, spark: SparkSession, location: Location) -> Folder:
        """Resolve a URI or path. Paths without a scheme use Spark's default file system."""
        if isinstance(location, Folder):
            return location
        uri = os.fspath(location)
        if not _URI.fullmatch(uri):
            default_fs = _URI.fullmatch(spark.sql("SET fs.defaultFS").first().value)
            uri = f"{default_fs['scheme']}://{default_fs['host'] or ''}{os.path.abspath(uri)}"
        scheme, _, path = _URI.fullmatch(uri).groups("")
        filesystem = (
            fs.LocalFileSystem() if scheme == "file" else HadoopFiles(spark, uri)
        )
        return cls(uri.rstrip("/"), filesystem, path.rstrip("/"))

    def for_executors(self) -> Folder:
        """Return this folder backed by an Arrow file system, since Python workers have no JVM."""
        scheme, host, path = _URI.fullmatch(self.uri).groups("")
        filesystem, root = fs.FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/"
        )
        return Folder(self.uri, filesystem, root.rstrip("/") + path)

    def __truediv__(self, name: str) -> Folder:
        return Folder(f"{self.uri}/{name}", self._filesystem, f"{self._path}/{name}")

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        return posixpath.basename(self._path)

    def create(self) -> None:
        self._filesystem.create_dir(self._path)

    def exists(self) -> bool:
        return self._filesystem.get_file_info(self._path).type == fs.FileType.Directory

    def has_file(self, name: str) -> bool:
        return self._filesystem.get_file_info(f"{self._path}/{name}").is_file

    def files(self) -> list[fs.FileInfo]:
        """List files non-recursively. Return an empty list if the folder does not exist."""
        return [entry for entry in self._entries() if entry.is_file]

    def subfolders(self) -> list[str]:
        return [
            entry.base_name
            for entry in self._entries()
            if entry.type == fs.FileType.Directory
        ]

    def open(self, name: str):
        """Open a file for random-access reads."""
        return self._filesystem.open_input_file(f"{self._path}/{name}")

    def read(self, name: str) -> bytes:
        with self.open(name) as source:
            return source.read()

    def write(self, name: str, content: bytes) -> None:
        """Write a file atomically, so a failed task cannot leave it partially written."""
        with self.draft([content]) as temp_name:
            self.publish(temp_name, name)

    def write_new(self, name: str, content: bytes) -> None:
        """Like :meth:`write`, but fail if the file exists, so only the first writer succeeds.

        This requires a file system with hard links or a non-overwriting rename, such as HDFS.
        """
        if self.has_file(name):
            raise FileExistsError(f"{self}/{name}")
        with self.draft([content]) as temp_name:
            if isinstance(self._filesystem, fs.LocalFileSystem):
                os.link(f"{self._path}/{temp_name}", f"{self._path}/{name}")
            else:
                self.publish(temp_name, name)

    @contextmanager
    def draft(self, chunks: Iterable[bytes]) -> Iterator[str]:
        """Write a hidden temporary file and yield its name. Delete it on exit unless published."""
        name = f".{uuid.uuid4().hex}.partial"
        path = f"{self._path}/{name}"
        self.create()
        try:
            with self._filesystem.open_output_stream(path, compression=None) as sink:
                for chunk in chunks:
                    sink.write(chunk)
            yield name
        finally:
            if self.has_file(name):
                self._filesystem.delete_file(path)

    def publish(self, temp_name: str, name: str) -> None:
        target = f"{self._path}/{name}"
        self._filesystem.create_dir(posixpath.dirname(target))
        self._filesystem.move(f"{self._path}/{temp_name}", target)

    def new_subfolder(self, prefix: str = "") -> OwnFolder:
        """Return a uniquely named subfolder."""
        child = self / f"{prefix}{uuid.uuid4().hex}"
        return OwnFolder(child.uri, child._filesystem, child._path)

    def _entries(self) -> list[fs.FileInfo]:
        return self._filesystem.get_file_info(
            fs.FileSelector(self._path, allow_not_found=True)
        )


class OwnFolder(Folder):
    """A folder generated and owned by this process. Only owned folders can be deleted."""

    def remove(self) -> None:
        if self.exists():
            self._filesystem.delete_dir(self._path)


Location = str | os.PathLike | Folder
