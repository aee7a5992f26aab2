"""I/O for individually named files on shared storage, which Spark's own writers can't produce.

Works on both the driver and executors, with any file system that pyarrow supports (mounted, HDFS, S3, GCS, Azure).
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import SparkSession

_ATOMIC_RENAME_FILE_SYSTEMS = ("local", "hdfs")


@dataclass(frozen=True)
class Folder:
    """A directory identified by a URI that Spark and pyarrow resolve to the same location."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Folder:
        """Resolve ``path`` as Spark does, using the cluster's default file system if it has no scheme."""
        path = str(path).rstrip("/")
        if path.startswith("file:"):
            return cls("file:///" + path.removeprefix("file:").lstrip("/"))
        if "://" in path:
            return cls(path)
        default_fs = spark.sql("SET fs.defaultFS").first()["value"]
        if default_fs.startswith("file:"):
            return cls("file://" + os.path.abspath(path))
        if not path.startswith("/"):
            raise ValueError(f"a path on {default_fs} must be absolute: {path}")
        return cls(default_fs.rstrip("/") + path)

    def __truediv__(self, name: str) -> Folder:
        return Folder(f"{self.uri}/{name}")

    @cached_property
    def _location(self) -> tuple[fs.FileSystem, str]:
        scheme, path = self.uri.split("://", 1)
        return fs.FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}://{quote(path, safe='/:@')}"
        )

    def entries(self) -> list[fs.FileInfo]:
        """List files and subdirectories non-recursively. Return an empty list if the directory doesn't exist."""
        filesystem, root = self._location
        return filesystem.get_file_info(fs.FileSelector(root, allow_not_found=True))

    def partitions(self, column: str) -> list[str]:
        """Return the partition values of the immediate ``<column>=<value>`` subdirectories."""
        name_parts = (
            entry.base_name.partition("=")
            for entry in self.entries()
            if not entry.is_file
        )
        return [value for name, _, value in name_parts if name == column]

    def partition_numbers(self, column: str) -> list[int]:
        return list(map(int, self.partitions(column)))

    def exists(self) -> bool:
        filesystem, root = self._location
        return filesystem.get_file_info(root).type == fs.FileType.Directory

    def create(self) -> None:
        filesystem, root = self._location
        filesystem.create_dir(root)

    def open(self, name: str) -> pa.NativeFile:
        """Open a seekable stream for a file that may be too large to read into memory."""
        filesystem, root = self._location
        return filesystem.open_input_file(f"{root}/{name}")

    def read(self, name: str) -> bytes | None:
        """Return a file's content, or None if it doesn't exist."""
        filesystem, root = self._location
        try:
            with filesystem.open_input_stream(
                f"{root}/{name}", compression=None
            ) as stream:
                return stream.read()
        except FileNotFoundError:
            return None

    def write(self, name: str, content: bytes) -> None:
        """Write a file atomically, so that task failures and retries are safe."""
        filesystem, root = self._location
        target_path = f"{root}/{name}"
        # Object stores make a file visible on close. On other file systems, write a hidden temp file and rename it.
        temp_path = (
            f"{root}/.{uuid.uuid4().hex}.tmp"
            if filesystem.type_name in _ATOMIC_RENAME_FILE_SYSTEMS
            else None
        )
        if temp_path:
            self.create()
        with filesystem.open_output_stream(
            temp_path or target_path, compression=None
        ) as stream:
            stream.write(content)
        if temp_path:
            filesystem.move(temp_path, target_path)

    def remove(self, name: str) -> None:
        """Delete a file. Intended for rolling back a write that the caller just made."""
        filesystem, root = self._location
        filesystem.delete_file(f"{root}/{name}")

    def read_json(self, name: str) -> dict | None:
        content = self.read(name)
        return None if content is None else json.loads(content)

    def write_json(self, name: str, document: dict) -> None:
        self.write(name, json.dumps(document).encode())

    def read_parquet(self, names: Sequence[str] = ()) -> pa.Table:
        """Read the named Parquet files into one Arrow table. Defaults to all those directly in this directory."""
        names = names or [
            entry.base_name for entry in self.entries() if entry.extension == "parquet"
        ]
        return pa.concat_tables(
            pq.ParquetFile(pa.BufferReader(self.read(name))).read() for name in names
        )

    def write_parquet(self, name: str, table: pa.Table) -> None:
        buffer = pa.BufferOutputStream()
        pq.write_table(table, buffer)
        self.write(name, buffer.getvalue().to_pybytes())
