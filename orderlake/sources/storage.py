"""File utilities built on the Hadoop FileSystem API, so they work on any file system that Spark supports.

These are only for metadata such as marker files and run records. Table data is always read and written by Spark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from orderlake.session import session_defaults

# Fail on corrupt or missing files regardless of session config, rather than return incomplete or incorrect data.
STRICT_READ_OPTIONS = {
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
    "parquet.page.verify-checksum.enabled": "true",
}

# By default a stream ignores a file that is over a week older than the newest one, such as a restored copy.
STRICT_STREAM_OPTIONS = {**STRICT_READ_OPTIONS, "maxFileAge": "36500d"}

# These columns have high cardinality, so dictionary encoding would cost time and save little space.
_PLAIN_ENCODED_COLUMNS = (
    "order_id",
    "customer_id",
    "last_updated_at",
    "updated_at",
    "total_amount",
)

WRITE_OPTIONS = {
    **{
        f"parquet.enable.dictionary#{column}": "false"
        for column in _PLAIN_ENCODED_COLUMNS
    },
    # Skip .crc sidecar files on mounted file systems. They would double the cost of small files and make an
    # upload unreadable after it is edited with a non-Hadoop tool. Parquet pages have their own checksums.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_MIN_LISTING_TASKS = 8


class Location:
    """A file or folder, identified by a path or URI in the form that Spark writers accept."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    def _resolve(self):
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    @property
    def literal_path(self) -> str:
        """The path escaped for Spark readers, which would otherwise treat a name like ``orders[1].csv`` as a glob."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)

    def uri_path(self) -> str:
        """Return the URI-encoded absolute path, without scheme or host."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().getRawPath()

    def qualified(self) -> str:
        """Return the fully qualified path, including scheme and host."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def matching(self, pattern: str) -> Iterator[Location]:
        """Return the locations under this folder that match the glob ``pattern``."""
        fs, path = Location(self.spark, f"{self.literal_path}/{pattern}")._resolve()
        return (
            Location(self.spark, status.getPath().toString())
            for status in fs.globStatus(path) or []
        )

    def make_folder(self) -> None:
        fs, path = self._resolve()
        if not fs.mkdirs(path):
            raise OSError(f"could not create {self.path}")

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def text_or_empty(self) -> str:
        return self.read_text() if self.exists() else ""

    def modified_at(self) -> int | None:
        """Return the modification time in epoch milliseconds (file system clock), or None if the file is missing."""
        fs, path = self._resolve()
        return fs.getFileStatus(path).getModificationTime() if fs.exists(path) else None

    def write_text(self, text: str = "") -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        fs, path = self._resolve()
        stream = fs.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        fs, path = self._resolve()
        if not fs.rename(path, target._resolve()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which file listing uses one task per core instead of one per folder."""
    num_tasks = max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS)
    return session_defaults(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
    )


def small_file_packing(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which small files are packed into tasks by size.

    Spark's default open cost of 4 MB per file far exceeds the size of an upload. It would balance tasks by
    file count and cause skew by assigning all the largest files to one task.
    """
    return session_defaults(spark, {"spark.sql.files.openCostInBytes": "64kb"})
