"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, Row, SparkSession

MAX_COLLECTED_NAMES = 200_000

# File streams accept late-arriving files of any age and process a backlog in bounded micro-batches,
# so little work is lost on a restart.
STREAM_OPTIONS = {"maxFileAge": "36500d", "maxBytesPerTrigger": str(64 * 2**30)}


def literally(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def collect_names(names_df: DataFrame) -> list[Row]:
    """Collect source file, batch or day names to the driver; these do not scale with loan count."""
    rows = names_df.take(MAX_COLLECTED_NAMES + 1)
    if len(rows) > MAX_COLLECTED_NAMES:
        raise ValueError(
            f"one run cannot take more than {MAX_COLLECTED_NAMES} files; split it by folder"
        )
    return rows


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the DataFrame's input files."""
    return sum(FileSystem(df.sparkSession, uri).size(uri) for uri in df.inputFiles())


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def size(self, uri: str) -> int:
        """Return a file's size in bytes, given its percent-encoded URI."""
        return self._hadoop.getFileStatus(
            self._path(self._jvm.java.net.URI(uri))
        ).getLen()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        statuses = self._hadoop.listStatus(self._path(directory))
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, path: str) -> str:
        return self.read_bytes(path).decode()

    def read_bytes(self, path: str) -> bytes:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, as it appears in Spark's file listings."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the path as a URI with scheme and host, for use outside Spark."""
        return self._hadoop.makeQualified(self._path(path)).toUri().toString()

    def publish_text(self, path: str, text: str) -> None:
        self.publish_bytes(path, text.encode())

    def publish_bytes(self, path: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path) or not self._hadoop.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def discard_at_exit(self, temp_dir: str) -> None:
        """Mark a temporary directory created by this run for deletion on application exit."""
        self._hadoop.deleteOnExit(self._path(temp_dir))
