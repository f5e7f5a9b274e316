"""File system operations that Spark's readers and writers don't provide.

They use the session's Hadoop FileSystem API, so they support any path that Spark accepts.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

# By default a file stream ignores new files that are a week older than the latest it has seen,
# which can happen when a copy preserves modification times. This reader option lifts that limit.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# Skip the _SUCCESS marker for folders that are only read after the write returns or is published.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


class Folder:
    """A folder on a file system accessible to the session. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._files.getContentSummary(self._new_path(self.path)).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(status.getPath().getName() for status in self._glob(pattern))

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob, without fetching the others."""
        statuses = self._glob(pattern)
        return (
            statuses[len(statuses) - 1].getPath().getName() if len(statuses) else None
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write `content` to a new file, failing if the file already exists."""
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, name: str, file_name: str, text: str) -> bool:
        """Atomically create the subfolder `name` containing one file, unless it already exists.

        A temporary folder is renamed into place, so only one concurrent caller gets True. Renaming
        onto an existing folder either fails or nests the temporary folder inside it.
        """
        temp_dir = f"_draft-{uuid.uuid4().hex}"
        self.write_bytes(f"{temp_dir}/{file_name}", text.encode("utf-8"))
        renamed = self._files.rename(self._child(temp_dir), self._child(name))
        leftover_dir = f"{name}/{temp_dir}" if renamed else temp_dir
        if not self.exists(leftover_dir):
            return renamed
        self._files.delete(self._child(leftover_dir), True)
        return False

    def withdraw(self, name: str) -> None:
        """Recursively delete a subfolder that the caller has just created."""
        self._files.delete(self._child(name), True)

    def touch(self, name: str) -> None:
        self._files.setTimes(self._child(name), int(time.time() * 1000), -1)

    def idle_seconds(self, name: str) -> float | None:
        """Return the seconds since an entry was last modified, or None if it doesn't exist."""
        statuses = self._glob(name)
        return (
            time.time() - statuses[0].getModificationTime() / 1000
            if len(statuses)
            else None
        )

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def _glob(self, pattern: str):
        return self._files.globStatus(self._child(pattern)) or []
