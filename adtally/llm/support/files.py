"""File I/O within tasks, for formats that Spark has no writer for.

Each task attempt uses unique file names, and a folder's manifest lists only files from committed
attempts. Orphaned files from lost executors are therefore never read, and nothing is overwritten.
"""

from __future__ import annotations

import posixpath
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from adtally.errors import ConflictError
from adtally.sources.folders import Folder

MANIFEST = "manifest"


def open_file(path: str) -> pa.NativeFile:
    file_system, fs_path = _resolve_filesystem(path)
    return file_system.open_input_file(fs_path)


def create_file(path: str) -> pa.NativeFile:
    file_system, fs_path = _resolve_filesystem(path)
    file_system.create_dir(posixpath.dirname(fs_path))
    return file_system.open_output_stream(fs_path, compression=None)


def attempt_file_name(part_number: int, suffix: str) -> str:
    """Return a file name that sorts by `part_number` and is unique across task attempts."""
    return f"part-{part_number:016x}-{uuid.uuid4().hex[:12]}{suffix}"


def validate_output_folder(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, or raise `ConflictError` if it already has a manifest."""
    folder = Folder(spark, path)
    if folder.exists(MANIFEST):
        raise ConflictError(f"{folder.path} already has a manifest")
    return folder.path


def repartition_by_file_size(
    files: DataFrame, bytes_per_task: int = 8 << 20
) -> DataFrame:
    """Repartition a file listing based on total `file_bytes` so that large files get a task each."""
    num_files, total_bytes = files.selectExpr(
        "count(*)", "coalesce(sum(file_bytes), 0)"
    ).first()
    return files.repartition(max(1, min(num_files, -(-total_bytes // bytes_per_task))))


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(
            quote(path.replace("s3a://", "s3://", 1), safe=":/@")
        )
    return fs.LocalFileSystem(), path.removeprefix("file://").removeprefix("file:")
