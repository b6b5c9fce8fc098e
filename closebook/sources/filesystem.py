"""Directory listing and marker file utilities for any Hadoop-compatible file system."""

import re
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore a file with this name."""
    return name.startswith(("_", "."))


def list_names(
    spark: SparkSession, folder: str, with_hidden: bool = False
) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if the folder does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return sorted(name for name in names if with_hidden or not is_hidden(name))


def find_smallest_file(spark: SparkSession, folder: str) -> str:
    """Return the name of the smallest non-hidden file. The folder must contain at least one."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    files = (
        (status.getLen(), status.getPath().getName())
        for status in file_system.listStatus(path)
    )
    return min((size, name) for size, name in files if not is_hidden(name))[1]


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    copy_args = *_resolve_hadoop_path(spark, source), *_resolve_hadoop_path(
        spark, target
    )
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, False, spark._jsc.hadoopConfiguration()
    )


def move_files(
    spark: SparkSession, source: str, target: str, skip: Collection[str] = ()
) -> None:
    """Move non-hidden files from ``source`` into ``target``, excluding names in ``skip``."""
    file_system, target_dir = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_dir)
    for name in sorted(set(list_names(spark, source)).difference(skip)):
        source_path, target_path = (
            _resolve_hadoop_path(spark, f"{parent}/{name}")[1]
            for parent in (source, target)
        )
        if not file_system.rename(source_path, target_path):
            raise OSError(f"Could not move {name} into {target}")


def escape_glob_path(folder: str, name: str) -> str:
    """Build a path, escaping glob characters in ``name`` so that Spark matches it literally."""
    return folder + "/" + re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)


def write_marker(spark: SparkSession, folder: str, text: str) -> None:
    """Atomically write the next sequentially numbered marker file to ``folder``."""
    file_system, temp_path = _resolve_hadoop_path(
        spark, f"{folder}/.{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    sequence_number = _count_markers(spark, folder) + 1
    if not file_system.rename(
        temp_path, _resolve_hadoop_path(spark, _marker_path(folder, sequence_number))[1]
    ):
        raise OSError(f"Could not write marker {sequence_number} in {folder}")


def read_latest_marker(spark: SparkSession, folder: str) -> str | None:
    """Return the contents of the latest marker file in ``folder``, or ``None`` if there is none."""
    marker_count = _count_markers(spark, folder)
    if not marker_count:
        return None
    file_system, path = _resolve_hadoop_path(spark, _marker_path(folder, marker_count))
    stream = file_system.open(path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def _marker_path(folder: str, sequence_number: int) -> str:
    return f"{folder}/{sequence_number:09d}"


def _count_markers(spark: SparkSession, folder: str) -> int:
    """Count marker files by exponential search, which relies on their consecutive numbering."""

    def is_missing(sequence_number: int) -> bool:
        return not exists(spark, _marker_path(folder, sequence_number))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing)


class ManagedFolder:
    """A uniquely named folder created by this run. A run may only delete folders it created."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.location = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._path = _resolve_hadoop_path(spark, self.location)
        self._file_system.mkdirs(self._path)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)


def create_session_folder(
    spark: SparkSession, parent: str, prefix: str
) -> ManagedFolder:
    """Create a new folder that is deleted on application exit."""
    folder = ManagedFolder(spark, parent, prefix)
    folder.remove_at_exit()
    return folder


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a hidden staging folder that is deleted on success and retained on failure."""
    folder = ManagedFolder(spark, parent, "_staged")
    yield folder.location
    folder.remove()
