"""Folder operations on any Hadoop-compatible file system (HDFS, object store or local)."""

import re
import uuid

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _glob(spark: SparkSession, folder: str, pattern: str):
    filesystem, path = _resolve(spark, f"{literal_path(folder)}/{pattern}")
    return filesystem.globStatus(path) or []


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, path = _resolve(spark, location)
    return filesystem.makeQualified(path).toString()


def literal_path(location: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", location)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    filesystem, path = _resolve(spark, location)
    return filesystem.exists(path)


def list_matching_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    return sorted(
        status.getPath().toString() for status in _glob(spark, folder, pattern)
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, path = _resolve(spark, folder)
    filesystem.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to ``target``, creating parent folders as needed. The target must not exist."""
    filesystem, path = _resolve(spark, target)
    filesystem.mkdirs(path.getParent())
    if filesystem.exists(path) or not filesystem.rename(
        _resolve(spark, source)[1], path
    ):
        raise OSError(f"Could not move {source} to {target}")


class TemporaryFolder:
    """A temporary folder owned by this process. The library never deletes any other folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.location = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._filesystem, self._path = _resolve(spark, self.location)
        self._filesystem.mkdirs(self._path)

    def remove(self) -> None:
        self._filesystem.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._filesystem.deleteOnExit(self._path)
