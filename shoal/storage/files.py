"""Utilities for validating paths and publishing output on any file system that Spark supports."""

from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether the output directory at ``path`` has a success marker."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory path and rename it to ``path`` if the block exits without an error.

    ``path`` may already exist if it contains only hidden files, such as those left by an interrupted Spark write.
    """
    if is_published(spark, path) or any(
        name[0] not in "_." for name in list_names(spark, path)
    ):
        raise FileExistsError(f"Output {path} already exists")
    fs, target = _resolve_hadoop_path(spark, path)
    with closing(
        TemporaryFolder(spark, fs.makeQualified(target).getParent().toString(), "_")
    ) as temp_dir:
        staging_dir = f"{temp_dir.path}/draft"
        yield staging_dir
        if not is_published(spark, staging_dir):
            create_file(spark, f"{staging_dir}/{SUCCESS_MARKER}")
        names = (
            sorted(list_names(spark, staging_dir), key=SUCCESS_MARKER.__eq__)
            if exists(spark, path)
            else [""]
        )
        for name in names:
            if not fs.rename(
                _resolve_hadoop_path(spark, f"{staging_dir}/{name}")[1],
                _resolve_hadoop_path(spark, f"{path}/{name}")[1],
            ):
                raise OSError(f"Could not publish {path}")


def check_paths(
    spark: SparkSession, inputs: Iterable[str] = (), outputs: Iterable[str] = ()
) -> None:
    """Fail fast if an input (a path or a glob) is missing or an output already exists."""
    for path in inputs:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        if not fs.globStatus(hadoop_path):
            raise FileNotFoundError(f"Input {path} does not exist")
    for path in outputs:
        if exists(spark, path):
            raise FileExistsError(f"Output {path} already exists")


class TemporaryFolder:
    """A new, uniquely named directory under ``parent``, deleted on ``close`` or at application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self.path = f"{parent.rstrip('/')}/{prefix}shoal-{uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def close(self) -> None:
        """Delete the directory and its contents."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
