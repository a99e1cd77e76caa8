"""File system helpers used by the sinks. They work on any Hadoop-compatible file system."""

import re
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI, so that non-Spark readers resolve the same location."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def labels(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the values of the ``column=value`` partition directories directly under the path."""
    fs, pattern = _resolve(spark, f"{path}/{column}=*")
    statuses = fs.globStatus(pattern) or []
    return [
        status.getPath().getName().removeprefix(f"{column}=") for status in statuses
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def read_lines(spark: SparkSession, path: str) -> list[str]:
    """Read the lines of a small text file."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return file.readAllBytes().decode().splitlines()


def write_lines(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as file:
        file.write("\n".join(lines).encode())


def literal_path(uri: str) -> str:
    """Decode a file's URI and escape glob characters so that Spark reads it as a literal path."""
    return re.sub(r"([][{}*?\\])", r"\\\1", unquote(uri))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. Skip it if the source is missing or the target exists, as on a retry."""
    (fs, source_path), (_, target_path) = _resolve(spark, source), _resolve(
        spark, target
    )
    if fs.exists(source_path) and not fs.exists(target_path):
        fs.mkdirs(target_path.getParent())
        if not fs.rename(source_path, target_path):
            raise OSError(f"Could not move {source} to {target}")


class RotatingFolders:
    """Tracks the directories a running job creates and retains only the most recent ones.

    Pre-existing directories, including those from earlier runs of the same job, are never deleted.
    """

    def __init__(self, spark: SparkSession, max_retained: int = 3):
        self._spark = spark
        self._keep = max_retained
        self._made = deque()

    @contextmanager
    def making(self, path: str) -> Iterator[None]:
        """Track the directory if the block creates it, deleting the oldest when over the limit."""
        is_new = not exists(self._spark, path)
        yield
        if is_new:
            self._made.append(path)
        if len(self._made) > self._keep:
            fs, oldest_path = _resolve(self._spark, self._made.popleft())
            fs.delete(oldest_path, True)
