"""File utilities that work on any Hadoop file system the session is configured for."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise if it does not exist. Jobs use this to validate inputs before writing anything."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Input not found: {path}")
    return path


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_disk_usage(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the number of files under a folder and their total size in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and its parents if they do not exist, and return its path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


class TempFolder:
    """A uniquely named temporary folder under ``parent``. No other kind of folder is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/{label}-{uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def discard(self) -> None:
        """Delete the folder immediately instead of on application exit."""
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. Raise instead of overwriting if ``new_path`` already exists."""
    fs, target_path = _resolve_hadoop_path(spark, new_path)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, path)[1], target_path
    ):
        raise FileExistsError(f"Another writer has already created {new_path}")


@contextmanager
def appearing_whole(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path for an atomic write, then rename it to ``path``, which must not exist."""
    parent, _, name = path.rpartition("/")
    staging_path = f"{parent}/.{name}.{uuid4().hex}.draft"
    yield staging_path
    rename(spark, staging_path, path)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. An existing file is never overwritten."""
    with appearing_whole(spark, path) as staging_path:
        fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(bytearray(text.encode()))
