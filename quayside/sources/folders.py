"""List and read the files in a folder on the executors.

Spark's built-in readers list on a single machine, and silently skip empty files and names that start with ``_`` or
``.``. This module imports nothing else from the package, so that it can be pickled by value and sent with the tasks.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType

LISTING_SCHEMA = "name string, is_folder boolean, length bigint, modified timestamp"

# Soft limit for batches of file contents sent to or from Python. A batch is flushed after the file that reaches it.
BYTES_PER_BATCH = 2**20

_ENTRIES_PER_BATCH = 10_000


def _resolve_arrow_filesystem(root: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path prefix for a qualified Hadoop path."""
    fs, path = FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", root), safe=":/@"))
    return fs, path.rstrip("/") + "/"


def list_children(
    root: str, folders: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the direct children of each folder. Every ``name`` is a path relative to ``root``."""
    fs, prefix = _resolve_arrow_filesystem(root)
    names = (name for batch in folders for name in batch["name"].to_pylist())
    children = (
        child
        for name in names
        for child in fs.get_file_info(FileSelector(prefix + name))
    )
    for entries in batched(children, _ENTRIES_PER_BATCH):
        yield pa.record_batch(
            {
                "name": [entry.path.removeprefix(prefix) for entry in entries],
                "is_folder": [entry.type == FileType.Directory for entry in entries],
                "length": [entry.size or 0 for entry in entries],
                "modified": pa.array(
                    [entry.mtime for entry in entries], pa.timestamp("us", "UTC")
                ),
            }
        )


def add_contents(
    root: str, files: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read each listed file and append its bytes as a ``content`` column."""
    fs, prefix = _resolve_arrow_filesystem(root)
    for batch in files:
        contents, buffered_bytes = [], 0
        for n_read, name in enumerate(batch["name"].to_pylist(), start=1):
            with fs.open_input_stream(prefix + name, compression=None) as stream:
                contents.append(stream.readall())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= BYTES_PER_BATCH or n_read == len(batch):
                yield batch[n_read - len(contents) : n_read].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0
