"""Helpers for processing Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES = 2 * 2**20
MAX_VOCABULARY_BYTES = 64 * 2**20

Built = TypeVar("Built")


def small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into about ``BATCH_BYTES`` of ``text`` each, to keep temporary arrays small."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        for start, stop in iter_runs(
            (np.cumsum(lengths, dtype=np.int64) - lengths) // BATCH_BYTES
        ):
            yield batch.slice(start, stop - start)
    release_freed_memory()


def release_freed_memory() -> None:
    """Release unused Arrow memory to the OS. Workers otherwise retain it, even while idle between stages."""
    pa.default_memory_pool().release_unused()


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(start, stop)`` indices of each run of equal values."""
    return pairwise([*find_run_starts(values).tolist(), len(values)])


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated string bytes, and their offsets from 0 to the total length."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from ``data`` and element (not byte) offsets. Inverse of :func:`strings_to_buffers`."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def to_int_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array matching Spark's ``array<int>`` from flat values and offsets."""
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), values.astype(np.int32, copy=False)
    )


def cache_per_worker(
    spark: SparkSession, vocabulary_file: str, factory: Callable[[bytes], Built]
) -> Callable[[], Built]:
    """Return a getter for tasks that calls ``factory`` on a vocabulary file's contents once per Python worker.

    The file is read on the driver and broadcast, so executors do not need a local copy. Workers keep broadcast
    values across tasks, so the cached object's lookup tables and caches are reused as well.
    """
    if Path(vocabulary_file).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{vocabulary_file} is too large to be a vocabulary")
    vocabulary_broadcast = spark.sparkContext.broadcast(
        {"content": Path(vocabulary_file).read_bytes()}
    )

    def get_or_create() -> Built:
        cache = vocabulary_broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["content"])
        return cache["built"]

    return get_or_create
