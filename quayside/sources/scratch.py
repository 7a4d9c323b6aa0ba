"""Intermediate tables, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from quayside.sources.files import TempFolder
from quayside.sources.tables import table_writer

_scoped_folders: ContextVar[list[TempFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="quayside-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage, deleted when the application or the :func:`scratch_scope` exits."""
    folder = TempFolder(spark, _get_scratch_root(spark), label)
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders this thread created in the block. Intended for long-running applications."""
    tracked_folders: list[TempFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.discard()


def run_concurrently[T](
    rows: DataFrame, *steps: Callable[[DataFrame], T]
) -> Iterator[T]:
    """Run independent steps on ``rows`` concurrently in the caller's scratch scope. Yield results as they complete."""
    with_session = inheritable_thread_target(rows.sparkSession)
    with ThreadPoolExecutor(len(steps)) as pool:
        for future in as_completed(
            [
                pool.submit(copy_context().run, with_session(step), rows)
                for step in steps
            ]
        ):
            yield future.result()


def materialize(
    rows: DataFrame, label: str, partition_by: str | None = None, **options: str
) -> DataFrame:
    """Eagerly write ``rows`` to shared storage and return a DataFrame that scans the written table.

    Use this for DataFrames that are reused or updated iteratively. Unlike a cache, the table survives
    executor loss, truncates the lineage, and gives Spark accurate size statistics, so that a later join
    broadcasts it only if it really is small. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    with table_writer(rows, partition_by) as writer:
        writer.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, label: str, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Call :func:`materialize` and also return global aggregates over the result, e.g. for a loop's stop condition."""
    materialized_df = materialize(rows, label)
    return (
        materialized_df,
        materialized_df.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .first()
        .asDict(),
    )
