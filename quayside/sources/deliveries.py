"""Read delivered files as a table: one row per file, with ``file_id``, ``file_name``, ``received_at`` and ``content``.

The optional ``withheld`` column holds the reason a file's content was skipped.
"""

from contextlib import AbstractContextManager
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.frames import stacked
from quayside.sources import files, folders
from quayside.sources.scratch import materialize_with_metrics
from quayside.sources.settings import default_setting

cloudpickle.register_pickle_by_value(folders)

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Upstream systems that assign delivery IDs name each file file_id=<number>__<original name>.
_FILE_ID_PREFIX_RE = r"^file_id=(-?[0-9]+)__"
_BYTES_PER_TASK = 64 * 2**20


def get_folder_reader_options(extension: str) -> dict[str, str]:
    """Return reader options that match files with this extension, recursively and case-insensitively."""
    extension_glob = "".join(
        f"[{letter.lower()}{letter.upper()}]" for letter in extension
    )
    return {"pathGlobFilter": f"*.{extension_glob}", "recursiveFileLookup": "true"}


def limit_file_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the Arrow batch size so Python does not get thousands of files at once. Files are never split."""
    return default_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", folders.BYTES_PER_BATCH
    )


def _location(uri: Column) -> Column:
    """Return a file's URL-decoded path without the URI scheme, which Spark formats inconsistently."""
    path = F.regexp_replace(uri, "^[^:/]+:/*", "")
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))).alias("location")


def _delivery_columns(
    location: Column, received_at: Column, content: Column
) -> list[Column]:
    basename = F.substring_index(location, "/", -1)
    return [
        F.coalesce(
            F.regexp_extract(basename, _FILE_ID_PREFIX_RE, 1).try_cast("bigint"),
            F.xxhash64(location),
        ).alias("file_id"),
        F.regexp_replace(basename, _FILE_ID_PREFIX_RE, "").alias("file_name"),
        received_at.cast("timestamp_ntz").alias("received_at"),
        content.alias("content"),
    ]


def to_deliveries(binary_files_df: DataFrame) -> DataFrame:
    """Convert batch or streaming ``binaryFile`` rows to deliveries. ``file_id`` falls back to a hash of the path."""
    return binary_files_df.select(
        *_delivery_columns(
            _location(F.col("_metadata.file_path")),
            F.col("modificationTime"),
            F.col("content"),
        )
    )


def skip_reason(deliveries: DataFrame) -> Column:
    """Return the reason a delivery's content was skipped, or null."""
    return (
        F.col("withheld")
        if "withheld" in deliveries.columns
        else F.lit(None).cast("string")
    ).alias("withheld")


def _list_files(
    spark: SparkSession, root: str, extension: str
) -> tuple[DataFrame, int]:
    """List files with this extension breadth-first on the executors. Return the listing and their total bytes."""
    is_matching_file = ~F.col("is_folder") & F.lower("name").endswith(
        f".{extension.lower()}"
    )
    pending_df = spark.range(1, numPartitions=1).select(F.lit("").alias("name"))
    n_folders = 1
    listings = []
    n_bytes = 0
    while n_folders:
        children_df = pending_df.mapInArrow(
            partial(folders.list_children, root), folders.LISTING_SCHEMA
        )
        level_df, metrics = materialize_with_metrics(
            children_df,
            "listing",
            folders=F.count_if("is_folder"),
            bytes=F.sum(F.when(is_matching_file, F.col("length"))),
        )
        listings.append(level_df.filter(is_matching_file))
        n_folders = metrics["folders"]
        n_bytes = n_bytes + (metrics["bytes"] or 0)
        pending_df = level_df.filter("is_folder").repartition(
            min(n_folders or 1, spark.sparkContext.defaultParallelism)
        )
    return stacked(listings), n_bytes


def _is_hidden() -> Column:
    """Match hidden paths. By convention these are partial uploads or similar, which would produce duplicate lines."""
    return F.col("name").rlike("(?:^|/)[_.]")


def _is_readable() -> Column:
    return ~_is_hidden() & (F.col("length") > 0)


def _listing_to_deliveries(
    listing_df: DataFrame, root: str, content: Column
) -> DataFrame:
    location = F.concat(F.regexp_replace(F.lit(f"{root}/"), "^[^:/]+:/*", ""), "name")
    reason = F.when(_is_hidden(), "hidden name").alias("withheld")
    return listing_df.select(
        *_delivery_columns(location, F.col("modified"), content), reason
    )


def list_skipped_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Return the empty and hidden files with this extension under a folder, as deliveries with empty content."""
    root = files.qualify_path(spark, folder)
    return _listing_to_deliveries(
        _list_files(spark, root, extension)[0].filter(~_is_readable()), root, F.lit(b"")
    )


def read_folder(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Read every file with this extension under a folder as a delivery. Listing and reading run on the executors.

    A file is skipped, and later reported as rejected, if its name or a subfolder's name starts with ``_`` or ``.``.
    """
    root = files.qualify_path(spark, files.require_exists(spark, folder))
    listing_df, n_bytes = _list_files(spark, root, extension)
    n_tasks = max(spark.sparkContext.defaultParallelism, n_bytes // _BYTES_PER_TASK)
    contents_df = (
        listing_df.filter(_is_readable())
        .repartition(n_tasks, "name")
        .mapInArrow(
            partial(folders.add_contents, root),
            f"{folders.LISTING_SCHEMA}, content binary",
        )
    )
    skipped_df = _listing_to_deliveries(
        listing_df.filter(~_is_readable()), root, F.lit(b"")
    )
    return _listing_to_deliveries(contents_df, root, F.col("content")).unionByName(
        skipped_df
    )


def read_deliveries(spark: SparkSession, path: str, extension: str) -> DataFrame:
    """Read deliveries from a folder of files or, if ``path`` ends in ``.parquet``, from an archive table."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(files.require_exists(spark, path))
    return read_folder(spark, path, extension)
