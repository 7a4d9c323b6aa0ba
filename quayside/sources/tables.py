"""Read and write whole tables as Parquet or CSV datasets."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, MapType, StructType

from quayside.operators.frames import named
from quayside.sources import files
from quayside.sources.settings import default_setting

FORMATS = ("parquet", "csv")
SOURCE_FORMATS = (*FORMATS, "csv-lines")

# In a partitioned write, each task keeps up to this many files open and buffers one row group per file.
MAX_OPEN_FILES = 16
ROW_GROUP_BYTES = 32 * 2**20

# Spreadsheet-style CSV: a header row, quotes escaped by doubling, and leading/trailing whitespace preserved.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def validate_format(fmt: str) -> str:
    """Return ``fmt`` if it is a supported table format."""
    if fmt not in FORMATS:
        raise ValueError(f"Unknown format {fmt!r}; choose one of {', '.join(FORMATS)}")
    return fmt


def read_shipments(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read raw shipment lines from a Parquet dataset, or from CSV files that share the same header.

    CSV values are read as strings. A mismatched header or a record with the wrong number of fields fails the read,
    regardless of which columns are selected. ``csv-lines`` is CSV without multiline values, which makes files
    splittable across tasks. For folders where headers vary by sender, use
    :mod:`quayside.sources.csv_files`, which quarantines malformed records instead.
    """
    files.require_exists(spark, path)
    if fmt == "csv-lines" or validate_format(fmt) == "csv":
        strict_options = {
            "enforceSchema": False,
            "mode": "FAILFAST",
            "columnPruning": False,
            "multiLine": fmt == "csv",
        }
        return spark.read.options(**_CSV_DIALECT | strict_options).csv(path)
    return spark.read.parquet(path)


def build_table_reader(
    spark: SparkSession, schema: StructType, fmt: str = "parquet"
) -> DataFrameReader:
    """Build a reader for datasets written by :func:`write_dataset`."""
    reader = spark.read.format(validate_format(fmt)).schema(schema)
    # In CSV, null is written as an empty field and an empty string as "". The reader only distinguishes
    # the two if nullValue is a sentinel that never occurs in the data.
    return (
        reader.options(**_CSV_WRITE_OPTIONS, nullValue=uuid4().hex)
        if fmt == "csv"
        else reader
    )


def _format_plain_decimal(col: Column) -> Column:
    """Format a double without the scientific notation Spark uses from 1e7 up. A scale of 10 preserves all digits."""
    decimal_str = F.regexp_replace(
        col.try_cast("decimal(38, 10)").cast("string"), r"(?<!\.)0+\z", ""
    )
    return F.coalesce(F.when(F.abs(col) >= 1e7, decimal_str), col.cast("string"))


@contextmanager
def table_writer(
    rows: DataFrame, partition_by: str | None = None
) -> Iterator[DataFrameWriter]:
    """Yield a writer that writes each row directly to its partition's file. Use it only inside the ``with`` block.

    By default, Spark buffers and sorts all of a task's rows first. With this writer, it only sorts the rows that
    remain after a task has encountered ``MAX_OPEN_FILES`` partitions.
    """
    if partition_by is None:
        yield rows.write
        return
    with default_setting(
        rows.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES
    ):
        yield rows.write.partitionBy(partition_by).option(
            "parquet.block.size", ROW_GROUP_BYTES
        )


def isolate_rare_partitions(
    rows: DataFrame, partition_by: str, source: DataFrame | None = None
) -> DataFrame:
    """Redistribute rows so that a partitioned write uses bounded memory regardless of the partition count.

    A few outliers, such as mistyped years, would exhaust a task's open-file limit and force it to sort its remaining
    rows. To avoid this, the largest partitions are left in place and the rest are rebalanced to Spark's advisory
    partition size. Finding the largest requires a scan of the columns that determine a row's partition. If given,
    ``source`` is scanned instead; it should be the table that ``rows`` was selected from, and cheaper to read.
    """
    df_to_count = rows if source is None else source
    top_partitions = (
        df_to_count.groupBy(partition_by)
        .count()
        .orderBy(F.desc("count"), partition_by)
        .take(MAX_OPEN_FILES)
    )
    if len(top_partitions) < MAX_OPEN_FILES:
        return rows
    # Spark falls back to sorting as soon as it opens the last allowed file.
    is_large_partition = F.coalesce(
        F.col(partition_by).isin([value for value, _ in top_partitions[:-1]]),
        F.lit(False),
    )
    return rows.filter(is_large_partition).unionByName(
        rows.filter(~is_large_partition).hint("rebalance", partition_by)
    )


def write_dataset(
    rows: DataFrame, path: str, fmt: str = "parquet", partition_by: str | None = None
) -> StructType:
    """Write ``rows`` to a new folder and return the read schema. For CSV, nested columns become JSON strings."""
    if validate_format(fmt) == "parquet":
        with table_writer(rows, partition_by) as writer:
            writer.parquet(path, "errorifexists")
        return rows.schema

    def get_columns_of_type(*data_types: type) -> list[str]:
        return [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, data_types)
        ]

    serialized_df = rows.withColumns(
        {
            name: F.to_json(named(name))
            for name in get_columns_of_type(ArrayType, MapType, StructType)
        }
    )
    formatted_df = serialized_df.withColumns(
        {
            name: _format_plain_decimal(named(name))
            for name in get_columns_of_type(DoubleType)
        }
    )
    with table_writer(formatted_df, partition_by) as writer:
        writer.save(path, fmt, "errorifexists", **_CSV_WRITE_OPTIONS)
    return serialized_df.schema
