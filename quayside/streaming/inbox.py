"""Streaming file sources with explicit schemas for incoming lines, corrections and workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from quayside.sources import files
from quayside.sources.deliveries import (
    BINARY_FILE_SCHEMA,
    to_deliveries,
    get_folder_reader_options,
)


def _build_stream_reader(
    spark: SparkSession, schema: str, max_files: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    # By default, Spark ignores files more than a week older than the newest one, which can drop copied files.
    reader = reader.option("maxFileAge", "36500d")
    return (
        reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)
    )


def read_table_stream(
    spark: SparkSession, folder: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` recursively, reading at most ``max_files`` files per micro-batch."""
    return (
        _build_stream_reader(spark, schema, max_files)
        .option("recursiveFileLookup", "true")
        .parquet(files.require_exists(spark, folder))
    )


def read_workbook_stream(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream ``.xlsx`` files from ``folder`` as deliveries. Spark emits no row for a zero-byte file."""
    reader = (
        _build_stream_reader(spark, BINARY_FILE_SCHEMA, max_files)
        .format("binaryFile")
        .options(**get_folder_reader_options("xlsx"))
    )
    return to_deliveries(reader.load(files.require_exists(spark, folder)))
