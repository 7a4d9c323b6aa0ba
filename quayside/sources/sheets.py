"""Ingestion logic shared by workbooks and CSV files: validate each file's headers and map its cells to columns."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.cells import strip, unless_missing
from quayside.operators.cleaning import blank_missing_markers
from quayside.operators.frames import select_with_pushdown_barrier
from quayside.schema import SHEET_COLUMNS
from quayside.sources.scratch import materialize

FILE_COLUMNS = ("file_id", "file_name", "received_at")
AUDIT_COLUMNS = ("status", "missing_columns", "extra_columns", "clashing_columns")

REJECTED_FILES = "rejected_files"
MALFORMED_RECORDS = "malformed_records"


@dataclass(frozen=True)
class IngestResult:
    """The result of parsing a set of deliveries.

    Attributes:
        files: One row per delivery with its header audit and, if it is unusable, the ``reason``.
        lines: The raw lines of the usable files. Cells under unexpected headers are in the map ``extra_cells``.
        malformed: The malformed records of usable files, for formats that can have them.
    """

    files: DataFrame
    lines: DataFrame
    malformed: DataFrame | None = None

    def quarantine(self) -> dict[str, DataFrame]:
        """Return the quarantine tables by name: rejected files and, where applicable, malformed records."""
        tables = {
            REJECTED_FILES: self.files.filter(~is_usable()).select(
                *FILE_COLUMNS, "status", "reason"
            )
        }
        return (
            tables
            if self.malformed is None
            else {**tables, MALFORMED_RECORDS: self.malformed}
        )


def is_usable() -> Column:
    """Return a predicate matching files that passed the header audit and can be loaded."""
    return F.col("status") == "ok"


def get_current_versions(audited_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return the latest usable ``file_id`` and the total number of ``versions`` per file name with a usable delivery.

    ``passthrough_columns`` come from that latest usable delivery. Ties on ``received_at`` go to the larger ``file_id``.
    """
    latest_usable = F.max(
        F.when(is_usable(), F.struct("received_at", "file_id", *passthrough_columns))
    )
    return (
        audited_df.groupBy("file_name")
        .agg(latest_usable.alias("current"), F.count("*").alias("versions"))
        .filter(F.col("current").isNotNull())
        .select(
            "file_name",
            *(f"current.{name}" for name in ("file_id", *passthrough_columns)),
            "versions",
        )
    )


def _join_distinct_names(names: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(names)), ",")


def audit_headers(sheets_df: DataFrame) -> DataFrame:
    """Validate each file's ``headers`` against the expected columns. ``problem`` explains missing headers, if known.

    Adds the audit columns and ``reason``, plus the ``positions`` of the expected columns and the ``extra_positions``
    of the others for :func:`map_cells_to_columns`. The status is ``unreadable`` if a file has no header, and
    ``clash`` if two headers normalise to the same name.
    """
    names = F.col("names")
    actual = F.col("given")
    expected = F.lit(list(SHEET_COLUMNS))
    normalised = F.transform(
        "headers",
        lambda cell: F.translate(F.upper(strip(F.coalesce(cell, F.lit("")))), " ", "_"),
    )
    aliased = F.transform(
        names, lambda name: F.when(name == "HS", "HS_CODE").otherwise(name)
    )
    duplicates = F.filter(
        actual, lambda name, index: F.array_position(actual, name) != index + 1
    )
    extra = F.array_except(actual, expected)
    has_header = F.size(actual) > 0

    def find_positions(column_names: Column) -> Column:
        return F.transform(
            column_names, lambda name: F.array_position(names, name).cast("int") - 1
        )

    status = F.col("status")
    reason = F.when(
        status == "clash", F.concat(F.lit("headers named twice: "), "clashing_columns")
    ).when(status == "unreadable", F.coalesce("problem", F.lit("no header")))
    normalised_df = (
        sheets_df.withColumn("names", F.coalesce(normalised, F.array()))
        .withColumn(
            "names",
            F.when(F.array_contains(names, "HS_CODE"), names).otherwise(aliased),
        )
        .withColumn("given", F.array_remove(names, ""))
    )
    return select_with_pushdown_barrier(
        normalised_df,
        *sheets_df.columns,
        F.when(~has_header, "unreadable")
        .when(F.size(duplicates) > 0, "clash")
        .otherwise("ok")
        .alias("status"),
        F.when(
            has_header, _join_distinct_names(F.array_except(expected, actual))
        ).alias("missing_columns"),
        F.when(has_header, _join_distinct_names(extra)).alias("extra_columns"),
        F.when(has_header, _join_distinct_names(duplicates)).alias("clashing_columns"),
        find_positions(expected).alias("positions"),
        F.map_from_arrays(extra, find_positions(extra)).alias("extra_positions"),
    ).withColumn("reason", reason)


def distribute_parts(parts_df: DataFrame) -> DataFrame:
    """Repartition and materialize numbered file parts, each carrying its file's headers, then audit the headers.

    Only the split has to run in one task per file. Downstream steps process a large file in parallel, and
    do not have to reopen many small files.
    """
    return audit_headers(
        materialize(parts_df.repartition("file_id", "part"), "file-parts")
    )


def map_cells_to_columns(records_df: DataFrame, *key_columns: str) -> DataFrame:
    """Map each record's ``cells`` to the expected columns, using the header positions of its file."""
    sheet_columns = [
        F.get("cells", F.col("positions")[index]).alias(name)
        for index, name in enumerate(SHEET_COLUMNS)
    ]
    extra_cells = F.transform_values(
        "extra_positions", lambda _, position: unless_missing(F.get("cells", position))
    )
    return blank_missing_markers(
        records_df.select(
            *key_columns, *sheet_columns, extra_cells.alias("extra_cells")
        )
    )


def select_audit_columns(audited_df: DataFrame) -> DataFrame:
    """Select the columns of :attr:`IngestResult.files`."""
    return audited_df.select(*FILE_COLUMNS, *AUDIT_COLUMNS, "reason")
