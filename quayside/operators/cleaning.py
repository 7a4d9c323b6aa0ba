"""Clean raw shipment lines: normalize headers and missing values, and parse dates, amounts and codes.

Each step is a projection or a filter, so the whole chain runs in the scan stage and works for both batch
and streaming input. Constant expressions are cached per process because building them takes hundreds of
JVM calls.
"""

import logging
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from quayside.functions.cells import (
    WHITESPACE_CHARS,
    parse_amount,
    parse_date,
    tidy_code,
    unless_missing,
)
from quayside.operators.frames import named, split_generated_code, with_column_once
from quayside.schema import (
    AMOUNT_COLUMNS,
    INGEST_METADATA_COLUMNS,
    SHEET_COLUMNS,
    UNKNOWN_SUPPLIER,
)

logger = logging.getLogger(__name__)


class DuplicateHeaderError(ValueError):
    """Raised when two headers normalize to the same column name, making the source column ambiguous."""


def normalize_headers(raw: DataFrame) -> DataFrame:
    """Strip and uppercase headers and replace spaces with underscores. Ingest metadata columns keep their names."""
    headers_by_name: dict[str, str] = {}
    for header in raw.columns:
        name = header.strip(WHITESPACE_CHARS).upper().replace(" ", "_")
        if name in headers_by_name:
            raise DuplicateHeaderError(
                f"The headers {headers_by_name[name]!r} and {header!r} both give the column {name}"
            )
        headers_by_name[name] = header
    return raw.toDF(
        *(
            header if header in INGEST_METADATA_COLUMNS else name
            for name, header in headers_by_name.items()
        )
    )


def alias_hs_code(raw: DataFrame) -> DataFrame:
    """Rename ``HS`` to ``HS_CODE`` unless that column already exists."""
    return raw if "HS_CODE" in raw.columns else raw.withColumnRenamed("HS", "HS_CODE")


def ensure_columns(raw: DataFrame) -> DataFrame:
    """Add missing expected columns as nulls. Logs a warning because the usual cause is a misspelled header."""
    missing_columns = [name for name in SHEET_COLUMNS if name not in raw.columns]
    if not missing_columns:
        return raw
    logger.warning(
        "The input has no column for %s; treating as empty", ", ".join(missing_columns)
    )
    return raw.withColumns(dict.fromkeys(missing_columns, F.lit(None).cast("string")))


def _format_as_text(field: StructField) -> Column:
    """Cast a column to string as a spreadsheet would display it: whole numbers in full, timestamps to the second."""
    column = named(field.name)
    as_string = column.cast("string")
    if isinstance(field.dataType, (FloatType, DoubleType)):
        as_bigint = column.try_cast("bigint")
        return F.when(as_bigint == column, as_bigint.cast("string")).otherwise(
            as_string
        )
    if isinstance(field.dataType, (TimestampType, TimestampNTZType)):
        return F.substring_index(as_string, ".", 1)
    return as_string


def cells_as_text(raw: DataFrame) -> DataFrame:
    """Cast expected columns with non-string types, such as those read from Parquet, to strings."""
    non_string_fields = [
        field
        for field in raw.schema
        if field.name in SHEET_COLUMNS and field.dataType != StringType()
    ]
    return (
        raw.withColumns(
            {field.name: _format_as_text(field) for field in non_string_fields}
        )
        if non_string_fields
        else raw
    )


@cache
def _cell_or_null(name: str) -> Column:
    return unless_missing(named(name))


def blank_missing_markers(raw: DataFrame, except_in: Sequence[str] = ()) -> DataFrame:
    """Replace empty strings and missing-value markers such as ``N/A`` with null, in both expected and extra columns."""
    string_columns = [
        name
        for name, dtype in raw.dtypes
        if dtype == "string" and name not in (*INGEST_METADATA_COLUMNS, *except_in)
    ]
    return raw.withColumns({name: _cell_or_null(name) for name in string_columns})


def conform_columns(raw: DataFrame) -> DataFrame:
    """Normalize column names and ensure every expected column exists as a string, without cleaning the values."""
    return (
        raw.transform(normalize_headers)
        .transform(alias_hs_code)
        .transform(ensure_columns)
        .transform(cells_as_text)
    )


def raw_snapshot(raw: DataFrame) -> DataFrame:
    """Return an audit snapshot of all lines and columns with normalized headers, before parsing or filtering."""
    return blank_missing_markers(conform_columns(raw))


def coerce_date(lines: DataFrame, formats: Sequence[str] = ()) -> DataFrame:
    """Parse ``DATE``, setting invalid dates to null. See :func:`~quayside.functions.cells.parse_date`."""
    return with_column_once(lines, "DATE", parse_date(F.col("DATE"), formats))


def drop_undated(lines: DataFrame) -> DataFrame:
    """Drop lines without a valid date. This is the only cleaning step that removes rows."""
    return lines.filter(F.col("DATE").isNotNull())


def add_year(lines: DataFrame) -> DataFrame:
    """Add the calendar ``Year`` of the shipment."""
    return lines.withColumn("Year", F.year("DATE"))


@cache
def _parse_amount_columns() -> dict[str, Column]:
    return {name: parse_amount(F.col(name)) for name in AMOUNT_COLUMNS}


def coerce_numerics(lines: DataFrame) -> DataFrame:
    """Parse the five amount columns as exact decimals, setting non-numeric values to null."""
    return lines.withColumns(_parse_amount_columns())


@cache
def _clean_code_column(name: str) -> Column:
    return tidy_code(F.col(name))


def normalize_hs_code(lines: DataFrame) -> DataFrame:
    """Normalize the commodity code, keeping it as a string to preserve leading zeros."""
    return lines.withColumn("HS_CODE", _clean_code_column("HS_CODE"))


def supplier_key(lines: DataFrame) -> DataFrame:
    """Normalize ``IEC`` and add the grouping key ``SUPPLIER_IEC``, which uses a placeholder for missing codes."""
    return lines.withColumn("IEC", _clean_code_column("IEC")).withColumn(
        "SUPPLIER_IEC", F.coalesce("IEC", F.lit(UNKNOWN_SUPPLIER))
    )


def type_cells(raw: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Parse raw columns into their target types. Lines without a valid date are kept with a null ``DATE``."""
    # Missing-value markers already parse to null as dates, amounts and codes, so skip those columns.
    return (
        conform_columns(raw)
        .transform(blank_missing_markers, ("DATE", "IEC", "HS_CODE", *AMOUNT_COLUMNS))
        .transform(coerce_date, date_formats)
        .transform(add_year)
        .transform(coerce_numerics)
        .transform(normalize_hs_code)
        .transform(supplier_key)
        .transform(split_generated_code)
    )


def typed_shipments(raw: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Parse raw lines into typed columns and drop those without a valid date. Does not deduplicate."""
    return drop_undated(type_cells(raw, date_formats))


def get_undated_shipments(
    raw: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Return exactly the lines that :func:`typed_shipments` drops, with their raw values."""
    return conform_columns(raw).filter(parse_date(F.col("DATE"), date_formats).isNull())
