"""Parse CSV exports whose headers may differ from file to file.

Spark's CSV reader applies one header to all files and silently repairs broken quoting. This module instead
splits each file into records and fields with built-in expressions, and distributes the files across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.frames import with_column_once
from quayside.sources.deliveries import skip_reason
from quayside.sources.sheets import (
    FILE_COLUMNS,
    IngestResult,
    audit_headers,
    select_audit_columns,
    is_usable,
    map_cells_to_columns,
    distribute_parts,
)

RECORDS_PER_PART = 5000

# Every repeated group is possessive, to avoid backtracking and stack overflows.
_OPEN_QUOTE_RE = r'"(?:[^"]+|"")*+'
_ANY_FIELD_RE = rf'(?:{_OPEN_QUOTE_RE}"?)?+(?:[^,\r\n]+|\r(?!\n))*+'
_RECORD_RE = rf"({_ANY_FIELD_RE}(?:,{_ANY_FIELD_RE})*+)(?:\r?\n|\z)"
_VALID_FIELD_RE = rf'(?>{_OPEN_QUOTE_RE}"|(?!")[^,]*)'


def _parse_fields(record: Column) -> Column:
    """Parse a record into an array of fields, or null if a quoted field is unterminated or has trailing text."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_VALID_FIELD_RE}),")
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        record.rlike(rf"\A{_VALID_FIELD_RE}(?:,{_VALID_FIELD_RE})*+\z"),
        F.transform(fields, unquote),
    )


def _with_headers(deliveries: DataFrame) -> DataFrame:
    """Decode each file to ``text``, strip the byte-order mark, and parse ``headers`` from the first record."""
    text = F.regexp_replace(
        F.col("content").cast("string"), "\\A\N{BYTE ORDER MARK}", ""
    )
    header_error = F.when(F.col("headers").isNull(), "broken quoting in the header")
    return (
        deliveries.select(*FILE_COLUMNS, skip_reason(deliveries), text.alias("text"))
        .withColumn(
            "headers", F.regexp_extract("text", rf"\A(?:\r?\n)*+{_RECORD_RE}", 1)
        )
        .withColumn("headers", _parse_fields(F.col("headers")))
        .withColumn("problem", F.coalesce("withheld", header_error))
    )


def _split_into_parts(files_df: DataFrame, records_per_part: int) -> DataFrame:
    """Split each file's ``records``, excluding the header, into one or more parts."""
    part = F.col("part")
    last_part = F.greatest(
        F.ceil((F.size("records") - 1) / records_per_part) - 1, F.lit(0)
    ).cast("int")
    part_records = F.slice("records", part * records_per_part + 2, records_per_part)
    return (
        files_df.transform(
            with_column_once,
            "records",
            F.array_remove(F.regexp_extract_all("text", F.lit(_RECORD_RE)), ""),
        )
        .withColumn("part", F.explode(F.sequence(F.lit(0), last_part)))
        .select(
            *FILE_COLUMNS, part, "problem", "headers", part_records.alias("records")
        )
    )


def audit_csv_files(deliveries: DataFrame) -> DataFrame:
    """Return the header audit for each file, parsing only its first record."""
    return select_audit_columns(audit_headers(_with_headers(deliveries).drop("text")))


def parse_csv_files(
    deliveries: DataFrame, records_per_part: int = RECORDS_PER_PART
) -> IngestResult:
    """Parse deliveries whose ``content`` is UTF-8 CSV with a header row.

    A byte-order mark and empty lines are skipped. Records with broken quoting, or whose field count differs
    from the header's, are quarantined as malformed. Each file is split into records once, eagerly.
    """
    parts_df = distribute_parts(
        _split_into_parts(_with_headers(deliveries), records_per_part)
    )
    records_df = (
        parts_df.filter(is_usable())
        .select("*", F.posexplode("records").alias("place", "record"))
        .withColumn("record_no", F.col("part") * records_per_part + F.col("place") + 1)
        .transform(with_column_once, "cells", _parse_fields(F.col("record")))
    )
    field_count = F.size("cells")
    expected_count = F.size("headers")
    parse_error = F.when(F.col("cells").isNull(), "broken quoting").when(
        field_count != expected_count,
        F.format_string("expected %d fields, found %d", expected_count, field_count),
    )
    return IngestResult(
        files=select_audit_columns(parts_df.filter(F.col("part") == 0)),
        lines=map_cells_to_columns(records_df.filter(parse_error.isNull()), "file_id"),
        malformed=records_df.filter(parse_error.isNotNull()).select(
            "file_id", "file_name", "record_no", "record", parse_error.alias("reason")
        ),
    )
