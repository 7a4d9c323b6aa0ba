"""Ingest delivered files into one raw table, and quarantine files and records that cannot be loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.frames import stacked
from quayside.plans.publishing import write_report
from quayside.sources.csv_files import audit_csv_files, parse_csv_files
from quayside.sources.deliveries import read_deliveries
from quayside.sources.scratch import scratch_scope
from quayside.sources.sheets import AUDIT_COLUMNS
from quayside.sources.store import Store
from quayside.sources.workbooks import audit_workbooks, parse_workbooks

RAW_LINES = "raw_lines"


@scratch_scope()
def ingest_workbooks(spark: SparkSession, source: str, output: str) -> Store:
    """Ingest a directory or archive of workbooks into ``raw_lines`` and ``rejected_files``."""
    ingest_result = parse_workbooks(read_deliveries(spark, source, "xlsx"))
    return write_report(
        {RAW_LINES: ingest_result.lines, **ingest_result.quarantine()}, output
    )


@scratch_scope()
def ingest_csv_files(spark: SparkSession, source: str, output: str) -> Store:
    """Ingest a directory or archive of CSV exports into ``raw_lines``, ``rejected_files`` and ``malformed_records``."""
    ingest_result = parse_csv_files(read_deliveries(spark, source, "csv"))
    return write_report(
        {RAW_LINES: ingest_result.lines, **ingest_result.quarantine()}, output
    )


def audit_delivery_headers(workbooks: DataFrame, csv_files: DataFrame) -> DataFrame:
    """Report whether each workbook or CSV file is usable, and list its missing, extra and duplicate headers."""
    audits = {"workbook": audit_workbooks(workbooks), "csv": audit_csv_files(csv_files)}
    return stacked(
        audit_df.select(F.lit(file_kind).alias("file_kind"), "file_id", *AUDIT_COLUMNS)
        for file_kind, audit_df in audits.items()
    )
