"""Build and publish the thirteen import report tables from raw lines, workbooks or CSV exports."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import chain
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.measures import SUMMARY_TOTALS
from quayside.operators import commodities, models, suppliers, trends
from quayside.operators.cleaning import raw_snapshot
from quayside.operators.costing import avg_duty_pct
from quayside.operators.frames import cast_decimals_to_double
from quayside.operators.lines import (
    build_classified_lines,
    with_duty_flag,
    valued_lines,
)
from quayside.plans.publishing import write_report
from quayside.sources.csv_files import parse_csv_files
from quayside.sources.deliveries import read_deliveries
from quayside.sources.lookup import read_lookup
from quayside.sources.scratch import materialize, scratch_scope, run_concurrently
from quayside.sources.sheets import MALFORMED_RECORDS, REJECTED_FILES
from quayside.sources.store import Store
from quayside.sources.tables import read_shipments
from quayside.sources.workbooks import parse_workbooks

ASSUMPTIONS = (
    "Model, quantity, unit and price are read from the goods description by heuristics, which can misread it. "
    "Descriptions and categories of commodity codes come from a lookup that can be extended. "
    "The grand total of a line is its value plus its duty. "
    "All summaries are computed from the cleaned lines."
)

_SUMMED = (*SUMMARY_TOTALS.values(), "UNIT_PRICE_USD_FINAL", "Duty_pct")
_TIGHTLY_PACKED = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def run_notes(lines: DataFrame, source: str) -> DataFrame:
    """Return one row of run metadata: the source, the assumptions and the threshold used to flag duty exceptions."""
    return _build_notes_table(avg_duty_pct(lines), source)


def _build_notes_table(threshold: DataFrame, source: str) -> DataFrame:
    return threshold.select(
        F.lit(source).alias("source_name"),
        "rated_lines",
        "avg_duty_pct",
        F.col("avg_duty_pct")
        .cast("decimal(38, 4)")
        .cast("string")
        .alias("threshold_text"),
        F.lit(ASSUMPTIONS).alias("assumptions"),
    )


def summed_columns(classified: DataFrame) -> DataFrame:
    """Select only the columns needed for the summaries and the duty threshold, preserving decimal precision."""
    group_cols = ("Year", "HS_CODE", "HSN_DESCRIPTION", "PARSED_MODEL", "SUPPLIER_IEC")
    return classified.select(*group_cols, *_SUMMED)


def _build_hs_code_tables(lines: DataFrame) -> dict[str, DataFrame]:
    code_totals_df = materialize(commodities.hsn_totals(lines), "code-totals")
    return {
        "hsn_top_with_others": commodities.hsn_top_with_others(code_totals_df),
        "hsn_top_share": commodities.hsn_top_share(code_totals_df),
        "hsn_summary": commodities.hsn_rank(
            commodities.hsn_contribution(code_totals_df)
        ),
    }


def _build_model_tables(lines: DataFrame) -> dict[str, DataFrame]:
    summary_df = materialize(models.model_summary(lines), "model-totals")
    return {
        "model_summary": summary_df,
        "top_models_latest_year": models.get_top_models(
            trends.filter_latest_year(summary_df)
        ),
    }


def _build_supplier_tables(lines: DataFrame) -> dict[str, DataFrame]:
    summary_df = materialize(suppliers.supplier_summary(lines), "supplier-totals")
    return {
        "supplier_summary": summary_df,
        "active_suppliers": trends.filter_latest_year(summary_df),
        "top_supplier_trend": suppliers.top_supplier_trend(summary_df),
    }


def build_summary_tables(lines: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield the nine summary and chart tables built from :func:`summed_columns`, each as soon as it is ready."""
    yield "year_summary", trends.year_summary(lines)
    for tables in run_concurrently(
        lines, _build_hs_code_tables, _build_model_tables, _build_supplier_tables
    ):
        yield from tables.items()


def stored_lines(
    raw: DataFrame, lookup: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Clean, classify and materialize the lines for reuse across reports. Amounts to be summed stay decimals."""
    classified_df = build_classified_lines(valued_lines(raw, date_formats), lookup)
    return materialize(
        cast_decimals_to_double(classified_df, but=_SUMMED),
        "classified-lines",
        **_TIGHTLY_PACKED
    )


def build_derived_tables(
    classified: DataFrame, lookup: DataFrame, source: str, stored: bool = False
) -> Iterator[tuple[str, DataFrame]]:
    """Yield every report table except the raw audit snapshot.

    The largest table comes first, so it can be written while the others are computed. Unless ``stored`` indicates
    that the classified lines are already materialized, the columns needed for the summaries are materialized here.
    """
    measures_df = (
        summed_columns(classified)
        if stored
        else materialize(summed_columns(classified), "summed-columns")
    )
    threshold_df = materialize(avg_duty_pct(measures_df), "duty-threshold")
    yield "cleaned_shipments", with_duty_flag(classified, threshold_df)
    yield "lookup", lookup
    yield "run_notes", _build_notes_table(threshold_df, source)
    yield from build_summary_tables(measures_df)


def build_report_tables(
    raw: DataFrame,
    lookup: DataFrame,
    source: str,
    date_formats: Sequence[str] = (),
    classified: DataFrame | None = None,
) -> Iterator[tuple[str, DataFrame]]:
    """Yield ``(name, df)`` for every report table. Pass ``classified`` to reuse the output of :func:`stored_lines`."""
    yield "raw_snapshot", raw_snapshot(raw)
    lookup = materialize(lookup, "lookup")
    is_materialized = classified is not None
    lines_df = (
        classified
        if is_materialized
        else build_classified_lines(valued_lines(raw, date_formats), lookup)
    )
    yield from build_derived_tables(lines_df, lookup, source, is_materialized)


def _publish(
    tables: Iterator[tuple[str, DataFrame]],
    quarantine_tables: Mapping[str, DataFrame],
    output: str,
    fmt: str,
) -> Store:
    """Write the report and quarantine tables, retiring stale quarantine tables from runs on other source types."""
    return write_report(
        chain(tables, quarantine_tables.items()),
        output,
        fmt,
        retire=(REJECTED_FILES, MALFORMED_RECORDS),
    )


def source_name(path: str) -> str:
    """Return the source name recorded in the run notes for the input at ``path``."""
    return PurePosixPath(path).stem


@scratch_scope()
def import_report(
    spark: SparkSession,
    source: str,
    lookup: str | None,
    output: str,
    source_format: str = "parquet",
    fmt: str = "parquet",
    date_formats: Sequence[str] = (),
) -> Store:
    """Publish the report from a table of raw lines. Without a ``lookup`` path, the default lookup entries are used."""
    raw_df = read_shipments(spark, source, source_format)
    tables = build_report_tables(
        raw_df, read_lookup(spark, lookup), source_name(source), date_formats
    )
    return _publish(tables, {}, output, fmt)


@scratch_scope()
def workbook_report(
    spark: SparkSession,
    source: str,
    lookup: str | None,
    output: str,
    fmt: str = "parquet",
    date_formats: Sequence[str] = (),
) -> Store:
    """Publish the report from a folder or archive of workbooks, along with a ``rejected_files`` table."""
    lookup_df = read_lookup(spark, lookup)
    parsed = parse_workbooks(read_deliveries(spark, source, "xlsx"))
    tables = build_report_tables(
        parsed.lines, lookup_df, source_name(source), date_formats
    )
    return _publish(tables, parsed.quarantine(), output, fmt)


@scratch_scope()
def csv_report(
    spark: SparkSession,
    source: str,
    lookup: str | None,
    output: str,
    fmt: str = "csv",
    date_formats: Sequence[str] = (),
) -> Store:
    """Publish the report from a folder or archive of CSV exports, with ``rejected_files`` and ``malformed_records``."""
    lookup_df = read_lookup(spark, lookup)
    parsed = parse_csv_files(read_deliveries(spark, source, "csv"))
    tables = build_report_tables(
        parsed.lines, lookup_df, source_name(source), date_formats
    )
    return _publish(tables, parsed.quarantine(), output, fmt)
