"""Consolidate the shipment table, workbooks and CSV exports into one cleaned table, and reconcile row counts.

Each input row gets one disposition, stored in the ``fate`` column. The first match applies: ``superseded`` if a later
valid delivery has the same file name, ``undated`` if the row has no valid date, ``copy`` if it duplicates an earlier
row, and ``kept`` otherwise.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.measures import total
from quayside.operators.classification import classify
from quayside.operators.cleaning import type_cells
from quayside.operators.costing import (
    avg_duty_pct,
    duty_pct,
    flag_duty_exceptions,
    grand_total,
)
from quayside.operators.frames import get_line_key_columns, stacked
from quayside.operators.joins import (
    broadcast_if_small,
    join_side,
    split_by_bloom_filter,
)
from quayside.operators.lines import valued_lines
from quayside.operators.quality import shipment_fingerprint
from quayside.plans.corrections import with_corrections
from quayside.plans.review import CLEANED_LINES
from quayside.schema import CLEANED_COLUMNS, LINE_KEYS, SHEET_COLUMNS
from quayside.sources.csv_files import parse_csv_files
from quayside.sources.deliveries import read_deliveries
from quayside.sources.lookup import read_lookup
from quayside.sources.scratch import materialize, scratch_scope
from quayside.sources.sheets import (
    MALFORMED_RECORDS,
    REJECTED_FILES,
    IngestResult,
    get_current_versions,
)
from quayside.sources.store import Store, ReconciliationError
from quayside.sources.tables import isolate_rare_partitions, read_shipments
from quayside.sources.workbooks import parse_workbooks

SET_ASIDE_ROWS = "set_aside_rows"
ROW_ACCOUNT = "row_account"

# Deduplication priority: among duplicates, a row from the first channel listed is retained.
CHANNELS = ("table", "workbook", "csv")


def _with_superseded_flag(ingest_result: IngestResult) -> DataFrame:
    current_files_df = join_side(
        get_current_versions(ingest_result.files).select(
            "file_id", F.lit(True).alias("current")
        )
    )
    return ingest_result.lines.join(current_files_df, "file_id", "left").withColumn(
        "superseded", F.col("current").isNull()
    )


def _stage_channel_rows(
    table: DataFrame, ingest_results: Mapping[str, IngestResult]
) -> DataFrame:
    """Union and materialize all channels, with raw values and the columns that determine each row's disposition."""
    rows = table.select(*get_line_key_columns(table), *SHEET_COLUMNS)
    rows = rows.withColumns({"channel": F.lit("table"), "superseded": F.lit(False)})
    for channel, result in ingest_results.items():
        rows = rows.unionByName(
            _with_superseded_flag(result).withColumn("channel", F.lit(channel)),
            allowMissingColumns=True,
        )
    typed_df = (
        type_cells(rows.withColumn("cells", F.struct(*SHEET_COLUMNS)))
        .transform(grand_total)
        .transform(duty_pct)
    )
    # CSV records have no row number, so a generated ID breaks ties between duplicates. It is stable once materialized.
    channel_priority = F.array_position(F.lit(list(CHANNELS)), F.col("channel"))
    sort_key = F.struct(
        channel_priority.alias("rank"),
        *LINE_KEYS,
        F.monotonically_increasing_id().alias("serial"),
    )
    disposition_cols = (
        "superseded",
        F.xxhash64(*SHEET_COLUMNS).alias("digest"),
        sort_key.alias("place"),
    )
    staged_df = typed_df.select(
        "channel",
        *LINE_KEYS,
        "cells.*",
        "Year",
        "GrandTotal_INR",
        "Duty_pct",
        *disposition_cols,
    )
    return materialize(staged_df, "rows-read")


def _with_first_occurrence(rows: DataFrame, is_dedup_eligible: Column) -> DataFrame:
    """Add ``first_place``, the sort key of the first occurrence, to rows whose typed values are duplicated."""
    typed_df = type_cells(rows.select(F.struct("*").alias("READ"), *SHEET_COLUMNS))
    rows = materialize(
        typed_df.select("READ.*", shipment_fingerprint().alias("fingerprint")),
        "possible-copies",
    )
    duplicate_groups_df = (
        rows.filter(is_dedup_eligible)
        .groupBy("fingerprint")
        .agg(F.min("place").alias("first_place"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    duplicate_groups_df = broadcast_if_small(
        materialize(duplicate_groups_df.drop("copies"), "repeated-rows")
    )
    return rows.join(duplicate_groups_df, "fingerprint", "left").drop("fingerprint")


def _with_disposition(rows: DataFrame) -> DataFrame:
    """Add the ``fate`` column. Duplicate candidates are found by grouping hashes only, to avoid shuffling unique rows."""
    is_dedup_eligible = ~F.col("superseded") & F.col("Year").isNotNull()
    duplicate_hashes_df = (
        rows.filter(is_dedup_eligible)
        .groupBy("digest")
        .count()
        .filter(F.col("count") > 1)
    )
    candidates_df, unique_df = split_by_bloom_filter(
        rows,
        materialize(duplicate_hashes_df.select("digest"), "repeated-digests"),
        "digest",
    )
    disposition = (
        F.when(F.col("superseded"), "superseded")
        .when(F.col("Year").isNull(), "undated")
        .when(F.col("place") > F.col("first_place"), "copy")
        .otherwise("kept")
    )
    checked_candidates_df = _with_first_occurrence(candidates_df, is_dedup_eligible)
    return unique_df.unionByName(
        checked_candidates_df, allowMissingColumns=True
    ).withColumn("fate", disposition)


def _clean_retained_rows(retained_df: DataFrame, lookup: DataFrame) -> DataFrame:
    classified_df = classify(
        valued_lines(retained_df.select("channel", *LINE_KEYS, *SHEET_COLUMNS)), lookup
    )
    return flag_duty_exceptions(classified_df, avg_duty_pct(retained_df)).select(
        "channel", *LINE_KEYS, *CLEANED_COLUMNS
    )


def _summarize_dispositions(
    rows: DataFrame, disposition: Column, is_exception: Column
) -> DataFrame:
    year_label = F.coalesce(F.col("Year").cast("string"), F.lit("UNDATED"))
    return rows.groupBy(
        "channel", disposition.alias("fate"), year_label.alias("year_label")
    ).agg(
        F.count("*").alias("row_count"),
        total("GrandTotal_INR").alias("GrandTotal_INR"),
        F.count_if(is_exception).alias("exception_count"),
    )


def _validate_control_totals(
    staged_df: DataFrame, control_totals_df: DataFrame
) -> None:
    expected = dict(staged_df.groupBy("channel").count().collect())
    actual = dict(control_totals_df.groupBy("channel").sum("row_count").collect())
    if actual != expected:
        raise ReconciliationError(
            f"Rows read: {expected}; rows kept or set aside: {actual}"
        )


@scratch_scope()
def consolidate(
    store: Store,
    table: DataFrame,
    workbooks: DataFrame,
    csv_files: DataFrame,
    lookup: DataFrame,
) -> None:
    """Consolidate raw lines with workbook and CSV deliveries, overwriting the output of any previous run.

    Writes ``cleaned_shipments`` (partitioned by ``Year``, with exact amounts), ``set_aside_rows`` (with raw values),
    ``rejected_files``, ``malformed_records`` and ``row_account`` (control totals by channel, disposition and year).
    Control totals are computed from the written tables, and nothing is committed unless they match the input counts.
    """
    ingest_results = {
        "workbook": parse_workbooks(workbooks),
        "csv": parse_csv_files(csv_files),
    }
    staged_df = _stage_channel_rows(table, ingest_results)
    rows = _with_disposition(staged_df)
    is_retained = F.col("fate") == "kept"
    excluded_df = rows.filter(~is_retained).select(
        "channel", *LINE_KEYS, "fate", *SHEET_COLUMNS, "Year", "GrandTotal_INR"
    )
    rejected_files_df = stacked(
        result.quarantine()[REJECTED_FILES].withColumn("channel", F.lit(channel))
        for channel, result in ingest_results.items()
    )
    cleaned_df = isolate_rare_partitions(
        _clean_retained_rows(rows.filter(is_retained), lookup), "Year", source=staged_df
    )
    with store.change() as txn:
        retained_df = txn.replace(CLEANED_LINES, cleaned_df, "Year")
        excluded_df = txn.replace(SET_ASIDE_ROWS, excluded_df)
        txn.replace(REJECTED_FILES, rejected_files_df)
        txn.replace(MALFORMED_RECORDS, ingest_results["csv"].malformed)
        summaries = _summarize_dispositions(
            retained_df, F.lit("kept"), F.col("Duty_Exception")
        ), _summarize_dispositions(excluded_df, F.col("fate"), F.lit(False))
        _validate_control_totals(
            staged_df, txn.replace(ROW_ACCOUNT, stacked(summaries))
        )


@scratch_scope()
def consolidated_shipments(
    spark: SparkSession,
    source: str,
    corrections: str,
    workbooks: str,
    csv_files: str,
    lookup: str | None,
    output: str,
) -> Store:
    """Apply corrections to a shipment table, then :func:`consolidate` it with files from directories or archives."""
    table = with_corrections(
        read_shipments(spark, source), read_shipments(spark, corrections)
    )
    deliveries = read_deliveries(spark, workbooks, "xlsx"), read_deliveries(
        spark, csv_files, "csv"
    )
    store = Store(spark, output)
    consolidate(store, table, *deliveries, read_lookup(spark, lookup))
    return store
