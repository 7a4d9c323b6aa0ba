"""Table maintenance queries that apply lookup edits, incremental loads, corrections and re-sent files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.arrivals import compute_time_boundaries, split_by_time
from quayside.operators.frames import cast_decimals_to_double
from quayside.operators.lines import build_classified_lines
from quayside.plans import (
    compaction,
    consolidation,
    corrections,
    lookup_upkeep,
    refresh,
    resent_files,
)
from quayside.queries import inputs
from quayside.queries.inputs import (
    LINES_SQL,
    SHEET_CELLS_SQL,
    TOTALS_SQL,
    cell_sql,
    classified_sql,
    code_sql,
)
from quayside.schema import SHEET_COLUMNS
from quayside.sources.scratch import materialize
from quayside.sources.store import Store

# Start dates of the incremental loads that follow the initial load.
LOAD_STARTS = ("2024-01-01", "2025-01-01")


def _split_into_batches(
    rows: DataFrame, time_column: str, count: int
) -> list[DataFrame]:
    return split_by_time(
        rows, time_column, compute_time_boundaries(rows, time_column, count)
    )


def lookup_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the commodity lookup, upsert the edit feed into it, and return the result."""
    store = Store(spark, inputs.resolve_output_folder(spark, output))
    edits_df = inputs.table(spark, data_dir, "hsn_edits")
    lookup_upkeep.init_lookup_table(store, inputs.lookup(spark, data_dir))
    lookup_upkeep.apply_lookup_edits(store, edits_df)
    return lookup_upkeep.read_stored_lookup(store)


_EDITED_LOOKUP_SQL = f"""{LINES_SQL}, edits AS (
    SELECT {code_sql(cell_sql("hs_code"))} AS code, * FROM hsn_edits WHERE code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY edited_at DESC, edit_id DESC) = 1
), edited AS (
    SELECT code AS HS_CODE, hsn_description AS HSN_DESCRIPTION, main_category AS MAIN_CATEGORY,
        sub_category AS SUB_CATEGORY, gst_rate AS GST_Rate, left(code, 6) AS HS6,
        if(code IN (SELECT hs_code FROM entries), 'replaced', 'added') AS origin
    FROM edits
    UNION ALL
    SELECT hs_code, hsn_description, main_category, sub_category, gst_rate, left(hs_code, 6), 'listed'
    FROM entries WHERE hs_code NOT IN (SELECT code FROM edits)
)"""
LOOKUP_UPSERT_SQL = f"{_EDITED_LOOKUP_SQL} FROM edited"


def reclassification_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the stored history with the updated lookup, and return the lines whose classification changed."""
    output = inputs.resolve_output_folder(spark, output)
    history_df = build_classified_lines(
        inputs.load_valued_lines(spark, data_dir), inputs.lookup(spark, data_dir)
    )
    updated_lookup_df = lookup_upsert(spark, data_dir, output)
    store = Store(spark, output)
    lookup_upkeep.store_classified_lines(store, history_df)
    return cast_decimals_to_double(lookup_upkeep.reclassify(store, updated_lookup_df))


RECLASSIFICATION_BACKFILL_SQL = f"""{_EDITED_LOOKUP_SQL}
SELECT line_id, a.Year, a.HS_CODE, a.landed::DOUBLE AS GrandTotal_INR,
    a.HSN_DESCRIPTION AS old_description, b.HSN_DESCRIPTION AS new_description,
    a.MAIN_CATEGORY AS old_main_category, b.MAIN_CATEGORY AS new_main_category,
    a.SUB_CATEGORY AS old_sub_category, b.SUB_CATEGORY AS new_sub_category
FROM cleaned a JOIN ({classified_sql("typed", "edited")}) b USING (line_id)
WHERE (a.HSN_DESCRIPTION, a.MAIN_CATEGORY, a.SUB_CATEGORY) <> (b.HSN_DESCRIPTION, b.MAIN_CATEGORY, b.SUB_CATEGORY)"""


def incremental_report_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_starts: Sequence[str] = LOAD_STARTS,
) -> DataFrame:
    """Load the lines incrementally, skipping completed loads, and return a snapshot of the year summary per load."""
    store = Store(spark, inputs.resolve_output_folder(spark, output))
    lookup_df = materialize(inputs.lookup(spark, data_dir), "lookup")
    for load_no, raw_df in enumerate(
        split_by_time(
            inputs.load_raw_lines(spark, data_dir), "received_at", load_starts
        ),
        start=1,
    ):
        refresh.apply_load(store, load_no, raw_df, lookup_df)
    return cast_decimals_to_double(store.read(refresh.SUMMARY_HISTORY))


INCREMENTAL_REPORT_REFRESH_SQL = f"""{LINES_SQL}, so_far AS (
    SELECT *, avg(Duty_pct) OVER (PARTITION BY load_no) AS mean
    FROM (SELECT *, unnest([1, 2, 3]) AS load_no FROM valued)
    WHERE load_no > (received_at >= '2024-01-01')::INT + (received_at >= '2025-01-01')::INT
)
SELECT * EXCLUDE (mean),
    GrandTotal_INR / nullif(lag(GrandTotal_INR) OVER (PARTITION BY load_no ORDER BY Year), 0) - 1 AS YoY_GrandTotal_pct,
    mean AS avg_duty_pct
FROM (SELECT load_no, Year, {TOTALS_SQL}, max(mean) AS mean FROM so_far GROUP BY load_no, Year)"""


def corrections_merge(
    spark: SparkSession, data_dir: str, output: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Store the raw lines, merge amendments and cancellations in batches, and return the result."""
    store = Store(spark, inputs.resolve_output_folder(spark, output))
    corrections_df = inputs.table(spark, data_dir, "shipment_corrections")
    corrections.init_raw_table(store, inputs.load_raw_lines(spark, data_dir))
    for batch_df in _split_into_batches(corrections_df, "corrected_at", deliveries):
        corrections.apply_corrections(store, batch_df)
    return corrections.read_corrected_lines(store)


CORRECTIONS_MERGE_SQL = f"""
WITH latest AS (
    FROM shipment_corrections
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY corrected_at DESC, correction_id DESC) = 1
)
SELECT line_id, 'original' AS origin, {SHEET_CELLS_SQL} FROM shipments ANTI JOIN latest USING (line_id)
UNION ALL
SELECT line_id, if(line_id IN (SELECT line_id FROM shipments), 'replaced', 'added'), {SHEET_CELLS_SQL}
FROM latest WHERE change_kind <> 'cancel'"""


def resent_files_reload(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 2
) -> DataFrame:
    """Load the CSV deliveries, replacing earlier versions of re-sent files, and return a summary per stored file."""
    store = Store(spark, inputs.resolve_output_folder(spark, output))
    for batch_df in _split_into_batches(
        inputs.table(spark, data_dir, "csv_files"), "received_at", loads
    ):
        resent_files.load_deliveries(store, batch_df)
    return cast_decimals_to_double(resent_files.summarize_current_files(store))


def consolidated_shipments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Consolidate the lines from all channels into one cleaned table, and return row counts by outcome."""
    table_names = (
        "shipments",
        "shipment_corrections",
        "workbook_files",
        "csv_files",
        "hsn_lookup",
    )
    paths = [inputs.path(data_dir, name) for name in table_names]
    store = consolidation.consolidated_shipments(
        spark, *paths, inputs.resolve_output_folder(spark, output)
    )
    return cast_decimals_to_double(store.read(consolidation.ROW_ACCOUNT))


# SQL cannot parse the files, so this expects their lines and header audits in <channel>_lines and <channel>_audit.
_DELIVERED_ROWS_SQL = " UNION ALL BY NAME ".join(
    f"""SELECT *, '{channel}' AS source_file, file_id NOT IN (
        SELECT arg_max(file_id, (received_at, file_id)) FROM {channel}_audit WHERE status = 'ok' GROUP BY file_name
    ) AS superseded FROM {channel}_lines""" for channel in consolidation.CHANNELS[1:]
)
ACCOUNT_OF_UNPACKED_ROWS_SQL = f"""
WITH received AS MATERIALIZED (
    SELECT * REPLACE (row_number() OVER () AS line_id), NULL AS received_at, NULL::VARCHAR AS remarks FROM (
        SELECT *, 'table' AS source_file, false AS superseded FROM ({CORRECTIONS_MERGE_SQL})
        UNION ALL BY NAME {_DELIVERED_ROWS_SQL}
    )
), fates AS (
    SELECT e.*, CASE WHEN superseded THEN 'superseded' WHEN DATE IS NULL THEN 'undated'
        WHEN 1 < row_number() OVER (
            PARTITION BY superseded, {", ".join(SHEET_COLUMNS)}
            ORDER BY list_position({list(consolidation.CHANNELS)}, source_file)
        ) THEN 'copy' ELSE 'kept' END AS fate,
        CASE WHEN fate = 'kept' AND TOTAL_VALUE_INR > 0 THEN DUTY_PAID_INR::DOUBLE / TOTAL_VALUE_INR::DOUBLE END AS rate
    FROM ({LINES_SQL.replace("FROM shipments", "FROM received")} FROM every_line) e
    JOIN (SELECT line_id, superseded FROM received) USING (line_id)
)
SELECT source_file AS channel, fate, coalesce(year(DATE)::VARCHAR, 'UNDATED') AS year_label, count(*) AS row_count,
    sum(coalesce(TOTAL_VALUE_INR, 0) + coalesce(DUTY_PAID_INR, 0))::DOUBLE AS GrandTotal_INR,
    count(*) FILTER (round(rate, 12) > (SELECT round(avg(rate), 12) FROM fates)) AS exception_count
FROM fates GROUP BY 1, 2, 3"""


def cleaned_table_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the cleaned lines in quarterly batches, compact the table, and return line and file counts per year."""
    store = Store(spark, inputs.resolve_output_folder(spark, output))
    load_counts_df = compaction.load_by_quarter(
        store, inputs.load_valued_lines(spark, data_dir), inputs.lookup(spark, data_dir)
    )
    file_counts_df = compaction.compact(store)
    totals_df = compaction.compute_year_control_totals(
        store.read(lookup_upkeep.CLASSIFIED_LINES)
    )
    return cast_decimals_to_double(
        load_counts_df.join(totals_df, "Year").join(file_counts_df, "Year")
    )


QUARTERLY_LOADS_SQL = f"""{LINES_SQL}
SELECT Year, count(DISTINCT date_trunc('quarter', received_at)) AS load_count, count(*) AS line_count,
    sum(landed)::DOUBLE AS GrandTotal_INR
FROM typed GROUP BY Year"""
