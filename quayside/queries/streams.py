"""Queries that replay historical data through a streaming job and return its output table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.frames import cast_decimals_to_double
from quayside.queries import inputs
from quayside.queries.duty import RATED_LINES_SQL
from quayside.queries.inputs import (
    LINES_SQL,
    TOTALS_SQL,
    amount_sql,
    date_sql,
    strip_sql,
)
from quayside.queries.lines import TYPED_CELLS_SQL
from quayside.schema import (
    CORRECTIONS_SCHEMA,
    SHIPMENTS_SCHEMA,
    WORKBOOK_DELIVERIES_SCHEMA,
)
from quayside.sources.scratch import materialize
from quayside.streaming import alerts, corrections, lines, suppliers, totals
from quayside.streaming.jobs import StreamJob
from quayside.streaming.replay import Archive, replay


def _load_shipments_archive(spark: SparkSession, data_dir: str) -> Archive:
    return Archive(
        inputs.load_raw_lines(spark, data_dir), "received_at", SHIPMENTS_SCHEMA
    )


def _snapshot_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the lookup so that every micro-batch is classified against the same snapshot."""
    return materialize(inputs.lookup(spark, data_dir), "lookup")


def _run_replay(
    job_factory: Callable[..., StreamJob], output: str | None, *archives: Archive
) -> DataFrame:
    output_dir = inputs.resolve_output_folder(archives[0].rows.sparkSession, output)
    return cast_decimals_to_double(
        replay(
            partial(job_factory, output=output_dir),
            *archives,
            inboxes=f"{output_dir}/inboxes",
        )
    )


def stream_clean_shipments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append lines to the cleaned table as they arrive and return its main columns."""
    job_factory = partial(
        lines.clean_shipments, lookup=_snapshot_lookup(spark, data_dir)
    )
    dimension_columns = (
        "line_id",
        "DATE",
        "Year",
        "SUPPLIER_IEC",
        "HS_CODE",
        "MAIN_CATEGORY",
        "SUB_CATEGORY",
        "PARSED_MODEL",
    )
    measure_columns = (
        "QUANTITY_FINAL",
        "UNIT_PRICE_USD_FINAL",
        "GrandTotal_INR",
        "Duty_pct",
    )
    return _run_replay(
        job_factory, output, _load_shipments_archive(spark, data_dir)
    ).select(*dimension_columns, *measure_columns)


STREAM_CLEAN_SHIPMENTS_SQL = f"""{LINES_SQL}
SELECT line_id, DATE, Year, SUPPLIER_IEC, HS_CODE, MAIN_CATEGORY, SUB_CATEGORY, PARSED_MODEL,
    QUANTITY_FINAL::DOUBLE AS QUANTITY_FINAL, UNIT_PRICE_USD_FINAL::DOUBLE AS UNIT_PRICE_USD_FINAL,
    landed::DOUBLE AS GrandTotal_INR, Duty_pct
FROM cleaned"""


def stream_workbook_inbox(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each workbook exactly once as it arrives and return the per-file ingestion log."""
    deliveries = Archive(
        inputs.table(spark, data_dir, "workbook_files"),
        "received_at",
        WORKBOOK_DELIVERIES_SCHEMA,
    )
    ingestion_log = _run_replay(lines.workbook_inbox, output, deliveries)
    return ingestion_log.select(
        "file_id", "status", "row_count", "dated_rows", "GrandTotal_INR"
    )


def stream_monthly_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate monthly totals by main category; late-arriving lines update the month of their shipment date."""
    job_factory = partial(
        totals.monthly_totals, lookup=_snapshot_lookup(spark, data_dir)
    )
    return _run_replay(job_factory, output, _load_shipments_archive(spark, data_dir))


STREAM_MONTHLY_TOTALS_SQL = f"""{LINES_SQL}
SELECT month_start, MAIN_CATEGORY, count(*) AS shipment_count, {TOTALS_SQL}
FROM cleaned GROUP BY month_start, MAIN_CATEGORY"""


def stream_distinct_shipments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate shipments within and across files, however late a duplicate arrives."""
    return _run_replay(
        lines.distinct_shipments, output, _load_shipments_archive(spark, data_dir)
    )


STREAM_DISTINCT_SHIPMENTS_SQL = (
    f"{LINES_SQL} SELECT DISTINCT {TYPED_CELLS_SQL} FROM typed"
)


def stream_supplier_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the current profile of each supplier."""
    profiles = _run_replay(
        suppliers.supplier_profiles, output, _load_shipments_archive(spark, data_dir)
    )
    count_columns = ("line_count", "code_count")
    return profiles.select(
        "SUPPLIER_IEC",
        "first_date",
        "last_date",
        *count_columns,
        "GrandTotal_INR",
        "last_model",
    )


STREAM_SUPPLIER_PROFILES_SQL = f"""{LINES_SQL}
SELECT SUPPLIER_IEC, min(DATE) AS first_date, max(DATE) AS last_date, count(*) AS line_count,
    count(DISTINCT HS_CODE) AS code_count, sum(landed)::DOUBLE AS GrandTotal_INR,
    last(PARSED_MODEL ORDER BY DATE, line_id) AS last_model
FROM valued GROUP BY SUPPLIER_IEC"""


def stream_supplier_spells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group each supplier's shipments into activity sessions; late-arriving lines can extend or merge sessions."""
    return _run_replay(
        suppliers.supplier_spells, output, _load_shipments_archive(spark, data_dir)
    )


STREAM_SUPPLIER_SPELLS_SQL = f"""{LINES_SQL}, days AS (
    SELECT IEC, DATE::DATE AS day, count(*) AS lines, sum(landed) AS landed
    FROM typed WHERE IEC IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT *, coalesce(day - lag(day) OVER (PARTITION BY IEC ORDER BY day) > 30, true) AS starts FROM days
)
SELECT IEC, first_day, max(day) AS last_day, sum(lines)::BIGINT AS line_count, sum(landed)::DOUBLE AS GrandTotal_INR
FROM (SELECT *, max(day) FILTER (starts) OVER (PARTITION BY IEC ORDER BY day) AS first_day FROM steps)
GROUP BY IEC, first_day"""


def stream_duty_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the lines whose duty rate is well above the mean of previously received lines with the same HS code."""
    return _run_replay(
        alerts.duty_alerts, output, _load_shipments_archive(spark, data_dir)
    )


STREAM_DUTY_ALERTS_SQL = f"""{RATED_LINES_SQL}
SELECT line_id, received_at, HS_CODE, Duty_pct, count(*) OVER history AS history_count,
    avg(Duty_pct) OVER history AS history_mean
FROM rated WINDOW history AS (PARTITION BY HS_CODE ORDER BY received_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
QUALIFY history_count >= 10 AND round(Duty_pct - history_mean, 12) > 0.1"""


def stream_correction_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the change in landed cost for each correction made within 30 days of its line's arrival."""
    corrections_archive = Archive(
        inputs.table(spark, data_dir, "shipment_corrections"),
        "corrected_at",
        CORRECTIONS_SCHEMA,
    )
    return _run_replay(
        corrections.correction_effects,
        output,
        _load_shipments_archive(spark, data_dir),
        corrections_archive,
    )


STREAM_CORRECTION_EFFECTS_SQL = f"""{LINES_SQL}, versions AS (
    SELECT DISTINCT correction_id, line_id, corrected_at,
        if(change_kind = 'cancel' OR {date_sql("date")} IS NULL, 0,
            coalesce({amount_sql(strip_sql("total_value_inr"))}, 0)
            + coalesce({amount_sql(strip_sql("duty_paid_inr"))}, 0)
        ) AS corrected
    FROM shipment_corrections
)
SELECT correction_id, line_id, coalesce(landed, 0)::DOUBLE AS original_inr, corrected::DOUBLE AS corrected_inr,
    (corrected - coalesce(landed, 0))::DOUBLE AS change_inr
FROM versions JOIN shipments USING (line_id) LEFT JOIN typed USING (line_id)
WHERE corrected_at BETWEEN shipments.received_at - INTERVAL 720 HOURS AND shipments.received_at + INTERVAL 720 HOURS"""
