"""Queries that publish and validate the import report."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.classification import classify
from quayside.operators.frames import cast_decimals_to_double
from quayside.plans import reconciliation, releases, report, review
from quayside.plans.publishing import describe_report, write_report
from quayside.queries import (
    commodities,
    inputs,
    lines,
    models,
    suppliers,
    trends,
    upkeep,
)
from quayside.queries.inputs import LINES_SQL
from quayside.sources.scratch import materialize
from quayside.sources.store import Store


def import_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the thirteen report tables and return the row count and grand total of each."""
    source_path = inputs.path(data_dir, "shipments")
    lookup_path = inputs.path(data_dir, "hsn_lookup")
    return describe_report(
        report.import_report(
            spark, source_path, lookup_path, inputs.resolve_output_folder(spark, output)
        )
    )


_TABLES_WITH_TOTALS = {
    "cleaned_shipments": lines.CLEANED_SHIPMENTS_SQL,
    "year_summary": trends.YEAR_SUMMARY_SQL,
    "hsn_summary": commodities.HSN_SUMMARY_SQL,
    "hsn_top_with_others": commodities.HSN_TOP_WITH_OTHERS_SQL,
    "hsn_top_share": commodities.HSN_TOP_SHARE_SQL,
    "model_summary": models.MODEL_SUMMARY_SQL,
    "top_models_latest_year": models.TOP_MODELS_LATEST_YEAR_SQL,
    "supplier_summary": suppliers.SUPPLIER_SUMMARY_SQL,
    "active_suppliers": suppliers.ACTIVE_SUPPLIERS_SQL,
    "top_supplier_trend": suppliers.TOP_SUPPLIER_TREND_SQL,
}
IMPORT_REPORT_SQL = """
SELECT 'raw_snapshot' AS table_name, count(*) AS row_count, NULL::DOUBLE AS grand_total_inr FROM shipments
UNION ALL SELECT 'lookup', count(DISTINCT hs_code), NULL FROM hsn_lookup
UNION ALL SELECT 'run_notes', 1, NULL
""" + "\n".join(
    f"UNION ALL SELECT '{name}', count(*), sum(GrandTotal_INR::DECIMAL(38, 6))::DOUBLE FROM ({sql})"
    for name, sql in _TABLES_WITH_TOTALS.items()
)


def run_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata of a report run: its source, assumptions and duty threshold."""
    return report.run_notes(inputs.load_valued_lines(spark, data_dir), "shipments")


RUN_NOTES_SQL = f"""{LINES_SQL}
SELECT 'shipments' AS source_name, count(Duty_pct) AS rated_lines, avg(Duty_pct) AS avg_duty_pct,
    avg(Duty_pct)::VARCHAR::DECIMAL(38, 4)::VARCHAR AS threshold_text, '{report.ASSUMPTIONS}' AS assumptions
FROM typed"""


def report_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the five main summary tables and reconcile each measure's total against the cleaned lines."""
    classified = report.summed_columns(
        classify(
            inputs.load_valued_lines(spark, data_dir), inputs.lookup(spark, data_dir)
        )
    )
    classified = materialize(classified, "summed-columns")
    tables = (
        table
        for table in report.build_summary_tables(classified)
        if table[0] in reconciliation.RECONCILED_TABLES
    )
    stored_report = write_report(tables, inputs.resolve_output_folder(spark, output))
    return cast_decimals_to_double(
        reconciliation.reconcile_report(classified, stored_report)
    )


_SUMMARY_AMOUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, unnest({list(columns)}) AS measure,
        unnest([{", ".join(columns.values())}])::DECIMAL(38, 6) AS amount FROM ({_TABLES_WITH_TOTALS[name]})
    UNION ALL SELECT '{name}', unnest({list(columns)}), 0"""
    for name, columns in reconciliation.RECONCILED_TABLES.items()
)
REPORT_RECONCILIATION_SQL = f"""{LINES_SQL}, line_sums AS (
    SELECT measure, sum(amount) AS overall, sum(amount) FILTER (HS_CODE IS NULL) AS uncoded
    FROM (
        SELECT HS_CODE, unnest(['value', 'grand_total', 'quantity']) AS measure,
            unnest([TOTAL_VALUE_INR, landed, QUANTITY_FINAL]) AS amount
        FROM valued
    ) GROUP BY measure
)
SELECT table_name, measure, coalesce(max(overall), 0)::DOUBLE AS cleaned_total, sum(amount)::DOUBLE AS summary_total,
    coalesce(max(uncoded) FILTER (table_name LIKE 'hsn%'), 0)::DOUBLE AS left_out,
    abs(summary_total + left_out - cleaned_total) <= 1e-9 * abs(cleaned_total) AS balanced
FROM ({_SUMMARY_AMOUNTS_SQL}) LEFT JOIN line_sums USING (measure) GROUP BY table_name, measure"""


def report_release(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the report to stable paths, republish it with corrections applied, and return the changed totals."""
    paths = [
        inputs.path(data_dir, name)
        for name in ("shipments", "shipment_corrections", "hsn_lookup")
    ]
    return releases.run_report_release(
        spark, *paths, inputs.resolve_output_folder(spark, output)
    )


_FIGURES_SQL = f"""{LINES_SQL}
SELECT table_name, if(table_name = 'hsn_summary', 'ALL', Year::VARCHAR) AS year_label, item, sum(landed)::DOUBLE AS inr
FROM (
    SELECT Year, landed, unnest(['year_summary', 'hsn_summary', 'model_summary', 'supplier_summary']) AS table_name,
        unnest(['ALL', HS_CODE, PARSED_MODEL, SUPPLIER_IEC]) AS item
    FROM valued
) WHERE item IS NOT NULL GROUP BY ALL"""
REPORT_RELEASE_SQL = f"""
WITH corrected AS (
    SELECT *, NULL AS source_file, NULL AS received_at, NULL::VARCHAR AS remarks FROM ({upkeep.CORRECTIONS_MERGE_SQL})
)
SELECT table_name, year_label, item,
    CASE WHEN a.inr IS NULL THEN 'added' WHEN b.inr IS NULL THEN 'removed' ELSE 'restated' END AS change,
    a.inr AS old_inr, b.inr AS new_inr
FROM ({_FIGURES_SQL}) a FULL JOIN ({_FIGURES_SQL.replace("FROM shipments", "FROM corrected")}) b
    USING (table_name, year_label, item)
WHERE a.inr IS DISTINCT FROM b.inr"""


def stored_year_review(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned lines, then compare the latest year with the prior year per item using only the stored data."""
    store = Store(spark, inputs.resolve_output_folder(spark, output))
    review.store_cleaned_lines(
        store, inputs.load_raw_lines(spark, data_dir), inputs.lookup(spark, data_dir)
    )
    return cast_decimals_to_double(review.review_stored_year(store))


STORED_YEAR_REVIEW_SQL = f"""{LINES_SQL}, items AS (
    SELECT unnest({list(review.DIMENSIONS)}) AS dimension, unnest([{", ".join(review.DIMENSIONS.values())}]) AS item,
        Year AS shipped, (SELECT max(Year) FROM typed) AS latest, Duty_Exception, landed
    FROM cleaned
)
SELECT dimension, item, latest AS Year, count(*) FILTER (shipped = latest) AS line_count,
    count(*) FILTER (shipped = latest AND Duty_Exception) AS exception_count,
    coalesce(sum(landed) FILTER (shipped = latest), 0)::DOUBLE AS GrandTotal_INR,
    coalesce(sum(landed) FILTER (shipped < latest), 0)::DOUBLE AS previous_year_inr
FROM items WHERE item IS NOT NULL AND shipped >= latest - 1 GROUP BY dimension, item, latest"""
