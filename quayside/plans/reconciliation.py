"""Reconcile stored summary tables against line-level totals before a report is released."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.measures import zero_if_null, sum_as_decimal
from quayside.operators.frames import stacked
from quayside.sources.store import Store

RELATIVE_TOLERANCE = 1e-9

# Map each measure to its column name in the line items and in each summary table.
_LINE_MEASURES = {
    "value": "TOTAL_VALUE_INR",
    "grand_total": "GrandTotal_INR",
    "quantity": "QUANTITY_FINAL",
}
_SUMMARY_MEASURES = {
    "value": "Total_Value_INR",
    "grand_total": "GrandTotal_INR",
    "quantity": "Total_Qty",
}
RECONCILED_TABLES = {
    "year_summary": _SUMMARY_MEASURES,
    "model_summary": {**_SUMMARY_MEASURES, "quantity": "Sum_Qty"},
    "supplier_summary": _SUMMARY_MEASURES,
    "hsn_summary": _SUMMARY_MEASURES,
    "hsn_top_with_others": _SUMMARY_MEASURES,
}
_HS_CODE_TABLES = ("hsn_summary", "hsn_top_with_others")


def _build_measure_map(measure_aggs: dict[str, Column]) -> Column:
    return F.map_from_arrays(F.lit(list(measure_aggs)), F.array(*measure_aggs.values()))


def reconcile_report(lines: DataFrame, report_store: Store) -> DataFrame:
    """Compare summary and line-level totals per table and measure. ``balanced`` marks a match within tolerance.

    The HS code summaries exclude lines with a null code, so the total of those lines is reported in ``left_out``.
    """
    is_missing_code = F.col("HS_CODE").isNull()
    expected_aggs = {
        measure: F.struct(
            zero_if_null(sum_as_decimal(column)).alias("all"),
            zero_if_null(sum_as_decimal(F.when(is_missing_code, F.col(column)))).alias(
                "uncoded"
            ),
        )
        for measure, column in _LINE_MEASURES.items()
    }
    summary_totals_df = stacked(
        report_store.read(table)
        .agg(
            _build_measure_map(
                {
                    measure: zero_if_null(sum_as_decimal(column))
                    for measure, column in columns.items()
                }
            ).alias("sums")
        )
        .select(
            F.lit(table).alias("table_name"),
            F.explode("sums").alias("measure", "summary_total"),
        )
        for table, columns in RECONCILED_TABLES.items()
    )
    excluded_total = F.when(
        F.col("table_name").isin(*_HS_CODE_TABLES), F.col("expected.uncoded")
    ).otherwise(0)
    difference = F.col("summary_total") + F.col("left_out") - F.col("cleaned_total")
    return (
        summary_totals_df.withColumn(
            "expected",
            F.try_element_at(
                lines.agg(_build_measure_map(expected_aggs)).scalar(), F.col("measure")
            ),
        )
        .withColumns(
            {"cleaned_total": F.col("expected.all"), "left_out": excluded_total}
        )
        .select("table_name", "measure", "cleaned_total", "summary_total", "left_out")
        .withColumn(
            "balanced", F.abs(difference) <= RELATIVE_TOLERANCE * F.abs("cleaned_total")
        )
    )
