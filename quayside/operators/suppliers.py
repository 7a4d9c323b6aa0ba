"""Supplier-level import aggregations.

Line items are heavily skewed by supplier, so they are always aggregated before a window is applied. Windows
partitioned by supplier then process only one row per year or per day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.measures import (
    sum_columns,
    top_label_by_score,
    growth_rate,
    zero_if_null,
    safe_divide,
    summary_total_aggs,
    total,
)
from quayside.operators.frames import get_line_key_columns, select_with_pushdown_barrier
from quayside.operators.ordering import landed_cost_order, get_top_n, with_rank
from quayside.operators.trends import filter_latest_year

TRAILING_DAYS = 365


def supplier_summary(lines: DataFrame) -> DataFrame:
    """Aggregate value, quantity and landed cost by year and supplier."""
    return lines.groupBy("Year", "SUPPLIER_IEC").agg(
        *summary_total_aggs("Total_Value_INR", "Total_Qty", "GrandTotal_INR")
    )


def active_suppliers(lines: DataFrame) -> DataFrame:
    """Return the supplier summary for the latest year."""
    return supplier_summary(filter_latest_year(lines))


def top_suppliers(df: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` suppliers by landed cost across all years, from line items or a supplier summary."""
    totals_df = df.groupBy("SUPPLIER_IEC").agg(*sum_columns("GrandTotal_INR"))
    return get_top_n(
        totals_df, n, "supplier_rank", landed_cost_order("SUPPLIER_IEC")
    ).select(
        "SUPPLIER_IEC",
        "supplier_rank",
        F.col("GrandTotal_INR").alias("supplier_total_inr"),
    )


def top_supplier_shipments(lines: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` suppliers' lines with supplier rank and total. A broadcast join avoids shuffling lines."""
    top_suppliers_df = top_suppliers(lines, n)
    return lines.join(F.broadcast(top_suppliers_df), "SUPPLIER_IEC").select(
        *get_line_key_columns(lines),
        *top_suppliers_df.columns,
        "DATE",
        "HS_CODE",
        "PARSED_MODEL",
        "GrandTotal_INR",
    )


def top_supplier_trend(supplier_summary: DataFrame, n: int = 5) -> DataFrame:
    """Compute the landed cost of each top-``n`` supplier for every year in which any of them shipped.

    ``supplier_summary`` is scanned twice, so it should be materialized first.
    """
    top_supplier_codes = (
        top_suppliers(supplier_summary, n).agg(F.collect_list("SUPPLIER_IEC")).scalar()
    )
    supplier = F.col("SUPPLIER_IEC")
    return (
        supplier_summary.withColumn("leading", top_supplier_codes)
        .filter(F.array_contains("leading", supplier))
        .groupBy("Year", "leading")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct(supplier, "GrandTotal_INR"))
            ).alias("spend")
        )
        .select("Year", F.explode("leading").alias("SUPPLIER_IEC"), "spend")
        .select(
            "Year",
            supplier,
            zero_if_null(F.try_element_at("spend", supplier)).alias("GrandTotal_INR"),
        )
    )


def _make_unique_column_names(labels: Sequence[str]) -> list[str]:
    """Append underscores to colliding labels. Comparison ignores case, as Spark does for column names."""
    unique_names: dict[str, str] = {}
    for label in labels:
        while label.lower() in unique_names:
            label += "_"
        unique_names[label.lower()] = label
    return list(unique_names.values())


def pivot_supplier_trend(supplier_summary: DataFrame, n: int = 5) -> DataFrame:
    """Pivot :func:`top_supplier_trend` to ``Year`` plus one column per supplier, named and sorted by code."""
    supplier_codes = sorted(
        row.SUPPLIER_IEC for row in top_suppliers(supplier_summary, n).collect()
    )
    supplier = F.col("SUPPLIER_IEC")
    filtered_df = supplier_summary.filter(supplier.isin(supplier_codes))
    if not supplier_codes:
        return filtered_df.select("Year")
    pivot_aggs = [
        total(F.when(supplier == code, F.col("GrandTotal_INR")))
        for code in supplier_codes
    ]
    return (
        filtered_df.groupBy("Year")
        .agg(*pivot_aggs)
        .toDF(*_make_unique_column_names(["Year", *supplier_codes]))
    )


def supplier_turnover(lines: DataFrame) -> DataFrame:
    """Count new, retained, returned and lost suppliers per year and sum their landed cost. Excludes null IECs."""
    year = F.col("Year")
    amount = F.col("GrandTotal_INR")
    supplier_window = Window.partitionBy("IEC").orderBy("Year")
    previous_active_year = F.lag(year).over(supplier_window)
    supplier_years_df = (
        select_with_pushdown_barrier(lines, "IEC", "Year", "GrandTotal_INR")
        .filter(F.col("IEC").isNotNull())
        .groupBy("IEC", "Year")
        .agg(*sum_columns("GrandTotal_INR"))
        .select(
            "Year",
            F.when(previous_active_year.isNull(), "new")
            .when(previous_active_year == year - 1, "retained")
            .otherwise("returned")
            .alias("status"),
            "GrandTotal_INR",
            F.when(
                previous_active_year == year - 1, F.lag(amount).over(supplier_window)
            ).alias("previous_year_inr"),
            F.lead(year).over(supplier_window).eqNullSafe(year + 1).alias("stays"),
        )
    )
    active_record = F.struct("Year", "status", "GrandTotal_INR", "previous_year_inr")
    churn_record = F.struct(
        (year + 1).alias("Year"),
        F.lit("lost").alias("status"),
        F.lit(None).alias("GrandTotal_INR"),
        amount.alias("previous_year_inr"),
    )
    status_records = F.when(F.col("stays"), F.array(active_record)).otherwise(
        F.array(active_record, churn_record)
    )
    # An unpartitioned window is safe here: its input has at most four rows per year.
    latest_year = F.max(F.when(F.col("status") != "lost", year)).over(
        Window.partitionBy()
    )
    return (
        supplier_years_df.select(F.inline(status_records))
        .groupBy("Year", "status")
        .agg(
            F.count("*").alias("supplier_count"),
            *sum_columns("GrandTotal_INR", "previous_year_inr"),
        )
        .withColumn("last_year", latest_year)
        .filter(year <= F.col("last_year"))
        .drop("last_year")
    )


def supplier_rank_moves(supplier_summary: DataFrame) -> DataFrame:
    """Rank suppliers within each year, and add their rank in and growth since their previous active year."""
    totals_df = supplier_summary.select("Year", "SUPPLIER_IEC", "GrandTotal_INR")
    supplier_window = Window.partitionBy("SUPPLIER_IEC").orderBy("Year")
    return with_rank(
        totals_df, "year_rank", landed_cost_order("SUPPLIER_IEC"), by=["Year"]
    ).withColumns(
        {
            "previous_year": F.lag("Year").over(supplier_window),
            "previous_rank": F.lag("year_rank").over(supplier_window),
            "growth": growth_rate(
                "GrandTotal_INR", F.lag("GrandTotal_INR").over(supplier_window)
            ),
        }
    )


def supplier_concentration(lines: DataFrame) -> DataFrame:
    """Compute the Herfindahl-Hirschman index, top supplier and top-three share per year and HS code."""
    market_keys = ["Year", "HS_CODE"]
    spend = F.col("spend")
    supplier_spend_df = (
        select_with_pushdown_barrier(lines, *market_keys, "IEC", "GrandTotal_INR")
        .filter(F.col("HS_CODE").isNotNull() & F.col("IEC").isNotNull())
        .groupBy(*market_keys, "IEC")
        .agg(F.sum("GrandTotal_INR").alias("spend"))
        .filter(spend > 0)
    )
    market_totals_df = supplier_spend_df.groupBy(*market_keys).agg(
        F.count("*").alias("supplier_count"),
        F.sum(spend).alias("GrandTotal_INR"),
        F.sum(F.pow(spend, 2)).alias("squares"),
    )
    # Spark pushes the row_number limit below the shuffle, so each task emits at most three rows per market.
    top_three_df = (
        supplier_spend_df.withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy(*market_keys).orderBy(spend.desc(), "IEC")
            ),
        )
        .filter(F.col("place") <= 3)
        .groupBy(*market_keys)
        .agg(
            top_label_by_score("IEC", spend).alias("top_iec"),
            F.max(spend).alias("top"),
            F.sum(spend).alias("top3"),
        )
    )
    return market_totals_df.join(top_three_df, market_keys).select(
        *market_keys,
        "supplier_count",
        "GrandTotal_INR",
        safe_divide("squares", F.pow("GrandTotal_INR", 2)).alias("concentration"),
        "top_iec",
        safe_divide("top", "GrandTotal_INR").alias("top_share"),
        safe_divide("top3", "GrandTotal_INR").alias("top3_share"),
    )


def supplier_trailing_spend(lines: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Compute line count, landed cost and duty over the trailing ``days`` calendar days, per supplier and ship date."""
    trailing_window = (
        Window.partitionBy("SUPPLIER_IEC")
        .orderBy(F.unix_date("ship_day"))
        .rangeBetween(1 - days, 0)
    )
    return (
        lines.groupBy("SUPPLIER_IEC", F.col("DATE").cast("date").alias("ship_day"))
        .agg(
            F.count("*").alias("lines"),
            total("GrandTotal_INR").alias("day_inr"),
            *sum_columns("DUTY_PAID_INR"),
        )
        .select(
            "SUPPLIER_IEC",
            "ship_day",
            "day_inr",
            F.sum("lines").over(trailing_window).alias("trailing_lines"),
            F.sum("day_inr").over(trailing_window).alias("trailing_inr"),
            F.sum("DUTY_PAID_INR").over(trailing_window).alias("trailing_duty_inr"),
        )
    )
