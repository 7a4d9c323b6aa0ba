"""Time-series aggregations of imports. Functions expect the output of ``valued_lines`` unless noted otherwise."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.measures import (
    sum_columns,
    growth_rate,
    month_start,
    safe_divide,
    summary_total_aggs,
    total,
)
from quayside.operators.frames import select_with_pushdown_barrier

LATE_AFTER_DAYS = 30


def yoy_growth(years: DataFrame) -> DataFrame:
    """Add year-over-year landed cost growth to yearly totals. After a gap, compare with the nearest earlier year."""
    # An unpartitioned window is safe here: its input has only one row per year.
    previous_total = F.lag("GrandTotal_INR").over(Window.orderBy("Year"))
    return years.withColumn(
        "YoY_GrandTotal_pct", growth_rate("GrandTotal_INR", previous_total)
    )


def year_summary(lines: DataFrame) -> DataFrame:
    """Aggregate value, duty, landed cost and quantity by year, and add landed cost growth."""
    return yoy_growth(lines.groupBy("Year").agg(*summary_total_aggs()))


def get_latest_year(df: DataFrame) -> DataFrame:
    """Return a single row with the maximum ``Year`` of line items or a summary, or null if the input is empty."""
    return df.agg(F.max("Year").alias("Year"))


def filter_latest_year(df: DataFrame) -> DataFrame:
    """Filter line items or a summary to the latest year. For line items, this avoids parsing the other years."""
    return df.filter(F.col("Year") == get_latest_year(df).scalar())


def compute_monthly_trend(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate the line count and the four summary totals by calendar month and any ``group_cols``."""
    return lines.groupBy(month_start(), *group_cols).agg(
        F.count("*").alias("shipment_count"), *summary_total_aggs()
    )


def hsn_rolling_months(lines: DataFrame) -> DataFrame:
    """Compute monthly, trailing 12-month and prior-year landed cost per HS code, zero-filling gaps between months."""
    amount = F.col("GrandTotal_INR")
    hs_code_window = Window.partitionBy("HS_CODE").orderBy("month_start")
    months_until_next = F.months_between(
        F.lead("month_start").over(hs_code_window), "month_start"
    ).cast("int")
    return (
        select_with_pushdown_barrier(lines, "HS_CODE", month_start(), "GrandTotal_INR")
        .filter(F.col("HS_CODE").isNotNull())
        .groupBy("HS_CODE", "month_start")
        .agg(*sum_columns("GrandTotal_INR"))
        .withColumn("covered", F.coalesce(months_until_next, F.lit(1)))
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("covered") - 1)))
        .select(
            "HS_CODE",
            F.add_months("month_start", "step").alias("month_start"),
            F.when(F.col("step") == 0, amount).otherwise(0).alias("GrandTotal_INR"),
        )
        .withColumns(
            {
                "trailing_12m_inr": F.sum(amount).over(
                    hs_code_window.rowsBetween(-11, Window.currentRow)
                ),
                "year_before_inr": F.lag(amount, 12).over(hs_code_window),
            }
        )
    )


def growth_price_volume(lines: DataFrame) -> DataFrame:
    """Decompose the year-over-year change in import value into price, volume, new-model and dropped-model effects."""
    model_totals_df = (
        select_with_pushdown_barrier(
            lines, "Year", "PARSED_MODEL", "TOTAL_VALUE_INR", "QUANTITY_FINAL"
        )
        .filter(
            (F.col("PARSED_MODEL") != "")
            & (F.col("QUANTITY_FINAL") > 0)
            & (F.col("TOTAL_VALUE_INR") > 0)
        )
        .groupBy("Year", "PARSED_MODEL")
        .agg(
            F.sum("TOTAL_VALUE_INR").alias("value"),
            F.sum("QUANTITY_FINAL").alias("quantity"),
        )
    )
    # Emit each model-year row twice: as the current period of its own year and as the prior period of the next.
    is_prior_year = F.col("years_back") == 1
    yoy_df = (
        model_totals_df.withColumn("years_back", F.explode(F.lit([0, 1])))
        .groupBy((F.col("Year") + F.col("years_back")).alias("Year"), "PARSED_MODEL")
        .agg(
            *(
                F.sum(F.when(~is_prior_year, F.col(name))).alias(f"{name}_now")
                for name in ("value", "quantity")
            ),
            *(
                F.sum(F.when(is_prior_year, F.col(name))).alias(f"{name}_before")
                for name in ("value", "quantity")
            ),
        )
    )
    current_value = F.col("value_now")
    prior_value = F.col("value_before")
    current_price = safe_divide(current_value, "quantity_now")
    prior_price = safe_divide(prior_value, "quantity_before")
    return (
        yoy_df.groupBy("Year")
        .agg(
            F.count_if(current_value.isNotNull() & prior_value.isNotNull()).alias(
                "matched_models"
            ),
            total((current_price - prior_price) * F.col("quantity_now")).alias(
                "price_effect_inr"
            ),
            total(
                (F.col("quantity_now") - F.col("quantity_before")) * prior_price
            ).alias("volume_effect_inr"),
            total(F.when(prior_value.isNull(), current_value)).alias("new_models_inr"),
            total(F.when(current_value.isNull(), -prior_value)).alias(
                "dropped_models_inr"
            ),
            (F.sum(current_value) - F.sum(prior_value)).alias("value_change_inr"),
        )
        .filter(F.col("value_change_inr").isNotNull())
    )


def late_arrival_restatement(
    lines: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Summarize the count and landed cost of late-arriving lines by shipment month."""
    delay_days = F.datediff(
        F.col("received_at").cast("date"), F.col("DATE").cast("date")
    )
    is_late = delay_days > late_after_days
    return lines.groupBy(month_start()).agg(
        F.count("*").alias("line_count"),
        F.count_if(is_late).alias("late_lines"),
        total(F.when(~is_late, F.col("GrandTotal_INR"))).alias("on_time_inr"),
        total(F.when(is_late, F.col("GrandTotal_INR"))).alias("late_inr"),
        F.max(delay_days).alias("max_delay_days"),
    )
