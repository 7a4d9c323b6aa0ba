"""Derive per-line cost columns: final quantity and price, landed cost, duty rate, unit costs and the exception flag."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.measures import (
    exceeds_limit,
    landed_cost,
    mean_rate,
    divide_if_positive,
)
from quayside.operators.frames import get_line_key_columns, select_with_pushdown_barrier


@cache
def _cost_expressions() -> dict[str, Column]:
    return {
        "QUANTITY_FINAL": F.when(F.col("QUANTITY") != 0, F.col("QUANTITY")).otherwise(
            F.col("PARSED_QTY")
        ),
        "UNIT_PRICE_USD_FINAL": F.coalesce("UNIT_PRICE_USD", "PARSED_UNITPRICE_USD"),
        "GrandTotal_INR": landed_cost(),
        "Duty_pct": divide_if_positive("DUTY_PAID_INR", "TOTAL_VALUE_INR"),
        "Duty_per_unit_INR": divide_if_positive("DUTY_PAID_INR", "QUANTITY_FINAL"),
        "UNIT_PRICE_INR_COMPUTED": divide_if_positive(
            "TOTAL_VALUE_INR", "QUANTITY_FINAL"
        ),
    }


def _with_cost_columns(lines: DataFrame, *names: str) -> DataFrame:
    return lines.withColumns({name: _cost_expressions()[name] for name in names})


def resolve_quantity(lines: DataFrame) -> DataFrame:
    """Add ``QUANTITY_FINAL``: the declared quantity, falling back to the parsed quantity if it is null or zero."""
    return _with_cost_columns(lines, "QUANTITY_FINAL")


def resolve_unit_price(lines: DataFrame) -> DataFrame:
    """Add ``UNIT_PRICE_USD_FINAL``: the declared price (even if zero), falling back to the parsed price in any currency."""
    return _with_cost_columns(lines, "UNIT_PRICE_USD_FINAL")


def grand_total(lines: DataFrame) -> DataFrame:
    """Add ``GrandTotal_INR``, the landed cost: value plus duty, never null."""
    return _with_cost_columns(lines, "GrandTotal_INR")


def duty_pct(lines: DataFrame) -> DataFrame:
    """Add ``Duty_pct``: duty as a fraction of value, or null unless the value is positive."""
    return _with_cost_columns(lines, "Duty_pct")


def duty_per_unit(lines: DataFrame) -> DataFrame:
    """Add ``Duty_per_unit_INR``, which is null unless the quantity is positive."""
    return _with_cost_columns(lines, "Duty_per_unit_INR")


def unit_price_inr(lines: DataFrame) -> DataFrame:
    """Add ``UNIT_PRICE_INR_COMPUTED``: pre-duty value per unit, or null unless the quantity is positive."""
    return _with_cost_columns(lines, "UNIT_PRICE_INR_COMPUTED")


def unit_economics(lines: DataFrame) -> DataFrame:
    """Add all six cost columns to typed lines whose descriptions have been parsed."""
    base_costs_df = _with_cost_columns(
        lines, "QUANTITY_FINAL", "UNIT_PRICE_USD_FINAL", "GrandTotal_INR", "Duty_pct"
    )
    return _with_cost_columns(
        base_costs_df, "Duty_per_unit_INR", "UNIT_PRICE_INR_COMPUTED"
    )


def avg_duty_pct(lines: DataFrame) -> DataFrame:
    """Return one row with the count (``rated_lines``) and unweighted mean (``avg_duty_pct``) of non-null duty rates."""
    return lines.agg(
        F.count("Duty_pct").alias("rated_lines"),
        mean_rate("Duty_pct").alias("avg_duty_pct"),
    )


def flag_duty_exceptions(
    lines: DataFrame, threshold_df: DataFrame | None = None
) -> DataFrame:
    """Add ``Duty_Exception``, a non-null flag that is true when the line's duty rate is above average.

    ``threshold_df`` is a single-row DataFrame with ``avg_duty_pct``. By default it is computed from ``lines``,
    which requires a second scan of the date, value and duty columns but does not shuffle the lines.
    """
    threshold_df = avg_duty_pct(lines) if threshold_df is None else threshold_df
    return lines.withColumn(
        "Duty_Exception",
        exceeds_limit("Duty_pct", threshold_df.select("avg_duty_pct").scalar()),
    )


def duty_exceptions(lines: DataFrame) -> DataFrame:
    """Return lines with an above-average duty rate, including the average as ``avg_duty_pct``."""
    threshold = (
        avg_duty_pct(lines).select("avg_duty_pct").scalar().alias("avg_duty_pct")
    )
    rates_df = select_with_pushdown_barrier(
        lines,
        *get_line_key_columns(lines),
        "Year",
        "HS_CODE",
        "SUPPLIER_IEC",
        "Duty_pct"
    )
    return rates_df.select("*", threshold).filter(
        exceeds_limit("Duty_pct", F.col("avg_duty_pct"))
    )
