"""Convert and validate amounts using the customs exchange rate in effect on the shipment date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.measures import round_rate, safe_divide
from quayside.operators.frames import get_line_key_columns, select_with_pushdown_barrier
from quayside.operators.joins import join_side
from quayside.schema import FIRST_YEAR, LAST_YEAR

# Non-INR currencies used for prices in goods descriptions.
DESCRIBED_FOREIGN_CURRENCIES = ("USD", "CNY")


def build_rate_periods(rates_df: DataFrame) -> DataFrame:
    """Build validity periods for positive, finite rates. ``valid_until`` is exclusive, and null for the latest rate.

    Rates are deduplicated by currency and start date, keeping the latest published and breaking ties by highest rate.
    """
    rate = F.col("inr_per_unit")
    return (
        rates_df.filter((rate > 0) & (rate < float("inf")))
        .groupBy("currency", "valid_from")
        .agg(
            F.max(F.struct("published_at", rate))["inr_per_unit"].alias("inr_per_unit")
        )
        .withColumn(
            "valid_until",
            F.lead("valid_from").over(
                Window.partitionBy("currency").orderBy("valid_from")
            ),
        )
    )


def with_rate_in_force(
    lines: DataFrame, periods: DataFrame, currency: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the INR rate for ``currency`` on each line's date, or null before the first rate.

    This as-of join avoids sorting the lines. Each period is exploded into one row per year it overlaps,
    allowing an equi-join on currency and year with a date range predicate over that year's few periods.
    """
    start_year = F.greatest(F.year("valid_from"), F.lit(FIRST_YEAR))
    end_year = F.least(F.year("valid_until"), F.lit(LAST_YEAR))
    yearly_periods_df = periods.filter(start_year <= end_year).select(
        F.col("currency").alias("_currency"),
        F.explode(F.sequence(start_year, end_year)).alias("_year"),
        F.col("valid_from").alias("_from"),
        F.col("valid_until").alias("_until"),
        F.col("inr_per_unit").alias(name),
    )
    shipment_date = F.col("DATE").cast("date")
    in_period = (shipment_date >= F.col("_from")) & (
        F.col("_until").isNull() | (shipment_date < F.col("_until"))
    )
    keys_match = (currency == F.col("_currency")) & (
        F.year(shipment_date) == F.col("_year")
    )
    return lines.join(
        join_side(yearly_periods_df), keys_match & in_period, "left"
    ).select(*lines.columns, name)


def described_prices_converted(lines: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Convert prices parsed from descriptions to INR and USD, excluding lines without a parsed price or currency."""
    key_columns = get_line_key_columns(lines)
    periods = build_rate_periods(
        rates_df.filter(F.col("currency").isin(*DESCRIBED_FOREIGN_CURRENCIES))
    )
    currency = F.col("PARSED_CURRENCY")
    price = F.col("described_price")
    parsed_price = F.col("PARSED_UNITPRICE_USD").cast("double").alias("described_price")
    return (
        select_with_pushdown_barrier(
            lines, *key_columns, "DATE", currency, parsed_price
        )
        .filter(currency.isNotNull() & price.isNotNull())
        .transform(with_rate_in_force, periods, currency, "listed_rate")
        .transform(with_rate_in_force, periods, F.lit("USD"), "dollar_rate")
        .withColumn(
            "inr_per_unit",
            F.when(currency == "INR", 1.0).otherwise(F.col("listed_rate")),
        )
        .withColumn("price_inr", price * F.col("inr_per_unit"))
        .withColumn(
            "price_usd",
            F.when(currency == "USD", price).otherwise(
                safe_divide("price_inr", "dollar_rate")
            ),
        )
        .select(*key_columns, currency, price, "inr_per_unit", "price_inr", "price_usd")
    )


def exchange_rate_check(
    lines: DataFrame,
    rates_df: DataFrame,
    ratio_bounds: tuple[float, float] = (0.9, 1.1),
) -> DataFrame:
    """Return lines where the ratio of the implied INR/USD rate to the official rate is outside ``ratio_bounds``."""
    key_columns = get_line_key_columns(lines)
    value_inr = F.col("TOTAL_VALUE_INR")
    value_usd = F.col("TOTAL_VALUE_USD")
    value_gap = value_inr - value_usd * F.col("official_rate")
    return (
        select_with_pushdown_barrier(
            lines, *key_columns, "DATE", "SUPPLIER_IEC", value_inr, value_usd
        )
        .filter((value_inr > 0) & (value_usd > 0))
        .withColumn("implied_rate", safe_divide(value_inr, value_usd))
        .transform(
            with_rate_in_force,
            build_rate_periods(rates_df),
            F.lit("USD"),
            "official_rate",
        )
        .filter(
            ~round_rate(safe_divide("implied_rate", "official_rate")).between(
                *ratio_bounds
            )
        )
        .select(
            *key_columns,
            "DATE",
            "SUPPLIER_IEC",
            "implied_rate",
            "official_rate",
            value_gap.alias("value_gap_inr")
        )
    )
