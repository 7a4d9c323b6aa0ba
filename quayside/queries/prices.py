"""Queries on unit prices and exchange rates."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import currency, prices
from quayside.operators.frames import cast_decimals_to_double
from quayside.queries import inputs
from quayside.queries.inputs import LINES_SQL


def undervalued_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines declared at under half their model's yearly median unit price, with the duty at stake."""
    return prices.undervalued_shipments(inputs.load_valued_lines(spark, data_dir))


UNDERVALUED_SHIPMENTS_SQL = f"""{LINES_SQL}
SELECT line_id, Year, PARSED_MODEL, SUPPLIER_IEC, UNIT_PRICE_INR_COMPUTED,
    median(UNIT_PRICE_INR_COMPUTED) OVER peers AS median_price_inr, count(*) OVER peers AS peer_count,
    median_price_inr * QUANTITY_FINAL - TOTAL_VALUE_INR AS value_gap_inr, value_gap_inr * Duty_pct AS duty_at_stake_inr
FROM valued WHERE PARSED_MODEL <> '' AND UNIT_PRICE_INR_COMPUTED > 0
WINDOW peers AS (PARTITION BY Year, PARSED_MODEL)
QUALIFY peer_count >= 5 AND round(UNIT_PRICE_INR_COMPUTED / median_price_inr, 12) < 0.5"""


def repeat_purchase_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each repeat purchase's unit price with the previous purchase of the same model and supplier."""
    return prices.repeat_purchase_prices(inputs.load_valued_lines(spark, data_dir))


REPEAT_PURCHASE_PRICES_SQL = f"""{LINES_SQL}
SELECT line_id, IEC, PARSED_MODEL, UNIT_PRICE_INR_COMPUTED, lag(line_id) OVER history AS previous_line_id,
    lag(UNIT_PRICE_INR_COMPUTED) OVER history AS previous_price_inr,
    UNIT_PRICE_INR_COMPUTED / previous_price_inr AS price_ratio,
    (DATE::DATE - lag(DATE::DATE) OVER history)::INT AS days_since
FROM valued WHERE IEC IS NOT NULL AND PARSED_MODEL <> '' AND UNIT_PRICE_INR_COMPUTED > 0
WINDOW history AS (PARTITION BY IEC, PARSED_MODEL ORDER BY DATE, line_id) QUALIFY previous_line_id IS NOT NULL"""


def cheapest_supplier_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest supplier per year and model, and the cost of that year's volume at its price."""
    return cast_decimals_to_double(
        prices.cheapest_supplier_by_model(inputs.load_valued_lines(spark, data_dir))
    )


CHEAPEST_SUPPLIER_BY_MODEL_SQL = f"""{LINES_SQL}, offers AS (
    SELECT Year, PARSED_MODEL, IEC, sum(TOTAL_VALUE_INR) AS paid, sum(QUANTITY_FINAL) AS units,
        paid::DOUBLE / units::DOUBLE AS price
    FROM valued WHERE IEC IS NOT NULL AND PARSED_MODEL <> '' AND QUANTITY_FINAL > 0 AND TOTAL_VALUE_INR > 0
    GROUP BY Year, PARSED_MODEL, IEC
)
SELECT Year, PARSED_MODEL, count(*) AS supplier_count, first(IEC ORDER BY round(price, 6), IEC) AS cheapest_iec,
    first(price ORDER BY round(price, 6), IEC) AS best_price_inr, sum(units)::DOUBLE AS Total_Qty,
    sum(paid)::DOUBLE AS Total_Value_INR, Total_Qty * best_price_inr AS value_at_best_inr
FROM offers GROUP BY Year, PARSED_MODEL HAVING count(*) >= 2"""


def described_prices_converted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert unit prices parsed from descriptions to INR and USD at the exchange rate as of the shipment date."""
    rates = inputs.table(spark, data_dir, "exchange_rates")
    return currency.described_prices_converted(
        inputs.load_valued_lines(spark, data_dir), rates
    )


_RATES_SQL = f"""{LINES_SQL}, rates AS (
    FROM exchange_rates WHERE isfinite(inr_per_unit) AND inr_per_unit > 0
    QUALIFY row_number() OVER (PARTITION BY currency, valid_from ORDER BY published_at DESC, inr_per_unit DESC) = 1
), dollar AS (
    FROM rates WHERE currency = 'USD'
)"""
DESCRIBED_PRICES_CONVERTED_SQL = f"""{_RATES_SQL}, converted AS (
    SELECT line_id, PARSED_CURRENCY, PARSED_UNITPRICE_USD::DOUBLE AS described_price,
        if(PARSED_CURRENCY = 'INR', 1, rates.inr_per_unit) AS inr_per_unit, dollar.inr_per_unit AS dollar_rate
    FROM valued
    ASOF LEFT JOIN rates ON rates.currency = PARSED_CURRENCY AND DATE::DATE >= rates.valid_from
    ASOF LEFT JOIN dollar ON DATE::DATE >= dollar.valid_from
    WHERE PARSED_CURRENCY IS NOT NULL AND PARSED_UNITPRICE_USD IS NOT NULL
)
SELECT * EXCLUDE (dollar_rate), described_price * inr_per_unit AS price_inr,
    if(PARSED_CURRENCY = 'USD', described_price, price_inr / dollar_rate) AS price_usd
FROM converted"""


def exchange_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines whose implied INR per USD rate is more than 10% off the customs rate on the shipment date."""
    return currency.exchange_rate_check(
        inputs.load_typed_lines(spark, data_dir),
        inputs.table(spark, data_dir, "exchange_rates"),
    )


EXCHANGE_RATE_CHECK_SQL = f"""{_RATES_SQL}
SELECT line_id, DATE, SUPPLIER_IEC, TOTAL_VALUE_INR::DOUBLE / TOTAL_VALUE_USD::DOUBLE AS implied_rate,
    inr_per_unit AS official_rate, TOTAL_VALUE_INR - TOTAL_VALUE_USD * inr_per_unit AS value_gap_inr
FROM typed ASOF JOIN dollar ON DATE::DATE >= valid_from
WHERE TOTAL_VALUE_INR > 0 AND TOTAL_VALUE_USD > 0 AND round(implied_rate / inr_per_unit, 12) NOT BETWEEN 0.9 AND 1.1"""
