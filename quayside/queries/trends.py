"""Time-series queries on imports."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import trends
from quayside.operators.frames import cast_decimals_to_double
from quayside.queries import inputs
from quayside.queries.inputs import LINES_SQL, TOTALS_SQL


def year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual import cost, including duty, and its year-over-year growth."""
    return cast_decimals_to_double(
        trends.year_summary(inputs.load_valued_lines(spark, data_dir))
    )


YEAR_SUMMARY_SQL = f"""{LINES_SQL}
SELECT *, GrandTotal_INR / nullif(lag(GrandTotal_INR) OVER (ORDER BY Year), 0) - 1 AS YoY_GrandTotal_pct
FROM (SELECT Year, {TOTALS_SQL} FROM valued GROUP BY Year)"""


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, value, duty, landed cost and quantity per calendar month."""
    return cast_decimals_to_double(
        trends.compute_monthly_trend(inputs.load_valued_lines(spark, data_dir))
    )


MONTHLY_TREND_SQL = f"""{LINES_SQL}
SELECT month_start, count(*) AS shipment_count, {TOTALS_SQL} FROM valued GROUP BY month_start"""


def hsn_rolling_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled monthly series per HS code, with its trailing 12-month total and prior-year value."""
    return cast_decimals_to_double(
        trends.hsn_rolling_months(inputs.load_valued_lines(spark, data_dir))
    )


HSN_ROLLING_MONTHS_SQL = f"""{LINES_SQL}, months AS (
    SELECT HS_CODE, month_start, sum(landed) AS landed FROM typed WHERE HS_CODE IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT HS_CODE, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM months GROUP BY HS_CODE
)
SELECT HS_CODE, month_start, coalesce(landed, 0)::DOUBLE AS GrandTotal_INR,
    (sum(coalesce(landed, 0)) OVER (series ROWS 11 PRECEDING))::DOUBLE AS trailing_12m_inr,
    (lag(coalesce(landed, 0), 12) OVER series)::DOUBLE AS year_before_inr
FROM calendar LEFT JOIN months USING (HS_CODE, month_start)
WINDOW series AS (PARTITION BY HS_CODE ORDER BY month_start)"""


def growth_price_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each year's change in value into price, volume, new-model and dropped-model effects."""
    return cast_decimals_to_double(
        trends.growth_price_volume(inputs.load_valued_lines(spark, data_dir))
    )


GROWTH_PRICE_VOLUME_SQL = f"""{LINES_SQL}, bought AS (
    SELECT Year, PARSED_MODEL, sum(TOTAL_VALUE_INR) AS paid, sum(QUANTITY_FINAL) AS units,
        paid::DOUBLE / units::DOUBLE AS price
    FROM valued WHERE PARSED_MODEL <> '' AND QUANTITY_FINAL > 0 AND TOTAL_VALUE_INR > 0 GROUP BY Year, PARSED_MODEL
)
SELECT coalesce(this.Year, past.Year + 1) AS Year, count(this.paid + past.paid) AS matched_models,
    coalesce(sum((this.price - past.price) * this.units), 0) AS price_effect_inr,
    coalesce(sum((this.units - past.units) * past.price), 0) AS volume_effect_inr,
    coalesce(sum(this.paid) FILTER (past.paid IS NULL), 0)::DOUBLE AS new_models_inr,
    coalesce(sum(-past.paid) FILTER (this.paid IS NULL), 0)::DOUBLE AS dropped_models_inr,
    (sum(this.paid) - sum(past.paid))::DOUBLE AS value_change_inr
FROM bought this FULL JOIN bought past ON this.PARSED_MODEL = past.PARSED_MODEL AND this.Year = past.Year + 1
GROUP BY 1 HAVING count(this.paid) > 0 AND count(past.paid) > 0"""


def late_arrival_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much lines arriving over 30 days late restate each month, to show when its total is reliable."""
    return cast_decimals_to_double(
        trends.late_arrival_restatement(inputs.load_valued_lines(spark, data_dir))
    )


LATE_ARRIVAL_RESTATEMENT_SQL = f"""{LINES_SQL}
SELECT month_start, count(*) AS line_count, count(*) FILTER (delay > 30) AS late_lines,
    coalesce(sum(landed) FILTER (delay <= 30), 0)::DOUBLE AS on_time_inr,
    coalesce(sum(landed) FILTER (delay > 30), 0)::DOUBLE AS late_inr, max(delay)::INT AS max_delay_days
FROM (SELECT *, received_at::DATE - DATE::DATE AS delay FROM typed) GROUP BY month_start"""
