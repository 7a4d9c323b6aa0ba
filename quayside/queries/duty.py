"""Queries on the duty paid."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import duty
from quayside.operators.frames import cast_decimals_to_double
from quayside.queries import inputs
from quayside.queries.inputs import LINES_SQL

RATED_LINES_SQL = f"{LINES_SQL}, rated AS (FROM typed WHERE HS_CODE IS NOT NULL AND Duty_pct IS NOT NULL)"


def duty_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the duty rates paid per commodity code and year, alongside the GST rate from the lookup."""
    return duty.duty_structure(
        inputs.load_valued_lines(spark, data_dir), inputs.lookup(spark, data_dir)
    )


DUTY_STRUCTURE_SQL = f"""{LINES_SQL}
SELECT Year, HS_CODE, count(*) AS rated_lines, count(*) FILTER (DUTY_PAID_INR = 0) AS duty_free_lines,
    count(*) FILTER (Duty_Exception) AS exception_lines, avg(Duty_pct) AS mean_rate, median(Duty_pct) AS median_rate,
    sum(DUTY_PAID_INR)::DOUBLE / sum(TOTAL_VALUE_INR)::DOUBLE AS effective_rate, max(GST_Rate) AS GST_Rate
FROM cleaned WHERE HS_CODE IS NOT NULL AND Duty_pct IS NOT NULL GROUP BY Year, HS_CODE"""


def duty_outliers_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose duty rate is an outlier relative to the median for their commodity code and year."""
    return duty.duty_outliers_by_code(inputs.load_valued_lines(spark, data_dir))


DUTY_OUTLIERS_BY_CODE_SQL = f"""{RATED_LINES_SQL}
SELECT line_id, Year, HS_CODE, SUPPLIER_IEC, Duty_pct, median(Duty_pct) OVER peers AS median_rate,
    count(*) OVER peers AS peer_count, DUTY_PAID_INR - median_rate * TOTAL_VALUE_INR AS duty_gap_inr
FROM rated WINDOW peers AS (PARTITION BY Year, HS_CODE)
QUALIFY peer_count >= 5 AND round(abs(Duty_pct - median_rate), 12) > 0.05"""


def miscoded_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines declared outside their model's most common subheading, with the duty expected under it."""
    return cast_decimals_to_double(
        duty.miscoded_shipments(inputs.load_valued_lines(spark, data_dir))
    )


MISCODED_SHIPMENTS_SQL = f"""{LINES_SQL}, peers AS (
    SELECT *, left(HS_CODE, 6) AS subheading, mode(left(HS_CODE, 6)) OVER model AS usual_subheading,
        count(*) OVER model AS peer_count
    FROM valued WHERE PARSED_MODEL <> '' AND regexp_full_match(HS_CODE, '[0-9]{{8}}')
    WINDOW model AS (PARTITION BY PARSED_MODEL)
)
SELECT line_id, Year, PARSED_MODEL, HS_CODE, SUPPLIER_IEC, usual_subheading, peer_count,
    count(*) FILTER (subheading = usual_subheading) OVER (PARTITION BY PARSED_MODEL) AS usual_lines,
    median(Duty_pct) FILTER (subheading = usual_subheading) OVER (PARTITION BY PARSED_MODEL, Year) AS usual_rate,
    DUTY_PAID_INR::DOUBLE AS DUTY_PAID_INR, usual_rate * TOTAL_VALUE_INR AS expected_duty_inr
FROM peers QUALIFY peer_count >= 5 AND 5 * usual_lines >= 4 * peer_count AND subheading <> usual_subheading"""


def duty_rate_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of stable duty rate per commodity code, inferred from the monthly median rate paid."""
    return duty.duty_rate_periods(inputs.load_valued_lines(spark, data_dir))


DUTY_RATE_PERIODS_SQL = f"""{RATED_LINES_SQL}, months AS (
    SELECT HS_CODE, month_start, count(*) AS lines, median(Duty_pct) AS rate FROM rated GROUP BY ALL HAVING lines >= 3
), steps AS (
    SELECT *, coalesce(round(abs(rate - lag(rate) OVER (PARTITION BY HS_CODE ORDER BY month_start)), 12) > 0.01, true)
        AS starts
    FROM months
), periods AS (
    SELECT *, max(month_start) FILTER (starts) OVER (PARTITION BY HS_CODE ORDER BY month_start) AS first_month
    FROM steps
)
SELECT HS_CODE, first_month, max(month_start) AS last_month, count(*)::INT AS month_count,
    sum(lines)::BIGINT AS line_count, avg(rate) AS period_rate
FROM periods GROUP BY HS_CODE, first_month"""


def clipped_duty_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a duty alert threshold per commodity code, using iterative sigma clipping to exclude outliers."""
    return duty.clipped_duty_thresholds(inputs.load_valued_lines(spark, data_dir))


CLIPPED_DUTY_THRESHOLDS_SQL = f"""{RATED_LINES_SQL}, passes AS (
    WITH RECURSIVE kept AS (
        SELECT 0 AS pass, HS_CODE, Duty_pct FROM rated
        UNION ALL
        SELECT pass + 1, HS_CODE, Duty_pct FROM kept WHERE pass < 10 WINDOW code AS (PARTITION BY HS_CODE)
        QUALIFY abs(Duty_pct - avg(Duty_pct) OVER code) <= 3 * stddev_pop(Duty_pct) OVER code + 0.000001
    )
    SELECT HS_CODE, pass, count(*) AS lines, avg(Duty_pct) AS mean, stddev_pop(Duty_pct) AS deviation
    FROM kept GROUP BY HS_CODE, pass
)
SELECT HS_CODE, max(lines) AS rated_lines, min(lines) AS kept_lines, arg_max(mean, pass) AS usual_rate,
    arg_max(mean + 3 * deviation, pass) AS upper_threshold, (count(DISTINCT lines) - 1)::INT AS rounds
FROM passes GROUP BY HS_CODE"""


def duty_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic monetary unit sample for audit, with 100 draws per year weighted by landed cost."""
    return cast_decimals_to_double(
        duty.duty_audit_sample(inputs.load_valued_lines(spark, data_dir))
    )


DUTY_AUDIT_SAMPLE_SQL = f"""{LINES_SQL}, laid_out AS (
    SELECT line_id, Year, SUPPLIER_IEC, landed, sum(landed) OVER (PARTITION BY Year ORDER BY line_id) AS reach,
        sum(landed) OVER (PARTITION BY Year) AS overall
    FROM typed WHERE landed > 0
)
SELECT line_id, Year, SUPPLIER_IEC, landed::DOUBLE AS GrandTotal_INR, overall::DOUBLE / 100 AS interval_inr,
    len([k FOR k IN range(1, 200, 2) IF k * overall > 200 * (reach - landed) AND k * overall <= 200 * reach])::INT
        AS hits
FROM laid_out WHERE hits > 0"""
