"""Queries on imports by supplier."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import suppliers
from quayside.operators.frames import cast_decimals_to_double
from quayside.plans.publishing import write_report
from quayside.queries import inputs
from quayside.queries.inputs import LINES_SQL
from quayside.sources.scratch import materialize


def supplier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate value, quantity and landed cost by year and supplier."""
    return cast_decimals_to_double(
        suppliers.supplier_summary(inputs.load_valued_lines(spark, data_dir))
    )


SUPPLIER_SUMMARY_SQL = f"""{LINES_SQL}
SELECT Year, SUPPLIER_IEC, coalesce(sum(TOTAL_VALUE_INR), 0)::DOUBLE AS Total_Value_INR,
    coalesce(sum(QUANTITY_FINAL), 0)::DOUBLE AS Total_Qty, sum(landed)::DOUBLE AS GrandTotal_INR
FROM valued GROUP BY Year, SUPPLIER_IEC"""


def active_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the suppliers with shipments in the latest year, with their totals for that year."""
    return cast_decimals_to_double(
        suppliers.active_suppliers(inputs.load_valued_lines(spark, data_dir))
    )


ACTIVE_SUPPLIERS_SQL = f"FROM ({SUPPLIER_SUMMARY_SQL}) QUALIFY Year = max(Year) OVER ()"


def top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five suppliers by landed cost across all years."""
    return cast_decimals_to_double(
        suppliers.top_suppliers(inputs.load_valued_lines(spark, data_dir))
    )


_TOP_FIVE_SQL = f"""{LINES_SQL}, top_five AS (
    SELECT SUPPLIER_IEC, (row_number() OVER (ORDER BY sum(landed) DESC, SUPPLIER_IEC))::INT AS supplier_rank,
        sum(landed)::DOUBLE AS supplier_total_inr
    FROM typed GROUP BY SUPPLIER_IEC QUALIFY supplier_rank <= 5
)"""
TOP_SUPPLIERS_SQL = f"{_TOP_FIVE_SQL} FROM top_five"


def top_supplier_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all shipment lines of the top five suppliers, for drill-down analysis."""
    return cast_decimals_to_double(
        suppliers.top_supplier_shipments(inputs.load_valued_lines(spark, data_dir))
    )


TOP_SUPPLIER_SHIPMENTS_SQL = f"""{_TOP_FIVE_SQL}
SELECT line_id, top_five.*, DATE, HS_CODE, PARSED_MODEL, landed::DOUBLE AS GrandTotal_INR
FROM valued JOIN top_five USING (SUPPLIER_IEC)"""


def top_supplier_trend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the yearly landed cost of the top five suppliers in long format, and write it as a pivot table."""
    summary = suppliers.supplier_summary(inputs.load_valued_lines(spark, data_dir))
    summary = materialize(
        summary.select("Year", "SUPPLIER_IEC", "GrandTotal_INR"), "supplier-totals"
    )
    write_report(
        {"supplier_trend_pivot": suppliers.pivot_supplier_trend(summary)},
        inputs.resolve_output_folder(spark, output),
    )
    return cast_decimals_to_double(suppliers.top_supplier_trend(summary))


TOP_SUPPLIER_TREND_SQL = f"""{_TOP_FIVE_SQL}, cells AS (
    SELECT DISTINCT Year, unnest((SELECT list(SUPPLIER_IEC) FROM top_five)) AS SUPPLIER_IEC
    FROM typed SEMI JOIN top_five USING (SUPPLIER_IEC)
)
SELECT Year, SUPPLIER_IEC, coalesce(sum(landed), 0)::DOUBLE AS GrandTotal_INR
FROM cells LEFT JOIN typed USING (Year, SUPPLIER_IEC) GROUP BY Year, SUPPLIER_IEC"""


def supplier_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and lost suppliers per year, with the landed cost of each group."""
    return cast_decimals_to_double(
        suppliers.supplier_turnover(inputs.load_valued_lines(spark, data_dir))
    )


SUPPLIER_TURNOVER_SQL = f"""{LINES_SQL}, active AS (
    SELECT IEC, Year, sum(landed) AS landed, Year = min(Year) OVER (PARTITION BY IEC) AS is_first
    FROM typed WHERE IEC IS NOT NULL GROUP BY IEC, Year
)
SELECT coalesce(this.Year, past.Year + 1) AS Year,
    CASE WHEN this.IEC IS NULL THEN 'lost' WHEN this.is_first THEN 'new' WHEN past.IEC IS NULL THEN 'returned'
        ELSE 'retained' END AS status,
    count(*) AS supplier_count, coalesce(sum(this.landed), 0)::DOUBLE AS GrandTotal_INR,
    coalesce(sum(past.landed), 0)::DOUBLE AS previous_year_inr
FROM active this FULL JOIN active past ON this.IEC = past.IEC AND this.Year = past.Year + 1
WHERE coalesce(this.Year, past.Year + 1) <= (SELECT max(Year) FROM active) GROUP BY 1, 2"""


def supplier_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each supplier's yearly rank and landed cost with its previous active year."""
    return cast_decimals_to_double(
        suppliers.supplier_rank_moves(
            suppliers.supplier_summary(inputs.load_valued_lines(spark, data_dir))
        )
    )


SUPPLIER_RANK_MOVES_SQL = f"""{LINES_SQL}, ranked AS (
    SELECT Year, SUPPLIER_IEC, sum(landed)::DOUBLE AS GrandTotal_INR,
        row_number() OVER (PARTITION BY Year ORDER BY sum(landed) DESC, SUPPLIER_IEC) AS year_rank
    FROM typed GROUP BY Year, SUPPLIER_IEC
)
SELECT *, lag(Year) OVER history AS previous_year, lag(year_rank) OVER history AS previous_rank,
    GrandTotal_INR / nullif(lag(GrandTotal_INR) OVER history, 0) - 1 AS growth
FROM ranked WINDOW history AS (PARTITION BY SUPPLIER_IEC ORDER BY Year)"""


def supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute supplier concentration (Herfindahl-Hirschman index and top supplier shares) by year and HS code."""
    return cast_decimals_to_double(
        suppliers.supplier_concentration(inputs.load_valued_lines(spark, data_dir))
    )


SUPPLIER_CONCENTRATION_SQL = f"""{LINES_SQL}, shares AS (
    SELECT Year, HS_CODE, IEC, sum(landed) AS spend,
        sum(landed)::DOUBLE / (sum(sum(landed)) OVER (PARTITION BY Year, HS_CODE))::DOUBLE AS part,
        row_number() OVER (PARTITION BY Year, HS_CODE ORDER BY sum(landed) DESC, IEC) AS place
    FROM typed WHERE HS_CODE IS NOT NULL AND IEC IS NOT NULL GROUP BY Year, HS_CODE, IEC HAVING sum(landed) > 0
)
SELECT Year, HS_CODE, count(*) AS supplier_count, sum(spend)::DOUBLE AS GrandTotal_INR,
    sum(part * part) AS concentration, arg_min(IEC, place) AS top_iec, max(part) AS top_share,
    sum(part) FILTER (place <= 3) AS top3_share
FROM shares GROUP BY Year, HS_CODE"""


def supplier_trailing_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 365-day landed cost and duty for each supplier and shipment date."""
    return cast_decimals_to_double(
        suppliers.supplier_trailing_spend(inputs.load_valued_lines(spark, data_dir))
    )


SUPPLIER_TRAILING_SPEND_SQL = f"""{LINES_SQL}
SELECT DISTINCT SUPPLIER_IEC, DATE::DATE AS ship_day,
    (sum(landed) OVER (PARTITION BY SUPPLIER_IEC, DATE::DATE))::DOUBLE AS day_inr, count(*) OVER span AS trailing_lines,
    (sum(landed) OVER span)::DOUBLE AS trailing_inr,
    coalesce(sum(DUTY_PAID_INR) OVER span, 0)::DOUBLE AS trailing_duty_inr
FROM typed WINDOW span AS (PARTITION BY SUPPLIER_IEC ORDER BY DATE::DATE RANGE INTERVAL 364 DAYS PRECEDING)"""
