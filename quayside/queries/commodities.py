"""Queries on imports by commodity code and category."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import commodities, consignments
from quayside.operators.classification import classify
from quayside.operators.costing import flag_duty_exceptions
from quayside.operators.frames import cast_decimals_to_double
from quayside.operators.lines import compute_subtotals
from quayside.queries import inputs
from quayside.queries.inputs import LINES_SQL, TOTALS_SQL, strip_sql
from quayside.sources.scratch import materialize


def _load_classified_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify(
        compute_subtotals(inputs.load_valued_lines(spark, data_dir), "HS_CODE"),
        inputs.lookup(spark, data_dir),
    )


def hsn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per commodity code, with its rank and its share of all imports that have a code."""
    return cast_decimals_to_double(
        commodities.hsn_summary(_load_classified_subtotals(spark, data_dir))
    )


_RANKED_CODES_SQL = f"""{LINES_SQL}, ranks AS (
    SELECT HS_CODE, (row_number() OVER (ORDER BY sum(landed) DESC, HS_CODE))::INT AS place,
        sum(sum(landed)) OVER () AS overall
    FROM typed WHERE HS_CODE IS NOT NULL GROUP BY HS_CODE
), ranked AS (
    FROM cleaned JOIN ranks USING (HS_CODE)
)"""
_SHARE_SQL = "if(max(overall) > 0, sum(landed)::DOUBLE / max(overall)::DOUBLE, 0) AS Pct_Contribution"
HSN_SUMMARY_SQL = f"""{_RANKED_CODES_SQL}
SELECT HS_CODE, mode(HSN_DESCRIPTION) AS HSN_Description, {TOTALS_SQL}, {_SHARE_SQL}, place AS Rank
FROM ranked GROUP BY HS_CODE, place"""


def hsn_top_with_others(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 commodity codes by landed cost, with the rest aggregated into one row."""
    code_totals_df = materialize(
        commodities.hsn_totals(_load_classified_subtotals(spark, data_dir)),
        "code-totals",
    )
    return cast_decimals_to_double(commodities.hsn_top_with_others(code_totals_df))


HSN_TOP_WITH_OTHERS_SQL = f"""{_RANKED_CODES_SQL}
SELECT if(place <= 25, HS_CODE, 'OTHERS') AS HS_CODE, if(place <= 25, HSN_DESCRIPTION, 'OTHERS') AS HSN_Description,
    {TOTALS_SQL}, {_SHARE_SQL}, if(place <= 25, place, 999) AS Rank
FROM ranked GROUP BY ALL"""


def hsn_top_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 commodity codes with their shares of all imports and of the top 10, for a pie chart."""
    code_totals_df = compute_subtotals(
        inputs.load_valued_lines(spark, data_dir), "HS_CODE"
    ).select("HS_CODE", "GrandTotal_INR")
    return cast_decimals_to_double(
        commodities.hsn_top_share(
            materialize(code_totals_df, "code-totals").dropna(subset="HS_CODE")
        )
    )


HSN_TOP_SHARE_SQL = f"""{_RANKED_CODES_SQL}
SELECT place AS Rank, HS_CODE, sum(landed)::DOUBLE AS GrandTotal_INR, {_SHARE_SQL},
    sum(landed)::DOUBLE / nullif(sum(sum(landed)) OVER (), 0)::DOUBLE AS share_of_top
FROM ranked WHERE place <= 10 GROUP BY place, HS_CODE"""


def hsn_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipments per commodity code."""
    return commodities.hsn_frequency(inputs.load_typed_lines(spark, data_dir))


HSN_FREQUENCY_SQL = f"""{LINES_SQL}
SELECT HS_CODE, count(*) AS shipment_count FROM typed WHERE HS_CODE IS NOT NULL GROUP BY HS_CODE"""


def category_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and share of landed cost per main category and sub-category."""
    return cast_decimals_to_double(
        commodities.category_contribution(_load_classified_subtotals(spark, data_dir))
    )


CATEGORY_CONTRIBUTION_SQL = f"""{LINES_SQL}
SELECT MAIN_CATEGORY, SUB_CATEGORY, {TOTALS_SQL}, {_SHARE_SQL}
FROM (SELECT *, sum(landed) OVER () AS overall FROM cleaned) GROUP BY MAIN_CATEGORY, SUB_CATEGORY"""


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of totals over year, main category and port for pivot tables and dashboards."""
    lines_df = classify(
        flag_duty_exceptions(inputs.load_valued_lines(spark, data_dir)),
        inputs.lookup(spark, data_dir),
    )
    return cast_decimals_to_double(commodities.dashboard_cube(lines_df))


DASHBOARD_CUBE_SQL = f"""{LINES_SQL}
SELECT grouping(Year, MAIN_CATEGORY, entry)::INT AS summed_over, coalesce(Year::VARCHAR, 'ALL') AS year_label,
    coalesce(MAIN_CATEGORY, 'ALL') AS category, coalesce(entry, 'ALL') AS port, count(*) AS line_count,
    count(DISTINCT IEC) AS supplier_count, count(*) FILTER (Duty_Exception) AS exception_count, {TOTALS_SQL}
FROM (SELECT *, coalesce(nullif(upper({strip_sql("PORT_CODE")}), ''), 'UNKNOWN_PORT') AS entry FROM cleaned)
GROUP BY CUBE (Year, MAIN_CATEGORY, entry) HAVING count(*) > 0"""


def hs_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly imports by chapter, heading, subheading and full commodity code."""
    return cast_decimals_to_double(
        commodities.hs_hierarchy_rollup(inputs.load_valued_lines(spark, data_dir))
    )


HS_HIERARCHY_ROLLUP_SQL = f"""{LINES_SQL}, levels AS (
    SELECT Year, left(HS_CODE, digits) AS hs_prefix, digits, count(*) AS line_count,
        coalesce(sum(DUTY_PAID_INR), 0)::DOUBLE AS Total_Duty_INR, sum(landed)::DOUBLE AS GrandTotal_INR
    FROM (SELECT *, unnest([0, 2, 4, 6, 8]) AS digits FROM typed)
    WHERE regexp_full_match(HS_CODE, '[0-9]+') AND length(HS_CODE) >= greatest(digits, 2) GROUP BY ALL
)
SELECT child.*, CASE WHEN parent.GrandTotal_INR > 0 THEN child.GrandTotal_INR / parent.GrandTotal_INR END
    AS share_of_parent
FROM levels child JOIN levels parent
    ON child.Year = parent.Year AND child.digits = parent.digits + 2 AND parent.hs_prefix = left(child.hs_prefix, -2)"""


def quantity_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly quantity and landed cost per unit for each code, keeping pieces, sets and kilograms separate."""
    return cast_decimals_to_double(
        commodities.quantity_by_unit(inputs.load_valued_lines(spark, data_dir))
    )


QUANTITY_BY_UNIT_SQL = f"""{LINES_SQL}
SELECT Year, HS_CODE,
    CASE stated WHEN 'PIECES' THEN 'PCS' WHEN 'NOS' THEN 'PCS' WHEN 'SETS' THEN 'SET' WHEN 'KGS' THEN 'KG'
        ELSE stated END AS unit_family,
    count(*) AS line_count, sum(QUANTITY_FINAL)::DOUBLE AS Total_Qty, sum(landed)::DOUBLE AS GrandTotal_INR,
    GrandTotal_INR / Total_Qty AS landed_per_unit_inr
FROM (SELECT *, coalesce(nullif(upper({strip_sql("UNIT")}), ''), PARSED_UNIT, 'UNKNOWN') AS stated FROM valued)
WHERE HS_CODE IS NOT NULL AND QUANTITY_FINAL > 0 AND TOTAL_VALUE_INR > 0 GROUP BY 1, 2, 3"""


def codes_imported_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of commodity codes that co-occur in at least three consignments, with their lift."""
    return consignments.find_cooccurring_codes(inputs.load_typed_lines(spark, data_dir))


CODES_IMPORTED_TOGETHER_SQL = f"""{LINES_SQL}, held AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY IEC, DATE::DATE, PORT_CODE) AS consignment, HS_CODE AS code
    FROM typed WHERE IEC IS NOT NULL AND HS_CODE IS NOT NULL
), counted_codes AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS times, max(consignment) OVER () AS consignments FROM held
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS together, a.times AS count_a, b.times AS count_b,
    count(*) * max(a.consignments) / (a.times * b.times) AS lift
FROM counted_codes a JOIN counted_codes b ON a.consignment = b.consignment AND a.code < b.code
GROUP BY a.code, b.code, a.times, b.times HAVING count(*) >= 3"""
