"""Line-level shipment queries: the individual cleaning stages and the full cleaning pipeline."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import classification, cleaning, costing, extraction, keywords
from quayside.operators.frames import cast_decimals_to_double
from quayside.operators.lines import build_cleaned_data
from quayside.plans.publishing import write_report
from quayside.queries import inputs
from quayside.queries.inputs import (
    LINES_SQL,
    NON_WORD_RE,
    SPACE_RE,
    amount_sql,
    strip_sql,
)
from quayside.schema import LOOKUP_ATTRIBUTES, SHEET_COLUMNS


def _select_line_columns(lines: DataFrame, *columns: str) -> DataFrame:
    return cast_decimals_to_double(lines.select("line_id", *columns))


def raw_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return an audit snapshot of all raw lines, normalising only headers and missing-value markers."""
    snapshot = cleaning.raw_snapshot(inputs.load_raw_lines(spark, data_dir))
    return write_report(
        {"raw_snapshot": snapshot}, inputs.resolve_output_folder(spark, output)
    ).read("raw_snapshot")


RAW_SNAPSHOT_SQL = f"{LINES_SQL} FROM snapshot"


def typed_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that have a valid date, with dates and amounts parsed and codes normalised."""
    return _select_line_columns(
        inputs.load_typed_lines(spark, data_dir), *SHEET_COLUMNS, "Year", "SUPPLIER_IEC"
    )


TYPED_CELLS_SQL = """
    PORT_CODE, DATE, IEC, HS_CODE, GOODS_DESCRIPTION, TOTAL_VALUE_INR::DOUBLE AS TOTAL_VALUE_INR,
    DUTY_PAID_INR::DOUBLE AS DUTY_PAID_INR, UNIT_PRICE_USD::DOUBLE AS UNIT_PRICE_USD, QUANTITY::DOUBLE AS QUANTITY,
    UNIT, TOTAL_VALUE_USD::DOUBLE AS TOTAL_VALUE_USD"""
TYPED_SHIPMENTS_SQL = (
    f"{LINES_SQL} SELECT line_id, {TYPED_CELLS_SQL}, Year, SUPPLIER_IEC FROM typed"
)


def extract_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the model from the start of each goods description."""
    return _select_line_columns(
        extraction.extract_model(inputs.load_typed_lines(spark, data_dir)),
        "PARSED_MODEL",
    )


EXTRACT_MODEL_SQL = f"{LINES_SQL} SELECT line_id, PARSED_MODEL FROM valued"


def extract_quantity_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the quantity and unit from each goods description."""
    lines = (
        inputs.load_typed_lines(spark, data_dir)
        .transform(extraction.extract_quantity)
        .transform(extraction.extract_unit)
    )
    return _select_line_columns(lines, "PARSED_QTY", "PARSED_UNIT")


EXTRACT_QUANTITY_UNIT_SQL = f"{LINES_SQL} SELECT line_id, PARSED_QTY::DOUBLE AS PARSED_QTY, PARSED_UNIT FROM valued"


def extract_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the unit price and currency from each goods description."""
    return _select_line_columns(
        extraction.extract_price(inputs.load_typed_lines(spark, data_dir)),
        "PARSED_UNITPRICE_USD",
        "PARSED_CURRENCY",
    )


EXTRACT_PRICE_SQL = f"""{LINES_SQL}
SELECT line_id, PARSED_UNITPRICE_USD::DOUBLE AS PARSED_UNITPRICE_USD, PARSED_CURRENCY FROM valued"""


def extract_model_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line's parsed model into a model name and a model number."""
    return _select_line_columns(
        extraction.extract_model_parts(inputs.load_valued_lines(spark, data_dir)),
        "model_name",
        "model_number",
    )


EXTRACT_MODEL_PARTS_SQL = f"""{LINES_SQL}
SELECT line_id,
    coalesce(array_to_string([w FOR w IN words IF NOT regexp_matches(w, '[0-9]')], ' '), '') AS model_name,
    [w FOR w IN words IF regexp_matches(w, '[0-9]') AND regexp_matches(w, '[A-Z]')][1] AS model_number
FROM (SELECT line_id, regexp_split_to_array(PARSED_MODEL, '{SPACE_RE}+') AS words FROM valued)"""


def extract_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the capacity from each goods description, in its original unit and in millilitres."""
    lines = extraction.extract_capacity(inputs.load_typed_lines(spark, data_dir))
    return _select_line_columns(lines, "capacity_value", "capacity_unit", "capacity_ml")


EXTRACT_CAPACITY_SQL = rf"""{LINES_SQL}, found AS (
    SELECT line_id, regexp_extract(
        text, '([0-9]+(?:,[0-9]{{3}})*(?:\.[0-9]+)?){SPACE_RE}*(ML|LTR|L)(?:$|{NON_WORD_RE})', ['figure', 'unit']
    ) AS capacity
    FROM typed
)
SELECT line_id, amount::DOUBLE AS capacity_value, nullif(capacity.unit, '') AS capacity_unit,
    (amount * if(capacity.unit = 'ML', 1, 1000))::DOUBLE AS capacity_ml
FROM (SELECT *, {amount_sql("replace(capacity.figure, ',', '')")} AS amount FROM found)"""


def classify_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each line with its HSN description, categories, GST rate and lookup match type."""
    lines = classification.classify(
        inputs.load_typed_lines(spark, data_dir), inputs.lookup(spark, data_dir)
    )
    return _select_line_columns(lines, "HS_CODE", *LOOKUP_ATTRIBUTES, "match_kind")


CLASSIFY_SHIPMENTS_SQL = f"""{LINES_SQL}
SELECT line_id, HS_CODE, HSN_DESCRIPTION, MAIN_CATEGORY, SUB_CATEGORY, GST_Rate, match_kind FROM cleaned"""


def subcategory_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each line a sub-category using the keyword rules, falling back to the HSN lookup."""
    lines = classification.classify(
        inputs.load_typed_lines(spark, data_dir), inputs.lookup(spark, data_dir)
    )
    rules = inputs.table(spark, data_dir, "keyword_rules")
    return _select_line_columns(
        keywords.subcategory_by_keyword(lines, rules), "rule_id", "SUB_CATEGORY"
    )


SUBCATEGORY_BY_KEYWORD_SQL = f"""{LINES_SQL}, rules AS (
    FROM keyword_rules WHERE sub_category IS NOT NULL AND {strip_sql("keyword")} <> ''
)
SELECT line_id, rule_id, coalesce(rules.sub_category, cleaned.SUB_CATEGORY) AS SUB_CATEGORY
FROM cleaned LEFT JOIN rules ON contains(text, upper(replace(keyword, 'ß', 'SS')))
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY priority NULLS LAST, rule_id) = 1"""


def unit_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's final quantity and unit price, landed cost, duty rate and per-unit costs."""
    final_columns = ("QUANTITY_FINAL", "UNIT_PRICE_USD_FINAL", "GrandTotal_INR")
    ratio_columns = ("Duty_pct", "Duty_per_unit_INR", "UNIT_PRICE_INR_COMPUTED")
    return _select_line_columns(
        inputs.load_valued_lines(spark, data_dir), *final_columns, *ratio_columns
    )


UNIT_ECONOMICS_SQL = f"""{LINES_SQL}
SELECT line_id, QUANTITY_FINAL::DOUBLE AS QUANTITY_FINAL, UNIT_PRICE_USD_FINAL::DOUBLE AS UNIT_PRICE_USD_FINAL,
    landed::DOUBLE AS GrandTotal_INR, Duty_pct, Duty_per_unit_INR, UNIT_PRICE_INR_COMPUTED
FROM valued"""


def duty_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines whose duty rate exceeds the mean duty rate across all lines."""
    return costing.duty_exceptions(inputs.load_valued_lines(spark, data_dir))


DUTY_EXCEPTIONS_SQL = f"""{LINES_SQL}
SELECT line_id, Year, HS_CODE, SUPPLIER_IEC, Duty_pct, avg(Duty_pct) OVER () AS avg_duty_pct
FROM typed QUALIFY round(Duty_pct, 12) > round(avg_duty_pct, 12)"""


def cleaned_shipments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned table partitioned by year, overwriting any previous version, and return it."""
    cleaned = build_cleaned_data(
        inputs.load_raw_lines(spark, data_dir), inputs.lookup(spark, data_dir)
    )
    return write_report(
        {"cleaned_shipments": cleaned}, inputs.resolve_output_folder(spark, output)
    ).read("cleaned_shipments")


CLEANED_SHIPMENTS_SQL = f"""{LINES_SQL}
SELECT line_id, PORT_CODE, DATE, Year, IEC, HS_CODE, HSN_DESCRIPTION, MAIN_CATEGORY, SUB_CATEGORY, GOODS_DESCRIPTION,
    PARSED_MODEL, PARSED_QTY::DOUBLE AS PARSED_QTY, PARSED_UNIT, PARSED_UNITPRICE_USD::DOUBLE AS PARSED_UNITPRICE_USD,
    PARSED_CURRENCY, QUANTITY::DOUBLE AS QUANTITY, QUANTITY_FINAL::DOUBLE AS QUANTITY_FINAL, UNIT,
    UNIT_PRICE_USD::DOUBLE AS UNIT_PRICE_USD, UNIT_PRICE_USD_FINAL::DOUBLE AS UNIT_PRICE_USD_FINAL,
    UNIT_PRICE_INR_COMPUTED, TOTAL_VALUE_INR::DOUBLE AS TOTAL_VALUE_INR, DUTY_PAID_INR::DOUBLE AS DUTY_PAID_INR,
    landed::DOUBLE AS GrandTotal_INR, Duty_pct, Duty_per_unit_INR, Duty_Exception, SUPPLIER_IEC
FROM cleaned"""
