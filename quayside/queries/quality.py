"""Data quality checks on the input data."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import quality, repairs
from quayside.operators.cleaning import get_undated_shipments
from quayside.operators.frames import cast_decimals_to_double
from quayside.plans import ingest
from quayside.plans.publishing import write_report
from quayside.queries import inputs
from quayside.queries.inputs import (
    LINES_SQL,
    NON_WORD_RE,
    SPACE_RE,
    amount_sql,
    cell_sql,
    classified_sql,
    strip_sql,
)
from quayside.schema import AMOUNT_COLUMNS, SHEET_COLUMNS


def header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the headers of every delivered file so that a misspelt header cannot silently yield a null column."""
    workbook_files, csv_files = (
        inputs.table(spark, data_dir, name) for name in ("workbook_files", "csv_files")
    )
    return ingest.audit_delivery_headers(workbook_files, csv_files)


def rejected_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the dates and amounts that fail to parse, and write the dropped lines in full to ``undated_lines``."""
    raw_lines = inputs.load_raw_lines(spark, data_dir)
    write_report(
        {"undated_lines": get_undated_shipments(raw_lines)},
        inputs.resolve_output_folder(spark, output),
    )
    return quality.find_rejected_cells(raw_lines)


REJECTED_CELLS_SQL = f"""{LINES_SQL}, cells AS (
    SELECT line_id, source_file, line_id NOT IN (SELECT line_id FROM typed) AS line_dropped,
        unnest({["DATE", *AMOUNT_COLUMNS]}) AS column_name, unnest([DATE, {", ".join(AMOUNT_COLUMNS)}]) AS raw_value
    FROM shipments
)
SELECT line_id, column_name, source_file, raw_value,
    if({cell_sql("raw_value")} IS NULL, 'missing', 'invalid') AS reason, line_dropped
FROM cells
WHERE if(column_name = 'DATE', line_dropped, reason = 'invalid' AND {amount_sql(strip_sql("raw_value"))} IS NULL)"""


def source_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and inconsistent data per source file, along with the values recovered from descriptions."""
    return quality.source_file_quality(inputs.load_raw_lines(spark, data_dir))


SOURCE_FILE_QUALITY_SQL = f"""{LINES_SQL}
SELECT s.source_file, count(*) AS line_count, count(*) - count(v.line_id) AS undated_lines,
    {" + ".join(f"(count(s.{name}) = 0)::INT" for name in SHEET_COLUMNS)} AS empty_columns,
    count(v.line_id) - count(v.HS_CODE) AS no_code_lines, count(v.line_id) - count(v.IEC) AS no_supplier_lines,
    count(v.line_id) - count(v.Duty_pct) AS no_rate_lines,
    count(v.PARSED_QTY) FILTER (coalesce(v.QUANTITY, 0) = 0) AS recovered_quantities,
    count(v.PARSED_UNITPRICE_USD) FILTER (v.UNIT_PRICE_USD IS NULL) AS recovered_prices
FROM snapshot s LEFT JOIN valued v ON s.line_id = v.line_id GROUP BY s.source_file"""


def repeated_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lines and the amount by which they overstate the reported landed cost."""
    return cast_decimals_to_double(
        quality.repeated_shipments(inputs.load_typed_lines(spark, data_dir))
    )


REPEATED_SHIPMENTS_SQL = f"""{LINES_SQL}
SELECT min(line_id) AS first_line_id, DATE, SUPPLIER_IEC, HS_CODE, count(*) AS copies,
    count(DISTINCT source_file) AS file_count, (sum(landed) - max(landed))::DOUBLE AS excess_inr
FROM typed GROUP BY SUPPLIER_IEC, {", ".join(SHEET_COLUMNS)} HAVING count(*) > 1"""


def declared_vs_described(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find declared quantities and USD unit prices that differ from the values parsed from the description."""
    return cast_decimals_to_double(
        quality.declared_vs_described(inputs.load_valued_lines(spark, data_dir))
    )


DECLARED_VS_DESCRIBED_SQL = f"""{LINES_SQL}, fields AS (
    SELECT line_id, 'quantity' AS field, SUPPLIER_IEC, QUANTITY AS a, PARSED_QTY AS b FROM valued WHERE QUANTITY <> 0
    UNION ALL
    SELECT line_id, 'unit_price', SUPPLIER_IEC, UNIT_PRICE_USD, PARSED_UNITPRICE_USD
    FROM valued WHERE PARSED_CURRENCY = 'USD'
)
SELECT line_id, field, SUPPLIER_IEC, a::DOUBLE AS declared, b::DOUBLE AS described, (a - b)::DOUBLE AS difference
FROM fields WHERE a <> b"""


def lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find HS codes with no exact match in the lookup, ranked by landed cost to prioritise which to add."""
    return cast_decimals_to_double(
        quality.lookup_gaps(
            inputs.load_valued_lines(spark, data_dir), inputs.lookup(spark, data_dir)
        )
    )


LOOKUP_GAPS_SQL = f"""{LINES_SQL}, gaps AS (
    SELECT *, count(*) OVER (PARTITION BY HS_CODE, PARSED_MODEL) AS model_lines
    FROM cleaned WHERE HS_CODE IS NOT NULL AND match_kind <> 'exact'
)
SELECT gaps.HS_CODE, match_kind, count(*) AS line_count, count(DISTINCT IEC) AS supplier_count,
    sum(landed)::DOUBLE AS GrandTotal_INR, max(entries.hsn_description) AS heading_description,
    first(PARSED_MODEL ORDER BY model_lines DESC, PARSED_MODEL) FILTER (PARSED_MODEL <> '') AS common_model,
    (row_number() OVER (ORDER BY sum(landed) DESC, gaps.HS_CODE))::INT AS gap_rank
FROM gaps LEFT JOIN entries ON entries.hs_code = left(gaps.HS_CODE, 4) GROUP BY gaps.HS_CODE, match_kind"""


def split_supplier_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suppliers that are counted twice because their IEC appears both with and without leading zeros."""
    return cast_decimals_to_double(
        repairs.find_split_supplier_codes(inputs.load_valued_lines(spark, data_dir))
    )


SPLIT_SUPPLIER_CODES_SQL = f"""{LINES_SQL}, spend AS (
    SELECT IEC, count(*) AS lines, sum(landed)::DOUBLE AS landed
    FROM typed WHERE regexp_full_match(IEC, '[0-9]+') GROUP BY IEC
)
SELECT cut.IEC, whole.IEC AS full_iec, cut.lines AS line_count, cut.landed AS GrandTotal_INR,
    whole.landed AS full_iec_inr
FROM spend cut JOIN spend whole ON whole.IEC = lpad(cut.IEC, 10, '0') WHERE length(cut.IEC) < 10"""


def hs_code_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest repairs for HS codes left unmatched by dots or a missing leading zero, with their landed cost."""
    return cast_decimals_to_double(
        repairs.suggest_hs_code_repairs(
            inputs.load_valued_lines(spark, data_dir), inputs.lookup(spark, data_dir)
        )
    )


HS_CODE_REPAIRS_SQL = f"""{LINES_SQL}, repaired AS (
    SELECT declared_code, repeat('0', length(digits) % 2) || digits AS HS_CODE, landed
    FROM (
        SELECT HS_CODE AS declared_code, regexp_replace(HS_CODE, '[. ]', '', 'g') AS digits, landed
        FROM cleaned WHERE match_kind = 'none' AND regexp_full_match(HS_CODE, '[0-9. ]+')
    )
)
SELECT declared_code, HS_CODE AS repaired_code, if(match_kind = 'exact', HS_CODE, first_entry) AS listed_code,
    match_kind, MAIN_CATEGORY, count(*) AS line_count, sum(landed)::DOUBLE AS GrandTotal_INR
FROM ({classified_sql("repaired", "entries")})
JOIN (SELECT left(hs_code, 6) AS six, min(hs_code) AS first_entry FROM entries GROUP BY six) ON six = left(HS_CODE, 6)
WHERE match_kind <> 'none' GROUP BY ALL"""


def description_misreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported quantities and prices that were probably misparsed from a description, with the likely values."""
    return cast_decimals_to_double(
        repairs.find_description_parse_errors(inputs.load_valued_lines(spark, data_dir))
    )


_FIGURE_RE = r"([0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?)"
DESCRIPTION_MISREADS_SQL = rf"""{LINES_SQL}, readings AS (
    SELECT line_id, 'quantity' AS field, 'decimal point' AS cause, QUANTITY_FINAL AS amount,
        regexp_extract(text, '([0-9,]+(?:\.[0-9]+)?){SPACE_RE}*(PCS|PIECES|SETS?|KGS?)($|{NON_WORD_RE})', 1) AS figure
    FROM valued WHERE coalesce(QUANTITY, 0) = 0 AND labelled = ''
    UNION ALL
    SELECT line_id, 'unit_price', 'thousands separator', PARSED_UNITPRICE_USD,
        regexp_extract(text, '(?:USD:?|CNY:?|INR){SPACE_RE}*{_FIGURE_RE}', 1)
    FROM valued WHERE UNIT_PRICE_USD IS NULL AND PARSED_UNITPRICE_USD IS NOT NULL
    UNION ALL
    SELECT line_id, 'unit_price', 'currency after the figure', NULL,
        regexp_extract(
            regexp_replace(text, 'QTY(?:[-:]|{SPACE_RE})*[0-9.,]+', 'QTY', 'g'),
            '(?:^|[^-/.,0-9A-Z]){_FIGURE_RE}{SPACE_RE}*(?:USD|CNY|INR)(?:$|[^A-Z])', 1)
    FROM valued WHERE UNIT_PRICE_USD_FINAL IS NULL
)
SELECT line_id, field, cause, amount::DOUBLE AS used, {amount_sql("replace(figure, ',', '')")}::DOUBLE AS likely
FROM readings WHERE likely IS NOT NULL AND likely IS DISTINCT FROM used"""
