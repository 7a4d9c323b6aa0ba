"""Readers for the input tables of a data folder, each stored as ``<name>.parquet``, and their DuckDB SQL equivalents.

The tables are ``shipments``, ``shipment_corrections``, ``workbook_files``, ``csv_files``, ``hsn_lookup``,
``hsn_edits``, ``keyword_rules`` and ``exchange_rates``. A query requires only the tables it reads. In a folder
created by :func:`prepare_inputs`, ``valued_lines`` replaces ``shipments``.
"""

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.cells import MISSING_MARKERS
from quayside.operators.cleaning import typed_shipments
from quayside.operators.lines import valued_lines
from quayside.schema import AMOUNT_COLUMNS, SHEET_COLUMNS
from quayside.sources import files
from quayside.sources.lookup import read_lookup
from quayside.sources.scratch import create_scratch_folder

VALUED_LINES = "valued_lines"
SMALL_TABLES = ("hsn_lookup", "hsn_edits", "keyword_rules", "exchange_rates")


def path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data folder."""
    return f"{data_dir}/{table_name}.parquet"


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data folder without transforming it."""
    return spark.read.parquet(files.require_exists(spark, path(data_dir, table_name)))


def load_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw shipment lines."""
    return table(spark, data_dir, "shipments")


def prepare_inputs(spark: SparkSession, data_dir: str, prepared_dir: str) -> None:
    """Write the cleaned lines to a new data folder, so that later queries can skip text parsing.

    The lines are partitioned by ``Year`` and keep their decimal amounts. The small reference tables are copied too.
    """
    load_valued_lines(spark, data_dir).write.partitionBy("Year").parquet(
        path(prepared_dir, VALUED_LINES)
    )
    for table_name in SMALL_TABLES:
        if files.exists(spark, path(data_dir, table_name)):
            table(spark, data_dir, table_name).write.parquet(
                path(prepared_dir, table_name)
            )


def load_typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines that have a valid date, with typed columns."""
    if files.exists(spark, path(data_dir, VALUED_LINES)):
        return table(spark, data_dir, VALUED_LINES)
    return typed_shipments(load_raw_lines(spark, data_dir))


def load_valued_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines that have a valid date, with typed columns, parsed descriptions and costs."""
    if files.exists(spark, path(data_dir, VALUED_LINES)):
        return table(spark, data_dir, VALUED_LINES)
    return valued_lines(load_raw_lines(spark, data_dir))


def lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the commodity lookup table, deduplicated by code."""
    return read_lookup(spark, path(data_dir, "hsn_lookup"))


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if provided, otherwise a new scratch folder."""
    return output or create_scratch_folder(spark, "output")


# DuckDB's \s and \b are ASCII-only, so the Unicode whitespace and non-word classes are defined explicitly.
SPACES_RE = r"\t-\r\x{85}\pZ"
SPACE_RE = f"[{SPACES_RE}]"
NON_WORD_RE = r"[^\pL\pM\p{Nd}\p{Nl}\p{Pc}]"


def strip_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^{SPACE_RE}+|{SPACE_RE}+$', '', 'g')"


def cell_sql(expr: str) -> str:
    """Return SQL that converts missing-value markers to null."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return f"CASE WHEN {expr} NOT IN ({markers}) THEN {expr} END"


def amount_sql(expr: str) -> str:
    """Return SQL that parses a trimmed string as a decimal amount."""
    number_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"TRY_CAST(nullif(regexp_extract({expr}, '^{number_pattern}$'), '') AS DECIMAL(24, 6))"


def code_sql(expr: str) -> str:
    """Return SQL that normalizes a trader or commodity code."""
    return rf"nullif(nullif(regexp_replace({strip_sql(expr)}, '\.0$', ''), ''), 'nan')"


def date_sql(expr: str) -> str:
    """Return SQL that parses a string as a shipment date."""
    trimmed = strip_sql(expr)
    year_pattern = "(19|[2-9][0-9])[0-9]{2}"
    return f"""CASE
        WHEN regexp_full_match({trimmed}, '{year_pattern}-[0-9]{{2}}-[0-9]{{2}}([ T]([01][0-9]|2[0-3])(:[0-5][0-9]){{2}})?')
            THEN TRY_CAST({trimmed} AS TIMESTAMP)
        WHEN regexp_full_match({trimmed}, '[0-9]{{1,2}}/[0-9]{{1,2}}/{year_pattern}') THEN try_strptime({trimmed}, '%m/%d/%Y')
    END"""


def classified_sql(source_table: str, lookup_table: str) -> str:
    """Return SQL that enriches ``source_table`` from ``lookup_table`` by exact code, falling back to 6-digit prefix."""
    return f"""
    SELECT r.*,
        coalesce(e.hsn_description, f.hsn_description, 'Unknown HSN') AS HSN_DESCRIPTION,
        coalesce(e.main_category, f.main_category, 'Unknown') AS MAIN_CATEGORY,
        coalesce(e.sub_category, f.sub_category, 'Unknown') AS SUB_CATEGORY,
        coalesce(e.gst_rate, f.gst_rate) AS GST_Rate,
        CASE WHEN e.hsn_description IS NOT NULL THEN 'exact' WHEN f.hs_code IS NOT NULL THEN 'prefix' ELSE 'none' END
            AS match_kind
    FROM {source_table} r
    LEFT JOIN {lookup_table} e ON e.hs_code = r.HS_CODE
    LEFT JOIN (FROM {lookup_table} QUALIFY row_number() OVER (PARTITION BY left(hs_code, 6) ORDER BY hs_code) = 1) f
        ON left(f.hs_code, 6) = CASE WHEN e.hsn_description IS NULL THEN left(r.HS_CODE, 6) END"""


SHEET_CELLS_SQL = ", ".join(f"{cell_sql(name)} AS {name}" for name in SHEET_COLUMNS)

TOTALS_SQL = """
    coalesce(sum(TOTAL_VALUE_INR), 0)::DOUBLE AS Total_Value_INR,
    coalesce(sum(DUTY_PAID_INR), 0)::DOUBLE AS Total_Duty_INR,
    sum(landed)::DOUBLE AS GrandTotal_INR,
    coalesce(sum(QUANTITY_FINAL), 0)::DOUBLE AS Total_Qty"""

# CTEs shared by nearly every SQL query: snapshot, typed, valued, entries and cleaned.
LINES_SQL = rf"""
WITH snapshot AS (
    SELECT line_id, source_file, received_at, {SHEET_CELLS_SQL}, {cell_sql("remarks")} AS REMARKS FROM shipments
), every_line AS (
    SELECT line_id, source_file, received_at, PORT_CODE, GOODS_DESCRIPTION, UNIT, {date_sql("DATE")} AS DATE,
        {code_sql("IEC")} AS IEC, {code_sql("HS_CODE")} AS HS_CODE,
        {", ".join(f"{amount_sql(strip_sql(name))} AS {name}" for name in AMOUNT_COLUMNS)}
    FROM snapshot
), typed AS (
    SELECT *, year(DATE)::INT AS Year, date_trunc('month', DATE)::DATE AS month_start,
        coalesce(IEC, 'UNKNOWN_IEC') AS SUPPLIER_IEC,
        coalesce(TOTAL_VALUE_INR, 0) + coalesce(DUTY_PAID_INR, 0) AS landed,
        CASE WHEN TOTAL_VALUE_INR > 0 THEN DUTY_PAID_INR::DOUBLE / TOTAL_VALUE_INR::DOUBLE END AS Duty_pct,
        upper(replace({strip_sql("coalesce(GOODS_DESCRIPTION, '')")}, 'ß', 'SS')) AS text
    FROM every_line WHERE DATE IS NOT NULL
), matches AS (
    SELECT *,
        regexp_extract(text, '^([-/0-9A-Z]+({SPACE_RE}+[-/0-9A-Z]+){{0,3}}){SPACE_RE}*([(/]|QTY|USD|CNY|INR)', 1)
            AS head,
        regexp_extract(text, 'QTY[-:{SPACES_RE}]*([0-9.,]+)', 1) AS labelled,
        regexp_extract(text, '([0-9,]+){SPACE_RE}*(PCS|PIECES|SETS?|KGS?)($|{NON_WORD_RE})', 1) AS counted,
        regexp_extract(text, '(USD:?|CNY:?|INR){SPACE_RE}*([0-9]+(?:\.[0-9]+)?)', ['currency', 'figure']) AS quoted,
        regexp_extract(text, '([0-9]+\.[0-9]+){SPACE_RE}*(PER|/)', 1) AS per_unit
    FROM typed
), parsed AS (
    SELECT *,
        coalesce(nullif(head, ''), array_to_string(regexp_split_to_array(text, '{SPACE_RE}+')[1:4], ' '))
            AS PARSED_MODEL,
        {amount_sql("replace(coalesce(nullif(labelled, ''), counted), ',', '')")} AS PARSED_QTY,
        nullif(regexp_extract(text, '(^|{NON_WORD_RE})(PCS|PIECES|SETS?|KGS?|NOS)($|{NON_WORD_RE})', 2), '')
            AS PARSED_UNIT,
        {amount_sql("coalesce(nullif(quoted.figure, ''), per_unit)")} AS PARSED_UNITPRICE_USD,
        nullif(left(quoted.currency, 3), '') AS PARSED_CURRENCY,
        coalesce(nullif(QUANTITY, 0), PARSED_QTY) AS QUANTITY_FINAL,
        coalesce(UNIT_PRICE_USD, PARSED_UNITPRICE_USD) AS UNIT_PRICE_USD_FINAL
    FROM matches
), valued AS (
    SELECT *,
        CASE WHEN QUANTITY_FINAL > 0 THEN DUTY_PAID_INR::DOUBLE / QUANTITY_FINAL::DOUBLE END AS Duty_per_unit_INR,
        CASE WHEN QUANTITY_FINAL > 0 THEN TOTAL_VALUE_INR::DOUBLE / QUANTITY_FINAL::DOUBLE END
            AS UNIT_PRICE_INR_COMPUTED
    FROM parsed
), entries AS (
    FROM hsn_lookup QUALIFY row_number() OVER (PARTITION BY hs_code ORDER BY entry_no DESC) = 1
), cleaned AS (
    SELECT *, coalesce(round(Duty_pct, 12) > round(avg(Duty_pct) OVER (), 12), false) AS Duty_Exception
    FROM ({classified_sql("valued", "entries")})
)"""
