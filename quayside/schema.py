"""Column names and types shared by every job."""

from pyspark.sql.types import DecimalType

# Amounts are exact decimals, so that a sum does not depend on how the rows are partitioned.
AMOUNT_TYPE = DecimalType(24, 6)

# Valid year range for shipment dates.
FIRST_YEAR, LAST_YEAR = 1900, 9999

# Expected columns of a shipment sheet, after header normalisation.
SHEET_COLUMNS = (
    "PORT_CODE",
    "DATE",
    "IEC",
    "HS_CODE",
    "GOODS_DESCRIPTION",
    "TOTAL_VALUE_INR",
    "DUTY_PAID_INR",
    "UNIT_PRICE_USD",
    "QUANTITY",
    "UNIT",
    "TOTAL_VALUE_USD",
)
AMOUNT_COLUMNS = (
    "TOTAL_VALUE_INR",
    "DUTY_PAID_INR",
    "UNIT_PRICE_USD",
    "QUANTITY",
    "TOTAL_VALUE_USD",
)

# Metadata columns added at ingestion. They are not sheet columns, so cleaning skips them.
LINE_KEYS = ("line_id", "file_id", "row_no")
INGEST_METADATA_COLUMNS = (
    *LINE_KEYS,
    "source_file",
    "file_name",
    "received_at",
    "extra_cells",
)

# Column order of the published cleaned table, following the line key.
CLEANED_COLUMNS = (
    "PORT_CODE",
    "DATE",
    "Year",
    "IEC",
    "HS_CODE",
    "HSN_DESCRIPTION",
    "MAIN_CATEGORY",
    "SUB_CATEGORY",
    "GOODS_DESCRIPTION",
    "PARSED_MODEL",
    "PARSED_QTY",
    "PARSED_UNIT",
    "PARSED_UNITPRICE_USD",
    "PARSED_CURRENCY",
    "QUANTITY",
    "QUANTITY_FINAL",
    "UNIT",
    "UNIT_PRICE_USD",
    "UNIT_PRICE_USD_FINAL",
    "UNIT_PRICE_INR_COMPUTED",
    "TOTAL_VALUE_INR",
    "DUTY_PAID_INR",
    "GrandTotal_INR",
    "Duty_pct",
    "Duty_per_unit_INR",
    "Duty_Exception",
    "SUPPLIER_IEC",
)

# Attribute columns that the commodity lookup provides for each HS code.
LOOKUP_ATTRIBUTES = ("HSN_DESCRIPTION", "MAIN_CATEGORY", "SUB_CATEGORY", "GST_Rate")

# Placeholder labels for unknown values.
UNKNOWN_CATEGORY = "Unknown"
UNKNOWN_LABELS = {
    "HSN_DESCRIPTION": "Unknown HSN",
    "MAIN_CATEGORY": UNKNOWN_CATEGORY,
    "SUB_CATEGORY": UNKNOWN_CATEGORY,
}
UNKNOWN_MODEL = "UNKNOWN_MODEL"
UNKNOWN_SUPPLIER = "UNKNOWN_IEC"
UNKNOWN_PORT = "UNKNOWN_PORT"

_SHEET_FIELDS = ", ".join(f"{name.lower()} string" for name in SHEET_COLUMNS)
SHIPMENTS_SCHEMA = f"line_id bigint, source_file string, received_at timestamp_ntz, {_SHEET_FIELDS}, remarks string"
CORRECTIONS_SCHEMA = f"correction_id bigint, line_id bigint, corrected_at timestamp_ntz, change_kind string, {_SHEET_FIELDS}"
WORKBOOK_DELIVERIES_SCHEMA = (
    "file_id bigint, file_name string, received_at timestamp_ntz, content binary"
)
