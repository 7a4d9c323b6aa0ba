"""Data quality checks: unparseable cells, incomplete files, duplicates, mismatches and codes missing from the lookup."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.cells import (
    parse_amount,
    parse_date,
    null_if_empty,
    unless_missing,
)
from quayside.functions.measures import (
    sum_columns,
    top_label_by_score,
    landed_cost,
    zero_if_null,
    total,
)
from quayside.operators.classification import classify
from quayside.operators.cleaning import conform_columns, raw_snapshot, type_cells
from quayside.operators.costing import duty_pct
from quayside.operators.extraction import parse_descriptions
from quayside.operators.frames import get_line_key_columns
from quayside.operators.joins import join_side
from quayside.operators.ordering import landed_cost_order, with_rank
from quayside.schema import AMOUNT_COLUMNS, SHEET_COLUMNS

HEADING_DIGITS = 4


def find_rejected_cells(raw: DataFrame) -> DataFrame:
    """Return the cells that cleaning rejects, with their raw values: missing or invalid dates and non-numeric amounts."""

    def build_check(name: str, reason: Column) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("raw_value"),
            reason.alias("reason"),
        )

    def is_present(name: str) -> Column:
        return unless_missing(F.col(name)).isNotNull()

    date_check = build_check(
        "DATE",
        F.when(
            F.col("line_dropped"),
            F.when(is_present("DATE"), "invalid").otherwise("missing"),
        ),
    )
    amount_checks = [
        build_check(
            name,
            F.when(is_present(name) & parse_amount(F.col(name)).isNull(), "invalid"),
        )
        for name in AMOUNT_COLUMNS
    ]
    return (
        conform_columns(raw)
        .withColumn("line_dropped", parse_date(F.col("DATE")).isNull())
        .select(
            *get_line_key_columns(raw),
            "source_file",
            "line_dropped",
            F.inline(F.array(date_check, *amount_checks)),
        )
        .filter(F.col("reason").isNotNull())
        .select(
            *get_line_key_columns(raw),
            "column_name",
            "source_file",
            "raw_value",
            "reason",
            "line_dropped",
        )
    )


def source_file_quality(raw: DataFrame) -> DataFrame:
    """Count, per source file, the missing values and the quantities and prices recovered from descriptions."""
    has_date = F.col("DATE").isNotNull()
    checks = {
        "no_code_lines": F.col("HS_CODE").isNull(),
        "no_supplier_lines": F.col("IEC").isNull(),
        "no_rate_lines": F.col("Duty_pct").isNull(),
        "recovered_quantities": (zero_if_null("QUANTITY") == 0)
        & F.col("PARSED_QTY").isNotNull(),
        "recovered_prices": F.col("UNIT_PRICE_USD").isNull()
        & F.col("PARSED_UNITPRICE_USD").isNotNull(),
    }
    # Bitmask with one bit per sheet column, set when that column is not null.
    non_null_mask = sum(
        F.col(name).isNotNull().cast("int") * 2**bit
        for bit, name in enumerate(SHEET_COLUMNS)
    )
    return (
        raw_snapshot(raw)
        .withColumn("_FILLED", non_null_mask)
        .transform(type_cells)
        .transform(parse_descriptions)
        .transform(duty_pct)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(~has_date).alias("undated_lines"),
            (len(SHEET_COLUMNS) - F.bit_count(F.bit_or("_FILLED"))).alias(
                "empty_columns"
            ),
            *(
                F.count_if(has_date & condition).alias(name)
                for name, condition in checks.items()
            ),
        )
    )


def with_file_totals(files: DataFrame, raw: DataFrame) -> DataFrame:
    """Add totals of the raw lines per ``file_id``: ``row_count``, ``dated_rows`` and the dated rows' landed cost."""
    metrics = {
        "row_count": F.count("*"),
        "dated_rows": F.count("DATE"),
        "GrandTotal_INR": F.sum(F.when(F.col("DATE").isNotNull(), landed_cost())),
    }
    totals = (
        type_cells(raw)
        .groupBy("file_id")
        .agg(*(value.alias(name) for name, value in metrics.items()))
    )
    return files.join(totals, "file_id", "left").withColumns(
        {name: zero_if_null(name) for name in metrics}
    )


def shipment_fingerprint() -> Column:
    """Return a SHA-256 row hash that is equal for typed lines exactly when all sheet columns match, including nulls."""
    return F.unhex(F.sha2(F.to_json(F.struct(*SHEET_COLUMNS)), 256))


def repeated_shipments(lines: DataFrame) -> DataFrame:
    """Return one row per group of duplicate typed lines, with the excess landed cost of the extra copies."""
    shared_columns = ("DATE", "SUPPLIER_IEC", "HS_CODE")
    excess_cost = (F.col("copies") - 1) * F.col("each_inr")
    return (
        lines.groupBy(
            shipment_fingerprint().alias("fingerprint"),
            *shared_columns,
            landed_cost().alias("each_inr"),
        )
        .agg(
            F.min("line_id").alias("first_line_id"),
            F.count("*").alias("copies"),
            F.count_distinct("source_file").alias("file_count"),
        )
        .filter(F.col("copies") > 1)
        .select(
            "first_line_id",
            *shared_columns,
            "copies",
            "file_count",
            excess_cost.alias("excess_inr"),
        )
    )


def declared_vs_described(lines: DataFrame) -> DataFrame:
    """Return one row per declared quantity or USD price that differs from the value parsed from the description."""

    def build_comparison(field: str, declared: Column, parsed: Column) -> Column:
        return F.struct(
            F.lit(field).alias("field"),
            declared.alias("declared"),
            parsed.alias("described"),
        )

    declared_quantity = F.when(F.col("QUANTITY") != 0, F.col("QUANTITY"))
    parsed_usd_price = F.when(
        F.col("PARSED_CURRENCY") == "USD", F.col("PARSED_UNITPRICE_USD")
    )
    comparisons = F.array(
        build_comparison("quantity", declared_quantity, F.col("PARSED_QTY")),
        build_comparison("unit_price", F.col("UNIT_PRICE_USD"), parsed_usd_price),
    )
    difference = F.col("declared") - F.col("described")
    return (
        lines.select(
            *get_line_key_columns(lines), "SUPPLIER_IEC", F.inline(comparisons)
        )
        .filter(difference != 0)
        .select(
            *get_line_key_columns(lines),
            "field",
            "SUPPLIER_IEC",
            "declared",
            "described",
            difference.alias("difference"),
        )
    )


def lookup_gaps(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the HS codes that have no description in the lookup, ranked by landed cost.

    The heading description and most common model are included to help identify each code.
    """
    unmatched_lines = lines.filter(F.col("HS_CODE").isNotNull()).join(
        join_side(lookup.filter(F.col("HSN_DESCRIPTION").isNotNull())),
        "HS_CODE",
        "left_anti",
    )
    # Grouping sets count the lines per supplier and per model in a single pass.
    per_supplier = F.col("per_supplier")
    code_stats = (
        unmatched_lines.groupingSets(
            [["HS_CODE", "IEC"], ["HS_CODE", "PARSED_MODEL"]],
            "HS_CODE",
            "IEC",
            "PARSED_MODEL",
        )
        .agg(
            (F.grouping("IEC") == 0).alias("per_supplier"),
            F.count("*").alias("lines"),
            *sum_columns("GrandTotal_INR"),
        )
        .groupBy("HS_CODE")
        .agg(
            total(F.when(per_supplier, F.col("lines"))).alias("line_count"),
            F.count("IEC").alias("supplier_count"),
            total(F.when(per_supplier, F.col("GrandTotal_INR"))).alias(
                "GrandTotal_INR"
            ),
            top_label_by_score(null_if_empty(F.col("PARSED_MODEL")), "lines").alias(
                "common_model"
            ),
        )
    )
    headings = lookup.select(
        F.col("HS_CODE").alias("heading"),
        F.col("HSN_DESCRIPTION").alias("heading_description"),
    )
    metric_columns = ("line_count", "supplier_count", "GrandTotal_INR")
    missing_codes = (
        classify(code_stats, lookup)
        .withColumn("heading", F.substring("HS_CODE", 1, HEADING_DIGITS))
        .join(headings, "heading", "left")
        .select(
            "HS_CODE",
            "match_kind",
            *metric_columns,
            "heading_description",
            "common_model",
        )
    )
    return with_rank(
        missing_codes, "gap_rank", landed_cost_order("HS_CODE")
    ).withColumn("gap_rank", F.col("gap_rank").cast("int"))
