"""Suggest fixes for data errors that cleaning does not catch. They are reported for manual review, never applied."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions import descriptions
from quayside.functions.measures import sum_columns
from quayside.operators.classification import classify, hs_subheading
from quayside.operators.frames import get_line_key_columns, select_with_pushdown_barrier
from quayside.operators.joins import join_side

IEC_DIGITS = 10


def _aggregate_by_matching_key(lines: DataFrame, key: str, pattern: str) -> DataFrame:
    """Return the line count and landed cost for each value of ``key`` that fully matches ``pattern``."""
    return (
        select_with_pushdown_barrier(lines, key, "GrandTotal_INR")
        .filter(F.col(key).rlike(rf"^{pattern}\z"))
        .groupBy(key)
        .agg(F.count("*").alias("line_count"), *sum_columns("GrandTotal_INR"))
    )


def find_split_supplier_codes(lines: DataFrame) -> DataFrame:
    """Find IECs that lost their leading zeros and also appear zero-padded, with the spend under each form."""
    is_padded = F.col("IEC") == F.col("full_iec")
    # A code has at most ten variants, so the window partition stays small regardless of the supplier's size.
    padded_iec_spend = F.max(F.when(is_padded, F.col("GrandTotal_INR"))).over(
        Window.partitionBy("full_iec")
    )
    return (
        _aggregate_by_matching_key(lines, "IEC", f"[0-9]{{1,{IEC_DIGITS}}}")
        .withColumn("full_iec", F.lpad("IEC", IEC_DIGITS, "0"))
        .select(
            "IEC",
            "full_iec",
            "line_count",
            "GrandTotal_INR",
            padded_iec_spend.alias("full_iec_inr"),
        )
        .filter(~is_padded & F.col("full_iec_inr").isNotNull())
    )


def suggest_hs_code_repairs(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Find unclassified HS codes that match the lookup after removing dots and spaces or restoring a leading zero.

    HS codes have an even number of digits, so an odd-length code is assumed to have lost a leading zero.
    ``listed_code`` is the lookup entry that would classify ``repaired_code``: an exact or same-subheading match.
    """
    metric_columns = ("line_count", "GrandTotal_INR")
    digits = F.translate("HS_CODE", ". ", "")
    repaired_code = F.when(
        F.length(digits) % 2 == 1, F.concat(F.lit("0"), digits)
    ).otherwise(digits)
    first_entries = lookup.groupBy(hs_subheading().alias("subheading")).agg(
        F.min("HS_CODE").alias("first_entry")
    )
    lookup_code = F.when(F.col("match_kind") == "exact", F.col("HS_CODE")).otherwise(
        F.col("first_entry")
    )
    return (
        classify(_aggregate_by_matching_key(lines, "HS_CODE", "[0-9. ]+"), lookup)
        .filter(F.col("match_kind") == "none")
        .select(
            F.col("HS_CODE").alias("declared_code"),
            repaired_code.alias("HS_CODE"),
            *metric_columns,
        )
        .transform(classify, lookup)
        .filter(F.col("match_kind") != "none")
        .join(join_side(first_entries), hs_subheading() == F.col("subheading"))
        .withColumns({"repaired_code": F.col("HS_CODE"), "listed_code": lookup_code})
        .select(
            "declared_code",
            "repaired_code",
            "listed_code",
            "match_kind",
            "MAIN_CATEGORY",
            *metric_columns,
        )
    )


def find_description_parse_errors(lines: DataFrame) -> DataFrame:
    """Find final quantities and prices affected by known limitations of the description parser.

    Each row gives the ``field``, the ``cause``, the value ``used`` in the report and the ``likely`` correct value.
    """
    text = descriptions.normalize_description(F.col("GOODS_DESCRIPTION"))
    final_price = F.col("UNIT_PRICE_USD_FINAL")
    no_final_price = F.col("UNIT_PRICE_USD_FINAL").isNull()
    no_declared_quantity = F.col("QUANTITY").isNull() | (F.col("QUANTITY") == 0)
    no_declared_price = F.col("UNIT_PRICE_USD").isNull()

    def build_candidate(
        field: str, cause: Column, used: Column, likely: Column
    ) -> Column:
        return F.struct(
            F.lit(field).alias("field"),
            cause.alias("cause"),
            used.alias("used"),
            likely.alias("likely"),
        )

    likely_quantity = F.when(
        no_declared_quantity, descriptions.extract_decimal_quantity(text)
    )
    likely_price = F.when(
        no_final_price, descriptions.extract_price_before_currency(text)
    ).when(no_declared_price, descriptions.extract_price_with_separators(text))
    price_cause = F.when(no_final_price, "currency after the figure").otherwise(
        "thousands separator"
    )
    candidates = F.array(
        build_candidate(
            "quantity", F.lit("decimal point"), F.col("QUANTITY_FINAL"), likely_quantity
        ),
        build_candidate("unit_price", price_cause, final_price, likely_price),
    )
    is_parse_error = F.col("likely").isNotNull() & ~F.equal_null("likely", "used")
    return lines.select(*get_line_key_columns(lines), F.inline(candidates)).filter(
        is_parse_error
    )
