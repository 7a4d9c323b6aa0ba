"""Aggregate imports by commodity code and category.

Typos make code cardinality grow with the data, so nothing here moves all codes into a single partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.cells import tidy_label
from quayside.functions.measures import (
    SUMMARY_TOTALS,
    sum_columns,
    top_label_by_score,
    safe_divide,
    divide_if_positive,
    share_of_total,
    summary_total_aggs,
)
from quayside.operators.frames import select_with_pushdown_barrier
from quayside.operators.ordering import landed_cost_order, get_top_n, with_rank
from quayside.schema import UNKNOWN_CATEGORY, UNKNOWN_PORT
from quayside.sources.scratch import materialize

OTHERS_LABEL = "OTHERS"
OTHERS_RANK = 999
ALL_LABEL = "ALL"

# Prefix lengths of the chapter, heading, subheading and full code.
HIERARCHY_DIGITS = (2, 4, 6, 8)

# Maps each canonical unit to its synonyms.
UNIT_FAMILIES = {
    "PCS": ("PCS", "PIECES", "NOS"),
    "SET": ("SET", "SETS"),
    "KG": ("KG", "KGS"),
}
UNKNOWN_UNIT = "UNKNOWN"


def _select_coded_lines(lines: DataFrame, *columns: Column | str) -> DataFrame:
    return select_with_pushdown_barrier(lines, "HS_CODE", *columns).filter(
        F.col("HS_CODE").isNotNull()
    )


def hsn_frequency(lines: DataFrame) -> DataFrame:
    """Count lines per code, excluding null codes."""
    return (
        _select_coded_lines(lines)
        .groupBy("HS_CODE")
        .agg(F.count("*").alias("shipment_count"))
    )


def hsn_totals(lines: DataFrame) -> DataFrame:
    """Aggregate classified lines by code, returning the most frequent description and the four summary totals."""
    return (
        lines.filter(F.col("HS_CODE").isNotNull())
        .groupBy("HS_CODE", "HSN_DESCRIPTION")
        .agg(F.count("*").alias("line_count"), *summary_total_aggs())
        .groupBy("HS_CODE")
        .agg(
            F.coalesce(
                top_label_by_score("HSN_DESCRIPTION", "line_count"),
                F.lit(UNKNOWN_CATEGORY),
            ).alias("HSN_Description"),
            *sum_columns(*SUMMARY_TOTALS),
        )
    )


def hsn_description_mode(lines: DataFrame) -> DataFrame:
    """Return each code's most frequent description, breaking ties by the smallest value.

    Lines classified years apart can have different descriptions for the same code.
    """
    return hsn_totals(lines).select("HS_CODE", "HSN_Description")


def _share_of_grand_total(codes: DataFrame) -> Column:
    return share_of_total("GrandTotal_INR", codes.agg(F.sum("GrandTotal_INR")).scalar())


def hsn_contribution(codes: DataFrame) -> DataFrame:
    """Add ``Pct_Contribution`` to the per-code totals: each code's fraction of the landed cost of all codes."""
    return codes.withColumn("Pct_Contribution", _share_of_grand_total(codes))


def hsn_rank(codes: DataFrame) -> DataFrame:
    """Add ``Rank`` by landed cost to the per-code totals."""
    return with_rank(codes, "Rank", landed_cost_order("HS_CODE")).withColumn(
        "Rank", F.col("Rank").cast("int")
    )


def hsn_summary(lines: DataFrame) -> DataFrame:
    """Summarize classified lines by code with description, totals, share and rank."""
    return (
        materialize(hsn_totals(lines), "code-totals")
        .transform(hsn_contribution)
        .transform(hsn_rank)
    )


def hsn_top_n(codes: DataFrame, n: int = 25) -> DataFrame:
    """Return the top ``n`` rows of the per-code totals with share and rank, without ranking the remaining rows."""
    return get_top_n(hsn_contribution(codes), n, "Rank", landed_cost_order("HS_CODE"))


def hsn_others(codes: DataFrame, n: int = 25) -> DataFrame:
    """Aggregate all codes outside the top ``n`` into one row. The result is empty if there are none."""
    top_codes_df = F.broadcast(hsn_top_n(codes, n).select("HS_CODE"))
    return (
        codes.join(top_codes_df, "HS_CODE", "left_anti")
        .groupBy(
            F.lit(OTHERS_LABEL).alias("HS_CODE"),
            F.lit(OTHERS_LABEL).alias("HSN_Description"),
        )
        .agg(*sum_columns(*SUMMARY_TOTALS))
        .withColumns(
            {
                "Pct_Contribution": _share_of_grand_total(codes),
                "Rank": F.lit(max(OTHERS_RANK, n + 1)),
            }
        )
    )


def hsn_top_with_others(codes: DataFrame, n: int = 25) -> DataFrame:
    """Return the top ``n`` codes plus one row for the rest. Materialize ``codes`` first, as it is read several times."""
    return hsn_top_n(codes, n).unionByName(hsn_others(codes, n))


def hsn_top_share(codes: DataFrame, n: int = 10) -> DataFrame:
    """Return pie chart data: the top ``n`` codes with their shares of the overall total and the top-``n`` total."""
    share_of_top = safe_divide(
        "GrandTotal_INR", F.sum("GrandTotal_INR").over(Window.partitionBy())
    )
    return hsn_top_n(codes, n).select(
        "Rank",
        "HS_CODE",
        "GrandTotal_INR",
        "Pct_Contribution",
        share_of_top.alias("share_of_top"),
    )


def category_contribution(lines: DataFrame) -> DataFrame:
    """Aggregate classified lines by main category and subcategory into the four totals and a landed cost share."""
    # An unpartitioned window is safe here because the number of categories is bounded by the lookup table.
    overall_total = F.sum("GrandTotal_INR").over(Window.partitionBy())
    return (
        lines.groupBy("MAIN_CATEGORY", "SUB_CATEGORY")
        .agg(*summary_total_aggs())
        .withColumn("Pct_Contribution", share_of_total("GrandTotal_INR", overall_total))
    )


def dashboard_cube(lines: DataFrame) -> DataFrame:
    """Build a cube of totals from cleaned lines over year, main category and port.

    ``summed_over`` is the grouping ID, a bitmask of the dimensions rolled up to ``ALL``: 4 for year,
    2 for category and 1 for port.
    """
    dimensions = {
        "year_label": F.col("Year"),
        "category": F.col("MAIN_CATEGORY"),
        "port": F.coalesce(tidy_label(F.col("PORT_CODE")), F.lit(UNKNOWN_PORT)),
    }
    count_aggs = (
        F.count("*").alias("line_count"),
        F.count_if("Duty_Exception").alias("exception_count"),
    )
    additive_measures = ("line_count", "exception_count", *SUMMARY_TOTALS)
    group_keys = [expr.alias(name) for name, expr in dimensions.items()]
    supplier_totals_df = materialize(
        lines.groupBy(*group_keys, "IEC").agg(*count_aggs, *summary_total_aggs()),
        "cube-cells",
    )

    # The cube expands each row into eight, so pre-aggregate additive measures to one row per cell. Only the
    # non-additive distinct count is cubed at supplier grain, and it needs just the key columns.
    grouping_id = F.grouping_id().cast("int").alias("summed_over")
    cell_totals_df = supplier_totals_df.groupBy(*dimensions).agg(
        *sum_columns(*additive_measures)
    )
    totals_cube_df = cell_totals_df.cube(*dimensions).agg(
        grouping_id, *sum_columns(*additive_measures)
    )
    supplier_cube_df = supplier_totals_df.cube(*dimensions).agg(
        grouping_id, F.count_distinct("IEC").alias("supplier_count")
    )
    labels = [
        F.coalesce(F.col(name).cast("string"), F.lit(ALL_LABEL)).alias(name)
        for name in dimensions
    ]
    return (
        totals_cube_df.unionByName(supplier_cube_df, allowMissingColumns=True)
        .groupBy("summed_over", *labels)
        .agg(
            *sum_columns(
                "line_count", "supplier_count", "exception_count", *SUMMARY_TOTALS
            )
        )
    )


def hs_hierarchy_rollup(lines: DataFrame) -> DataFrame:
    """Roll up yearly totals by chapter, heading, subheading and full code, each with its share of the parent total."""
    code, digits = F.col("HS_CODE"), F.col("digits")
    measures = ("line_count", "Total_Duty_INR", "GrandTotal_INR")
    code_totals_df = (
        _select_coded_lines(lines, "Year", "DUTY_PAID_INR", "GrandTotal_INR")
        .filter(code.rlike(r"^[0-9]{2,}\z"))
        .groupBy("Year", "HS_CODE")
        .agg(
            F.count("*").alias("line_count"),
            *summary_total_aggs("Total_Duty_INR", "GrandTotal_INR"),
        )
    )
    # A code that ends at the parent level is grouped with that parent's children under a null prefix. Each
    # window partition (at most 101 rows) then sums to the parent total, which avoids a join.
    parent_window = Window.partitionBy("Year", "parent")
    return (
        code_totals_df.withColumn("digits", F.explode(F.lit(list(HIERARCHY_DIGITS))))
        .filter(F.length(code) >= digits - 2)
        .groupBy(
            "Year",
            "digits",
            F.left(code, digits - 2).alias("parent"),
            F.when(F.length(code) >= digits, F.left(code, digits)).alias("hs_prefix"),
        )
        .agg(*sum_columns(*measures))
        .withColumn(
            "share_of_parent",
            divide_if_positive(
                "GrandTotal_INR", F.sum("GrandTotal_INR").over(parent_window)
            ),
        )
        .filter(F.col("hs_prefix").isNotNull())
        .select("Year", "hs_prefix", "digits", *measures, "share_of_parent")
    )


def quantity_by_unit(lines: DataFrame) -> DataFrame:
    """Compute quantity and landed cost per unit by year, code and canonical unit (such as pieces, sets or kilograms)."""
    unit = F.coalesce(tidy_label(F.col("UNIT")), "PARSED_UNIT", F.lit(UNKNOWN_UNIT))
    family_cases = [
        F.when(F.col("UNIT").isin(*synonyms), family)
        for family, synonyms in UNIT_FAMILIES.items()
    ]
    return (
        _select_coded_lines(
            lines,
            "Year",
            unit.alias("UNIT"),
            "QUANTITY_FINAL",
            "TOTAL_VALUE_INR",
            "GrandTotal_INR",
        )
        .filter((F.col("QUANTITY_FINAL") > 0) & (F.col("TOTAL_VALUE_INR") > 0))
        .groupBy(
            "Year", "HS_CODE", F.coalesce(*family_cases, "UNIT").alias("unit_family")
        )
        .agg(
            F.count("*").alias("line_count"),
            *summary_total_aggs("Total_Qty", "GrandTotal_INR"),
        )
        .withColumn("landed_per_unit_inr", safe_divide("GrandTotal_INR", "Total_Qty"))
    )
