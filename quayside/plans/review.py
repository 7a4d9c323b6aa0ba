"""Persist the cleaned lines once and build year-over-year reviews from the stored table alone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.measures import zero_if_null, sum_as_decimal
from quayside.operators.lines import build_cleaned_data
from quayside.schema import FIRST_YEAR
from quayside.sources.store import Store
from quayside.sources.tables import isolate_rare_partitions

CLEANED_LINES = "cleaned_shipments"

DIMENSIONS = {
    "code": "HS_CODE",
    "category": "MAIN_CATEGORY",
    "model": "PARSED_MODEL",
    "supplier": "SUPPLIER_IEC",
}


def store_cleaned_lines(
    store: Store, raw_df: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Write the cleaned table partitioned by ``Year`` and return it. Amounts stay decimals for downstream analyses."""
    with store.change() as txn:
        return txn.replace(
            CLEANED_LINES,
            isolate_rare_partitions(build_cleaned_data(raw_df, lookup), "Year"),
            "Year",
        )


def build_year_review(cleaned_df: DataFrame, year: int) -> DataFrame:
    """Aggregate line count, duty exceptions and landed cost per code, category, model and supplier for ``year``.

    The previous year's landed cost is included for comparison. An item with lines in only one of the two years
    gets 0 for the other. Lines with a null code count only toward the other three dimensions.
    """
    dimension_structs = [
        F.struct(F.lit(name).alias("dimension"), F.col(column).alias("item"))
        for name, column in DIMENSIONS.items()
    ]
    is_review_year = F.col("Year") == year
    landed_cost = F.col("GrandTotal_INR")
    return (
        cleaned_df.filter(F.col("Year").between(year - 1, year))
        .select(
            F.inline(F.array(*dimension_structs)), "Year", "Duty_Exception", landed_cost
        )
        .filter(F.col("item").isNotNull())
        .groupBy("dimension", "item")
        .agg(
            F.lit(year).alias("Year"),
            F.count_if(is_review_year).alias("line_count"),
            F.count_if(is_review_year & F.col("Duty_Exception")).alias(
                "exception_count"
            ),
            zero_if_null(sum_as_decimal(F.when(is_review_year, landed_cost))).alias(
                "GrandTotal_INR"
            ),
            zero_if_null(sum_as_decimal(F.when(~is_review_year, landed_cost))).alias(
                "previous_year_inr"
            ),
        )
    )


def review_stored_year(store: Store, year: int | None = None) -> DataFrame:
    """Run :func:`build_year_review` on the stored cleaned table, defaulting to its latest year.

    Only two ``Year`` partitions are read.
    """
    if year is None:
        year = max(store.partitions(CLEANED_LINES), default=FIRST_YEAR)
    return build_year_review(store.read(CLEANED_LINES), year)
