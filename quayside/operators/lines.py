"""End-to-end transformation of raw shipment lines into cleaned lines.

Spark's column pruning removes steps whose output is unused, so an analysis can start from
:func:`valued_lines` and compute only the columns it reads.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from quayside.functions.measures import SUMMARY_TOTALS, sum_columns
from quayside.operators.classification import classify
from quayside.operators.cleaning import typed_shipments
from quayside.operators.costing import (
    avg_duty_pct,
    flag_duty_exceptions,
    unit_economics,
)
from quayside.operators.extraction import parse_descriptions
from quayside.operators.frames import get_line_key_columns, split_generated_code
from quayside.schema import CLEANED_COLUMNS


def valued_lines(raw: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Apply the row-level steps to lines with a valid date: type casting, description parsing and costing."""
    typed = typed_shipments(raw, date_formats)
    return (
        typed.transform(parse_descriptions)
        .transform(unit_economics)
        .transform(split_generated_code)
    )


def build_classified_lines(
    valued: DataFrame, lookup: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Classify the lines and select the cleaned columns plus any ``extra_columns``.

    The duty flag is excluded because it is the only column that depends on other lines.
    """
    columns = [name for name in CLEANED_COLUMNS if name != "Duty_Exception"]
    return classify(valued, lookup).select(
        *get_line_key_columns(valued), *columns, *extra_columns
    )


def with_duty_flag(classified: DataFrame, threshold: DataFrame) -> DataFrame:
    """Add the duty flag to complete the cleaned table, using ``avg_duty_pct`` from the single-row ``threshold``."""
    return flag_duty_exceptions(classified, threshold).select(
        *get_line_key_columns(classified), *CLEANED_COLUMNS
    )


def build_cleaned_data(
    raw: DataFrame, lookup: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Build the cleaned table, with one row per raw line that has a valid date."""
    valued = valued_lines(raw, date_formats)
    return with_duty_flag(build_classified_lines(valued, lookup), avg_duty_pct(valued))


def compute_subtotals(lines: DataFrame, *keys: str) -> DataFrame:
    """Sum value, duty, landed cost and quantity by ``keys``, keeping the original column names.

    The pre-aggregated result can replace the lines in any query that only sums these amounts.
    """
    return lines.groupBy(*keys).agg(*sum_columns(*SUMMARY_TOTALS.values()))
