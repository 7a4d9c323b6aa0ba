"""Sums, ratios and means with consistent null handling across all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rates are rounded to this many decimal places so that floating-point error cannot affect a comparison.
RATE_DECIMAL_PLACES = 12

# Maps each of the four summary totals to the line-level column it sums.
SUMMARY_TOTALS = {
    "Total_Value_INR": "TOTAL_VALUE_INR",
    "Total_Duty_INR": "DUTY_PAID_INR",
    "GrandTotal_INR": "GrandTotal_INR",
    "Total_Qty": "QUANTITY_FINAL",
}


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return F.coalesce(amount, F.lit(0))


def total(amount: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount))


def sum_as_decimal(amount: Column | str) -> Column:
    """Aggregate function: sum published double amounts as decimals, so the result is independent of row order."""
    return F.sum(_to_column(amount).cast("decimal(38, 6)"))


def summary_total_aggs(*names: str) -> list[Column]:
    """Return aggregate expressions over line items for the named summary totals, or all four by default."""
    return [total(SUMMARY_TOTALS[name]).alias(name) for name in names or SUMMARY_TOTALS]


def sum_columns(*names: str) -> list[Column]:
    """Return a :func:`total` expression for each column, aliased to the original column name."""
    return [total(name).alias(name) for name in names]


def landed_cost(
    value: Column | str = "TOTAL_VALUE_INR", duty: Column | str = "DUTY_PAID_INR"
) -> Column:
    """Return value plus duty, treating nulls as 0."""
    return zero_if_null(value) + zero_if_null(duty)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def divide_if_positive(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    return F.when(_to_column(denominator) > 0, safe_divide(numerator, denominator))


def share_of_total(amount: Column | str, total_amount: Column | str) -> Column:
    """Return the amount as a fraction of the total, or 0 if the total is not positive."""
    return F.coalesce(divide_if_positive(amount, total_amount), F.lit(0.0))


def growth_rate(current: Column | str, previous: Column | str) -> Column:
    """Return the relative change as a fraction, or null if the previous value is 0 or null."""
    return safe_divide(current, previous) - 1


def mean_amount(amount: Column | str) -> Column:
    """Aggregate function: return the unrounded mean of a decimal column, which ``avg`` would limit to ten places."""
    return safe_divide(F.sum(amount), F.count(amount))


def mean_rate(rate: Column | str) -> Column:
    """Aggregate function: return the mean of a double column, clamped to [min, max] to bound rounding error."""
    return F.least(F.greatest(F.avg(rate), F.min(rate)), F.max(rate))


def round_rate(rate: Column | str) -> Column:
    """Round a rate for comparison with a threshold."""
    return F.round(rate, RATE_DECIMAL_PLACES)


def exceeds_limit(rate: Column | str, limit: Column) -> Column:
    """Return whether the rate exceeds the limit after rounding both, or false if either is null."""
    rate = _to_column(rate)
    # Rounding a double involves a string conversion, so only round the few rates that are close to the limit.
    near_limit = F.abs(rate - limit) < 10.0 ** (2 - RATE_DECIMAL_PLACES)
    return F.coalesce(
        F.when(near_limit, round_rate(rate) > round_rate(limit)).otherwise(
            rate > limit
        ),
        F.lit(False),
    )


def top_label_by_score(label: Column | str, score: Column | str) -> Column:
    """Aggregate function: return the non-null label with the highest score, breaking ties by smallest label."""
    label = _to_column(label)
    return F.min_by(
        label, F.when(label.isNotNull(), F.struct(-_to_column(score), label))
    )


def month_start(timestamp: Column | str = "DATE") -> Column:
    """Truncate to the first day of the month, aliased as ``month_start``."""
    return F.trunc(_to_column(timestamp).cast("date"), "month").alias("month_start")
