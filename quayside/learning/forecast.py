"""Forecast monthly landed cost per main category.

Per-category monthly series are too noisy to extrapolate, so the forecast is top-down: the recent level of total
imports with a damped trend, multiplied by the seasonal index and by the category's recent share. After the
initial aggregation, every DataFrame has at most one row per category and month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.measures import (
    sum_columns,
    month_start,
    zero_if_null,
    safe_divide,
)
from quayside.operators.classification import classify
from quayside.sources.scratch import materialize

# Half-lives of the exponential decay weights, in months: short for the level of total imports,
# which can be estimated reliably, and long for the category shares, which are noisy.
LEVEL_HALF_LIFE, SHARE_HALF_LIFE = 6, 18

# Fraction of the recent trend to extrapolate. Growth rarely continues at the same rate for a full year.
TREND_DAMPING = 0.25

# Shrinks the trend toward zero, equivalent to a prior of this many months with no trend.
_TREND_SHRINKAGE = 24

# Shrinks each calendar month's seasonal index toward 1, equivalent to a prior of this many average years.
_SEASON_SHRINKAGE = 0.5


def _decay_weight(half_life: int) -> Column:
    return F.pow(0.5, F.col("age") / half_life)


def _with_seasonal_index(overall: DataFrame) -> DataFrame:
    """Add the seasonal ``index``: the calendar month's typical ratio to the centered 12-month moving average."""
    rolling_window = Window.partitionBy("target").orderBy("age").rangeBetween(-6, 5)
    month_window = Window.partitionBy("target", "month")
    ratio = F.coalesce(
        safe_divide("amount", F.avg("amount").over(rolling_window)), F.lit(1.0)
    )
    ratio_sum = F.sum("relative").over(month_window)
    year_count = F.count("*").over(month_window)
    return overall.withColumn("relative", ratio).withColumn(
        "index", (ratio_sum + _SEASON_SHRINKAGE) / (year_count + _SEASON_SHRINKAGE)
    )


def _forecast_monthly_totals(history_df: DataFrame) -> DataFrame:
    """Forecast the ``expected`` landed cost across all categories for each ``month`` of each ``target`` year."""
    age = F.col("age").cast("double")
    adjusted = F.col("amount") / F.col("index")
    weight = _decay_weight(LEVEL_HALF_LIFE)

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    slope = safe_divide(
        weighted_mean(age * adjusted) - weighted_mean(age) * weighted_mean(adjusted),
        weighted_mean(age * age) - weighted_mean(age) * weighted_mean(age),
    )
    fitted_df = (
        history_df.groupBy("target", "month", "age")
        .agg(*sum_columns("amount"))
        .transform(_with_seasonal_index)
        .groupBy("target")
        .agg(
            weighted_mean(adjusted).alias("level"),
            weighted_mean(age).alias("mean_age"),
            zero_if_null(
                -slope * F.count("*") / (F.count("*") + _TREND_SHRINKAGE)
            ).alias("monthly_gain"),
            F.map_from_entries(F.collect_set(F.struct("month", "index"))).alias(
                "season"
            ),
        )
    )
    projected_level = F.col("level") + TREND_DAMPING * F.col("monthly_gain") * (
        F.col("mean_age") + F.col("month")
    )
    seasonal_index = F.coalesce(F.try_element_at("season", "month"), F.lit(1.0))
    return fitted_df.withColumn(
        "month", F.explode(F.sequence(F.lit(1), F.lit(12)))
    ).select(
        "target",
        "month",
        (F.greatest(projected_level, F.lit(0.0)) * seasonal_index).alias("expected"),
    )


def forecast_monthly_imports(lines_df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return a monthly ``backtest`` for the latest year and a ``forecast`` for the next, per main category.

    Both years are predicted with the same method, each using only data from earlier years.
    """
    per_code_df = lines_df.groupBy("HS_CODE", month_start()).agg(
        *sum_columns("GrandTotal_INR")
    )
    actuals_df = materialize(
        classify(per_code_df, lookup)
        .groupBy("MAIN_CATEGORY", "month_start")
        .agg(*sum_columns("GrandTotal_INR")),
        "months",
    )
    latest_year = F.lit(actuals_df.agg(F.max(F.year("month_start"))).first()[0]).cast(
        "int"
    )
    target_years = F.explode(F.array(latest_year, latest_year + 1))

    # Measure age from the last month with data before the target year, so that a long gap cannot decay all
    # weights to zero. Negative monthly totals (returns exceeding imports) are clipped to 0.
    history_df = (
        actuals_df.withColumns(
            {
                "month": F.month("month_start"),
                "amount": F.greatest("GrandTotal_INR", F.lit(0.0)),
            }
        )
        .withColumn("target", target_years)
        .withColumn(
            "age", 12 * (F.col("target") - F.year("month_start")) - F.col("month")
        )
        .filter(F.col("age") >= 0)
        .withColumn(
            "age", F.col("age") - F.min("age").over(Window.partitionBy("target"))
        )
    )
    shares_df = (
        history_df.groupBy("target", "MAIN_CATEGORY")
        .agg(F.sum(_decay_weight(SHARE_HALF_LIFE) * F.col("amount")).alias("recent"))
        .withColumn(
            "share",
            safe_divide("recent", F.sum("recent").over(Window.partitionBy("target"))),
        )
    )
    is_backtest = F.col("target") == latest_year
    return (
        actuals_df.select("MAIN_CATEGORY")
        .distinct()
        .withColumn("target", target_years)
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .withColumn("month_start", F.make_date("target", "month", F.lit(1)))
        .join(actuals_df, ["MAIN_CATEGORY", "month_start"], "left")
        .join(shares_df, ["target", "MAIN_CATEGORY"], "left")
        .join(_forecast_monthly_totals(history_df), ["target", "month"], "left")
        .select(
            "MAIN_CATEGORY",
            "month_start",
            F.when(is_backtest, "backtest").otherwise("forecast").alias("kind"),
            F.when(is_backtest, zero_if_null("GrandTotal_INR")).alias("actual_inr"),
            zero_if_null(F.col("share") * F.col("expected")).alias("forecast_inr"),
        )
    )
