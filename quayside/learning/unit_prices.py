"""Fit a model that predicts a line's USD unit price.

Log price is modeled as a global intercept and time trend plus one effect per grouping level, from coarse to
fine. Each effect is the shrunken mean of the residuals from the coarser levels, so a line from an unseen
group falls back to its coarser groups. Fitting takes one aggregation and one join per level.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import descriptions
from quayside.functions.measures import sum_columns, zero_if_null
from quayside.operators.classification import hs_subheading
from quayside.operators.frames import select_with_pushdown_barrier
from quayside.operators.joins import broadcast_if_small
from quayside.operators.trends import get_latest_year
from quayside.sources.scratch import materialize

# Pseudo-count: each effect is estimated as if its group had this many extra lines with zero residual.
SHRINKAGE = 0.5

# Limits on the annual change in log price and on the number of years the trend is extrapolated.
_MAX_TREND, _MAX_TREND_YEARS = 0.25, 20.0


def _grouping_levels() -> dict[str, Column]:
    """Return the grouping key for each level, from coarse to fine. Missing values form their own group."""
    model = F.col("PARSED_MODEL")
    return {
        "subheading": F.xxhash64(hs_subheading()),
        "name": F.xxhash64(descriptions.extract_model_name(model)),
        "offer": F.xxhash64("IEC", F.lit("/"), hs_subheading()),
        "article": F.xxhash64(
            F.coalesce(
                descriptions.extract_model_number(model), F.concat_ws("/", "IEC", model)
            )
        ),
    }


def _clip(value: Column, limit: float) -> Column:
    return F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))


def predict_unit_price(lines_df: DataFrame) -> DataFrame:
    """Predict the USD unit price for lines without a declared price and for all lines in the latest year.

    The model is trained only on declared prices from before the latest year, so that year serves as a holdout
    set. A line's own amounts and the price in its description are never used as features.
    """
    levels = _grouping_levels()
    declared_price = F.when(
        F.col("UNIT_PRICE_USD") > 0, F.col("UNIT_PRICE_USD").cast("double")
    ).alias("declared_price_usd")
    time_years = (F.unix_date(F.col("DATE").cast("date")) / 365.25).alias("time")
    features_df = select_with_pushdown_barrier(
        lines_df,
        "line_id",
        "Year",
        declared_price,
        time_years,
        *(key.alias(name) for name, key in levels.items())
    )
    features_df = materialize(features_df, "price-examples")
    is_training = F.col("declared_price_usd").isNotNull() & (
        F.col("Year") < F.lit(get_latest_year(features_df).first().Year)
    )
    train_df = features_df.filter(is_training)
    log_price = F.log("declared_price_usd")

    slope = _clip(zero_if_null(F.regr_slope(log_price, "time")), _MAX_TREND)
    mean_log_price, mean_time, trend = train_df.agg(
        F.avg(log_price), F.avg("time"), slope
    ).first()
    baseline = F.lit(mean_log_price).cast("double") + trend * _clip(
        F.col("time") - F.lit(mean_time), _MAX_TREND_YEARS
    )
    residuals_df = train_df.groupBy(*levels).agg(
        F.count("*").alias("lines"), F.sum(log_price - baseline).alias("rest")
    )
    residuals_df = materialize(residuals_df, "price-cells")
    predictions_df = features_df.filter(~is_training).withColumn("estimate", baseline)
    for level in levels:
        effect = F.col("rest") / (F.col("lines") + SHRINKAGE)
        effects_df = (
            residuals_df.groupBy(level)
            .agg(*sum_columns("lines", "rest"))
            .select(level, effect.alias("effect"))
        )
        effects_df = broadcast_if_small(materialize(effects_df, "price-effects"))
        explained = F.col("lines") * F.col("effect")
        residuals_df = (
            residuals_df.join(effects_df, level)
            .withColumn("rest", F.col("rest") - explained)
            .drop("effect")
        )
        predictions_df = predictions_df.join(effects_df, level, "left")
        predictions_df = predictions_df.withColumn(
            "estimate", F.col("estimate") + zero_if_null("effect")
        ).drop("effect")
    return predictions_df.select(
        "line_id", "declared_price_usd", F.exp("estimate").alias("predicted_price_usd")
    )
