"""Analyze duty paid: rate statistics, rate changes over time, outlier detection and audit sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.measures import (
    top_label_by_score,
    round_rate,
    mean_rate,
    month_start,
    safe_divide,
)
from quayside.operators.classification import classify
from quayside.operators.costing import flag_duty_exceptions
from quayside.operators.frames import get_line_key_columns, select_with_pushdown_barrier
from quayside.operators.joins import broadcast_if_small, join_side
from quayside.operators.medians import compute_group_medians
from quayside.operators.ordering import with_running_totals
from quayside.sources.scratch import materialize, materialize_with_metrics

# Tolerance added to the clipping distance (by default, three standard deviations from the code's mean rate).
CLIP_MARGIN = 0.000001

# Audit sampling groups lines into blocks of 2 ** 10 consecutive line IDs.
_BLOCK_BITS = 10


def _select_rated_lines(lines: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the code, duty rate and additional ``columns``, dropping lines with a null code or rate."""
    return select_with_pushdown_barrier(lines, "HS_CODE", "Duty_pct", *columns).dropna(
        subset=["HS_CODE", "Duty_pct"]
    )


def duty_structure(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute the mean, median and value-weighted duty rate per year and code, with the tax rate from ``lookup``."""
    rates_df = select_with_pushdown_barrier(
        lines, "Year", "HS_CODE", "Duty_pct", "DUTY_PAID_INR", "TOTAL_VALUE_INR"
    )
    # Filter out null codes only after flagging, so those lines count toward the average duty rate.
    flagged_df = flag_duty_exceptions(
        materialize(rates_df.filter(F.col("Duty_pct").isNotNull()), "duty-rates")
    )
    stats_df = compute_group_medians(
        flagged_df.filter(F.col("HS_CODE").isNotNull()),
        ["Year", "HS_CODE"],
        "Duty_pct",
        "median_rate",
        F.count("*").alias("rated_lines"),
        F.count_if(F.col("DUTY_PAID_INR") == 0).alias("duty_free_lines"),
        F.count_if("Duty_Exception").alias("exception_lines"),
        mean_rate("Duty_pct").alias("mean_rate"),
        safe_divide(F.sum("DUTY_PAID_INR"), F.sum("TOTAL_VALUE_INR")).alias(
            "effective_rate"
        ),
    )
    count_columns = ("rated_lines", "duty_free_lines", "exception_lines")
    return classify(stats_df, lookup).select(
        "Year",
        "HS_CODE",
        *count_columns,
        "mean_rate",
        "median_rate",
        "effective_rate",
        "GST_Rate",
    )


def duty_outliers_by_code(
    lines: DataFrame, tolerance: float = 0.05, min_peers: int = 5
) -> DataFrame:
    """Return lines whose duty rate differs from the median for their code and year by more than ``tolerance``."""
    group_keys = ["Year", "HS_CODE"]
    key_columns = get_line_key_columns(lines)
    rates_df = materialize(
        _select_rated_lines(
            lines,
            *key_columns,
            "Year",
            "SUPPLIER_IEC",
            "DUTY_PAID_INR",
            "TOTAL_VALUE_INR",
        ),
        "duty-rates",
    )
    medians_df = compute_group_medians(
        rates_df,
        group_keys,
        "Duty_pct",
        "median_rate",
        F.count("*").alias("peer_count"),
    )
    duty_gap = F.col("DUTY_PAID_INR") - F.col("median_rate") * F.col("TOTAL_VALUE_INR")
    return (
        rates_df.join(
            join_side(medians_df.filter(F.col("peer_count") >= min_peers)), group_keys
        )
        .filter(round_rate(F.abs(F.col("Duty_pct") - F.col("median_rate"))) > tolerance)
        .select(
            *key_columns,
            *group_keys,
            "SUPPLIER_IEC",
            "Duty_pct",
            "median_rate",
            "peer_count",
            duty_gap.alias("duty_gap_inr"),
        )
    )


def miscoded_shipments(
    lines: DataFrame, min_peers: int = 5, min_dominant_percent: int = 80
) -> DataFrame:
    """Return lines whose subheading differs from the dominant subheading for their model.

    The dominant subheading must cover at least ``min_dominant_percent`` percent of the model's lines across all years.
    Only lines with a model and an eight-digit code are considered. ``expected_duty_inr`` is the line's value times
    the model's median duty rate under the dominant subheading that year, or null if no such rate exists.
    """
    key_columns = get_line_key_columns(lines)
    model_column = "PARSED_MODEL"
    label_columns = [*key_columns, "Year", model_column, "HS_CODE", "SUPPLIER_IEC"]
    subheading = F.substring("HS_CODE", 1, 6)
    peer_count = F.col("peer_count")
    dominant_count = F.col("usual_lines")
    peers_df = select_with_pushdown_barrier(
        lines, *label_columns, "Duty_pct", "TOTAL_VALUE_INR", "DUTY_PAID_INR"
    )
    peers_df = materialize(
        peers_df.filter(
            (F.col(model_column) != "") & F.col("HS_CODE").rlike(r"\A[0-9]{8}\z")
        ),
        "coded-models",
    )
    inconsistent_models_df = (
        peers_df.groupBy(model_column, subheading.alias("subheading"))
        .count()
        .groupBy(model_column)
        .agg(
            top_label_by_score("subheading", "count").alias("usual_subheading"),
            F.sum("count").alias("peer_count"),
            F.max("count").alias("usual_lines"),
        )
        .filter(
            (peer_count >= min_peers)
            & (100 * dominant_count >= min_dominant_percent * peer_count)
            & (dominant_count < peer_count)
        )
    )
    candidates_df = materialize(
        peers_df.join(join_side(inconsistent_models_df), model_column), "divided-models"
    )
    is_dominant = subheading == F.col("usual_subheading")
    dominant_rates_df = candidates_df.filter(
        is_dominant & F.col("Duty_pct").isNotNull()
    )
    medians_df = compute_group_medians(
        dominant_rates_df, [model_column, "Year"], "Duty_pct", "usual_rate"
    )
    expected_duty = (F.col("usual_rate") * F.col("TOTAL_VALUE_INR")).alias(
        "expected_duty_inr"
    )
    return (
        candidates_df.filter(~is_dominant)
        .join(join_side(medians_df), [model_column, "Year"], "left")
        .select(
            *label_columns,
            "usual_subheading",
            peer_count,
            dominant_count,
            "usual_rate",
            "DUTY_PAID_INR",
            expected_duty,
        )
    )


def duty_rate_periods(
    lines: DataFrame, min_change: float = 0.01, min_lines: int = 3
) -> DataFrame:
    """Segment each code's history into periods, splitting where the monthly median rate changes by over ``min_change``.

    Months with fewer than ``min_lines`` lines are excluded as unreliable, so they neither start nor end a period.
    """
    rates_df = materialize(_select_rated_lines(lines, month_start()), "duty-rates")
    monthly_medians_df = compute_group_medians(
        rates_df,
        ["HS_CODE", "month_start"],
        "Duty_pct",
        "rate",
        F.count("*").alias("lines"),
    )
    code_window = Window.partitionBy("HS_CODE").orderBy("month_start")
    return (
        monthly_medians_df.filter(F.col("lines") >= min_lines)
        .withColumn(
            "changed",
            round_rate(F.abs(F.col("rate") - F.lag("rate").over(code_window)))
            > min_change,
        )
        .withColumn("period", F.count_if("changed").over(code_window))
        .groupBy("HS_CODE", "period")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            F.count("*").cast("int").alias("month_count"),
            F.sum("lines").alias("line_count"),
            mean_rate("rate").alias("period_rate"),
        )
        .drop("period")
    )


def _compute_clipping_stats(
    rates_df: DataFrame, num_stddevs: float, *extra_aggs: Column
) -> DataFrame:
    """Compute per-code rate statistics, the next clipping bounds, and whether any rate falls outside them."""
    rate = F.col("Duty_pct")
    mean = F.col("usual_rate")
    max_distance = num_stddevs * F.col("deviation") + CLIP_MARGIN
    return (
        rates_df.groupBy("HS_CODE")
        .agg(
            *extra_aggs,
            F.count("*").alias("kept_lines"),
            mean_rate(rate).alias("usual_rate"),
            F.stddev_pop(rate).alias("deviation"),
            F.min(rate).alias("lowest"),
            F.max(rate).alias("highest"),
        )
        .withColumns(
            {
                "low": F.greatest("lowest", mean - max_distance),
                "high": F.least("highest", mean + max_distance),
            }
        )
        .withColumn(
            "unsettled",
            (F.col("low") > F.col("lowest")) | (F.col("high") < F.col("highest")),
        )
    )


def clipped_duty_thresholds(
    lines: DataFrame, num_stddevs: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Compute an alert threshold per code: the mean plus ``num_stddevs`` standard deviations after sigma clipping.

    Rates beyond that distance from the mean are dropped and the statistics recomputed until convergence or
    ``max_iterations``. The retained rates always form an interval, so each iteration only tracks two bounds
    per code and never rewrites the lines.
    """
    has_outliers = F.col("unsettled")
    rates_df = materialize(_select_rated_lines(lines), "duty-rates")
    stats_df = _compute_clipping_stats(
        rates_df,
        num_stddevs,
        F.count("*").alias("rated_lines"),
        F.lit(0).alias("rounds"),
    )
    for iteration in range(1, max_iterations + 1):
        stats_df, metrics = materialize_with_metrics(
            stats_df, "clipped-rates", codes=F.count_if(has_outliers)
        )
        if not metrics["codes"]:
            break
        bounds_df = broadcast_if_small(
            stats_df.filter(has_outliers).select(
                "HS_CODE", "rated_lines", "low", "high"
            )
        )
        inliers_df = rates_df.join(bounds_df, "HS_CODE").filter(
            F.col("Duty_pct").between(F.col("low"), F.col("high"))
        )
        extra_aggs = (
            F.max("rated_lines").alias("rated_lines"),
            F.lit(iteration).alias("rounds"),
        )
        stats_df = stats_df.filter(~has_outliers).unionByName(
            _compute_clipping_stats(inliers_df, num_stddevs, *extra_aggs)
        )
    threshold = F.col("usual_rate") + num_stddevs * F.col("deviation")
    return stats_df.select(
        "HS_CODE",
        "rated_lines",
        "kept_lines",
        "usual_rate",
        threshold.alias("upper_threshold"),
        "rounds",
    )


def duty_audit_sample(lines: DataFrame, num_points: int = 100) -> DataFrame:
    """Draw a deterministic monetary-unit sample per year, with selection probability proportional to landed cost.

    ``num_points`` sampling points are evenly spaced over the year's cumulative landed cost in ``line_id`` order,
    and a line gets one hit for each point in its range. Points are first mapped to blocks of line IDs, so lines
    are sorted in at most ``num_points`` blocks per year.
    """
    amount = F.col("GrandTotal_INR")
    year_total = F.col("year_total")

    def count_points_up_to(cumulative_amount: Column) -> Column:
        """Count the points at 0.5, 1.5, ... intervals up to the amount. Integer division of decimals keeps this exact."""
        return F.call_function(
            "div", cumulative_amount * (2 * num_points) + year_total, year_total * 2
        )

    def count_hits(range_end: Column) -> Column:
        return (
            count_points_up_to(range_end) - count_points_up_to(range_end - amount)
        ).cast("int")

    block_id = F.shiftright("line_id", _BLOCK_BITS).alias("block")
    population_df = select_with_pushdown_barrier(
        lines, "line_id", "Year", "SUPPLIER_IEC", "GrandTotal_INR", block_id
    ).filter(amount > 0)
    blocks_df = population_df.groupBy("Year", "block").agg(
        F.sum(amount).alias("GrandTotal_INR")
    )
    blocks_df = with_running_totals(
        blocks_df, {"block_end": amount}, ["block"], by=["Year"]
    )
    sampled_blocks_df = (
        blocks_df.join(
            blocks_df.groupBy("Year").agg(F.sum(amount).alias("year_total")), "Year"
        )
        .filter(count_hits(F.col("block_end")) > 0)
        .select(
            "Year",
            "block",
            "year_total",
            (F.col("block_end") - amount).alias("block_start"),
        )
    )
    line_end = F.col("block_start") + F.sum(amount).over(
        Window.partitionBy("Year", "block").orderBy("line_id")
    )
    return (
        population_df.join(F.broadcast(sampled_blocks_df), ["Year", "block"])
        .withColumns(
            {
                "interval_inr": safe_divide(year_total, F.lit(num_points)),
                "hits": count_hits(line_end),
            }
        )
        .filter(F.col("hits") > 0)
        .select(
            "line_id", "Year", "SUPPLIER_IEC", "GrandTotal_INR", "interval_inr", "hits"
        )
    )
