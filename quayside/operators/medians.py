"""Exact medians over groups of any size, without sorting large groups.

Spark's ``median`` buffers all distinct values of a group in one task. Clamping the values to bounds that
contain the middle values preserves the median while reducing cardinality. For each large group, a quantile
sketch narrows these bounds on every pass until few values lie between them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import broadcast_if_small
from quayside.sources.scratch import materialize

# Maximum number of distinct values per group passed to the exact median aggregate.
MAX_VALUES_PER_GROUP = 20_000

_GRID_STEPS = 512
# The sketch's rank error is at most a quarter of a grid step, so a margin of one step on each side is safe.
_SKETCH_ACCURACY = 4 * _GRID_STEPS
# The new bounds span up to four steps, or fewer than five including the sketch's error.
_SHRINK_FACTOR = _GRID_STEPS // 5


def _join_brackets(
    df: DataFrame, bounds: DataFrame, by: Sequence[str], how: str
) -> DataFrame:
    """Join each group's bounds. A single struct join key lets Spark split a skewed group that is aggregated next."""
    group_key = F.struct(*by).alias("_group")
    return df.select("*", group_key).join(
        broadcast_if_small(bounds.select(group_key, "_low", "_high")), "_group", how
    )


def _narrow_brackets(
    df: DataFrame, bounds: DataFrame, by: Sequence[str], value: Column
) -> DataFrame:
    """Return tighter bounds that still contain both middle values. ``_inside`` caps the count between them."""
    value_in_bounds = F.when((value > F.col("_low")) & (value < F.col("_high")), value)
    quantile_levels = F.expr(
        f"array({', '.join(f'{step / _GRID_STEPS}D' for step in range(_GRID_STEPS + 1))})"
    )
    group_stats = (
        _join_brackets(df, bounds, by, "inner")
        .groupBy(*by, "_low", "_high")
        .agg(
            ((F.count(value) + 1) / 2 - F.count_if(value <= F.col("_low"))).alias(
                "middle"
            ),
            F.count(value_in_bounds).alias("inside"),
            F.approx_percentile(
                value_in_bounds, quantile_levels, _SKETCH_ACCURACY
            ).alias("grid"),
        )
    )

    def rank_to_step(rank: Column) -> Column:
        return F.try_divide(rank, "inside") * _GRID_STEPS

    def get_quantile(step: Column) -> Column:
        return F.get("grid", step.try_cast("int"))

    low = get_quantile(
        F.least(F.floor(rank_to_step(F.floor("middle"))) - 1, F.lit(_GRID_STEPS))
    )
    high = get_quantile(
        F.greatest(F.ceil(rank_to_step(F.ceil("middle"))) + 1, F.lit(0))
    )
    return group_stats.select(
        *by,
        F.coalesce(low, "_low").alias("_low"),
        F.coalesce(high, "_high").alias("_high"),
        F.ceil(F.col("inside") / _SHRINK_FACTOR).alias("_inside"),
    )


def compute_group_medians(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    output_col: str,
    *extra_aggs: Column,
    max_values: int = MAX_VALUES_PER_GROUP,
) -> DataFrame:
    """Return one row per group with the exact median of ``value_col`` as ``output_col``, plus any ``extra_aggs``.

    For an even count the median is the mean of the two middle values. ``value_col`` must be a finite double
    and the ``by`` columns must not be null. ``df`` should be materialized: it is scanned twice, plus once for
    every factor of 100 by which the largest group exceeds ``max_values``.
    """
    value = F.col(value_col)
    bounds = (
        df.groupBy(*by)
        .agg(F.count("*").alias("_inside"))
        .filter(F.col("_inside") > max_values)
        .withColumns({"_low": F.lit(float("-inf")), "_high": F.lit(float("inf"))})
    )
    bounds = materialize(bounds, "median-brackets")
    while not bounds.filter(F.col("_inside") > max_values).isEmpty():
        bounds = materialize(_narrow_brackets(df, bounds, by, value), "median-brackets")
    # Small groups have null bounds, which ``least`` and ``greatest`` ignore.
    clamped = F.least(F.greatest(value, "_low"), "_high")
    return (
        _join_brackets(df, bounds, by, "left")
        .groupBy(*by)
        .agg(F.median(clamped).alias(output_col), *extra_aggs)
    )
