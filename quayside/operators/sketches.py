"""Approximate aggregations using mergeable, bounded-size sketches, each computed in a single pass over the lines."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.cells import null_if_empty
from quayside.operators.commodities import ALL_LABEL
from quayside.operators.frames import select_with_pushdown_barrier
from quayside.operators.prices import PRICE

# 2 ** 14 registers give a standard error of 0.8% in at most 16 KB.
HLL_PRECISION = 14

# Quantiles to estimate. The relative rank error within each HS code is at most 1 / QUANTILE_ACCURACY.
PRICE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
QUANTILE_ACCURACY = 1000

# Per-partition sketches are first merged into this many groups, so that no single task merges them all.
_MERGE_GROUPS = 256


def build_category_sketches(lines: DataFrame) -> DataFrame:
    """Aggregate classified lines by main category and year into a count and HLL sketches of suppliers and models."""
    return lines.groupBy("MAIN_CATEGORY", "Year").agg(
        F.count("*").alias("line_count"),
        F.hll_sketch_agg("IEC", HLL_PRECISION).alias("suppliers"),
        F.hll_sketch_agg(null_if_empty(F.col("PARSED_MODEL")), HLL_PRECISION).alias(
            "models"
        ),
    )


def approx_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct suppliers and models per category, by year and overall, from :func:`build_category_sketches`."""
    return (
        sketches.withColumn(
            "year_label",
            F.explode(F.array(F.col("Year").cast("string"), F.lit(ALL_LABEL))),
        )
        .groupBy("MAIN_CATEGORY", "year_label")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("suppliers")).alias(
                "approx_suppliers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("models")).alias("approx_models"),
        )
    )


def approx_price_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of the INR unit price for each HS code."""
    quantiles = F.approx_percentile(
        PRICE, list(PRICE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        select_with_pushdown_barrier(lines, "HS_CODE", PRICE)
        .filter(F.col("HS_CODE").isNotNull() & (F.col(PRICE) > 0))
        .groupBy("HS_CODE")
        .agg(F.count("*").alias("price_count"), quantiles.alias("found"))
        .select(
            "HS_CODE",
            "price_count",
            *(F.col("found")[i].alias(name) for i, name in enumerate(PRICE_QUANTILES)),
        )
    )


def approx_frequent_models(lines: DataFrame, support: float = 0.002) -> DataFrame:
    """Return every model with a relative frequency of at least ``support``, and none below ``support / 2``.

    The count error is at most ``support / 4`` times the number of lines. Only sketches are
    shuffled, never the individual model values.
    """
    max_error = support / 4
    # A frequent-items sketch with m counters has an error below 4 / m of the total item count.
    num_counters = math.ceil(4 / max_error)
    top_k = math.ceil(2 / support)
    merged_sketch = (
        select_with_pushdown_barrier(lines, "PARSED_MODEL")
        .filter(F.col("PARSED_MODEL") != "")
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)))
        .agg(
            F.count("*").alias("lines"),
            F.expr(f"approx_top_k_accumulate(PARSED_MODEL, {num_counters})").alias(
                "sketch"
            ),
        )
        # Group by a constant so that empty input returns no rows; a global aggregate would return an invalid sketch.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("lines").alias("total_lines"),
            F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        )
    )
    return (
        merged_sketch.select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_lines"
        )
        .toDF("PARSED_MODEL", "approx_count", "total_lines")
        .filter(F.col("approx_count") >= (support - max_error) * F.col("total_lines"))
    )
