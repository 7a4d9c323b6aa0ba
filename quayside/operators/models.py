"""Aggregate imports by model. Models are free text, so their cardinality can approach the number of lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.measures import (
    sum_columns,
    mean_amount,
    mean_rate,
    safe_divide,
    summary_total_aggs,
    total,
)
from quayside.operators.extraction import fill_missing_model
from quayside.operators.frames import select_with_pushdown_barrier
from quayside.operators.ordering import (
    landed_cost_order,
    get_top_n,
    with_running_totals,
)
from quayside.operators.trends import filter_latest_year

# A model gets the first class whose limit exceeds the cumulative spend percentage of all higher-ranked models.
ABC_LIMITS = {"A": 80, "B": 95, "C": 100}


def model_summary(lines: DataFrame) -> DataFrame:
    """Aggregate quantity, mean unit price, value and landed cost by year and model."""
    return (
        fill_missing_model(lines)
        .groupBy("Year", "PARSED_MODEL")
        .agg(
            total("QUANTITY_FINAL").alias("Sum_Qty"),
            mean_amount("UNIT_PRICE_USD_FINAL").alias("Avg_UnitPrice_USD"),
            *summary_total_aggs("Total_Value_INR", "GrandTotal_INR"),
        )
    )


def top_models_latest_year(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` models by landed cost in the latest year."""
    return get_top_models(model_summary(filter_latest_year(lines)), n)


def get_top_models(summary: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` rows of a model summary by landed cost, with their ``model_rank``."""
    return get_top_n(
        summary, n, "model_rank", landed_cost_order("PARSED_MODEL")
    ).select("model_rank", *summary.columns)


def model_price_comparison(lines: DataFrame) -> DataFrame:
    """Compute the count, min, mean and max of each model's unit prices, in USD and INR."""
    price_specs = (
        ("usd", "UNIT_PRICE_USD_FINAL", mean_amount),
        ("inr", "UNIT_PRICE_INR_COMPUTED", mean_rate),
    )
    return lines.groupBy("PARSED_MODEL").agg(
        *(
            agg_func(column).alias(f"{currency}_{name}")
            for currency, column, mean_func in price_specs
            for name, agg_func in (
                ("count", F.count),
                ("min", F.min),
                ("mean", mean_func),
                ("max", F.max),
            )
        )
    )


def assign_model_abc_classes(lines: DataFrame) -> DataFrame:
    """Rank models with positive spend and assign ABC classes by the cumulative share of higher-ranked models."""
    model_spend = (
        select_with_pushdown_barrier(lines, "PARSED_MODEL", "GrandTotal_INR")
        .filter(F.col("PARSED_MODEL") != "")
        .groupBy("PARSED_MODEL")
        .agg(*sum_columns("GrandTotal_INR"))
        .filter(F.col("GrandTotal_INR") > 0)
    )
    ranked = with_running_totals(
        model_spend,
        {"model_rank": F.lit(1), "so_far": F.col("GrandTotal_INR")},
        landed_cost_order("PARSED_MODEL"),
    )
    preceding_spend = F.col("so_far") - F.col("GrandTotal_INR")
    total_spend = F.col("overall")
    abc_class = F.coalesce(
        *(
            F.when(preceding_spend * 100 < total_spend * limit, name)
            for name, limit in ABC_LIMITS.items()
        )
    )
    return ranked.withColumn(
        "overall", ranked.agg(F.sum("GrandTotal_INR")).scalar()
    ).select(
        "PARSED_MODEL",
        "GrandTotal_INR",
        "model_rank",
        safe_divide("so_far", total_spend).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
