"""Queries on imports by product model."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import models, similarity, spelling
from quayside.operators.frames import cast_decimals_to_double
from quayside.queries import inputs
from quayside.queries.inputs import LINES_SQL


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quantity, mean unit price, value and landed cost by year and model."""
    return cast_decimals_to_double(
        models.model_summary(inputs.load_valued_lines(spark, data_dir))
    )


MODEL_SUMMARY_SQL = f"""{LINES_SQL}
SELECT Year, PARSED_MODEL, coalesce(sum(QUANTITY_FINAL), 0)::DOUBLE AS Sum_Qty,
    sum(UNIT_PRICE_USD_FINAL)::DOUBLE / count(UNIT_PRICE_USD_FINAL) AS Avg_UnitPrice_USD,
    coalesce(sum(TOTAL_VALUE_INR), 0)::DOUBLE AS Total_Value_INR, sum(landed)::DOUBLE AS GrandTotal_INR
FROM valued GROUP BY Year, PARSED_MODEL"""


def top_models_latest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten models by landed cost in the latest year, for a bar chart."""
    return cast_decimals_to_double(
        models.top_models_latest_year(inputs.load_valued_lines(spark, data_dir))
    )


TOP_MODELS_LATEST_YEAR_SQL = f"""
WITH summary AS ({MODEL_SUMMARY_SQL})
SELECT (row_number() OVER (ORDER BY GrandTotal_INR DESC, PARSED_MODEL))::INT AS model_rank, *
FROM summary WHERE Year = (SELECT max(Year) FROM summary) QUALIFY model_rank <= 10"""


def model_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, minimum, mean and maximum of each model's unit prices, in USD and INR."""
    return cast_decimals_to_double(
        models.model_price_comparison(inputs.load_valued_lines(spark, data_dir))
    )


MODEL_PRICE_COMPARISON_SQL = f"""{LINES_SQL}
SELECT PARSED_MODEL, count(usd) AS usd_count, min(usd)::DOUBLE AS usd_min, sum(usd)::DOUBLE / count(usd) AS usd_mean,
    max(usd)::DOUBLE AS usd_max, count(inr) AS inr_count, min(inr) AS inr_min, avg(inr) AS inr_mean, max(inr) AS inr_max
FROM (SELECT PARSED_MODEL, UNIT_PRICE_USD_FINAL AS usd, UNIT_PRICE_INR_COMPUTED AS inr FROM valued)
GROUP BY PARSED_MODEL"""


def model_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by landed cost and assign ABC classes by cumulative share of spend."""
    return cast_decimals_to_double(
        models.assign_model_abc_classes(inputs.load_valued_lines(spark, data_dir))
    )


MODEL_ABC_CLASSES_SQL = f"""{LINES_SQL}, spend AS (
    SELECT PARSED_MODEL, sum(landed) AS own FROM valued WHERE PARSED_MODEL <> '' GROUP BY PARSED_MODEL HAVING own > 0
), ranked AS (
    SELECT *, row_number() OVER ranking AS model_rank, sum(own) OVER ranking AS so_far, sum(own) OVER () AS overall
    FROM spend WINDOW ranking AS (ORDER BY own DESC, PARSED_MODEL)
)
SELECT PARSED_MODEL, own::DOUBLE AS GrandTotal_INR, model_rank, so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
    CASE WHEN so_far - own < 0.8 * overall THEN 'A' WHEN so_far - own < 0.95 * overall THEN 'B' ELSE 'C' END
        AS abc_class
FROM ranked"""


def model_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants of each model into a family so that their spend can be aggregated together."""
    return cast_decimals_to_double(
        spelling.cluster_model_families(inputs.load_valued_lines(spark, data_dir))
    )


def nearest_coded_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an HS code for each model that never had one by fuzzy matching against models that do."""
    return similarity.nearest_coded_model(inputs.load_valued_lines(spark, data_dir))
