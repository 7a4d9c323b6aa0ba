"""Estimate each supplier's price premium, controlling for the product models it ships.

A line's log price is the sum of a product-model fixed effect and a supplier effect, fitted by least squares with
a ridge penalty on the supplier effects. Eliminating the fixed effects leaves a sparse linear system in the
supplier effects, which is solved with the preconditioned conjugate gradient method. The numbers of suppliers and
models both grow with the data, so all vectors are DataFrames and only three aggregates are collected to the
driver per iteration (Chronopoulos and Gear, 1989).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.measures import zero_if_null
from quayside.operators.joins import broadcast_if_small, join_side
from quayside.operators.prices import PRICE, priced_lines
from quayside.sources.scratch import materialize, materialize_with_metrics


def _with_matrix_vector_product(
    suppliers_df: DataFrame, edges_df: DataFrame
) -> DataFrame:
    """Add ``probe`` (the preconditioned residual) and ``product`` (the system matrix times ``probe``)."""
    suppliers_df = suppliers_df.withColumn(
        "probe", F.col("residual") / F.col("diagonal")
    )
    model_levels_df = (
        edges_df.join(broadcast_if_small(suppliers_df.select("IEC", "probe")), "IEC")
        .groupBy("PARSED_MODEL")
        .agg(F.sum(F.col("share") * F.col("probe")).alias("level"))
    )
    absorbed_df = (
        edges_df.join(join_side(model_levels_df), "PARSED_MODEL")
        .groupBy("IEC")
        .agg(F.sum(F.col("lines") * F.col("level")).alias("absorbed"))
    )
    return (
        suppliers_df.join(absorbed_df, "IEC", "left")
        .withColumn(
            "product", F.col("weight") * F.col("probe") - zero_if_null("absorbed")
        )
        .drop("absorbed")
    )


def _solve_supplier_effects(
    suppliers_df: DataFrame, edges_df: DataFrame, max_residual: float, max_steps: int
) -> DataFrame:
    """Solve for each supplier's ``effect``, iterating until all absolute residuals are at most ``max_residual``."""
    suppliers_df = suppliers_df.withColumns(
        dict.fromkeys(("effect", "direction", "response"), F.lit(0.0))
    )
    prev_residual_norm_sq = step_size = None
    for _ in range(max_steps):
        suppliers_df, metrics = materialize_with_metrics(
            _with_matrix_vector_product(suppliers_df, edges_df),
            "supplier-effects",
            energy=F.sum(F.col("residual") * F.col("probe")),
            curvature=F.sum(F.col("product") * F.col("probe")),
            worst=zero_if_null(F.max(F.abs("residual"))),
        )
        if metrics["worst"] <= max_residual:
            return suppliers_df
        residual_norm_sq = metrics["energy"]
        beta = (
            residual_norm_sq / prev_residual_norm_sq if prev_residual_norm_sq else 0.0
        )
        step_size = residual_norm_sq / (
            metrics["curvature"]
            - (beta * residual_norm_sq / step_size if step_size else 0.0)
        )
        prev_residual_norm_sq = residual_norm_sq
        suppliers_df = suppliers_df.withColumns(
            {
                "direction": F.col("probe") + beta * F.col("direction"),
                "response": F.col("product") + beta * F.col("response"),
            }
        ).withColumns(
            {
                "effect": F.col("effect") + step_size * F.col("direction"),
                "residual": F.col("residual") - step_size * F.col("response"),
            }
        )
    raise ArithmeticError(
        f"The supplier effects did not settle within {max_steps} steps"
    )


def supplier_price_premiums(
    lines_df: DataFrame,
    penalty: float = 10.0,
    tolerance: float = 0.009,
    max_steps: int = 500,
) -> DataFrame:
    """Return a ``price_index`` per non-null supplier; above 1 means more expensive than others for the same models.

    Every effect is guaranteed to be within ``tolerance`` of the exact solution: the system is strictly diagonally
    dominant with margin ``penalty``, so the error is at most residual / penalty.
    """
    line_count, share = F.col("lines"), F.col("share")
    supplier_models_df = materialize(
        priced_lines(lines_df, "IEC")
        .filter(F.col("IEC").isNotNull())
        .groupBy("IEC", "PARSED_MODEL")
        .agg(F.count("*").alias("lines"), F.sum(F.log(PRICE)).alias("log_sum")),
        "supplier-models",
    )
    model_totals_df = supplier_models_df.groupBy("PARSED_MODEL").agg(
        F.sum(line_count).alias("model_lines"), F.sum("log_sum").alias("model_log_sum")
    )
    supplier_models_df = supplier_models_df.join(
        join_side(model_totals_df), "PARSED_MODEL"
    ).withColumn("share", line_count / F.col("model_lines"))
    # A single-supplier model's fixed effect absorbs any supplier effect, so only shared models couple the equations.
    is_shared = line_count < F.col("model_lines")
    edges_df = materialize(
        supplier_models_df.filter(is_shared).select(
            "IEC", "PARSED_MODEL", line_count, share
        ),
        "shared-models",
    )
    suppliers_df = supplier_models_df.groupBy("IEC").agg(
        F.sum(line_count).alias("line_count"),
        F.count("*").alias("model_count"),
        (penalty + zero_if_null(F.sum(F.when(is_shared, line_count)))).alias("weight"),
        (penalty + F.sum(line_count * (1 - share))).alias("diagonal"),
        F.sum(F.col("log_sum") - share * F.col("model_log_sum")).alias("residual"),
    )
    effects_df = _solve_supplier_effects(
        materialize(suppliers_df, "supplier-effects"),
        edges_df,
        penalty * tolerance,
        max_steps,
    )
    return effects_df.select(
        "IEC", "line_count", "model_count", F.exp("effect").alias("price_index")
    )
