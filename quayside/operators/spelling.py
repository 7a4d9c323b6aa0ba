"""Cluster spelling variants of model names into families."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.measures import sum_columns, top_label_by_score
from quayside.operators.components import connected_components
from quayside.operators.frames import select_with_pushdown_barrier
from quayside.operators.joins import join_side
from quayside.sources.scratch import materialize


def _hash_text(text: Column) -> list[Column]:
    """Hash text to 128 bits in two columns, so that variants have a fixed size regardless of model name length."""
    return [F.xxhash64(F.lit(salt), text).alias(f"digest_{salt}") for salt in (1, 2)]


def _build_single_edit_edges(models: DataFrame) -> DataFrame:
    """Build edges connecting models with the same digits and an edit distance of 1, without pairwise comparison.

    An edit that preserves the digits can only affect a non-digit character. Each model is therefore exploded into
    its full name (position 0) and one deletion variant per non-digit character. Models that share a variant are
    linked to that variant if it is itself a model, and otherwise to one of the models with a deletion at the same
    position. A string has a limited number of single-character insertions, so each variant's group stays small.
    """
    model = F.col("PARSED_MODEL")
    position = F.col("position")
    models_with_digits = models.withColumn(
        "digits", F.regexp_replace(model, "[^0-9]+", "")
    ).filter(F.col("digits") != "")
    shared_digits = (
        models_with_digits.groupBy("digits").count().filter(F.col("count") > 1)
    )
    variant = F.when(position == 0, model).otherwise(
        F.overlay(model, F.lit(""), position, 1)
    )
    variant_window = Window.partitionBy("digest_1", "digest_2").orderBy(position)
    exact_match_node = F.min(F.when(position == 0, F.col("node"))).over(variant_window)
    same_position_node = F.min("node").over(
        variant_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return (
        models_with_digits.join(join_side(shared_digits), "digits", "left_semi")
        .withColumn("position", F.explode(F.sequence(F.lit(0), F.length(model))))
        .filter((position == 0) | ~model.substr(position, F.lit(1)).between("0", "9"))
        .select("node", position, *_hash_text(variant))
        .select(
            F.col("node").alias("left"),
            F.coalesce(exact_match_node, same_position_node).alias("right"),
        )
        .filter(F.col("left") != F.col("right"))
    )


def cluster_model_families(lines: DataFrame) -> DataFrame:
    """Cluster models that have the same digits and are connected by single-character edits.

    Each family is named after its most frequently shipped model and includes the total spend of all its variants.
    """
    models = materialize(
        select_with_pushdown_barrier(lines, "PARSED_MODEL", "GrandTotal_INR")
        .filter(F.col("PARSED_MODEL") != "")
        .groupBy("PARSED_MODEL")
        .agg(F.count("*").alias("lines"), *sum_columns("GrandTotal_INR"))
        .withColumn("node", F.monotonically_increasing_id()),
        "models",
    )
    members = materialize(
        models.join(
            connected_components(_build_single_edit_edges(models)), "node", "left"
        ),
        "families",
    )
    clustered = members.filter(F.col("component").isNotNull())
    singletons = members.filter(F.col("component").isNull())
    families = clustered.groupBy("component").agg(
        top_label_by_score("PARSED_MODEL", "lines").alias("family_model"),
        F.count("*").alias("family_size"),
        F.sum("GrandTotal_INR").alias("family_inr"),
    )
    singleton_columns = {
        "family_model": F.col("PARSED_MODEL"),
        "family_size": F.lit(1),
        "family_inr": F.col("GrandTotal_INR"),
    }
    return (
        clustered.join(join_side(families), "component")
        .unionByName(singletons.withColumns(singleton_columns))
        .select(
            "PARSED_MODEL",
            "family_model",
            "family_size",
            "GrandTotal_INR",
            "family_inr",
        )
    )
