"""Classify rows by commodity code. Joins never duplicate rows because the lookup side is unique on each join key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import join_side
from quayside.schema import LOOKUP_ATTRIBUTES, UNKNOWN_LABELS

SUBHEADING_DIGITS = 6


def hs_subheading(code: Column | str = "HS_CODE") -> Column:
    """Return the first six characters of a commodity code, or the whole code if it is shorter."""
    return F.substring(code, 1, SUBHEADING_DIGITS)


def join_hsn_exact(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join the lookup attributes on an exact code match. ``lookup`` must have one row per code."""
    attributes_df = lookup.select(
        F.col("HS_CODE").alias("_listed_code"), *LOOKUP_ATTRIBUTES
    )
    return rows.join(
        join_side(attributes_df), F.col("HS_CODE") == F.col("_listed_code"), "left"
    ).drop("_listed_code")


def join_hsn_prefix(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """For rows with no description after the exact join, fill null attributes from the subheading's smallest code.

    Adds ``match_kind``: ``exact``, ``prefix`` or ``none``.
    """
    fallback_df = lookup.groupBy(hs_subheading().alias("_subheading")).agg(
        F.min_by(F.struct(*LOOKUP_ATTRIBUTES), "HS_CODE").alias("_fallback")
    )
    missing_description = F.col("HSN_DESCRIPTION").isNull()
    match_kind = (
        F.when(~missing_description, "exact")
        .when(F.col("_subheading").isNotNull(), "prefix")
        .otherwise("none")
    )
    filled_columns = {
        name: F.coalesce(name, f"_fallback.{name}") for name in LOOKUP_ATTRIBUTES
    }
    return (
        rows.join(
            join_side(fallback_df),
            (hs_subheading() == F.col("_subheading")) & missing_description,
            "left",
        )
        .withColumns({**filled_columns, "match_kind": match_kind})
        .drop("_subheading", "_fallback")
    )


def fill_unknown_categories(rows: DataFrame) -> DataFrame:
    """Fill null descriptions and categories with their unknown labels. A null tax rate stays null."""
    return rows.withColumns(
        {name: F.coalesce(name, F.lit(label)) for name, label in UNKNOWN_LABELS.items()}
    )


def classify(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add description, categories, ``GST_Rate`` and ``match_kind`` to any DataFrame with an ``HS_CODE`` column.

    If only totals are needed, aggregate by code before classifying so that far fewer rows are joined.
    """
    return (
        rows.transform(join_hsn_exact, lookup)
        .transform(join_hsn_prefix, lookup)
        .transform(fill_unknown_categories)
    )
