"""The commodity lookup table: one entry per HS code, with its description, categories and tax rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.classification import hs_subheading
from quayside.schema import LOOKUP_ATTRIBUTES
from quayside.sources import files

# Default entries (steel household goods) for users without their own lookup: code, description, main category,
# sub-category and GST in percent.
DEFAULT_LOOKUP_ENTRIES = (
    (
        "73239990",
        "Table/kitchen or other household articles of iron or steel - other",
        "Steel",
        "Household articles",
        12.0,
    ),
    (
        "73231000",
        "Scouring pads and scouring implements of iron or steel",
        "Steel",
        "Scrubber",
        12.0,
    ),
    (
        "73239100",
        "Table/kitchen articles of iron/steel - cast iron",
        "Steel",
        "Cast iron utensils",
        12.0,
    ),
    (
        "7310",
        "Tanks, casks, drums, cans, boxes and similar containers of iron/steel",
        "Steel",
        "Containers",
        18.0,
    ),
    ("8215", "Spoons, forks, ladles etc (cutlery)", "Metal", "Cutlery", 12.0),
)


def deduplicate_lookup_entries(entries_df: DataFrame) -> DataFrame:
    """Deduplicate a manually maintained list into a lookup, keeping the last entry for each HS code.

    Entries are ordered by ``entry_no``. Without that column, codes should be unique; any duplicates
    are resolved deterministically.
    """
    entry_order = (
        F.col("entry_no")
        if "entry_no" in map(str.lower, entries_df.columns)
        else F.lit(0)
    )
    latest_df = entries_df.groupBy(
        F.col("HS_CODE").cast("string").alias("HS_CODE")
    ).agg(
        F.max(F.struct(entry_order.alias("place"), *LOOKUP_ATTRIBUTES)).alias("entry")
    )
    attributes = [F.col("entry")[name].alias(name) for name in LOOKUP_ATTRIBUTES]
    return latest_df.select("HS_CODE", *attributes, hs_subheading().alias("HS6"))


def hsn_lookup(spark: SparkSession, extra_df: DataFrame | None = None) -> DataFrame:
    """Build the lookup from the default entries, upserting any entries in ``extra_df`` by HS code."""
    entries = F.array(
        *(F.struct(*map(F.lit, entry)) for entry in DEFAULT_LOOKUP_ENTRIES)
    )
    defaults_df = (
        spark.tvf.inline(entries)
        .toDF("HS_CODE", *LOOKUP_ATTRIBUTES)
        .withColumn("HS6", hs_subheading())
    )
    if extra_df is None:
        return defaults_df
    overrides_df = deduplicate_lookup_entries(extra_df)
    return defaults_df.join(overrides_df, "HS_CODE", "left_anti").unionByName(
        overrides_df
    )


def read_lookup(spark: SparkSession, path: str | None) -> DataFrame:
    """Read and deduplicate the Parquet lookup at ``path``, or return the default entries if ``path`` is None."""
    return (
        hsn_lookup(spark)
        if path is None
        else deduplicate_lookup_entries(
            spark.read.parquet(files.require_exists(spark, path))
        )
    )
