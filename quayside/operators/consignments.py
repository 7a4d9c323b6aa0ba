"""Find commodity codes that frequently co-occur in consignments.

Enumerating all code pairs is quadratic in consignment size. Two pruning rules avoid that while keeping
the result exact. First, a code below the minimum support cannot be part of a frequent pair. Second, a pair
that occurs ``k`` times must also occur outside the ``k - 1`` largest consignments of its first code, so
those are skipped during candidate generation and only probed for candidates from smaller consignments.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.measures import safe_divide
from quayside.operators.frames import select_with_pushdown_barrier
from quayside.operators.joins import broadcast_if_small
from quayside.sources.scratch import materialize

MIN_COOCCURRENCES = 3

# Consignments with more codes than this are salted into blocks to spread pair generation across tasks.
CODES_PER_BLOCK = 128


def _distinct_consignment_codes(lines: DataFrame) -> DataFrame:
    """Return distinct (``consignment``, ``code``) pairs. A consignment is keyed by supplier, day and port."""
    consignment_key = F.struct(
        "IEC", F.col("DATE").cast("date").alias("day"), "PORT_CODE"
    )
    return (
        select_with_pushdown_barrier(lines, "IEC", "DATE", "PORT_CODE", "HS_CODE")
        .dropna(subset=["IEC", "HS_CODE"])
        .select(consignment_key.alias("consignment"), F.col("HS_CODE").alias("code"))
        .distinct()
    )


def _count_candidate_pairs(
    seed_codes_df: DataFrame, pairable_codes_df: DataFrame, codes_per_block: int
) -> DataFrame:
    """Count the consignments that each seed code shares with each code that sorts after it."""
    num_blocks = F.ceil(F.col("size") / codes_per_block)
    salted_df = seed_codes_df.select(
        "consignment",
        F.pmod(F.xxhash64("code"), num_blocks).alias("block"),
        F.col("code").alias("code_a"),
    )
    replicated_df = pairable_codes_df.select(
        "consignment",
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block"),
        F.col("code").alias("code_b"),
    )
    return (
        salted_df.join(replicated_df.hint("merge"), ["consignment", "block"])
        .filter(F.col("code_a") < F.col("code_b"))
        .groupBy("code_a", "code_b")
        .agg(F.count("*").alias("proposed"))
    )


def find_cooccurring_codes(
    lines: DataFrame,
    min_support: int = MIN_COOCCURRENCES,
    codes_per_block: int = CODES_PER_BLOCK,
) -> DataFrame:
    """Return code pairs that co-occur in at least ``min_support`` consignments, with their ``lift``."""
    consignment_codes_df = materialize(
        _distinct_consignment_codes(lines), "consignment-codes"
    )
    code_counts_df = materialize(
        consignment_codes_df.groupBy("code")
        .count()
        .filter(F.col("count") >= min_support),
        "code-counts",
    )
    sizes_df = consignment_codes_df.groupBy("consignment").agg(
        F.count("*").alias("size")
    )
    frequent_codes_df = consignment_codes_df.join(
        broadcast_if_small(code_counts_df), "code", "left_semi"
    )
    pairable_codes_df = materialize(
        frequent_codes_df.join(sizes_df.filter(F.col("size") > 1), "consignment"),
        "pairable-codes",
    )

    size_rank = F.row_number().over(
        Window.partitionBy("code").orderBy(F.desc("size"), "consignment")
    )
    largest_df = (
        pairable_codes_df.withColumn("place", size_rank)
        .filter(F.col("place") < min_support)
        .select("code", "consignment")
    )
    seed_codes_df = pairable_codes_df.join(
        largest_df, ["code", "consignment"], "left_anti"
    )
    membership_df = pairable_codes_df.select(
        "consignment", F.col("code").alias("code_b"), F.lit(True).alias("present")
    )
    pairs_df = (
        _count_candidate_pairs(seed_codes_df, pairable_codes_df, codes_per_block)
        .join(largest_df.withColumnRenamed("code", "code_a"), "code_a", "left")
        .join(membership_df, ["consignment", "code_b"], "left")
        .groupBy("code_a", "code_b")
        .agg((F.max("proposed") + F.count("present")).alias("together"))
        .filter(F.col("together") >= min_support)
    )

    consignment_count = sizes_df.agg(F.count("*").cast("double")).scalar()
    lift = safe_divide(
        F.col("together") * consignment_count,
        F.col("count_a").cast("double") * F.col("count_b"),
    )
    return (
        pairs_df.join(code_counts_df.toDF("code_a", "count_a"), "code_a")
        .join(code_counts_df.toDF("code_b", "count_b"), "code_b")
        .select(
            "code_a", "code_b", "together", "count_a", "count_b", lift.alias("lift")
        )
    )
