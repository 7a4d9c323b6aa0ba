"""Skew-resistant exact deduplication of documents by whitespace-normalized text.

A Misra-Gries summary finds candidate heavy-hitter digests. The candidates are counted exactly, and the id to keep
for each heavy hitter is broadcast, so its duplicates are resolved map-side. Only the remaining rows are shuffled by
digest, and none of their groups exceeds ``1 / (counters + 1)`` of all rows. Only built-in functions are used.

Each duplicate group keeps the row with the smallest ``doc_id``, with null ids sorted last. If several rows share
that id, exactly one is kept. Null text is treated as an empty string, and text is always hashed in full.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quayside.llm.columns import (
    doc_id,
    normalize_whitespace,
    document_struct,
    text_or_empty,
)
from quayside.operators.frames import with_column_once
from quayside.sources.scratch import materialize

MAX_COUNTERS = 10_000

_BLOCK_ROW_BITS = 18


def _text_digest() -> Column:
    return F.unhex(F.sha2(normalize_whitespace(text_or_empty()), 256))


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _decrement_counters(
    summaries_df: DataFrame, counters: int, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Apply the Misra-Gries step: decrement a summary's counts equally until at most ``counters`` remain positive."""
    count_desc_window = _unbounded_frame(
        Window.partitionBy(*partition_cols).orderBy(F.desc("count"))
    )
    decrement = F.coalesce(
        F.nth_value("count", counters + 1).over(count_desc_window), F.lit(0)
    )
    return summaries_df.select(
        "digest", (F.col("count") - decrement).alias("count")
    ).filter(F.col("count") > 0)


def find_frequent_digests(
    digests_df: DataFrame, counters: int = MAX_COUNTERS
) -> DataFrame:
    """Compute a Misra-Gries summary of the ``digest`` column: at most ``counters`` values, each with a ``count``.

    Counts are never overestimated and are underestimated by at most ``rows / (counters + 1)``, so every value more
    frequent than that is included. Blocks of consecutive rows are summarized independently and then merged
    (Agarwal et al., PODS 2012).
    """
    block_id = F.shiftright(F.monotonically_increasing_id(), _BLOCK_ROW_BITS).alias(
        "block"
    )
    block_counts_df = (
        digests_df.select(block_id, "digest")
        .repartition("block")
        .groupBy("block", "digest")
        .count()
    )
    merged_df = (
        _decrement_counters(block_counts_df, counters, ["block"])
        .groupBy("digest")
        .agg(F.sum("count").alias("count"))
    )
    return _decrement_counters(
        merged_df.orderBy(F.desc("count"), "digest").limit(counters + 1), counters
    )


def _materialize_digests(documents_df: DataFrame) -> DataFrame:
    return materialize(
        documents_df.select(doc_id(), _text_digest().alias("digest")), "digests"
    )


def _with_heavy_hitter_keep_ids(
    df: DataFrame, digests_df: DataFrame, counters: int
) -> DataFrame:
    """Add the id to keep (``winner``) and the group size (``heavy_size``) to rows of verified heavy hitters.

    Broadcast joins avoid shuffling ``df``. Both broadcast tables have at most ``counters`` rows.
    """
    heavy_hitters_df = (
        digests_df.join(
            F.broadcast(find_frequent_digests(digests_df, counters).select("digest")),
            "digest",
        )
        .groupBy("digest")
        .agg(F.min("doc_id").alias("winner"), F.count("*").alias("heavy_size"))
        .filter(F.col("heavy_size") > max(digests_df.count() // (counters + 1), 1))
    )
    return df.join(
        F.broadcast(materialize(heavy_hitters_df, "winners")), "digest", "left"
    )


def _is_heavy_hitter_duplicate() -> Column:
    return F.col("heavy_size").isNotNull() & ~F.col("doc_id").eqNullSafe(
        F.col("winner")
    )


def _digest_window() -> WindowSpec:
    return Window.partitionBy("digest").orderBy(F.col("doc_id").asc_nulls_last())


def mark_duplicates(documents_df: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Return each row's ``doc_id``, its duplicate group's ``keep_id`` and ``group_size``, ``kept`` and ``text_sha256``.

    Text is read once and never shuffled. Other columns are ignored, and empty input produces an empty result.
    """
    digests_df = _materialize_digests(documents_df)
    df = _with_heavy_hitter_keep_ids(digests_df, digests_df, counters)
    shuffled_df = df.filter(~_is_heavy_hitter_duplicate()).select(
        "doc_id",
        F.min("doc_id").over(_unbounded_frame(_digest_window())).alias("keep_id"),
        F.coalesce(
            "heavy_size", F.count("*").over(_unbounded_frame(_digest_window()))
        ).alias("group_size"),
        (F.row_number().over(_digest_window()) == 1).alias("kept"),
        "digest",
    )
    heavy_hitter_duplicates_df = df.filter(_is_heavy_hitter_duplicate()).select(
        "doc_id", "winner", "heavy_size", F.lit(False), "digest"
    )
    return (
        shuffled_df.union(heavy_hitter_duplicates_df)
        .withColumn("text_sha256", F.lower(F.hex("digest")))
        .drop("digest")
    )


def deduplicate_exact(
    documents_df: DataFrame, counters: int = MAX_COUNTERS
) -> DataFrame:
    """Keep one row per distinct normalized text, preserving all input columns regardless of their names."""
    hashed_df = with_column_once(
        documents_df.select(doc_id(), document_struct(), "text"),
        "digest",
        _text_digest(),
    ).drop("text")
    return (
        _with_heavy_hitter_keep_ids(
            hashed_df, _materialize_digests(documents_df), counters
        )
        .filter(~_is_heavy_hitter_duplicate())
        .withColumn("place", F.row_number().over(_digest_window()))
        .filter(F.col("place") == 1)
        .select("document.*")
    )
