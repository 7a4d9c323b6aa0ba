"""Helpers for skewed joins, where a single key may account for a third of the left side's rows.

A small right side is broadcast, which avoids shuffling the left side. A large one uses a shuffle join and
relies on adaptive query execution (AQE) to split the skewed partitions. AQE only does so when both sides come
directly from a shuffle, which holds for a materialized table but not when a final aggregation is still pending.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.frames import estimate_size_bytes
from quayside.sources.scratch import materialize

MAX_BROADCAST_BYTES = 10 * 2**20
MAX_LISTED_KEYS = 200
MAX_SIEVE_WORDS = 2**21

_KEYS_PER_WORD = 4


def _is_broadcastable(table: DataFrame) -> bool:
    return estimate_size_bytes(table) <= MAX_BROADCAST_BYTES


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is within the broadcast size limit."""
    return F.broadcast(stored) if _is_broadcastable(stored) else stored


def join_side(table: DataFrame) -> DataFrame:
    """Prepare a derived table as the right side of a join, broadcasting it if it is small.

    If its estimated size is too large to broadcast, it is materialized first, which also gives its actual size.
    """
    return (
        F.broadcast(table)
        if _is_broadcastable(table)
        else broadcast_if_small(materialize(table, "join-side"))
    )


def lookup_by_keys(stored: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``stored`` whose ``key`` appears in ``keys_df``.

    A small key set is pushed down as a filter so that the scan can skip pages. A large one uses a semi join.
    """
    distinct_keys = keys_df.select(key).distinct().take(MAX_LISTED_KEYS + 1)
    if len(distinct_keys) <= MAX_LISTED_KEYS:
        return stored.filter(F.col(key).isin([value for (value,) in distinct_keys]))
    return stored.join(broadcast_if_small(keys_df.select(key)), key, "left_semi")


def _bloom_filter_position(
    key: tuple[str, ...], num_words: int
) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the mask of its three bits within that word."""
    key_hash = F.xxhash64(*key)
    one = F.lit(1).cast("bigint")
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        )
        for offset in (40, 46, 52)
    )
    return F.pmod(key_hash, F.lit(num_words)), first_bit.bitwiseOR(
        second_bit
    ).bitwiseOR(third_bit)


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, *key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches and definite non-matches on ``key``.

    ``keys_df`` is read twice and broadcast as a Bloom filter of bounded size. Its key columns must have the same
    types as those of ``rows``. There are no false negatives, but more keys mean more false positives, so an
    exact join must follow.
    """
    word_index, bit_mask = _bloom_filter_position(
        key, min(keys_df.count() // _KEYS_PER_WORD + 1, MAX_SIEVE_WORDS)
    )
    bloom_filter = materialize(
        keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        ),
        "sieve",
    )
    may_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) == bit_mask
    )
    return rows.join(F.broadcast(bloom_filter), may_match, "left_semi"), rows.join(
        F.broadcast(bloom_filter), may_match, "left_anti"
    )
