"""64-bit SimHash fingerprints (Charikar, 2002) and the search for near ones (Manku et al., 2007).

Only built-in functions are used.
"""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.columns import text_or_empty, split_words
from quayside.operators.frames import named
from quayside.operators.joins import broadcast_if_small
from quayside.sources.scratch import materialize

FINGERPRINT_BITS = 64
HAMMING_RADIUS = 3
NUM_BLOCKS = 6
SKEWED_BUCKET_THRESHOLD = 4096

_FULL_WEIGHT_WORD_LENGTH = 8
_TERM_FREQUENCY_STEPS = (2, 4, 8)


def _weighted_terms(sorted_words: Column) -> Column:
    """The ``hash`` and ``weight`` of each distinct word.

    The weight rises by a step when the word's count doubles, and with its length. Long words are the rare ones, so
    length does the work of an inverse document frequency, and a fingerprint depends on no corpus.
    """

    def term(word: Column, index: Column) -> Column:
        def recurs(distance: int) -> Column:
            return F.get(sorted_words, index + distance).eqNullSafe(word)

        frequency = sum(
            (recurs(count - 1).cast("int") for count in _TERM_FREQUENCY_STEPS), F.lit(1)
        )
        weight = frequency * F.least(F.length(word), F.lit(_FULL_WEIGHT_WORD_LENGTH))
        return F.when(
            ~recurs(-1),
            F.struct(F.xxhash64(word).alias("hash"), weight.alias("weight")),
        )

    return F.array_compact(F.transform(sorted_words, term))


def compute_fingerprints(
    documents: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """The ``keys`` of each document and its ``fingerprint``, a long.

    Each lower-cased word votes with its weight for the bits of its hash and against the others. A tie gives 0, so
    a null text or one without words has the fingerprint 0. All words of a text of any length vote. Rows that are
    equal in keys and text give one row, keys may be null, and other columns are ignored.
    """
    terms = documents.select(
        F.struct(*map(named, keys)).alias("keys"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        F.sort_array(split_words(F.lower(text_or_empty()))).alias("words"),
    ).select("keys", "text_hash", F.inline_outer(_weighted_terms(F.col("words"))))
    votes = [
        F.sum((2 * F.getbit("hash", F.lit(bit)) - 1) * F.col("weight"))
        for bit in reversed(range(FINGERPRINT_BITS))
    ]
    packed = F.aggregate(
        F.array(*votes),
        F.lit(0).cast("bigint"),
        lambda bits, vote: F.shiftleft(bits, 1).bitwiseOR(
            F.when(vote > 0, 1).otherwise(0)
        ),
    )
    return (
        terms.groupBy("keys", "text_hash")
        .agg(packed.alias("fingerprint"))
        .select("keys.*", "fingerprint")
    )


def hamming_distance(left: Column, right: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """The share of equal bits. It is about a half for texts that have no word in common."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def to_hex(fingerprint: Column) -> Column:
    """The fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), FINGERPRINT_BITS // 4, "0")


def _combine_masks(parts: Sequence[int], counts: Sequence[int]) -> Column:
    """An array of the unions of so many of the disjoint bit masks ``parts``, as signed longs."""
    unions = (sum(chosen) for count in counts for chosen in combinations(parts, count))
    return F.expr(
        f"array({', '.join(f'{mask - (mask >> FINGERPRINT_BITS - 1 << FINGERPRINT_BITS)}L' for mask in unions)})"
    )


def _find_pairs_by_multiprobe(prints: DataFrame, radius: int) -> DataFrame:
    """Two fingerprints within the radius meet if each flips about half as many bits. The work is linear."""

    def flipped(side: str, most: int) -> DataFrame:
        flips = F.explode(
            _combine_masks(
                [1 << bit for bit in range(FINGERPRINT_BITS)], range(most + 1)
            )
        ).alias("flips")
        listed = prints.select(F.col("fingerprint").alias(side), flips)
        return listed.select(
            side, F.col(side).bitwiseXOR(F.col("flips")).alias("meeting")
        )

    met = flipped("left", radius // 2).join(
        flipped("right", radius - radius // 2).hint("merge"), "meeting"
    )
    return met.filter(F.col("left") < F.col("right")).select("left", "right")


def find_near_pairs(
    prints: DataFrame,
    radius: int = HAMMING_RADIUS,
    blocks: int = NUM_BLOCKS,
    crowded_bucket: int = SKEWED_BUCKET_THRESHOLD,
) -> DataFrame:
    """All pairs ``left`` < ``right`` of values of ``fingerprint`` within the radius, with their ``distance``.

    Two such fingerprints agree on all but ``radius`` of their blocks. There is one table for each choice of
    agreeing blocks, keyed by them as if they had been permuted to the front, and fingerprints are compared only
    within a bucket. The members of buckets above ``crowded_bucket`` are not compared but probe for each other,
    which finds the same pairs. Null and repeated fingerprints are left out.
    """
    if not 0 <= radius < blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"There must be more blocks than the radius, and at most {FINGERPRINT_BITS}"
        )
    cuts = [FINGERPRINT_BITS * block // blocks for block in range(blocks + 1)]
    tables = _combine_masks(
        [(1 << stop) - (1 << start) for start, stop in pairwise(cuts)],
        [blocks - radius],
    )
    distinct = materialize(
        prints.select("fingerprint").dropna().distinct(), "fingerprints"
    )
    entries = distinct.select(
        "fingerprint", F.posexplode(tables).alias("table", "mask")
    ).select(
        "table",
        F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"),
        "fingerprint",
    )
    crowded = (
        entries.groupBy("table", "key").count().filter(F.col("count") > crowded_bucket)
    )
    crowded = broadcast_if_small(materialize(crowded.drop("count"), "crowded-buckets"))
    roomy = entries.join(crowded, ["table", "key"], "left_anti")
    apart = hamming_distance(F.col("left"), F.col("right"))
    compared = (
        roomy.toDF("table", "key", "left")
        .join(roomy.toDF("table", "key", "right").hint("merge"), ["table", "key"])
        .filter((F.col("left") < F.col("right")) & (apart <= radius))
        .select("left", "right")
    )
    in_crowds = (
        entries.join(crowded, ["table", "key"], "left_semi")
        .select("fingerprint")
        .distinct()
    )
    return (
        compared.union(_find_pairs_by_multiprobe(in_crowds, radius))
        .distinct()
        .withColumn("distance", apart)
    )


def with_neighbour_stats(
    prints: DataFrame, radius: int = HAMMING_RADIUS, blocks: int = NUM_BLOCKS
) -> DataFrame:
    """Add ``n_near``, the number of other rows within the radius, and ``near_id``, the smallest ``doc_id`` there.

    Equal fingerprints are counted, not paired. Both columns are null without a ``fingerprint``, and replace any
    of the same names. An empty table stays empty.
    """
    prints = materialize(prints.drop("n_near", "near_id"), "fingerprinted")
    held = prints.groupBy("fingerprint").agg(
        F.count("*").alias("n_rows"), F.min("doc_id").alias("first_id")
    )
    held = materialize(held, "fingerprint-counts")
    both_ways = F.arrays_zip(
        F.array("left", "right").alias("centre"),
        F.array("right", "left").alias("fingerprint"),
    )
    around = (
        find_near_pairs(held, radius, blocks)
        .select(F.inline(both_ways))
        .join(broadcast_if_small(held), "fingerprint")
    )
    totals = (
        held.union(around.select("centre", "n_rows", "first_id"))
        .groupBy("fingerprint")
        .agg((F.sum("n_rows") - 1).alias("n_near"), F.min("first_id").alias("near_id"))
    )
    joined = prints.join(
        broadcast_if_small(materialize(totals, "neighbours")), "fingerprint", "left"
    )
    return joined.select(*map(named, prints.columns), "n_near", "near_id")
