import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quayside.llm import simhash
from tests.helpers import sort_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_prose,
)

SPARK_HASH_SEED = 42


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text):
    bit_sums = [0] * 64
    for word, count in Counter((text or "").lower().encode().split()).items():
        weight = min(count.bit_length(), 4) * min(len(word.decode()), 8)
        word_hash = xxh64_intdigest(word, SPARK_HASH_SEED)
        bit_sums = [
            total + (weight if word_hash >> bit & 1 else -weight)
            for bit, total in enumerate(bit_sums)
        ]
    return to_signed_int64(
        sum(1 << bit for bit, total in enumerate(bit_sums) if total > 0)
    )


def generate_clustered_fingerprints():
    rng = random.Random(12)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    return [
        to_signed_int64(
            centre
            ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randrange(5)))
        )
        for centre in centres
        for _ in range(30)
    ]


def test_fingerprints_match_reference_implementation(spark):
    long_text = generate_prose(random.Random(13), 20_000)
    records = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "ab cd", "x x x x x x x x x yy YY zzz", long_text]
        ),
        (4, "other"),
        (None, "no id"),
    ]
    result_df = simhash.compute_fingerprints(
        documents(spark, [*records, (4, "one")], clashing=True)
    )
    assert rows(result_df) == sort_rows(
        (doc_id, reference_simhash(text)) for doc_id, text in records
    )
    assert rows(simhash.compute_fingerprints(documents(spark, []))) == []


def test_hamming_distance_separates_near_duplicates_from_unrelated_texts(spark):
    rng = random.Random(14)
    texts = [generate_prose(rng, 800) for _ in range(20)]
    fingerprints = dict(
        rows(
            simhash.compute_fingerprints(
                documents(
                    spark,
                    [*texts, *(apply_random_edits(rng, text, 4) for text in texts)],
                )
            )
        )
    )
    assert (
        sum(
            hamming_distance(fingerprints[doc_id], fingerprints[doc_id + 20]) <= 3
            for doc_id in range(20)
        )
        >= 17
    )
    assert all(
        16 < hamming_distance(fingerprints[doc_id], fingerprints[doc_id + 1]) < 48
        for doc_id in range(19)
    )


@pytest.mark.parametrize(
    ("radius", "blocks", "crowded_bucket"),
    [(3, 6, 4096), (3, 4, 5), (2, 5, 1), (0, 1, 4096)],
)
def test_near_pairs_match_brute_force_search(spark, radius, blocks, crowded_bucket):
    fingerprints = generate_clustered_fingerprints()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in [*fingerprints, None]], "fingerprint long"
    )
    assert rows(
        simhash.find_near_pairs(fingerprints_df, radius, blocks, crowded_bucket)
    ) == [
        (*pair, hamming_distance(*pair))
        for pair in combinations(sorted(set(fingerprints)), 2)
        if hamming_distance(*pair) <= radius
    ]


def test_neighbour_stats_include_identical_fingerprints(spark, like_a_cluster):
    fingerprints = [*generate_clustered_fingerprints(), *[0] * 150]
    fingerprints_df = spark.createDataFrame(
        [*enumerate(fingerprints), (999, None)], "doc_id long, fingerprint long"
    )
    neighbours = [
        [
            doc_id
            for doc_id, other in enumerate(fingerprints)
            if hamming_distance(value, other) <= 3
        ]
        for value in fingerprints
    ]
    result_df = simhash.with_neighbour_stats(
        fingerprints_df.withColumns({"n_near": F.lit(-1), "first_id": F.lit(-1)})
    )
    assert rows(result_df, "doc_id", "n_near", "near_id") == [
        *(
            (doc_id, len(neighbour_ids) - 1, neighbour_ids[0])
            for doc_id, neighbour_ids in enumerate(neighbours)
        ),
        (999, None, None),
    ]
    assert rows(simhash.with_neighbour_stats(fingerprints_df.limit(0))) == []
