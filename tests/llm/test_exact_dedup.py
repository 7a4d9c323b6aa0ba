import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import duckdb
import pytest

from quayside.llm import exact_dedup, queries
from tests.helpers import assert_same_rows, sort_rows, rows
from tests.llm.corpus import CLASHING_NAMES, EDGE_CASE_TEXTS, documents

HOT_KEY_DUPLICATES = [
    (1000 - i, "hot" + " \t\n"[i % 3] * (1 + i % 4) + "text") for i in range(90)
]
RECORDS = [
    *enumerate(EDGE_CASE_TEXTS),
    *HOT_KEY_DUPLICATES,
    HOT_KEY_DUPLICATES[-1],
    *(
        (50, "a b"),
        (51, "a  b"),
        (52, " a b"),
        (53, "A b"),
        (54, "a\xa0b"),
        (50, "a b"),
        (50, "another"),
    ),
    *((None, "a b"), (None, "hot text"), (None, "no id"), (None, "no id")),
    *((60, "long " * 400_000 + "one"), (61, "long " * 400_000 + "two")),
]


def compute_expected_duplicates(records):
    ids_by_text = defaultdict(list)
    for doc_id, text in sort_rows(records):
        ids_by_text[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), index == 0, sha256(text.encode()).hexdigest())
        for text, ids in ids_by_text.items()
        for index, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize("counters", [1, 10_000])
def test_hot_and_regular_keys_deduplicate_identically(spark, like_a_cluster, counters):
    docs_df = documents(spark, RECORDS, clashing=True)
    expected = compute_expected_duplicates(RECORDS)
    assert_same_rows(rows(exact_dedup.mark_duplicates(docs_df, counters)), expected)
    deduplicated_df = exact_dedup.deduplicate_exact(docs_df, counters)
    assert deduplicated_df.columns == docs_df.columns
    assert [(row[0], row[3:]) for row in rows(deduplicated_df)] == sort_rows(
        (row[0], CLASHING_NAMES) for row in expected if row[3]
    )


def test_frequent_digest_counts_satisfy_misra_gries_error_bound(spark):
    rng = random.Random(8)
    digests = [int(rng.paretovariate(0.6)) for _ in range(6000)]
    digests_df = spark.createDataFrame([(digest,) for digest in digests], "digest long")
    estimates = dict(rows(exact_dedup.find_frequent_digests(digests_df, counters=19)))
    max_error = len(digests) / 20
    assert 3 <= len(estimates) <= 19
    assert all(
        count - max_error <= estimates.get(digest, 0) <= count
        for digest, count in Counter(digests).items()
    )


def test_hot_key_duplicates_are_removed_before_shuffle(spark, small_dir, capsys):
    exact_dedup.deduplicate_exact(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert re.search(
        r"Exchange hashpartitioning\(digest.*Filter .*winner.*BroadcastHashJoin",
        plan,
        re.DOTALL,
    )
    assert not re.search("Python|Arrow", plan)


def test_empty_input_returns_no_rows(spark):
    assert rows(exact_dedup.mark_duplicates(documents(spark, []))) == []
    assert rows(exact_dedup.deduplicate_exact(documents(spark, []))) == []


def test_sample_document_duplicates_match_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_COPIES_SQL)
        actual_df = queries.exact_duplicates(spark, medium_dir)
        assert actual_df.columns == expected.columns
        assert_same_rows(rows(actual_df), expected.fetchall())
