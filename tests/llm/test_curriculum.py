import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quayside.llm import curriculum, queries
from tests.helpers import assert_same_rows, rows
from tests.llm.corpus import CLASHING_NAMES, documents


def make_schedules_df(spark, records):
    return spark.createDataFrame(
        records, "source string, knots array<struct<progress: double, weight: double>>"
    )


def compute_expected_targets(sizes, weights, budget, max_epochs):
    targets, uncapped = {}, set(sizes)
    while uncapped:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = {
            source
            for source in uncapped
            if scale * weights[source] > max_epochs * sizes[source]
        }
        targets |= {source: max_epochs * sizes[source] for source in over_cap}
        if not over_cap:
            return targets | {source: scale * weights[source] for source in uncapped}
        uncapped -= over_cap
    return targets


def test_positions_follow_inverse_cdf_of_schedule(spark):
    docs_df = documents(
        spark,
        [
            (doc_id, "two words", source)
            for source in ("up", "late")
            for doc_id in range(4)
        ],
    )
    schedules_df = make_schedules_df(
        spark, [("up", [(0.0, 0.0), (1.0, 2.0)]), ("late", [(0.5, 0.0), (0.5, 2.0)])]
    )
    plan_df = curriculum.plan_curriculum(docs_df, schedules_df).selectExpr(
        "source", "target", "explode(positions)"
    )
    midpoints = [1 / 8, 3 / 8, 5 / 8, 7 / 8]
    assert_same_rows(
        rows(plan_df),
        [
            *(("up", 8, m**0.5) for m in midpoints),
            *(("late", 8, 0.5 + m / 2) for m in midpoints),
        ],
    )


def test_written_order_follows_weight_schedule(spark, like_a_cluster, tmp_path):
    rng = random.Random(11)
    records = [
        (doc_id, "w " * rng.randrange(1, 20), "ab"[doc_id % 2])
        for doc_id in range(2000)
    ]
    schedules_df = make_schedules_df(
        spark, [("a", [(0.0, 0.0), (1.0, 1.0)]), ("b", [(0.0, 1.0), (1.0, 0.0)])]
    )
    plan_df = curriculum.plan_curriculum(
        documents(spark, records, clashing=True), schedules_df, total_share=1.5
    )
    curriculum.to_training_order(plan_df).write.parquet(str(tmp_path / "mix"))
    stored = pq.read_table(tmp_path / "mix")
    assert stored.column_names == ["doc_id", "text", "source", *CLASHING_NAMES]
    reloaded = (
        curriculum.with_sequence_number(spark.read.parquet(str(tmp_path / "mix")))
        .toArrow()
        .sort_by("sequence")
    )
    assert reloaded.to_pylist() == [
        row | {"sequence": sequence} for sequence, row in enumerate(stored.to_pylist())
    ]
    assert set(Counter(stored["doc_id"].to_pylist()).values()) == {1, 2}
    word_sources = "".join(
        row["source"] * len(row["text"].split()) for row in stored.to_pylist()
    )
    bucket_size = len(word_sources) // 5
    shares = [
        word_sources[i * bucket_size : (i + 1) * bucket_size].count("a") / bucket_size
        for i in range(5)
    ]
    assert shares == pytest.approx([0.1, 0.3, 0.5, 0.7, 0.9], abs=0.01)


def test_sequence_numbers_are_independent_of_file_layout_and_input_splits(
    spark, settings, tmp_path
):
    input_df = spark.range(0, 900, 1, 3).withColumns(
        dict.fromkeys(("_metadata", "file", "row", "sequence"), F.lit("x"))
    )
    small_file_writer = input_df.write.options(
        maxRecordsPerFile=250, **{"parquet.block.size": 256}
    )
    small_file_writer.parquet(str(tmp_path / "mix"))
    numbered_df = curriculum.with_sequence_number(
        spark.read.parquet(str(tmp_path / "mix"))
    )
    # Simulate the change in input splits that occurs when a cluster loses executors between two scans.
    settings({"spark.sql.files.maxPartitionBytes": "1500"})
    assert rows(numbered_df) == [(i, "x", "x", "x", i) for i in range(900)]
    assert "Shuffle" not in numbered_df._jdf.queryExecution().executedPlan().toString()


def test_in_memory_rows_are_numbered_in_input_order(spark):
    records = [(7, "b"), (None, None), (3, ""), (7, "b")]
    numbered_df = curriculum.with_sequence_number(
        documents(spark, records, clashing=True)
    )
    assert rows(numbered_df, "sequence", "doc_id", "text") == [
        (sequence, *row) for sequence, row in enumerate(records)
    ]
    assert rows(curriculum.with_sequence_number(documents(spark, []))) == []


def test_plan_handles_edge_case_rows_regardless_of_partitioning(spark, settings):
    records = [
        *((doc_id, "a b c", "hot") for doc_id in range(60)),
        *(
            (1, "x " * 200_000, "Z"),
            (2, None, "é"),
            (3, "", "é"),
            (4, "one\ttwo", None),
            (4, "one\ttwo", None),
        ),
        *((None, "no id", ""), (5, "x " * 150_000, "😀"), (6, "y", "\uffff")),
    ]
    columns = ("doc_id", "source", "size", "source_size", "target", "positions")
    actual = rows(
        queries.plan_standard_curriculum(documents(spark, records, clashing=True)),
        *columns,
    )
    sizes = {
        "": 2,
        "Z": 200_000,
        "hot": 180,
        "é": 0,
        "\uffff": 1,
        "😀": 150_000,
        None: 4,
    }
    targets = compute_expected_targets(
        sizes, dict(zip(sizes, [5, 2, 1] * 3)), 1.5 * sum(sizes.values()), 2
    )
    assert_same_rows(
        [row[:5] for row in actual],
        [
            (doc_id, source, len((text or "").split()), sizes[source], targets[source])
            for doc_id, text, source in records
        ],
    )
    assert all(
        len(positions) == (2 if size else 0)
        for _, source, size, *_, positions in actual
        if source != "😀"
    )
    settings({"spark.sql.shuffle.partitions": "3"})
    assert (
        rows(
            queries.plan_standard_curriculum(
                documents(spark, records[::-1]).repartition(5)
            ),
            *columns,
        )
        == actual
    )


def test_sources_without_valid_weight_are_not_sampled(spark):
    docs_df = documents(
        spark, [(doc_id, "word", source) for doc_id, source in enumerate("abcde")]
    )
    schedules_df = make_schedules_df(
        spark,
        [
            ("a", [(0.3, 1.0)]),
            ("b", [(0.0, -1.0), (None, None)]),
            ("c", None),
            ("d", []),
        ],
    )
    actual = rows(
        curriculum.plan_curriculum(docs_df, schedules_df),
        "source",
        "target",
        "positions",
    )
    assert [row[:2] for row in actual] == [
        ("a", 2),
        *((source, 0) for source in "bcde"),
    ]
    assert [position for row in actual for position in row[2]] == pytest.approx(
        [0.25, 0.75]
    )


def test_empty_input_returns_empty_mix(spark):
    assert (
        rows(
            curriculum.to_training_order(
                queries.plan_standard_curriculum(documents(spark, []))
            )
        )
        == []
    )


def test_sample_sources_are_within_half_a_document_of_target(
    spark, medium_dir, supplied_texts
):
    mix = queries.source_mix(spark, medium_dir).collect()
    word_counts = [
        (doc_id, len(text.encode().split())) for doc_id, text in supplied_texts.items()
    ]
    assert_same_rows([(row.doc_id, row.size) for row in mix], word_counts)
    rows_by_source = {
        source: [row for row in mix if row.source == source]
        for source in sorted({row.source for row in mix})
    }
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    targets = compute_expected_targets(
        sizes, dict(zip(sizes, [5, 2, 1] * len(sizes))), 1.5 * sum(sizes.values()), 2
    )
    for source, source_rows in rows_by_source.items():
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
