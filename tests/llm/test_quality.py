import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import quality, queries
from tests.helpers import rows
from tests.llm.corpus import CLASHING_NAMES, EDGE_CASE_TEXTS, documents, generate_prose


def make_labels_df(spark, records):
    return spark.createDataFrame(records, "doc_id long, quality int")


def generate_noisy_prose(rng, noise_ratio):
    """Generate synthetic prose with symbols appended to the given fraction of its words."""
    return " ".join(
        word + "#$" * (index < 100 * noise_ratio)
        for index, word in enumerate(generate_prose(rng, 100).split())
    )


@pytest.fixture(scope="module")
def supplied_scores(spark, medium_dir):
    return rows(queries.quality_scores(spark, medium_dir))


def test_held_out_documents_meet_recall_targets(
    spark, medium_dir, supplied_scores, supplied_texts
):
    true_labels = dict(
        rows(spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id", "quality")
    )
    assert [row[0] for row in supplied_scores] == sorted(supplied_texts)
    for doc_id, held_out, score, predicted in supplied_scores:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    for label, min_recall in ((1, 0.98), (0, 0.85)):
        predictions = [
            predicted
            for doc_id, held_out, _, predicted in supplied_scores
            if held_out and true_labels.get(doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, medium_dir, supplied_scores, tmp_path
):
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    overrides = {
        "labels": {"quality": flipped_label},
        "documents": {"lang": F.lit("xx"), "source": F.lit("other")},
    }
    for table_name, columns in overrides.items():
        df = spark.read.parquet(f"{medium_dir}/{table_name}.parquet")
        df.withColumns(columns).repartition(3).write.parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
    assert rows(queries.quality_scores(spark, str(tmp_path))) == supplied_scores


def test_learns_ranking_from_preferences_and_filters_at_quantile(spark):
    rng = random.Random(16)
    corpus_df = documents(
        spark,
        [generate_noisy_prose(rng, doc_id / 100) for doc_id in range(100)],
        clashing=True,
    )
    features_df = quality.document_features(corpus_df)
    preference_pairs = [sorted(rng.sample(range(0, 100, 2), 2)) for _ in range(300)]
    weights = quality.fit_weights(
        features_df,
        spark.createDataFrame(preference_pairs, "better_id long, worse_id long"),
    )
    model = quality.calibrate_threshold(features_df, weights, rejected_share=0.3)
    held_out_scores = rows(
        features_df.filter("doc_id % 2 = 1").select("doc_id", model.score())
    )
    assert (
        np.corrcoef(np.argsort([-score for _, score in held_out_scores]), range(50))[
            0, 1
        ]
        > 0.98
    )
    accepted_rows = rows(model.keep(corpus_df))
    assert 70 <= len(accepted_rows) <= 72 and model.rejected_share == pytest.approx(
        1 - len(accepted_rows) / 100
    )
    assert all(row[0] < 80 and row[3:] == CLASHING_NAMES for row in accepted_rows)


def test_preference_pairs_are_capped_and_prefer_positive_label(spark):
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 7 > 0)) for doc_id in range(500)]
    )
    pairs = rows(quality.build_preference_pairs(labels_df, max_pairs=100))
    assert len(set(pairs)) == 100 and all(
        better_id % 7 > 0 and worse_id % 7 == 0 for better_id, worse_id in pairs
    )


def test_scores_edge_case_rows_and_ignores_invalid_labels(spark):
    rng = random.Random(17)
    texts = [
        *(generate_noisy_prose(rng, doc_id % 2) for doc_id in range(20)),
        *EDGE_CASE_TEXTS,
        "long text " * 300_000,
    ]
    features_df = quality.document_features(
        documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[1])])
    )
    valid_labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(16)]
    invalid_labels = [
        valid_labels[0],
        (16, 0),
        (16, 1),
        (17, None),
        (18, 7),
        (None, 1),
        (999, 0),
    ]
    model = quality.train_quality_model(
        features_df, make_labels_df(spark, valid_labels + invalid_labels)
    )
    assert model == quality.train_quality_model(
        features_df, make_labels_df(spark, valid_labels)
    )
    scores = rows(features_df.select("doc_id", model.score()))
    assert len(scores) == len(texts) + 2 and all(0 <= score <= 1 for _, score in scores)
    assert [dict(scores)[doc_id] >= 0.5 for doc_id in range(20)] == [True, False] * 10
    assert scores[0] == scores[1] and dict(scores)[None] == dict(scores)[1]


@pytest.mark.parametrize("given", [[], [(4, 1)]])
def test_keeps_all_documents_without_negative_labels(spark, given):
    corpus_df = documents(spark, EDGE_CASE_TEXTS)
    model = quality.train_quality_model(
        quality.document_features(corpus_df), make_labels_df(spark, given)
    )
    assert model.keep(corpus_df).count() == len(EDGE_CASE_TEXTS)


def test_empty_input_returns_no_rows(spark):
    corpus_df = documents(spark, [])
    model = quality.train_quality_model(
        quality.document_features(corpus_df), make_labels_df(spark, [(1, 0)])
    )
    assert rows(model.keep(corpus_df)) == []
