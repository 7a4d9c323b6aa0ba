"""Tests for Arrow batch size limits and memory retention in Python workers. All texts are synthetic."""

import os
import random
import subprocess
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quayside.llm import byte_bpe, shingles
from quayside.llm.batches import small_batches
from tests.helpers import rows
from tests.llm.corpus import documents, generate_prose

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SINGLE_TEXT_BATCH = pa.record_batch({"doc_id": [1], "text": ["one"]})


@pytest.fixture
def unlabelled_folder(spark, tmp_path):
    """Yield a data directory with an empty labels table, with the session's batch size limit unset."""
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.conf.unset(BATCH_BYTES_SETTING)
    yield str(tmp_path)
    spark.conf.unset(BATCH_BYTES_SETTING)


@pytest.fixture
def large_batches_refused(monkeypatch):
    original_arrow_udf = F.arrow_udf

    def check_batch_size(batch):
        if batch.nbytes > 2 * 2**20:
            raise MemoryError(f"{batch.nbytes} bytes at once")
        return batch

    def make_size_checked_udf(func, return_type):
        def wrapper(texts: pa.Array) -> pa.Array:
            return func(check_batch_size(texts))

        return original_arrow_udf(wrapper, return_type)

    monkeypatch.setattr(F, "arrow_udf", make_size_checked_udf)
    for module in (shingles, byte_bpe):
        monkeypatch.setattr(
            module,
            "small_batches",
            lambda batches: small_batches(map(check_batch_size, batches)),
        )


@pytest.mark.parametrize(
    "stage",
    [
        corpus_pipeline.keep_good_quality,
        corpus_pipeline.drop_near_copies,
        corpus_pipeline.encode,
    ],
)
def test_stages_limit_arrow_batch_size(
    spark, unlabelled_folder, large_batches_refused, stage
):
    rng = random.Random(29)
    docs_df = documents(
        spark, [generate_prose(rng, 100) * 100 for _ in range(60)]
    ).coalesce(1)
    assert [row[0] for row in rows(stage(spark, docs_df, unlabelled_folder))] == list(
        range(60)
    )


def test_run_keeps_oversized_text_intact_and_unsets_batch_limit(
    spark, unlabelled_folder
):
    documents(spark, [" the" * 300_000]).write.parquet(
        f"{unlabelled_folder}/documents.parquet"
    )
    assert rows(corpus_pipeline.run(spark, unlabelled_folder), F.size("ids")) == [
        (300_000,)
    ]
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None


def test_stage_preserves_session_batch_limit(spark, unlabelled_folder):
    spark.conf.set(BATCH_BYTES_SETTING, 5000)
    corpus_pipeline.encode(spark, documents(spark, ["one"]), unlabelled_folder)
    assert spark.conf.get(BATCH_BYTES_SETTING) == "5000"


def get_rss_mib():
    return (
        int(subprocess.check_output(["ps", "-o", "rss=", "-p", str(os.getpid())]))
        / 1024
    )


def allocate_128_mib(texts):
    scratch_arrays = [pa.repeat(i, 2**17) for i in range(128)]
    return pa.array([[len(scratch_arrays)]] * len(texts))


def test_finished_task_releases_unused_arrow_memory():
    pa.default_memory_pool().release_unused()
    rss_before = get_rss_mib()
    for batch in small_batches([SINGLE_TEXT_BATCH]):
        allocate_128_mib(batch["text"])
    assert get_rss_mib() - rss_before < 32


def test_encoding_releases_unused_arrow_memory_between_batches():
    rss_samples = []

    def fake_encode(texts):
        rss_samples.append(get_rss_mib())
        return allocate_128_mib(texts)

    pa.default_memory_pool().release_unused()
    list(
        byte_bpe._encode_batches(
            SimpleNamespace(encode=fake_encode), [SINGLE_TEXT_BATCH] * 2
        )
    )
    assert rss_samples[1] - rss_samples[0] < 32
