"""Predefined queries that run the operators on a data folder with ``documents``, ``labels`` and ``pages`` tables.

Vocabulary files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import (
    byte_bpe,
    curriculum,
    exact_dedup,
    html_text,
    quality,
    token_counts,
)
from quayside.llm.jaccard import JaccardJoin
from quayside.llm.token_shards import write_token_shards
from quayside.queries.inputs import resolve_output_folder, table

BYTE_BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_BPE_MODEL = "piece_bpe_32k.model"
WORD_BPE_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 4096
QUALITY_SCORE_THRESHOLD = 0.7


def get_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Name the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, filename)


def is_held_out() -> Column:
    """Check whether a document is in the 25% holdout set used to evaluate the quality model."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training labels for the quality model, excluding the holdout set."""
    return table(spark, data_dir, "labels").filter(~is_held_out())


def plan_standard_curriculum(documents: DataFrame) -> DataFrame:
    """Plan a curriculum of 1.5 times the corpus size, using each document at most twice.

    Sources are assigned average weights of 5, 2 and 1 in round-robin order. Over the run, the highest weight ramps
    down and the other two ramp up.
    """
    ramps = [
        curriculum.linear_schedule(6, 4),
        curriculum.linear_schedule(1.5, 2.5),
        curriculum.linear_schedule(0.5, 1.5),
    ]
    schedules = curriculum.assign_schedules_round_robin(documents, ramps)
    return curriculum.plan_curriculum(
        documents, schedules, total_share=1.5, max_epochs=2
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page."""
    return html_text.extract_text(table(spark, data_dir, "pages"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the document with the same text that is kept after deduplication."""
    return exact_dedup.mark_duplicates(table(spark, data_dir, "documents"))


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token shards, and read back each document's offset, token count and token id checksum."""
    tokenizer_path = get_vocabulary_path(WORD_BPE_TOKENIZER, tokenizer_dir)
    documents = table(spark, data_dir, "documents")
    shards = write_token_shards(
        documents,
        resolve_output_folder(spark, output),
        tokenizer_path,
        end_id=1,
        by_word=True,
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in the curriculum, ordered by first position."""
    sampled_words = (F.col("size") * F.size("positions")).alias("taken")
    plan = plan_standard_curriculum(table(spark, data_dir, "documents"))
    mix = plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "positions"
    )
    return mix.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using Jaccard similarity >= 0.85 on four-word shingles."""
    return JaccardJoin(
        table(spark, data_dir, "documents"), width=4, threshold=0.85
    ).components()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, from a model trained without the holdout labels."""
    features = quality.document_features(table(spark, data_dir, "documents"))
    model = quality.train_quality_model(features, load_training_labels(spark, data_dir))
    scores = features.select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.score(QUALITY_SCORE_THRESHOLD).alias("score"),
    )
    return scores.withColumn(
        "predicted", (F.col("score") >= QUALITY_SCORE_THRESHOLD).cast("int")
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the number of its characters that fit in the context window."""
    model_path = get_vocabulary_path(PIECE_BPE_MODEL, tokenizer_dir)
    return token_counts.prefix_token_counts(
        table(spark, data_dir, "documents"), model_path
    ).select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        token_counts.total_tokens().alias("n_tokens"),
        (token_counts.total_tokens() > CONTEXT_TOKENS).alias("over_limit"),
        token_counts.longest_prefix_within(CONTEXT_TOKENS)
        .cast("bigint")
        .alias("chars_within_limit"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return SHA-256 digests of its token ids and decoded text."""
    ranks_path = get_vocabulary_path(BYTE_BPE_RANKS, tokenizer_dir)
    return byte_bpe.round_trip(table(spark, data_dir, "documents"), ranks_path).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


EXACT_COPIES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    row_number() OVER (equal ORDER BY doc_id NULLS LAST) = 1 AS kept, text_sha256
FROM hashed WINDOW equal AS (PARTITION BY text_sha256)"""
