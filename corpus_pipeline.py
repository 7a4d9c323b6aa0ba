"""Pipeline from raw documents to token ids in training order: filter, deduplicate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with ``documents`` and ``labels``.
All stages except the last return the columns of ``docs``. Null texts are treated as empty, and empty input produces
empty output; see each operator for how it handles other edge cases.

Texts are sent to Python in Arrow batches of about 1 MiB, unless the session sets its own limit. A text is never
split across batches. :func:`run` unsets the default limit on exit. When called directly, the first and last stages
leave it set so that it applies when the returned DataFrame is evaluated.
"""

from pyspark.sql import DataFrame, SparkSession

from quayside.llm import byte_bpe, curriculum, exact_dedup, jaccard, quality
from quayside.llm.queries import (
    BYTE_BPE_RANKS,
    plan_standard_curriculum,
    load_training_labels,
    get_vocabulary_path,
)
from quayside.queries.inputs import table
from quayside.sources.scratch import materialize
from quayside.sources.settings import default_setting, set_session_default

# The default batch size is 10,000 texts, and each task holds several copies of a batch outside the executor heap.
_ARROW_BATCH_SIZE_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", 2**20


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and filter out the documents it rejects."""
    set_session_default(spark, *_ARROW_BATCH_SIZE_CONF)
    return quality.train_quality_model(
        quality.document_features(docs), load_training_labels(spark, sf_dir)
    ).keep(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, keeping one row per distinct text."""
    return exact_dedup.deduplicate_exact(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles."""
    with default_setting(spark, *_ARROW_BATCH_SIZE_CONF):
        return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times according to the curriculum, and return the rows in training order."""
    return curriculum.to_training_order(plan_standard_curriculum(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``sequence`` number in training order and byte-level BPE token ``ids``."""
    set_session_default(spark, *_ARROW_BATCH_SIZE_CONF)
    return byte_bpe.encode(
        curriculum.with_sequence_number(docs),
        get_vocabulary_path(BYTE_BPE_RANKS),
        carried=["sequence"],
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("mix_sources", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = table(spark, sf_dir, "documents")
    with default_setting(spark, *_ARROW_BATCH_SIZE_CONF):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
