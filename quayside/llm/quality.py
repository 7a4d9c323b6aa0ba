"""Rank documents by quality with a Bradley-Terry model, and reject those below a quantile of the corpus.

A document's strength is a linear function of its text features, and the log-odds that it is preferred to another
document is the difference of their strengths. The weights minimize the logistic loss over preference pairs.

Each row is scored on its full text, with null treated as an empty string. Duplicate rows and identical texts get
the same score and therefore the same prediction. No other column affects the score, and empty input produces
empty output.
"""

import math
import string
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.columns import doc_id, document_struct, text_or_empty
from quayside.operators.joins import broadcast_if_small
from quayside.sources.scratch import materialize

MAX_PAIRS = 40_000
RIDGE_PENALTY = 0.01

# UTF-8 byte classes: lowercase and non-ASCII, uppercase, digits, spaces and tabs, newlines, punctuation.
# All remaining bytes fall into a final class for symbols.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,;:'\"()-",
)
_BYTE_TO_CLASS = np.array(
    [
        next((k for k, byte_class in enumerate(_BYTE_CLASSES) if b in byte_class), 6)
        for b in range(256)
    ]
)
_STRENGTH_STEP = 1 / 64
_STRENGTH_LIMIT = 256


def _compute_features(text: bytes) -> list[float]:
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    class_counts = np.bincount(
        _BYTE_TO_CLASS, np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    )
    ratios = [
        *(class_counts / max(len(text), 1)).tolist(),
        min(class_counts[-1] / n_words, 1),
        (len(words) - len(word_counts)) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line.endswith((b".", b"?", b'"')) for line in lines) / n_lines,
    ]
    length_stats = (
        len(words),
        len(word_counts),
        len(text) / n_words,
        len(words) / n_lines,
    )
    return [
        *ratios,
        *(ratio * ratio for ratio in ratios),
        *map(math.log1p, length_stats),
    ]


def text_features() -> Column:
    """Return the feature vector of the document's text: character class ratios, repetition and length statistics."""

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_features(text.as_py()) for text in texts], pa.list_(pa.float64())
        )

    return F.arrow_udf(extract_features, "array<double>")(
        text_or_empty().cast("binary")
    ).alias("features")


def _linear_score(weights: tuple[float, ...]) -> Column:
    products = F.zip_with(
        "features", F.lit(list(weights)), lambda feature, weight: feature * weight
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def build_preference_pairs(
    labels: DataFrame, max_pairs: int = MAX_PAIRS, negatives_per_positive: int = 4
) -> DataFrame:
    """Pair each positive document (``better_id``) with ``negatives_per_positive`` negative ones (``worse_id``).

    Positives have ``quality`` 1 and negatives have ``quality`` 0. Each class is sampled down to the
    ``max_pairs / negatives_per_positive`` documents with the lowest id hashes.
    """

    def sample_with_index(quality: int, id_col: str) -> DataFrame:
        id_hash = F.xxhash64("doc_id")
        sampled = (
            labels.filter(F.col("quality") == quality)
            .orderBy(id_hash)
            .limit(max_pairs // negatives_per_positive)
        )
        return sampled.select(
            F.col("doc_id").alias(id_col),
            (F.row_number().over(Window.orderBy(id_hash)) - 1).alias("seat"),
        )

    negatives = sample_with_index(0, "worse_id")
    positives = sample_with_index(1, "better_id").withColumn(
        "turn", F.explode(F.lit(list(range(negatives_per_positive))))
    )
    keyed_positives = positives.withColumn(
        "seat",
        (F.col("seat") * negatives_per_positive + F.col("turn"))
        % max(negatives.count(), 1),
    )
    return keyed_positives.join(negatives, "seat").select("better_id", "worse_id")


def _minimize_logistic_loss(feature_diffs: np.ndarray) -> np.ndarray:
    """Fit weights that minimize the L2-regularized logistic loss on feature differences, using Newton's method."""
    weights = np.zeros(feature_diffs.shape[1])
    n_pairs = max(len(feature_diffs), 1)
    # Floor the scale so that a feature with low variance across the pairs cannot dominate other documents' scores.
    scales = np.maximum(np.sqrt(np.sum(feature_diffs**2, axis=0) / n_pairs), 0.1)
    feature_diffs = feature_diffs / scales
    for _ in range(100):
        error_probs = (1 - np.tanh(feature_diffs @ weights / 2)) / 2
        gradient = RIDGE_PENALTY * weights - feature_diffs.T @ error_probs / n_pairs
        hessian = (
            RIDGE_PENALTY * np.eye(len(weights))
            + (feature_diffs.T * (error_probs * (1 - error_probs)))
            @ feature_diffs
            / n_pairs
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-10:
            break
    return weights / scales


def fit_weights(
    features: DataFrame, pairs: DataFrame, max_pairs: int = MAX_PAIRS
) -> tuple[float, ...]:
    """Fit Bradley-Terry weights to pairs in which ``better_id`` is preferred to ``worse_id``.

    ``features`` must have one row per ``doc_id``. Feature differences are collected to the driver for at most
    ``max_pairs`` pairs, chosen by lowest hash. If there are no pairs, all weights are 0.
    """
    feature_diffs = F.zip_with("better", "worse", lambda better, worse: better - worse)
    pair_diffs = (
        pairs.join(
            features.select("doc_id", "features").toDF("better_id", "better"),
            "better_id",
        )
        .join(
            features.select("doc_id", "features").toDF("worse_id", "worse"), "worse_id"
        )
        .select(
            F.xxhash64("better_id", "worse_id").alias("lot"),
            feature_diffs.alias("gaps"),
        )
    )
    collected = (
        materialize(pair_diffs.orderBy("lot").limit(max_pairs), "pairs")
        .toArrow()
        .sort_by("lot")["gaps"]
    )
    return tuple(
        _minimize_logistic_loss(
            collected.combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(_compute_features(b"")))
        ).tolist()
    )


class QualityModel(NamedTuple):
    """Rejects documents whose strength is below ``threshold``, the ``rejected_share`` quantile of the corpus."""

    weights: tuple[float, ...]
    threshold: float
    rejected_share: float

    def score(self, score_at_threshold: float = 0.5) -> Column:
        """Score ``features`` from 0 to 1 by the odds of being preferred to a document at the threshold.

        The odds are scaled so that a document at the threshold scores ``score_at_threshold``.
        """
        log_odds = (
            _linear_score(self.weights)
            - self.threshold
            + math.log(score_at_threshold / (1 - score_at_threshold))
        )
        return 1 / (1 + F.exp(-log_odds))

    def keep(self, documents: DataFrame) -> DataFrame:
        """Return the documents that meet the threshold, preserving all input columns regardless of name."""
        rows = documents.select(document_struct(), text_features())
        return rows.filter(_linear_score(self.weights) >= self.threshold).select(
            "document.*"
        )


def calibrate_threshold(
    features: DataFrame, weights: tuple[float, ...], rejected_share: float | None = None
) -> QualityModel:
    """Return a model whose threshold is a quantile of the strengths of all rows in ``features``.

    Strengths are counted exactly in a histogram with fixed-width bins. Bins are kept or rejected whole, and as many
    are rejected as fit within ``rejected_share``. If that is None, the threshold is the midpoint of the cutoffs that
    misclassify the fewest rows with a ``quality`` label, and nothing is rejected unless that outperforms keeping
    every row.
    """
    clipped_strength = F.least(
        F.greatest(_linear_score(weights), F.lit(-_STRENGTH_LIMIT)),
        F.lit(_STRENGTH_LIMIT),
    )
    quality = F.col("quality") if rejected_share is None else F.lit(None).cast("int")
    histogram = features.groupBy(F.floor(clipped_strength / _STRENGTH_STEP)).agg(
        F.count("*"), F.sum(1 - 2 * quality)
    )
    bins, n_rows, gains = (
        np.array(sorted(histogram.fillna(0).collect()), np.int64).reshape(-1, 3).T
    )
    cumulative_shares = np.cumsum([0, *n_rows]) / max(n_rows.sum(), 1)
    cumulative_gains = np.cumsum([0, *gains])
    if rejected_share is not None:
        n_rejected_bins = [
            np.searchsorted(cumulative_shares, rejected_share, side="right") - 1
        ]
    else:
        n_rejected_bins = (
            np.flatnonzero(cumulative_gains == cumulative_gains.max())
            if cumulative_gains.max()
            else [0]
        )
    # Place the threshold halfway between the last bin that must be rejected and the first that must be kept.
    edges = [
        bins.min(initial=0) - 2 / _STRENGTH_STEP,
        *bins,
        bins.max(initial=0) + 2 / _STRENGTH_STEP,
    ]
    cutoff = math.ceil((edges[n_rejected_bins[0]] + edges[n_rejected_bins[-1] + 1]) / 2)
    return QualityModel(
        weights,
        cutoff * _STRENGTH_STEP,
        float(cumulative_shares[np.searchsorted(bins, cutoff)]),
    )


def document_features(documents: DataFrame) -> DataFrame:
    """Compute and materialize ``doc_id`` and ``features`` for every row."""
    return materialize(documents.select(doc_id(), text_features()), "features")


def train_quality_model(
    features: DataFrame,
    labels: DataFrame,
    rejected_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> QualityModel:
    """Fit a model to ``labels``, which map some ``doc_id`` values to a ``quality`` of 0 or 1, and calibrate it.

    ``max_pairs`` limits the training sample; the quantile is computed over all documents. Null, conflicting and
    unmatched labels are ignored. If there are no labels, nothing is rejected.
    """
    deduplicated_labels = (
        labels.select(doc_id(), F.col("quality").cast("int").alias("quality"))
        .filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.when(F.min("quality") == F.max("quality"), F.min("quality")).alias(
                "quality"
            )
        )
    )
    rows = features.join(
        broadcast_if_small(materialize(deduplicated_labels, "labels")), "doc_id", "left"
    )
    labelled_groups = rows.filter(F.col("quality").isNotNull()).groupBy(
        "doc_id", "quality"
    )
    labelled = materialize(
        labelled_groups.agg(F.min("features").alias("features")), "labelled"
    )
    return calibrate_threshold(
        rows,
        fit_weights(labelled, build_preference_pairs(labelled, max_pairs), max_pairs),
        rejected_share,
    )
