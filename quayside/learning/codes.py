"""Predict HS subheadings from goods descriptions with a decision list classifier (Yarowsky, 1994).

Each n-gram of up to three words becomes a rule that predicts its most frequent subheading, and a description is
classified by its highest-confidence matching rule. The numbers of n-grams and subheadings both grow with the data,
so the rules are stored as a table and joined, rather than as a weight matrix that would have to fit in memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.descriptions import extract_ngrams, normalize_description
from quayside.functions.measures import top_label_by_score
from quayside.operators.classification import hs_subheading
from quayside.operators.frames import select_with_pushdown_barrier
from quayside.operators.joins import broadcast_if_small
from quayside.operators.trends import get_latest_year
from quayside.sources.scratch import materialize

MAX_NGRAM_WORDS = 3

# Pseudo-count of incorrect predictions added to each rule, so that an n-gram seen only once has low confidence.
_CONFIDENCE_SMOOTHING = 1.0


def _normalize_wording(description: Column) -> Column:
    """Keep the words and model numbers of a description, dropping numeric tokens as they do not identify the goods."""
    token_pattern = r"(?U)(?<![\w-])\p{L}[\w-]*"
    return F.array_join(
        F.regexp_extract_all(
            normalize_description(description), F.lit(token_pattern), 0
        ),
        " ",
    )


def _wording_ngrams() -> Column:
    return extract_ngrams(F.col("wording"), MAX_NGRAM_WORDS)


def learn_code_rules(training_df: DataFrame) -> DataFrame:
    """Learn each n-gram's predicted subheading and confidence from ``wording`` and ``declared_subheading``.

    The empty n-gram is added to every row and serves as the fallback rule.
    """
    return (
        training_df.groupBy("wording", "declared_subheading")
        .count()
        .withColumn("phrase", F.explode(F.array_append(_wording_ngrams(), "")))
        .groupBy("phrase", "declared_subheading")
        .agg(F.sum("count").alias("lines"))
        .groupBy("phrase")
        .agg(
            top_label_by_score("declared_subheading", "lines").alias(
                "predicted_subheading"
            ),
            (F.max("lines") / (F.sum("lines") + _CONFIDENCE_SMOOTHING)).alias(
                "confidence"
            ),
        )
    )


def predict_hs_code(lines_df: DataFrame) -> DataFrame:
    """Predict the subheading for typed lines without a full HS code and for all lines in the latest year.

    Training uses only lines with an eight-digit code from before the latest year, so that year serves as a
    holdout set. ``confidence`` is the selected rule's smoothed precision on the training data.
    """
    label = F.when(F.col("HS_CODE").rlike(r"^[0-9]{8}\z"), hs_subheading()).alias(
        "declared_subheading"
    )
    df = select_with_pushdown_barrier(
        lines_df,
        "line_id",
        "Year",
        label,
        _normalize_wording(F.col("GOODS_DESCRIPTION")).alias("wording"),
    )
    df = materialize(df, "wordings")
    is_training_row = F.col("declared_subheading").isNotNull() & (
        F.col("Year") < get_latest_year(df).scalar()
    )
    rules_df = materialize(learn_code_rules(df.filter(is_training_row)), "code-rules")
    best_rule = F.max(F.struct("confidence", "predicted_subheading"))
    fallback_rule = rules_df.filter(F.col("phrase") == "").agg(best_rule).scalar()
    return (
        df.filter(~is_training_row)
        .withColumn("phrase", F.explode_outer(_wording_ngrams()))
        .join(broadcast_if_small(rules_df), "phrase", "left")
        .groupBy("line_id", "declared_subheading")
        .agg(best_rule.alias("rule"))
        .withColumn("rule", F.greatest("rule", fallback_rule))
        .select(
            "line_id",
            "declared_subheading",
            "rule.predicted_subheading",
            "rule.confidence",
        )
    )
