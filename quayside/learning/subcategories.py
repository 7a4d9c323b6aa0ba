"""Propose keyword rules for goods that get no sub-category from the lookup table or the existing rules.

The main difficulty is distinguishing product names from material, finish and packaging terms. HS codes provide
the signal: a product name appears in nearly all lines of its subheadings and in few other lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.descriptions import extract_ngrams, normalize_description
from quayside.functions.measures import sum_columns, top_label_by_score, safe_divide
from quayside.operators.classification import classify, hs_subheading
from quayside.operators.joins import broadcast_if_small
from quayside.operators.keywords import subcategory_by_keyword
from quayside.operators.ordering import landed_cost_order, with_rank
from quayside.schema import UNKNOWN_CATEGORY
from quayside.sources.scratch import materialize

MAX_KEYWORD_WORDS = 2

_NON_WORD_PATTERN = r"(?U)(?<![\w-])[\w-]*?[0-9][\w-]*|[^\w ]"

# A product name must appear in at least this fraction of the lines in its subheadings (coverage), and
# this many times more often there than overall (lift).
MIN_COVERAGE, MIN_LIFT = 0.6, 2.0

# A bigram counts as one name if it appears in at least this fraction of the lines containing either of
# its words. It then gets a score bonus, because it makes a better keyword than a single word.
MIN_COHESION = 0.85
_PHRASE_BONUS = 1.1

# A material can also pass these thresholds, but it only scores highest when the product name is misspelled.
# A proposed keyword must be the best match in at least this fraction of the lines that contain it.
MIN_WIN_RATE = 0.5


def _compute_phrase_stats(
    occurrences_df: DataFrame, wordings_df: DataFrame
) -> DataFrame:
    """Compute each phrase's count of HS-coded ``lines``, ``coverage`` of their subheadings and ``lift`` over chance."""
    has_subheading = F.col("subheading").isNotNull()
    line_count = F.col("lines")
    sizes_df = materialize(
        wordings_df.filter(has_subheading)
        .groupBy("subheading")
        .agg(F.sum(line_count).alias("size")),
        "subheadings",
    )
    # Leave-one-out coverage: given a line with the phrase, the probability that another line in its subheading has it.
    coverage = safe_divide(
        F.sum(line_count * safe_divide(line_count - 1, F.col("size") - 1)),
        F.sum(line_count),
    )
    return (
        occurrences_df.filter(has_subheading)
        .groupBy("keyword", "subheading")
        .agg(*sum_columns("lines"))
        .join(broadcast_if_small(sizes_df.filter(F.col("size") > 1)), "subheading")
        .groupBy("keyword")
        .agg(coverage.alias("coverage"), *sum_columns("lines"))
        .withColumn(
            "lift",
            safe_divide(
                "coverage",
                safe_divide(line_count, sizes_df.agg(F.sum("size")).scalar()),
            ),
        )
    )


def _score_product_names(phrase_stats_df: DataFrame) -> DataFrame:
    """Return the phrases that qualify as product names, with a ``score`` to rank matches within a description."""
    word_counts_df = phrase_stats_df.select(
        F.col("keyword").alias("word"), F.col("lines").alias("word_lines")
    )
    bonus = F.when(F.col("keyword").contains(" "), _PHRASE_BONUS).otherwise(1.0)
    return (
        phrase_stats_df.filter(
            (F.col("coverage") >= MIN_COVERAGE) & (F.col("lift") >= MIN_LIFT)
        )
        .withColumn("word", F.explode(F.split("keyword", " ")))
        .join(word_counts_df, "word")
        .filter(F.col("lines") >= MIN_COHESION * F.col("word_lines"))
        .select(
            "keyword",
            "lines",
            "coverage",
            F.round(F.col("coverage") * F.log("lift") * bonus, 6).alias("score"),
        )
        .distinct()
    )


def _aggregate_by_wording(classified_df: DataFrame) -> DataFrame:
    """Aggregate line counts and landed cost by cleaned description, subheading and classification status."""
    # Replace non-word tokens with a double space so that n-grams cannot span them.
    cleaned_description = F.regexp_replace(
        normalize_description(F.col("GOODS_DESCRIPTION")), _NON_WORD_PATTERN, "  "
    )
    return classified_df.groupBy(
        F.trim(F.regexp_replace(cleaned_description, "   +", "  ")).alias("wording"),
        F.when(F.col("HS_CODE").rlike(r"^[0-9]{6,}\z"), hs_subheading()).alias(
            "subheading"
        ),
        (F.col("rule_id").isNull() & (F.col("SUB_CATEGORY") == UNKNOWN_CATEGORY)).alias(
            "unclassified"
        ),
    ).agg(F.count("*").alias("lines"), *sum_columns("GrandTotal_INR"))


def _count_best_matches(
    occurrences_df: DataFrame, product_names_df: DataFrame
) -> DataFrame:
    """For each product name, summarize the unclassified lines and count the HS-coded lines where it scores highest."""

    def when_unclassified(col_name: str) -> Column:
        return F.when(F.col("unclassified"), F.col(col_name))

    return (
        occurrences_df.join(
            broadcast_if_small(product_names_df.select("keyword", "score")), "keyword"
        )
        .groupBy("wording", "subheading", "unclassified", "lines", "GrandTotal_INR")
        .agg(top_label_by_score("keyword", "score").alias("keyword"))
        .groupBy("keyword")
        .agg(
            F.sum(F.when(F.col("subheading").isNotNull(), F.col("lines"))).alias(
                "wins"
            ),
            F.sum(when_unclassified("lines")).alias("line_count"),
            F.sum(when_unclassified("GrandTotal_INR")).alias("GrandTotal_INR"),
            F.regexp_replace(
                top_label_by_score(when_unclassified("wording"), "lines"), " +", " "
            ).alias("example"),
        )
    )


def discover_subcategories(
    lines_df: DataFrame, lookup: DataFrame, rules_df: DataFrame, min_lines: int = 3
) -> DataFrame:
    """Propose sub-categories, ranked by the landed cost they would classify.

    Each unclassified line is assigned to the highest-scoring product name in its description. ``keyword`` and
    ``sub_category`` can be added directly to the keyword rules; ``line_count``, the landed cost and a frequent
    ``example`` description are included to help review each proposal.
    """
    wordings_df = materialize(
        _aggregate_by_wording(
            subcategory_by_keyword(classify(lines_df, lookup), rules_df)
        ),
        "wordings",
    )
    occurrences_df = wordings_df.withColumn(
        "keyword", F.explode(extract_ngrams(F.col("wording"), MAX_KEYWORD_WORDS))
    )
    phrase_stats_df = materialize(
        _compute_phrase_stats(
            occurrences_df.filter(F.length("keyword") >= 3), wordings_df
        ),
        "phrases",
    )
    product_names_df = materialize(
        _score_product_names(phrase_stats_df), "product-names"
    )
    proposals_df = (
        _count_best_matches(occurrences_df, product_names_df)
        .join(product_names_df, "keyword")
        .filter(
            (F.col("line_count") >= min_lines)
            & (F.col("wins") >= MIN_WIN_RATE * F.col("lines"))
        )
    )
    return with_rank(
        proposals_df, "proposal_rank", landed_cost_order("keyword")
    ).select(
        "proposal_rank",
        F.concat(F.initcap("keyword"), F.lit(" goods")).alias("sub_category"),
        "keyword",
        "line_count",
        "GrandTotal_INR",
        "coverage",
        "example",
    )
