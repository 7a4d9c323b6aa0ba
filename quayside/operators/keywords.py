"""Refine sub-categories by matching keywords in the goods description."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quayside.functions.cells import strip
from quayside.functions.descriptions import normalize_description
from quayside.operators.joins import join_side

# Up to this many keywords are inlined into a single expression. Larger rule sets are joined to the descriptions.
MAX_INLINE_RULES = 200

_KEYWORD_PREFIX_LENGTH = 3


def _best_rule_per_keyword(rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` for each ``keyword``, as a struct that sorts by precedence."""
    keyword = F.col("keyword")
    rule = F.struct(
        F.col("priority").isNull().alias("unranked"),
        "priority",
        "rule_id",
        "sub_category",
    )
    return (
        rules.filter(F.col("sub_category").isNotNull() & (strip(keyword) != ""))
        .groupBy(F.upper(keyword).alias("keyword"))
        .agg(F.min(rule).alias("rule"))
    )


def _match_inline(lines: DataFrame, rules: list[Row]) -> DataFrame:
    """Match keywords in precedence order within the scan stage, short-circuiting on the first match."""
    match_exprs = [
        F.when(
            F.col("_text").contains(row.keyword),
            F.struct(
                F.lit(row.rule.rule_id).cast("bigint").alias("rule_id"),
                F.lit(row.rule.sub_category).alias("sub_category"),
            ),
        )
        for row in rules
    ]
    no_match = F.lit(None).cast("struct<rule_id: bigint, sub_category: string>")
    return lines.withColumn("_rule", F.coalesce(*match_exprs, no_match))


def _match_by_join(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Match each distinct description against candidate keywords, found by joining its n-grams to their prefixes."""
    ngrams = F.concat(
        *(
            F.regexp_extract_all("_text", F.lit(f"(?s)(?=(.{{{size}}}))."))
            for size in range(1, _KEYWORD_PREFIX_LENGTH + 1)
        )
    )
    best_matches = (
        lines.select("_text")
        .distinct()
        .withColumn("anchor", F.explode(F.array_distinct(ngrams)))
        .join(
            rules.withColumn(
                "anchor", F.substring("keyword", 1, _KEYWORD_PREFIX_LENGTH)
            ),
            "anchor",
        )
        .filter(F.contains("_text", "keyword"))
        .groupBy("_text")
        .agg(F.min("rule").alias("_rule"))
    )
    return lines.join(join_side(best_matches), "_text", "left")


def subcategory_by_keyword(
    lines: DataFrame, rules: DataFrame, max_inline_rules: int = MAX_INLINE_RULES
) -> DataFrame:
    """Override ``SUB_CATEGORY`` on classified lines whose description contains a keyword, and add the ``rule_id``.

    Keywords match as literal, case-insensitive substrings. Matching rules are ranked by ascending ``priority``
    (nulls last), then by ascending ``rule_id``. Rules without a keyword or a sub-category are ignored.
    """
    valid_rules = _best_rule_per_keyword(rules)
    top_rules = valid_rules.orderBy("rule").take(max_inline_rules + 1)
    lines = lines.withColumn(
        "_text", normalize_description(strip(F.col("GOODS_DESCRIPTION")))
    )
    matched = (
        _match_inline(lines, top_rules)
        if len(top_rules) <= max_inline_rules
        else _match_by_join(lines, valid_rules)
    )
    return matched.withColumns(
        {
            "rule_id": F.col("_rule.rule_id"),
            "SUB_CATEGORY": F.coalesce("_rule.sub_category", "SUB_CATEGORY"),
        }
    ).drop("_text", "_rule")
