import pytest

from quayside.operators.classification import classify
from quayside.operators.keywords import MAX_INLINE_RULES, subcategory_by_keyword
from quayside.queries import inputs
from quayside.sources.lookup import deduplicate_lookup_entries, hsn_lookup
from tests.helpers import make_line, rows, table, make_valued_df


def classify_codes(spark, lookup, codes):
    classified_df = classify(
        make_valued_df(spark, [make_line(code=code) for code in codes]), lookup
    )
    return [
        row[1:]
        for row in rows(
            classified_df,
            "line_id",
            "match_kind",
            "MAIN_CATEGORY",
            "SUB_CATEGORY",
            "GST_Rate",
        )
    ]


def test_falls_back_from_exact_match_to_subheading_to_unknown(spark):
    assert classify_codes(
        spark, hsn_lookup(spark), ["73231000", "8215.0", "73239920", "82159900", None]
    ) == [
        ("exact", "Steel", "Scrubber", 12),
        ("exact", "Metal", "Cutlery", 12),
        ("prefix", "Steel", "Household articles", 12),
        ("none", "Unknown", "Unknown", None),
        ("none", "Unknown", "Unknown", None),
    ]


def test_extra_lookup_entries_are_upserted_without_join_fanout(spark):
    extra_entries = [
        (1, "73239910", "Racks", "Steel", "Rack", 18.0),
        (2, "8215", "Forks", "Alloy", None, 5.0),
    ]
    lookup_df = hsn_lookup(
        spark, table(spark, "hsn_lookup", extra_entries).drop("entry_no")
    )
    assert lookup_df.count() == 6
    assert classify_codes(spark, lookup_df, ["73239920", "8215"]) == [
        ("prefix", "Steel", "Rack", 18),
        ("exact", "Alloy", "Unknown", 5),
    ]


def test_prefix_fallback_fills_nulls_only_when_description_is_missing(spark):
    entries = [
        (1, "11111100", "First", "Steel", "Woks", 5.0),
        (2, "11111111", "Superseded", "Old", "Old", 1.0),
        (3, "11111111", None, "Iron", None, None),
        (4, "11111122", "Described", None, None, None),
    ]
    assert classify_codes(
        spark,
        deduplicate_lookup_entries(table(spark, "hsn_lookup", entries)),
        ["11111111", "11111122"],
    ) == [
        ("prefix", "Iron", "Woks", 5),
        ("exact", "Unknown", "Unknown", None),
    ]


@pytest.mark.parametrize("max_inline_rules", [MAX_INLINE_RULES, 0])
def test_keyword_precedence(spark, max_inline_rules):
    rules = [
        (1, None, "a", "Any"),
        (3, 2, "PAN", "Pans"),
        (2, 2, "wok", "Woks"),
        (4, 1, ".*", "Odd"),
    ]
    rules.append((5, 0, " ", "Blank"))
    texts = ["saucepan", "PAN AND WOK", "bag", "x.*", "MUG SET", None]
    classified_df = classify(
        make_valued_df(spark, [make_line(text=text, code="8215") for text in texts]),
        hsn_lookup(spark),
    )
    result_df = subcategory_by_keyword(
        classified_df, table(spark, "keyword_rules", rules), max_inline_rules
    )
    assert rows(result_df, "line_id", "rule_id", "SUB_CATEGORY") == [
        (1, 3, "Pans"),
        (2, 2, "Woks"),
        (3, 1, "Any"),
        (4, 4, "Odd"),
        (5, None, "Cutlery"),
        (6, None, "Cutlery"),
    ]


def test_joined_and_inlined_keyword_rules_give_same_result(spark, small_dir):
    classified_df = classify(
        inputs.load_typed_lines(spark, small_dir), inputs.lookup(spark, small_dir)
    )
    rules_df = inputs.table(spark, small_dir, "keyword_rules")
    inlined_df, joined_df = (
        subcategory_by_keyword(classified_df, rules_df, limit)
        for limit in (MAX_INLINE_RULES, 3)
    )
    assert rows(joined_df, *inlined_df.columns) == rows(inlined_df)
