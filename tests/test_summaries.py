"""Check every summary against hand-computed results for a small raw sheet, plus edge cases."""

import pytest

from quayside.operators import (
    commodities,
    costing,
    extraction,
    models,
    suppliers,
    trends,
)
from quayside.operators.classification import classify
from quayside.operators.cleaning import typed_shipments
from quayside.operators.lines import build_cleaned_data, valued_lines
from quayside.plans.report import run_notes
from quayside.schema import CLEANED_COLUMNS
from quayside.sources.lookup import hsn_lookup
from quayside.sources.scratch import materialize
from tests.helpers import assert_same_rows, make_line, rows, make_valued_df

HEADERS = [
    "Date",
    "IEC",
    "HS",
    "Goods Description",
    "Quantity",
    "Unit Price USD",
    "Total Value INR",
    "Duty Paid INR",
]
SHEET_ROWS = [
    (
        "2021-01-15",
        "A",
        "73239990",
        "TRAY (QTY:10 PCS/USD 2.5)",
        "20",
        "3",
        "1000",
        "100",
    ),
    (
        "2021-06-01",
        "B",
        "73239920",
        "TRAY (QTY:10 PCS/USD 2.5)",
        "0",
        None,
        "500",
        "150",
    ),
    ("2022-02-10", "A", "82159900", "SPOON (CNY 7)", "n/a", "0", "2000", None),
    ("2022-03-05", None, "8215", None, "5", None, "0", "100"),
    ("2024-07-20", "B", None, "HOOK 40 PCS", None, None, "1000", "50"),
    ("2024-08-01", "C", "73231000", "PAD (INR 90)", "-2", None, None, None),
    ("not a date", "A", "7310", "CAN", "1", "1", "9999", "999"),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    return materialize(
        build_cleaned_data(
            spark.createDataFrame(SHEET_ROWS, HEADERS), hsn_lookup(spark)
        ),
        "cleaned",
    )


def compute_hsn_totals(spark, values):
    lines_df = make_valued_df(
        spark, [make_line(code=1000 + i, value=value) for i, value in enumerate(values)]
    )
    return materialize(
        commodities.hsn_totals(classify(lines_df, hsn_lookup(spark))), "codes"
    )


def test_cleaned_lines(cleaned):
    assert tuple(cleaned.columns) == CLEANED_COLUMNS
    resolved_cols = (
        "PARSED_MODEL",
        "SUB_CATEGORY",
        "QUANTITY_FINAL",
        "UNIT_PRICE_USD_FINAL",
        "GrandTotal_INR",
    )
    assert rows(
        cleaned,
        *resolved_cols,
        "Duty_pct",
        "Duty_per_unit_INR",
        "UNIT_PRICE_INR_COMPUTED",
        "Duty_Exception",
    ) == [
        ("", "Cutlery", 5, None, 100, None, 20, 0, False),
        ("HOOK 40 PCS", "Unknown", 40, None, 1050, 0.05, 1.25, 25, False),
        ("PAD", "Scrubber", -2, 90, 0, None, None, None, False),
        ("SPOON", "Unknown", None, 0, 2000, None, None, None, False),
        ("TRAY", "Household articles", 10, 2.5, 650, 0.3, 15, 50, True),
        ("TRAY", "Household articles", 20, 3, 1100, 0.1, 5, 50, False),
    ]


def test_chained_transforms_match_valued_lines(spark):
    raw_df = spark.createDataFrame(SHEET_ROWS, HEADERS)
    steps = (
        *(
            extraction.extract_model,
            extraction.extract_quantity,
            extraction.extract_unit,
            extraction.extract_price,
        ),
        *(
            costing.resolve_quantity,
            costing.resolve_unit_price,
            costing.grand_total,
            costing.duty_pct,
        ),
        *(costing.duty_per_unit, costing.unit_price_inr),
    )
    lines_df = typed_shipments(raw_df)
    for step in steps:
        lines_df = lines_df.transform(step)
    assert rows(lines_df) == rows(valued_lines(raw_df))


def test_run_notes_format_threshold_to_four_decimals(cleaned):
    assert_same_rows(
        rows(run_notes(cleaned, "sheet").drop("assumptions")),
        [("sheet", 3, 0.15, "0.1500")],
    )


def test_yoy_growth_uses_previous_available_year(cleaned):
    assert_same_rows(
        rows(trends.year_summary(cleaned)),
        [
            (2021, 1500, 250, 1750, 30, None),
            (2022, 2000, 100, 2100, 5, 0.2),
            (2024, 1000, 50, 1050, 38, -0.5),
        ],
    )


def test_hsn_shares_exclude_lines_with_null_code(cleaned):
    assert_same_rows(
        rows(commodities.hsn_summary(cleaned).drop("HSN_Description")),
        [
            ("82159900", 2000, 0, 2000, 0, 2000 / 3850, 1),
            ("73239990", 1000, 100, 1100, 20, 1100 / 3850, 2),
            ("73239920", 500, 150, 650, 10, 650 / 3850, 3),
            ("8215", 0, 100, 100, 5, 100 / 3850, 4),
            ("73231000", 0, 0, 0, -2, 0, 5),
        ],
    )
    others_df = commodities.hsn_others(commodities.hsn_totals(cleaned), 2)
    assert_same_rows(
        rows(others_df), [("OTHERS", "OTHERS", 500, 250, 750, 13, 750 / 3850, 999)]
    )


def test_model_summaries(cleaned):
    assert rows(models.model_summary(cleaned)) == [
        (2021, "TRAY", 30, 2.75, 1500, 1750),
        (2022, "", 5, None, 0, 100),
        (2022, "SPOON", 0, 0, 2000, 2000),
        (2024, "HOOK 40 PCS", 40, None, 1000, 1050),
        (2024, "PAD", -2, 90, 0, 0),
    ]
    assert rows(
        models.top_models_latest_year(cleaned, 1), "model_rank", "PARSED_MODEL"
    ) == [(1, "HOOK 40 PCS")]


def test_supplier_summaries(cleaned):
    assert rows(trends.get_latest_year(cleaned)) == [(2024,)]
    assert rows(suppliers.active_suppliers(cleaned)) == [
        (2024, "B", 1000, 40, 1050),
        (2024, "C", 0, -2, 0),
    ]
    assert rows(suppliers.top_suppliers(cleaned, 2)) == [("A", 1, 3100), ("B", 2, 1700)]
    assert rows(suppliers.top_supplier_shipments(cleaned, 1), "GrandTotal_INR") == [
        (1100,),
        (2000,),
    ]


def test_supplier_pivot(cleaned):
    summary_df = suppliers.supplier_summary(cleaned)
    pivot_df = suppliers.pivot_supplier_trend(summary_df)
    assert pivot_df.columns == ["Year", "A", "B", "C", "UNKNOWN_IEC"]
    assert rows(pivot_df) == [
        (2021, 1100, 650, 0, 0),
        (2022, 2000, 0, 0, 100),
        (2024, 0, 1050, 0, 0),
    ]
    assert rows(suppliers.pivot_supplier_trend(summary_df, 1)) == [
        (2021, 1100),
        (2022, 2000),
    ]


def test_supplier_pivot_disambiguates_column_names(spark):
    lines_df = make_valued_df(
        spark, [make_line(iec=code, value=1) for code in ("A", "a", "year", "1.5")]
    )
    assert suppliers.pivot_supplier_trend(lines_df).columns == [
        "Year",
        "1.5",
        "A",
        "a_",
        "year_",
    ]


def test_others_row_appears_beyond_top_25_and_ties_break_by_lowest_code(spark):
    top_codes = [(str(1000 + i), i + 1) for i in range(25)]
    assert (
        rows(
            commodities.hsn_top_with_others(compute_hsn_totals(spark, [5] * 25)),
            "HS_CODE",
            "Rank",
        )
        == top_codes
    )
    assert rows(
        commodities.hsn_top_with_others(compute_hsn_totals(spark, [5] * 26)),
        "HS_CODE",
        "Rank",
    ) == [
        *top_codes,
        ("OTHERS", 999),
    ]


def test_shares_and_growth_handle_zero_total(spark):
    top_df = commodities.hsn_top_share(
        compute_hsn_totals(spark, ["0.1", "0.2", "-0.3"])
    )
    assert rows(top_df, "Pct_Contribution", "share_of_top") == [(0, None)] * 3
    yearly_df = trends.year_summary(
        make_valued_df(
            spark, [make_line(date="2020-01-01", value=0), make_line(value=5)]
        )
    )
    assert rows(yearly_df, "YoY_GrandTotal_pct") == [(None,), (None,)]


def test_equal_duty_rates_are_not_flagged_as_exceptions(spark):
    lines_df = make_valued_df(
        spark, [make_line(value=f"{3 * i}e-1", duty=f"{i}e-1") for i in range(1, 400)]
    )
    assert rows(costing.duty_exceptions(lines_df)) == []


def test_most_frequent_description(spark):
    code_descriptions = [
        ("1", "b"),
        ("1", "b"),
        ("1", "a"),
        ("2", "b"),
        ("2", "a"),
        ("2", None),
        ("2", None),
        ("3", None),
    ]
    lines_df = make_valued_df(
        spark, [make_line(code=code, text=text) for code, text in code_descriptions]
    )
    modes_df = commodities.hsn_description_mode(
        lines_df.withColumnRenamed("GOODS_DESCRIPTION", "HSN_DESCRIPTION")
    )
    assert rows(modes_df) == [("1", "b"), ("2", "a"), ("3", "Unknown")]


def test_sums_are_exact_regardless_of_partitioning(spark):
    lines_df = make_valued_df(
        spark, [make_line(value=value) for value in ("1e17", "0.000001", "-1e17") * 20]
    )
    for num_partitions in (1, 7):
        assert rows(
            trends.year_summary(lines_df.repartition(num_partitions)), "GrandTotal_INR"
        ) == [(0.00002,)]


def test_model_starting_at_abc_threshold_falls_in_next_class(spark):
    lines_df = make_valued_df(
        spark,
        [
            make_line(text=text, value=value)
            for text, value in zip("WXYZ", (80, 15, 5, -1))
        ],
    )
    assert rows(
        models.assign_model_abc_classes(lines_df), "PARSED_MODEL", "abc_class"
    ) == [("W", "A"), ("X", "B"), ("Y", "C")]
