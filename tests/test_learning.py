"""Evaluate the ML models against holdout data, synthetic ground truth or an exact solution."""

import math
import random
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F
from quayside.learning.codes import predict_hs_code
from quayside.learning.forecast import forecast_monthly_imports
from quayside.learning.premiums import supplier_price_premiums
from quayside.learning.segments import supplier_segments
from quayside.learning.subcategories import discover_subcategories
from quayside.learning.unit_prices import predict_unit_price
from quayside.operators.classification import classify
from quayside.operators.keywords import subcategory_by_keyword
from quayside.queries import inputs
from quayside.sources.lookup import hsn_lookup
from quayside.sources.scratch import materialize
from tests.helpers import assert_same_rows, make_line, rows, table, make_valued_df


@pytest.fixture(scope="module")
def lines(spark, medium_dir):
    return materialize(inputs.load_valued_lines(spark, medium_dir), "lines")


@pytest.fixture(scope="module")
def last_year(lines):
    return lines.agg(F.max("Year")).first()[0]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_premiums_are_within_one_percent_of_exact_solution(spark, request, folder):
    lines_df = inputs.load_valued_lines(spark, request.getfixturevalue(folder))
    sales_by_model = defaultdict(list)
    for supplier, model, price in rows(
        lines_df, "IEC", "PARSED_MODEL", "UNIT_PRICE_INR_COMPUTED"
    ):
        if supplier and model and price and price > 0:
            sales_by_model[model].append((supplier, math.log(price)))
    suppliers = sorted(
        {supplier for sales in sales_by_model.values() for supplier, _ in sales}
    )
    supplier_index = {supplier: i for i, supplier in enumerate(suppliers)}
    counts = np.zeros((len(suppliers), len(sales_by_model)))
    target = np.zeros(len(suppliers))
    for model, sales in enumerate(sales_by_model.values()):
        mean_log_price = np.mean([price for _, price in sales])
        for supplier, price in sales:
            counts[supplier_index[supplier], model] += 1
            target[supplier_index[supplier]] += price - mean_log_price
    expected = np.exp(
        np.linalg.solve(
            np.diag(counts.sum(1) + 10) - counts / counts.sum(0) @ counts.T, target
        )
    )

    result = rows(supplier_price_premiums(lines_df))
    assert [row[:3] for row in result] == list(
        zip(suppliers, counts.sum(1), (counts > 0).sum(1))
    )
    assert [row[3] for row in result] == pytest.approx(expected, rel=0.01)


def test_hs_code_accuracy_on_holdout_year(lines, last_year):
    is_labelled = F.col("HS_CODE").rlike("^[0-9]{8}$")
    train_labels = dict(
        rows(
            lines.filter(is_labelled & (F.col("Year") < last_year)),
            "line_id",
            "HS_CODE",
        )
    )
    known_codes = {code[:6] for code in train_labels.values()}
    result = rows(predict_hs_code(lines))
    assert [row[0] for row in result] == [
        line_id for (line_id,) in rows(lines, "line_id") if line_id not in train_labels
    ]
    assert all(
        predicted in known_codes and 0 <= confidence <= 1
        for _, _, predicted, confidence in result
    )
    assert (
        np.mean(
            [
                declared == predicted
                for _, declared, predicted, _ in result
                if declared in known_codes
            ]
        )
        >= 0.8
    )


def test_hs_code_model_uses_only_description_and_does_not_train_on_latest_year(spark):
    train_lines = [make_line(date="2020-01-01", text="STEEL WOK", code="11111100")] * 2
    train_lines.append(make_line(date="2020-01-01", text="GLASS JAR", code="22222200"))
    holdout_lines = [
        make_line(text=text, code="99999999")
        for text in ("GLASS JAR", "\xa0glass jar ", "unheard of", None)
    ]
    result = [
        row[2:]
        for row in rows(
            predict_hs_code(make_valued_df(spark, train_lines + holdout_lines))
        )
    ]
    assert [row[0] for row in result] == ["222222", "222222", "111111", "111111"]
    assert result[0] == result[1]
    assert {
        row[2:] for row in rows(predict_hs_code(make_valued_df(spark, holdout_lines)))
    } == {(None, None)}


def test_price_model_halves_median_baseline_error_on_holdout_year(lines, last_year):
    train_df = lines.filter((F.col("UNIT_PRICE_USD") > 0) & (F.col("Year") < last_year))
    train_prices = dict(rows(train_df, "line_id", "UNIT_PRICE_USD"))
    result = rows(predict_unit_price(lines))
    assert [row[0] for row in result] == [
        line_id for (line_id,) in rows(lines, "line_id") if line_id not in train_prices
    ]
    assert all(0 < predicted < math.inf for _, _, predicted in result)
    baseline_price = median(train_prices.values())
    error = median(
        abs(math.log(predicted / declared))
        for _, declared, predicted in result
        if declared
    )
    assert (
        error
        <= median(
            abs(math.log(baseline_price / declared))
            for _, declared, _ in result
            if declared
        )
        / 2
    )


def test_price_model_has_no_target_leakage_from_line_amounts(spark):
    holdout_lines = [
        make_line(text="WOK (USD 900)", unit_price_usd=900, value=5),
        make_line(text="WOK (USD 1)"),
        make_line(date="2021-12-31"),
    ]
    result_df = predict_unit_price(
        make_valued_df(
            spark,
            [
                make_line(date="2020-01-01", text="WOK", unit_price_usd=4),
                *holdout_lines,
            ],
        )
    )
    assert_same_rows(rows(result_df), [(2, 900, 4), (3, None, 4), (4, None, 4)])
    assert (
        rows(
            predict_unit_price(make_valued_df(spark, holdout_lines)),
            "predicted_price_usd",
        )
        == [(None,)] * 3
    )


def test_backtest_beats_seasonal_naive_baseline(spark, lines, last_year, medium_dir):
    lookup_df = inputs.lookup(spark, medium_dir)
    monthly_totals = Counter()
    for category, date, amount in rows(
        classify(lines, lookup_df), "MAIN_CATEGORY", "DATE", "GrandTotal_INR"
    ):
        monthly_totals[category, date.year, date.month] += amount
    result = rows(forecast_monthly_imports(lines, lookup_df))
    assert len(result) == 24 * len({category for category, _, _ in monthly_totals})
    error = naive_error = 0
    for category, month, kind, actual, forecast in result:
        assert 0 <= forecast < math.inf
        if month.year == last_year:
            assert (kind, actual) == (
                "backtest",
                pytest.approx(monthly_totals[category, last_year, month.month]),
            )
            error += abs(forecast - actual)
            naive_error += abs(
                monthly_totals[category, last_year - 1, month.month] - actual
            )
        else:
            assert (month.year, kind, actual) == (last_year + 1, "forecast", None)
    assert error < naive_error


def test_backtest_has_no_leakage_from_holdout_year(spark):
    dates = [
        f"{month}/1/{year}" for year in (2018, 2019, 2020) for month in range(1, 13)
    ]
    history = [make_line(date=date, code=7310, value=100) for date in dates]
    outliers = [
        make_line(date="2021-06-01", code=code, value=10**6) for code in (7310, 8215)
    ]
    result_df = forecast_monthly_imports(
        make_valued_df(spark, history + outliers), hsn_lookup(spark)
    ).filter("kind = 'backtest'")
    assert_same_rows(
        rows(result_df, "MAIN_CATEGORY", "forecast_inr"),
        [("Metal", 0), ("Steel", 100)] * 12,
    )


@pytest.mark.parametrize("latest", [2025, 9000])
def test_forecast_handles_arbitrarily_old_history(spark, latest):
    history = [
        make_line(date=f"{month}/1/2014", code=7310, value=100)
        for month in range(1, 13)
    ]
    lines_df = make_valued_df(
        spark, [*history, make_line(date=f"{latest}-06-01", code=7310, value=1)]
    )
    result_df = forecast_monthly_imports(lines_df, hsn_lookup(spark)).filter(
        "kind = 'backtest'"
    )
    assert_same_rows(rows(result_df, "forecast_inr"), [(100,)] * 12)


def test_segments_have_low_within_cluster_variance(lines):
    shipments = rows(lines, "IEC", "DATE", "HS_CODE", "GrandTotal_INR")
    latest_date = max(row[1] for row in shipments).date()
    shipments_by_supplier = defaultdict(list)
    for supplier, *fields in shipments:
        shipments_by_supplier[supplier].append(fields)
    shipments_by_supplier.pop(None)
    result = rows(supplier_segments(lines))
    assert_same_rows(
        [row[:5] for row in result],
        [
            (
                supplier,
                len(dates),
                sum(amounts),
                len(set(codes) - {None}),
                (latest_date - max(dates).date()).days,
            )
            for supplier in shipments_by_supplier
            for dates, codes, amounts in [zip(*shipments_by_supplier[supplier])]
        ],
    )
    features, segments = np.log1p(
        np.maximum([row[1:5] for row in result], 0)
    ), np.array([row[5] for row in result])
    features = (features - features.mean(0)) / features.std(0)
    assert set(segments) == {1, 2, 3, 4, 5}
    centroids = np.array(
        [features[segments == segment].mean(0) for segment in range(1, 6)]
    )
    assert (
        np.mean(((features[:, None] - centroids) ** 2).sum(2).argmin(1) + 1 == segments)
        >= 0.95
    )
    assert ((features - centroids[segments - 1]) ** 2).sum() <= 0.4 * (
        features**2
    ).sum()


@pytest.mark.parametrize(
    ("values", "expected"),
    [([5], [1]), ([5, 5, 5], [1, 1, 1]), ([5, 900, 5], [2, 1, 2])],
)
def test_fewer_distinct_suppliers_than_segments(spark, values, expected):
    lines_df = make_valued_df(
        spark,
        [make_line(iec=supplier, value=value) for supplier, value in enumerate(values)],
    )
    assert [
        segment for _, segment in rows(supplier_segments(lines_df), "IEC", "segment")
    ] == expected


def test_discovery_finds_product_names_and_ignores_materials_and_finishes(spark):
    rng = random.Random(9)
    products = ["ICE TONGS", "FLASK", "COLANDER", "WOK", "MUG", "JAR"]
    materials = ["STEEL", "GLASS", "BAMBOO"]
    synthetic_lines = [
        make_line(
            text=f"XY-{rng.randrange(999)} {material} {product} ({rng.choice(['MATT', 'PLAIN'])}) QTY 5 PCS",
            code=f"1{product_index}1{material_index}1100",
            value=10 - product_index,
        )
        for product_index, product in enumerate(products)
        for material_index, material in enumerate(materials)
        for _ in range(10)
    ]
    synthetic_lines += [
        make_line(text="flask", value=1),
        make_line(text=None),
        make_line(text="★"),
    ]
    rules_df = table(
        spark,
        "keyword_rules",
        [(rule_id, 1, name, "Known") for rule_id, name in enumerate(products[3:])],
    )
    result_df = discover_subcategories(
        make_valued_df(spark, synthetic_lines), hsn_lookup(spark), rules_df
    )
    assert rows(
        result_df,
        "proposal_rank",
        "sub_category",
        "keyword",
        "line_count",
        "GrandTotal_INR",
    ) == [
        (1, "Ice Tongs goods", "ICE TONGS", 30, 300),
        (2, "Flask goods", "FLASK", 31, 271),
        (3, "Colander goods", "COLANDER", 30, 240),
    ]


def test_proposed_keywords_cover_most_unclassified_holdout_lines(
    spark, lines, last_year, medium_dir
):
    lookup_df = inputs.lookup(spark, medium_dir)
    rules_df = inputs.table(spark, medium_dir, "keyword_rules")
    keywords = rows(
        discover_subcategories(
            lines.filter(F.col("Year") < last_year), lookup_df, rules_df
        ),
        "keyword",
    )
    holdout_df = subcategory_by_keyword(
        classify(lines.filter(F.col("Year") == last_year), lookup_df), rules_df
    )
    descriptions = rows(
        holdout_df.filter("SUB_CATEGORY = 'Unknown'")
        .select(F.upper("GOODS_DESCRIPTION"))
        .dropna()
    )
    assert len(keywords) < 50
    assert (
        np.mean(
            [
                any(keyword in text for (keyword,) in keywords)
                for (text,) in descriptions
            ]
        )
        >= 0.8
    )
