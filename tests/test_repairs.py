from quayside.operators import repairs
from quayside.sources.lookup import hsn_lookup
from tests.helpers import make_line, rows, table, make_valued_df


def test_short_supplier_code_is_reported_only_if_zero_padded_form_exists(spark):
    value_by_code = {
        "0000123456": 100,
        "123456.0": 7,
        "00123456": 2,
        "654321": 9,
        "00001234567": 5,
        "A123456": 1,
    }
    result_df = repairs.find_split_supplier_codes(
        make_valued_df(
            spark,
            [make_line(iec=code, value=value) for code, value in value_by_code.items()],
        )
    )
    assert rows(result_df) == [
        ("00123456", "0000123456", 1, 2, 100),
        ("123456", "0000123456", 1, 7, 100),
    ]


def test_suggests_only_repairs_that_match_lookup(spark):
    lookup_df = hsn_lookup(
        spark,
        table(
            spark, "hsn_lookup", [(1, "06021000", "Cuttings", "Plants", "Live", 5.0)]
        ),
    )
    codes = [
        "7323.10.00",
        "7323 99 20",
        "6021000",
        "6021000.0",
        "9999.99",
        "73231000",
        None,
    ]
    assert rows(
        repairs.suggest_hs_code_repairs(
            make_valued_df(spark, [make_line(code=code, value=5) for code in codes]),
            lookup_df,
        )
    ) == [
        ("6021000", "06021000", "06021000", "exact", "Plants", 2, 10),
        ("7323 99 20", "73239920", "73239990", "prefix", "Steel", 1, 5),
        ("7323.10.00", "73231000", "73231000", "exact", "Steel", 1, 5),
    ]


def test_parse_errors_are_reported_only_if_declared_value_is_missing(spark):
    descriptions = [
        "WIRE 12.5 KGS (USD 1,250.50)",
        "MUG 500 PCS 2.5 USD",
        "WIRE QTY 3 OF 12.5 KGS USD 4",
        None,
    ]
    lines = [
        *(make_line(text=text) for text in descriptions),
        *(make_line(text=text, quantity=1, unit_price_usd=0) for text in descriptions),
    ]
    assert rows(
        repairs.find_description_parse_errors(make_valued_df(spark, lines))
    ) == [
        (1, "quantity", "decimal point", 5, 12.5),
        (1, "unit_price", "thousands separator", 1, 1250.5),
        (2, "unit_price", "currency after the figure", None, 2.5),
    ]


def test_number_before_currency_is_parsed_as_price_unless_quantity_or_model_number(
    spark,
):
    descriptions = [
        "PEG QTY 50 USD",
        "HOOK KD-41 USD N/A",
        "MUG 2.5 CNY",
        "MUG 70 INR",
        "JAR K1.5 USD",
        "CUP QTY 9 1,200INR",
    ]
    result_df = repairs.find_description_parse_errors(
        make_valued_df(spark, [make_line(text=text) for text in descriptions])
    )
    assert rows(result_df, "line_id", "likely") == [(3, 2.5), (4, 70), (6, 1200)]
