"""Edge-case tests for each query, with hand-calculated expected results."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from quayside.queries.catalogue import get_all_queries
from tests.helpers import make_arrow_table, assert_same_rows, at, make_line, rows

parse_date = date.fromisoformat

LOOKUP = [
    (1, "11111111", "Pans", "Steel", "Cookware", 18.0),
    (2, "22222222", "Jars", "Glass", "Storage", None),
    (3, "3333", "Old heading", "Wood", "Boards", 5.0),
    (4, "3333", "Boards", "Wood", "Boards", 5.0),
]
RATES = [
    ("USD", parse_date("2021-01-01"), 70.0, at("2021-01-01")),
    ("USD", parse_date("2021-03-04"), 99.0, at("2021-03-01")),
    ("USD", parse_date("2021-03-04"), 79.0, at("2021-03-02")),
    *[("USD", parse_date("2021-03-04"), 80.0, at("2021-03-02"))] * 2,
    ("USD", parse_date("2021-04-01"), 0.0, at("2021-04-01")),
    ("USD", parse_date("2021-05-01"), float("inf"), at("2021-05-01")),
    ("CNY", parse_date("2020-01-01"), 10.0, at("2020-01-01")),
]


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on shipment lines (numbered from 1) and compares all output columns."""

    def assert_query_result(query_name, lines, expected):
        for table, records in {
            "shipments": lines,
            "hsn_lookup": LOOKUP,
            "exchange_rates": RATES,
        }.items():
            pq.write_table(
                make_arrow_table(table, records), tmp_path / f"{table}.parquet"
            )
        assert_same_rows(
            rows(get_all_queries()[query_name](spark, str(tmp_path))), expected
        )

    return assert_query_result


def make_line_in_year(year, **fields):
    return make_line(date=f"{year}-06-01", **fields)


def make_lines_with_duties(duties, **fields):
    return [make_line(value=100, duty=duty, **fields) for duty in duties]


def test_hsn_frequency(check):
    lines = [
        *(
            make_line(code=code)
            for code in ("071", " 071.0\t", "71", "0.71", None, "nan")
        ),
        make_line(code="71", date="no"),
    ]
    check("hsn_frequency", lines, [("071", 2), ("71", 1), ("0.71", 1)])


@pytest.mark.parametrize(("unknown", "shares"), [(50, (0.75, 0.25)), (-150, (0, 0))])
def test_category_contribution(check, unknown, shares):
    lines = [
        make_line(code="11111111", value=100, duty=20, quantity=3),
        make_line(code="11111199", duty=30),
        make_line(value=unknown),
    ]
    expected = [
        ("Steel", "Cookware", 100, 50, 150, 3),
        ("Unknown", "Unknown", unknown, 0, unknown, 0),
    ]
    check(
        "category_contribution",
        lines,
        [(*row, share) for row, share in zip(expected, shares)],
    )


def test_compare_model_prices(check):
    lines = [
        make_line(text="PAN (USD 9)", unit_price_usd=0, value=10, quantity=3),
        make_line(text="pan (CNY 7)", value=-4, quantity=2),
        make_line(text="PAN", unit_price_usd=-1, value=5, quantity=0),
        make_line(),
    ]
    expected = [
        ("PAN", 3, -1, 2, 7, 2, -2, 2 / 3, 10 / 3),
        ("", 0, None, None, None, 0, None, None, None),
    ]
    check("model_price_comparison", lines, expected)


def test_compute_hsn_rolling_totals(check):
    values_by_date = {
        "2020-01-31": 1,
        "2020-12-01": 10,
        "2021-01-01": 100,
        "2021-02-28": 1000,
    }
    expected = [
        ("7", parse_date("2020-01-01"), 1, 1, None),
        *(("7", date(2020, month, 1), 0, 1, None) for month in range(2, 12)),
        ("7", parse_date("2020-12-01"), 10, 11, None),
        ("7", parse_date("2021-01-01"), 100, 110, 1),
        ("7", parse_date("2021-02-01"), 1000, 1110, 0),
    ]
    lines = [
        make_line(value=5),
        *(
            make_line(date=date_str, code=7, value=value)
            for date_str, value in values_by_date.items()
        ),
    ]
    check("hsn_rolling_months", lines, expected)


def test_decompose_price_volume_growth(check):
    lines = [
        make_line_in_year(2020, text="PAN", value=100, quantity=10),
        make_line_in_year(2020, text="JAR", value=30, quantity=1),
        *[make_line_in_year(2021, text="PAN", value=90, quantity=7.5)] * 2,
        make_line_in_year(2021, text="JAR", value=-5, quantity=1),
        make_line_in_year(2021, text="WOK", value=7, quantity=1),
        make_line_in_year(2021, value=999, quantity=1),
        make_line_in_year(2023, text="PAN", value=1, quantity=1),
    ]
    check(
        "growth_price_volume",
        lines,
        [(2021, 1, (12 - 10) * 15, (15 - 10) * 10, 7, -30, 57)],
    )


def test_summarize_late_arrivals(check):
    lines = [
        make_line(date="2021-03-01", received="2021-03-31 23:59:59", value=1),
        make_line(date="2021-03-01 23:59:59", received="2021-04-01", value=10),
        make_line(date="2021-05-03", received="2021-05-01", value=100),
    ]
    expected = [
        (parse_date("2021-03-01"), 2, 1, 1, 10, 31),
        (parse_date("2021-05-01"), 1, 0, 100, 0, -2),
    ]
    check("late_arrival_restatement", lines, expected)


def test_dashboard_cube(check):
    lines = [
        make_line(iec="A", port_code=" all\xa0", value=100, duty=30, quantity=1),
        make_line(iec="A", value=100, duty=10),
    ]
    port_rows = [
        (0, "ALL", 1, 1, 1, 100, 30, 130, 1),
        (0, "UNKNOWN_PORT", 1, 1, 0, 100, 10, 110, 0),
    ]
    expected = [
        (year_bit + category_bit + port_bit, year, category, *rest)
        for year_bit, year in ((0, "2021"), (4, "ALL"))
        for category_bit, category in ((0, "Unknown"), (2, "ALL"))
        for port_bit, *rest in (*port_rows, (1, "ALL", 2, 1, 1, 200, 40, 240, 1))
    ]
    check("dashboard_cube", lines, expected)


def test_hs_hierarchy_rollup(check):
    values_by_code = {
        "112233445": 15,
        "11223": 30,
        "11": 50,
        "2200": -20,
        "1": 999,
        "11.22": 999,
    }
    lines = [
        make_line(code="11223344", duty=5),
        *(make_line(code=code, value=value) for code, value in values_by_code.items()),
    ]
    expected = [
        (2021, "11", 2, 4, 5, 100, 1.25),
        (2021, "1122", 4, 3, 5, 50, 0.5),
        (2021, "112233", 6, 2, 5, 20, 0.4),
        (2021, "11223344", 8, 2, 5, 20, 1),
        (2021, "22", 2, 1, 0, -20, -0.25),
        (2021, "2200", 4, 1, 0, -20, None),
    ]
    check("hs_hierarchy_rollup", lines, expected)


def test_quantity_by_unit(check):
    unit_cases = [
        (" nos ", "5 KGS"),
        ("PIECES", None),
        (" ", "WIRE 5 KGS"),
        ("box", None),
        (None, None),
    ]
    lines = [
        make_line(code=7, unit=unit, text=text, quantity=4, value=10, duty=2)
        for unit, text in unit_cases
    ]
    lines += [
        make_line(code=7, unit="SET", quantity=4, value=0),
        make_line(unit="SET", quantity=4, value=10),
    ]
    expected = [
        (2021, "7", "PCS", 2, 8, 24, 3),
        *((2021, "7", unit, 1, 4, 12, 3) for unit in ("KG", "BOX", "UNKNOWN")),
    ]
    check("quantity_by_unit", lines, expected)


def test_compute_supplier_turnover(check):
    shipments = [
        (2018, "A", 1),
        (2019, "A", 2),
        (2019, "B", None),
        (2022, "A", 4),
        (2022, "C", 8),
        (2023, None, 16),
    ]
    expected = [
        (2018, "new", 1, 1, 0),
        (2019, "retained", 1, 2, 1),
        (2019, "new", 1, 0, 0),
        (2020, "lost", 2, 0, 2),
        (2022, "returned", 1, 4, 0),
        (2022, "new", 1, 8, 0),
    ]
    check(
        "supplier_turnover",
        [
            make_line_in_year(year, iec=iec, value=value)
            for year, iec, value in shipments
        ],
        expected,
    )


def test_compute_supplier_rank_changes(check):
    shipments = [
        (2019, "a", 10),
        (2019, "B", 10),
        (2019, None, 0),
        (2020, None, 5),
        (2022, "a", 25),
        (2022, "B", -5),
    ]
    expected = [
        (2019, "B", 10, 1, None, None, None),
        (2019, "a", 10, 2, None, None, None),
        (2019, "UNKNOWN_IEC", 0, 3, None, None, None),
        (2020, "UNKNOWN_IEC", 5, 1, 2019, 3, None),
        (2022, "a", 25, 1, 2019, 2, 1.5),
        (2022, "B", -5, 2, 2019, 1, -1.5),
    ]
    check(
        "supplier_rank_moves",
        [
            make_line_in_year(year, iec=iec, value=value)
            for year, iec, value in shipments
        ],
        expected,
    )


def test_compute_supplier_concentration(check):
    shipments = [
        ("b", 40),
        ("C", 50),
        ("C", -10),
        ("D", 10),
        ("E", 10),
        ("F", 7),
        ("F", -7),
        (None, 500),
    ]
    lines = [
        *(make_line(code=7, iec=iec, value=value) for iec, value in shipments),
        make_line(code=8, iec="C", value=-1),
    ]
    check("supplier_concentration", lines, [(2021, "7", 4, 100, 0.34, "C", 0.4, 0.9)])


def test_compute_supplier_trailing_spend(check):
    # In a leap year, 30 December is 364 days after 1 January.
    values_by_date = {
        "2020-01-01": 1,
        "2020-01-01 09:00:00": 2,
        "2020-12-30 23:00:00": 10,
        "2020-12-31": 100,
    }
    expected = [
        ("UNKNOWN_IEC", parse_date("2020-01-01"), 5, 2, 5, 2),
        ("UNKNOWN_IEC", parse_date("2020-12-30"), 11, 3, 16, 3),
        ("UNKNOWN_IEC", parse_date("2020-12-31"), 101, 2, 112, 2),
        ("A", parse_date("2020-06-01"), 0, 1, 0, 0),
    ]
    lines = [
        make_line_in_year(2020, iec="A"),
        *(
            make_line(date=date_str, value=value, duty=1)
            for date_str, value in values_by_date.items()
        ),
    ]
    check("supplier_trailing_spend", lines, expected)


def test_duty_structure(check):
    # The line with no HSN code raises the overall mean rate to 0.3, so the third line equals the mean but does not exceed it.
    lines = [
        *make_lines_with_duties([0, 10, 30, None], code="11111111"),
        make_line(code="11111111", value=700, duty=420),
        *make_lines_with_duties([50]),
    ]
    check("duty_structure", lines, [(2021, "11111111", 4, 1, 1, 0.25, 0.2, 0.46, 18)])


def test_duty_outliers_by_code(check):
    lines = [
        *make_lines_with_duties([14, 15, 18, 22, 25, 26], code=6),
        *make_lines_with_duties([10, 10, 10, 10, 90], code=5),
        *make_lines_with_duties([10, 10, 10, 90, None], code=4),
        *make_lines_with_duties([10, 10, 10, 10, 90]),
    ]
    expected = [
        (1, 2021, "6", "UNKNOWN_IEC", 0.14, 0.2, 6, -6),
        (6, 2021, "6", "UNKNOWN_IEC", 0.26, 0.2, 6, 6),
        (11, 2021, "5", "UNKNOWN_IEC", 0.9, 0.1, 5, 80),
    ]
    check("duty_outliers_by_code", lines, expected)


def test_duty_rate_periods(check):
    duties_by_month = {
        1: [10, 10, 90],
        2: [50, 50],
        4: [0, 10, 12, 40],
        5: [12] * 3,
        6: [13.1] * 3,
    }
    lines = [
        line
        for month, duties in duties_by_month.items()
        for line in make_lines_with_duties(duties, code=7, date=f"{month}/9/2021")
    ]
    expected = [
        ("7", parse_date("2021-01-01"), parse_date("2021-05-01"), 3, 10, 0.11),
        ("7", parse_date("2021-06-01"), parse_date("2021-06-01"), 1, 3, 0.131),
    ]
    check("duty_rate_periods", lines, expected)


def test_undervalued_shipments(check):
    lines = [
        make_line(text="PAN", value=98, duty=49, quantity=2),
        *(
            make_line(text="PAN", value=price, quantity=1)
            for price in (50, 90, 110, 120, 130)
        ),
        *(
            make_line(text="JAR", value=price, quantity=1)
            for price in (1, 10, 10, 10, 10)
        ),
        *(
            make_line(text="WOK", value=price, quantity=1)
            for price in (1, 10, 10, 10, 0)
        ),
    ]
    expected = [
        (1, 2021, "PAN", "UNKNOWN_IEC", 49, 100, 6, 102, 51),
        (7, 2021, "JAR", "UNKNOWN_IEC", 1, 10, 5, 9, None),
    ]
    check("undervalued_shipments", lines, expected)


def test_repeat_purchase_prices(check):
    purchases = [
        ("2021-01-01", 30),
        ("2020-12-31 23:00:00", 10),
        ("2021-01-01", 15),
        ("2021-02-01", 0),
    ]
    lines = [
        make_line(iec=iec, text="PAN", date=date_str, value=price, quantity=1)
        for iec in ("A", None)
        for date_str, price in purchases
    ]
    check(
        "repeat_purchase_prices",
        lines,
        [(1, "A", "PAN", 30, 2, 10, 3, 1), (3, "A", "PAN", 15, 1, 30, 0.5, 0)],
    )


def test_cheapest_supplier_by_model(check):
    # C is cheaper than B only at the seventh decimal place.
    shipments = [
        ("A", 1, 1),
        ("A", 19, 1),
        ("B", 10, 3),
        ("C", 3.333333, 1),
        (None, 1, 1),
        ("D", 0, 1),
    ]
    lines = [
        make_line(text="PAN", iec=iec, value=value, quantity=quantity, duty=50)
        for iec, value, quantity in shipments
    ]
    lines.append(make_line(text="JAR", iec="A", value=1, quantity=1))
    check(
        "cheapest_supplier_by_model",
        lines,
        [(2021, "PAN", 3, "B", 10 / 3, 6, 33.333333, 20)],
    )


def test_convert_described_prices(check):
    cases = {
        ("2021-03-03 23:59:59", "USD 2"): ("USD", 2, 70, 140, 2),
        ("2021-03-04", "CNY 4"): ("CNY", 4, 10, 40, 0.5),
        ("2030-01-01", "INR 160"): ("INR", 160, 1, 160, 2),
        ("2020-06-01", "USD 2"): ("USD", 2, None, None, 2),
        ("2020-06-01", "CNY 4"): ("CNY", 4, 10, 40, None),
    }
    lines = [
        *(make_line(date=date_str, text=text) for date_str, text in cases),
        make_line(text="PAN 2.5 PER PC"),
    ]
    check(
        "described_prices_converted",
        lines,
        [(line_id, *row) for line_id, row in enumerate(cases.values(), start=1)],
    )


def test_find_exchange_rate_outliers(check):
    lines = [
        make_line(value=value, total_value_usd=10) for value in (719, 720, 880, 881, 0)
    ]
    lines.append(make_line_in_year(2020, value=1, total_value_usd=10))
    common_fields = (at("2021-03-04"), "UNKNOWN_IEC")
    check(
        "exchange_rate_check",
        lines,
        [(1, *common_fields, 71.9, 80, -81), (4, *common_fields, 88.1, 80, 81)],
    )


def test_summarize_source_file_quality(check):
    lines = [
        make_line(
            source="a",
            code=7,
            text="PAN QTY 5 USD 2",
            quantity=0,
            value=10,
            duty=1,
            unit="N/A",
        ),
        make_line(
            source="a",
            iec="A",
            text="PAN QTY 5 USD 2",
            quantity=4,
            unit_price_usd=0,
            value=0,
            duty=1,
        ),
        make_line(source="a", date="never", port_code="P"),
        make_line(source="A", date=None, text="PAN QTY 5"),
    ]
    check(
        "source_file_quality",
        lines,
        [("a", 3, 1, 2, 1, 1, 1, 1, 1), ("A", 1, 1, 10, 0, 0, 0, 0, 0)],
    )


def test_find_duplicate_shipments(check):
    lines = [
        make_line(text="Pan", code=7, value=12),
        make_line(text="PAN", code=7, value=12),
        make_line(
            text="PAN", code="7.0", value="12.00", date="3/4/2021", remarks="again"
        ),
        make_line(
            text="PAN",
            code=7,
            value=12,
            source="later",
            received="2030-01-01",
            iec="N/A",
        ),
        make_line(text="PAN", code=7, value=12, duty=0),
        *[make_line(date="never")] * 2,
    ]
    check(
        "repeated_shipments",
        lines,
        [(2, at("2021-03-04"), "UNKNOWN_IEC", "7", 3, 2, 24)],
    )


def test_find_description_mismatches(check):
    lines = [
        make_line(iec="A", text="PAN QTY 5 USD 2", quantity=-5, unit_price_usd=0),
        make_line(
            iec="A", text="PAN QTY 5 USD 2", quantity=0, unit_price_usd="2.000001"
        ),
        make_line(
            iec="A", text="PAN QTY 5 CNY 2", quantity="5.0000001", unit_price_usd=9
        ),
        make_line(iec="A", text="PAN 2.5 PER PC", quantity=3, unit_price_usd=9),
    ]
    expected = [
        (1, "quantity", "A", -5, 5, -10),
        (1, "unit_price", "A", 0, 2, -2),
        (2, "unit_price", "A", 2.000001, 2, 1e-6),
    ]
    check("declared_vs_described", lines, expected)


def test_find_missing_lookup_codes(check):
    lines = [
        *(
            make_line(code="33330001", iec="A", text=text, value=5)
            for text in ("WOK", "JAR", None, None)
        ),
        make_line(code="11111199", value=20),
        make_line(code="9", value=21),
        *(make_line(code=code, value=999) for code in ("11111111", "3333", None)),
    ]
    expected = [
        ("9", "none", 1, 0, 21, None, None, 1),
        ("11111199", "prefix", 1, 0, 20, None, None, 2),
        ("33330001", "none", 4, 1, 20, "Boards", "JAR", 3),
    ]
    check("lookup_gaps", lines, expected)
