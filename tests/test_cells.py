import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from quayside.functions.cells import (
    MISSING_MARKERS,
    WHITESPACE_CHARS,
    parse_amount,
    parse_date,
    strip,
    tidy_code,
    tidy_label,
    unless_missing,
)
from tests.helpers import at, evaluate

AMOUNT_CASES = {
    "12": "12",
    "\xa0 12\t\n": "12",
    "+.5": "0.5",
    "5.": "5",
    "-1.250E+03": "-1250",
    "1e003": "1000",
    "0.0000005": "0.000001",
    "-0.0000005": "-0.000001",
    "0.00000049": "0",
    "999999999999999999.999999": "999999999999999999.999999",
    "0" * 60 + "7": "7",
    "0e99": "0",
    "1e-99999999999": "0",
}
INVALID_AMOUNTS = [
    "1,200",
    "inf",
    "NaN",
    "1e18",
    "-1e18",
    "1e99999999999",
    "1.2.3",
    ".",
    "-",
    "1e",
    "１２",
    "1 2",
    "12d",
    " ",
]

DATE_CASES = {
    "2021-03-04": "2021-03-04",
    "\xa02021-03-04\n": "2021-03-04",
    "2021-03-04T05:06:07": "2021-03-04 05:06:07",
    # This time falls in a daylight saving gap in the session time zone.
    "2021-03-14 02:30:00": "2021-03-14 02:30:00",
    "03/04/2021": "2021-03-04",
    " 2/29/2020\t": "2020-02-29",
    "1900-01-01": "1900-01-01",
    "12/31/9999": "9999-12-31",
}
INVALID_DATES = [
    *(
        "2021-02-30",
        "2/29/1900",
        "1899-12-31",
        "31/12/2021",
        "0/1/2021",
        "003/4/2021",
        "3/4/21",
        "2021-3-4",
        "2021",
    ),
    *(
        "2021-03-04 24:00:00",
        "2021-03-04 10:00:60",
        "2021-03-04 10:00",
        "2021-03-04T10:00:00Z",
        "２０２１-03-04",
        "today",
    ),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_valid_amounts_and_nulls_invalid_ones(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    assert evaluate(spark, parse_amount, list(AMOUNT_CASES)) == list(
        map(Decimal, AMOUNT_CASES.values())
    )
    assert set(
        evaluate(spark, parse_amount, [*INVALID_AMOUNTS, *MISSING_MARKERS, None])
    ) == {None}


def test_random_amounts_match_decimal_reference(spark):
    def reference_parse_amount(cell):
        if not re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cell.strip()
        ):
            return None
        amount = Decimal(cell.strip())
        return (
            amount.quantize(Decimal("1e-6"), ROUND_HALF_UP)
            if amount.copy_abs() < 10**18
            else None
        )

    rng = random.Random(1)
    cells = [
        "".join(rng.choices("0001259..+--eE \xa0", k=rng.randrange(1, 10)))
        for _ in range(20_000)
    ]
    assert evaluate(spark, parse_amount, cells) == list(
        map(reference_parse_amount, cells)
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_valid_dates_and_nulls_invalid_ones(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    assert evaluate(spark, parse_date, list(DATE_CASES)) == list(
        map(at, DATE_CASES.values())
    )
    assert set(
        evaluate(spark, parse_date, [*INVALID_DATES, *MISSING_MARKERS, None])
    ) == {None}


def test_custom_date_formats_take_precedence(spark):
    cells = ["03/04/2021", "5-Jan-2020", "12/31/2021", "2021-03-04", "1/1/1800"]
    actual = evaluate(
        spark, lambda cell: parse_date(cell, ["d/M/yyyy", "d-MMM-yyyy"]), cells
    )
    assert actual == [
        at("2021-04-03"),
        at("2020-01-05"),
        at("2021-12-31"),
        at("2021-03-04"),
        None,
    ]


def test_tidy_code_strips_whitespace_and_one_decimal_zero_suffix(spark):
    def reference_tidy_code(cell):
        code = cell.strip().removesuffix(".0")
        return None if cell in MISSING_MARKERS or code in ("", "nan") else code

    rng = random.Random(2)
    fragments = ["007", "8215", ".0", ".", "0", " ", "\n", "\xa0", "nan", "NA", "x"]
    cells = ["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(5000)]
    assert evaluate(spark, tidy_code, cells) == list(map(reference_tidy_code, cells))


def test_missing_markers_require_exact_match(spark):
    non_markers = [" N/A", "N/A ", "na", "Null", "NAN", " ", "N/A\n"]
    assert evaluate(spark, unless_missing, non_markers) == non_markers
    assert set(evaluate(spark, unless_missing, MISSING_MARKERS)) == {None}


def test_strip_and_regex_use_same_whitespace_characters(spark):
    characters = list(map(chr, range(0x3100)))
    regex_matches = evaluate(spark, lambda cell: cell.rlike(r"(?U)\s"), characters)
    assert (
        "".join(
            character
            for character, is_match in zip(characters, regex_matches)
            if is_match
        )
        == WHITESPACE_CHARS
    )
    assert evaluate(spark, strip, [f"{WHITESPACE_CHARS}a b{WHITESPACE_CHARS}"]) == [
        "a b"
    ]


def test_tidy_label_strips_uppercases_and_nulls_blanks(spark):
    assert evaluate(spark, tidy_label, [" pcs\xa0", "\t", None]) == ["PCS", None, None]
