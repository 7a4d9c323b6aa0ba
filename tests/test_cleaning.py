from datetime import date

import pytest

from quayside.operators import cleaning
from quayside.operators.quality import find_rejected_cells
from quayside.schema import SHEET_COLUMNS
from tests.helpers import at, make_line, make_raw_df, rows


def create_df_with_headers(spark, *headers):
    return spark.range(1).selectExpr(*["'N/A'"] * len(headers)).toDF(*headers)


def test_normalize_headers_strips_and_uppercases_but_keeps_punctuation(spark):
    sheet_df = create_df_with_headers(
        spark, " hs code\xa0", "Unit  Price", "Total Value (INR)", "Sl. No.", "line_id"
    )
    assert cleaning.normalize_headers(sheet_df).columns == [
        "HS_CODE",
        "UNIT__PRICE",
        "TOTAL_VALUE_(INR)",
        "SL._NO.",
        "line_id",
    ]


def test_duplicate_header_error_names_both_headers(spark):
    with pytest.raises(cleaning.DuplicateHeaderError, match="'Hs Code' and 'HS_CODE'"):
        cleaning.normalize_headers(create_df_with_headers(spark, "Hs Code", "HS_CODE"))


def test_renames_hs_only_when_hs_code_is_missing(spark):
    assert cleaning.alias_hs_code(create_df_with_headers(spark, "HS")).columns == [
        "HS_CODE"
    ]
    assert cleaning.alias_hs_code(
        create_df_with_headers(spark, "HS", "HS_CODE")
    ).columns == ["HS", "HS_CODE"]


def test_adds_missing_columns_with_warning(spark, caplog):
    assert set(
        cleaning.ensure_columns(
            create_df_with_headers(spark, *SHEET_COLUMNS[1:])
        ).columns
    ) == set(SHEET_COLUMNS)
    assert "PORT_CODE" in caplog.text


def test_snapshot_nulls_missing_markers_in_extra_columns_but_not_ingestion_metadata(
    spark,
):
    snapshot = (
        cleaning.raw_snapshot(
            create_df_with_headers(spark, "source_file", "Date", "Sl. `No.`")
        )
        .first()
        .asDict()
    )
    assert snapshot == {
        "source_file": "N/A",
        "SL._`NO.`": None,
        **dict.fromkeys(SHEET_COLUMNS),
    }


@pytest.mark.parametrize(
    ("kind", "moment", "expected"),
    [
        ("timestamp_ntz", at("2021-03-04 05:06:07.890"), at("2021-03-04 05:06:07")),
        ("date", date(2021, 3, 4), at("2021-03-04")),
    ],
)
def test_parses_non_string_input_columns(spark, kind, moment, expected):
    sheet_df = spark.createDataFrame(
        [(moment, 73239990.0, 5800000001, 12345678.25, float("nan"))],
        f"Date {kind}, HS double, IEC bigint, `Total Value INR` double, Quantity double",
    )
    assert rows(
        cleaning.typed_shipments(sheet_df),
        "DATE",
        "HS_CODE",
        "IEC",
        "TOTAL_VALUE_INR",
        "QUANTITY",
    ) == [(expected, "73239990", "5800000001", 12345678.25, None)]


def test_every_line_is_parsed_or_quarantined_unchanged(spark):
    raw_df = make_raw_df(
        spark,
        [
            make_line(),
            make_line(),
            make_line(date="N/A", value="nil", remarks="NULL"),
            make_line(date=" "),
            make_line(value=" "),
        ],
    )
    assert rows(cleaning.typed_shipments(raw_df), "line_id") == [(1,), (2,), (5,)]
    assert rows(
        cleaning.get_undated_shipments(raw_df), "line_id", "DATE", "REMARKS"
    ) == [(3, "N/A", "NULL"), (4, " ", None)]
    assert rows(find_rejected_cells(raw_df).drop("source_file")) == [
        (3, "DATE", "N/A", "missing", True),
        (3, "TOTAL_VALUE_INR", "nil", "invalid", True),
        (4, "DATE", " ", "invalid", True),
        (5, "TOTAL_VALUE_INR", " ", "invalid", False),
    ]
