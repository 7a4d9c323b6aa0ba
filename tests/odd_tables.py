"""Builders for edge-case input tables. All values, including the deliberately corrupted ones, are synthetic."""

import random
from datetime import date, timedelta

import pyarrow.parquet as pq

from tests.helpers import SCHEMAS, make_arrow_table, at, make_correction, make_line
from tests.workbook_builder import workbook

# Use small pools of round values so that ties, zero sums and exact boundary values are common.
_SAMPLE_DATES = [
    f"{year}-{month_day}"
    for year in (2019, 2020, 2022, 2023)
    for month_day in ("01-01", "01-31", "03-02")
]
_VALUE_POOLS = {
    "date": [
        *_SAMPLE_DATES * 2,
        *(
            "2020-02-29T23:59:59",
            "2020-03-08 02:30:00",
            "12/31/2019",
            "\t3/4/2022\xa0",
            "2014-05-06",
        ),
        *(
            "2021-02-30",
            "1899-12-31",
            "2020-01-01 24:00:00",
            "31/12/2020",
            "pending",
            "N/A",
            " ",
            None,
        ),
    ],
    "port_code": ["P1", "P1", "P1", " p1 ", "all", "", "\xa0", None],
    "iec": [
        "A",
        "A",
        "A",
        "a",
        "007",
        "7.0",
        "7",
        " B\t",
        "Year",
        "x.y`z",
        "UNKNOWN_IEC",
        "nan.0",
        "NULL",
        None,
    ],
    "code": [
        *(
            "11111111",
            "11111111",
            "11111111",
            "11111122",
            "11111133",
            "111111",
            "1111",
            "22222222",
            "22222211.0",
        ),
        *(" 33333333 ", "1", "111", "1111111111", "11.11", "OTHERS", "nan", ".0", None),
    ],
    "text": [
        *(
            "AB12 WOK (QTY:10 PCS/USD 2.5)",
            "AB12 WOK (QTY:10 PCS/USD 2.5)",
            "ab12 wok (cny: 7)",
            "AB12  WOK (INR 90)",
        ),
        *(
            "AB12 WOKS",
            "AB-12 WOK",
            "S/S BOWL 1,200 ml",
            "maß krug 1.5L 3 SETS",
            "PEG QTY. 8 PCS",
        ),
        "厨房 RACK\xa05\xa0KG",
        *(
            "JUG 0.75 PER NOS",
            "TRAY\nUSD 99999999999999999999",
            'a "quoted", rack ',
            "  ",
            "N/A",
            None,
        ),
    ],
    "value": [
        "100",
        "100",
        "200",
        "1000",
        "1e3",
        "-100",
        "0",
        " 50. ",
        ".0000005",
        "1,200",
        "inf",
        "1e18",
        " ",
        None,
    ],
    "duty": ["10", "10", "10", "15", "20", "0", "-10", "500", "nil", "NaN", None],
    "unit_price_usd": ["2.5", "2.50", "0", "-2.5", "3", "n/a", None],
    "quantity": ["10", "10.0", "1", "20", "0", "-10", "many", None],
    "unit": ["PCS", "pieces ", "NOS", "sets", "KGS", "DOZ", " ", None],
    "total_value_usd": ["1.25", "2", "12.5", "0", "-1", None],
}

_LOOKUP = [
    (1, "11111111", "Stale", "Stale", "Stale", 1.0),
    (9, "11111111", "Woks", "Steel", None, 12.0),
    (2, "11111122", None, "Iron", "Pans", None),
    (3, "1111", "Cookware", "Steel", "Cookware", 5.0),
    (4, "222222", None, None, None, None),
    (5, "22222222", "Jugs", "ALL", "Unknown", 18.0),
    (6, " 33333333", "Padded", "Glass", "Jars", 28.0),
]
_EDITS = [
    (1, at("2022-01-01"), "11111100.0", "New first code", "Alloy", "Woks", 5.0),
    (3, at("2022-01-01"), " 22222222", "Jugs", "ALL", "Unknown", 0.0),
    (3, at("2022-01-01"), " 22222222", "Jugs", "ALL", "Unknown", 0.0),
    (2, at("2022-01-01"), "22222222", "Loses the tie", "Clay", "Jugs", 5.0),
    (7, at("2021-01-01"), "22222222", "Too old", "Clay", "Jugs", 5.0),
    (4, at("2023-01-01"), "1111", None, None, None, None),
    (5, at("2023-01-01"), "N/A", "No code", "Clay", "Jugs", 5.0),
    (6, at("2023-01-01"), None, "No code", "Clay", "Jugs", 5.0),
]
_RULES = [
    (1, None, "wok", "Last resort"),
    (2, 5, "(qty", "Counted"),
    (3, 5, "USD", "Dollars"),
    (4, 1, " rack ", "Never at the end"),
    (5, 1, "MASS", "Mugs"),
    (6, 0, " ", "Blank"),
    (7, 0, "BOWL", None),
    (8, 2, "QTY.", "Dotted"),
    (9, 0, None, "No keyword"),
]
_RATES = [
    ("USD", date(2019, 1, 31), 80.0, at("2019-01-01")),
    ("USD", date(2019, 1, 31), 80.0, at("2019-01-01")),
    ("USD", date(2020, 3, 2), 500.0, at("2020-03-01")),
    ("USD", date(2020, 3, 2), 49.0, at("2020-03-02")),
    ("USD", date(2020, 3, 2), 50.0, at("2020-03-02")),
    *(
        ("USD", date(2022, 1, 1), invalid_rate, at("2022-01-01"))
        for invalid_rate in (0.0, -1.0, float("nan"), float("inf"), None)
    ),
    ("CNY", date(2010, 1, 1), 10.0, at("2010-01-01")),
    ("usd", date(2010, 1, 1), 1.0, at("2010-01-01")),
    ("INR", date(2010, 1, 1), 2.0, at("2010-01-01")),
]


def _write(output_dir, tables):
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_edge_case_tables(output_dir):
    """Write small input tables covering every kind of dirty data, with a third of the lines duplicating one record."""
    rng = random.Random(7)

    def random_cells():
        return {name: rng.choice(pool) for name, pool in _VALUE_POOLS.items()}

    def random_timestamp():
        return str(
            at("2024-01-01")
            + timedelta(days=30 * rng.randrange(-3, 14), seconds=rng.randrange(2))
        )

    duplicate_cells = {
        "iec": "A",
        "code": "11111111",
        "text": "AB12 WOK",
        "value": 100,
        "duty": 10,
        "quantity": 10,
    }
    lines = [
        make_line(
            line_id,
            random_timestamp(),
            rng.choice(["a", "A", "b c"]),
            **(random_cells() if line_id % 3 else duplicate_cells),
        )
        for line_id in range(-500, 400_000, 499)
    ]
    lines += [
        make_line(2**62 + i, code=4000 + i, value=100 * (i % 4)) for i in range(30)
    ]
    lines.append(make_line(-(2**62), source="undated", date=None))
    corrections = []
    for correction_id, target_line in enumerate(
        rng.choices([*lines[:60], make_line(1), make_line(2)], k=150)
    ):
        corrected_at = target_line["received_at"] + timedelta(
            days=rng.choice([-30, 0, 30, 90]), seconds=rng.choice([-1, 0, 1])
        )
        kind = rng.choice(["replace", "replace", "cancel", "CANCEL"])
        corrections += [
            make_correction(
                correction_id,
                target_line["line_id"],
                str(corrected_at),
                kind,
                **random_cells(),
            )
        ] * rng.choice([1, 1, 2])
    sheet_rows = [["Date", "HS", "Total Value INR"], ["2021-03-04", "11111111", 100]]
    return _write(
        output_dir,
        {
            "shipments": lines,
            "shipment_corrections": corrections,
            "workbook_files": [
                (1, "a.xlsx", at("2022-01-01"), workbook(sheet_rows)),
                (2, "a.xlsx", at("2022-01-01"), b""),
            ],
            "csv_files": [
                (1, "a.csv", at("2022-01-01"), "Date\n2021-03-04"),
                (2, "a.csv", at("2022-01-01"), ""),
            ],
            "hsn_lookup": _LOOKUP,
            "hsn_edits": _EDITS,
            "keyword_rules": _RULES,
            "exchange_rates": _RATES,
        },
    )


def write_undated_tables(output_dir):
    """Write a single undated shipment line and leave every other table empty."""
    return _write(output_dir, {"shipments": [make_line(date="pending", value=100)]})
