import random

import pytest

from quayside.functions.cells import MISSING_MARKERS
from quayside.plans.ingest import ingest_csv_files
from quayside.queries import inputs
from quayside.schema import SHEET_COLUMNS
from quayside.sources.csv_files import audit_csv_files, parse_csv_files
from quayside.sources.sheets import AUDIT_COLUMNS
from tests.helpers import assert_same_rows, at, rows, table

BOM = "\N{BYTE ORDER MARK}"


def create_csv_files_df(spark, contents):
    return table(
        spark,
        "csv_files",
        [
            (file_id, "a.csv", at("2024-01-01"), text)
            for file_id, text in enumerate(contents)
        ],
    )


def parse_csv_reference(text):
    """Parse CSV text character by character, returning each record's fields, or None if its quoting is malformed."""
    text = text.removeprefix(BOM)
    records, fields, state, is_valid, pos = [], [""], "start", True, 0

    def end_record():
        if (fields, state) != ([""], "start"):
            records.append(fields if is_valid and state != "quoted" else None)

    while pos < len(text):
        char = text[pos]
        next_char = text[pos + 1 : pos + 2]
        pos += 1
        if state == "quoted":
            if char == '"' and next_char != '"':
                state = "closed"
            else:
                fields[-1] += char
                pos += char == '"'
        elif char == "\n":
            end_record()
            fields, state, is_valid = [""], "start", True
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state == "start":
            state = "quoted"
        elif char + next_char != "\r\n":
            fields[-1] += char
            state, is_valid = "plain", is_valid and state != "closed"
    end_record()
    return records


def read_csv_files_reference(files):
    statuses, lines, malformed = [], [], []
    for file_id, text in files:
        headers, *records = parse_csv_reference(text) or [None]
        names = [header.strip().upper().replace(" ", "_") for header in headers or []]
        names = [
            "HS_CODE" if name == "HS" and "HS_CODE" not in names else name
            for name in names
        ]
        non_empty = list(filter(None, names))
        statuses.append(
            (
                file_id,
                (
                    "unreadable"
                    if not non_empty
                    else "ok" if len(set(non_empty)) == len(non_empty) else "clash"
                ),
            )
        )
        for record_no, fields in enumerate(
            records if statuses[-1][1] == "ok" else [], start=1
        ):
            if fields is None or len(fields) != len(names):
                malformed.append((file_id, record_no))
            else:
                cells = {
                    name: field
                    for name, field in zip(names, fields)
                    if field not in MISSING_MARKERS
                }
                lines.append((file_id, *map(cells.get, SHEET_COLUMNS)))
    return statuses, lines, malformed


@pytest.mark.parametrize("source", ["made up", "supplied"])
def test_matches_reference_parser(spark, medium_dir, source):
    # Generate synthetic files that are deliberately malformed.
    rng = random.Random(11)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        " ",
        "é😀",
        "NA",
        "\x85",
    ]
    headers = ["Date,HS\n", BOM + '\r\n"unit", iec \r\n', "Unit\n", ""]
    contents = [
        rng.choice(headers) + "".join(rng.choices(tokens, k=rng.randrange(25)))
        for _ in range(3000)
    ]
    files_df = (
        create_csv_files_df(spark, contents)
        if source == "made up"
        else inputs.table(spark, medium_dir, "csv_files")
    )
    statuses, lines, malformed = read_csv_files_reference(
        rows(files_df, "file_id", "content")
    )
    parsed = parse_csv_files(files_df, records_per_part=3)
    assert rows(audit_csv_files(files_df)) == rows(parsed.files)
    assert_same_rows(rows(parsed.files, "file_id", "status"), statuses)
    assert_same_rows(rows(parsed.lines.drop("extra_cells")), lines)
    assert_same_rows(rows(parsed.malformed, "file_id", "record_no"), malformed)


def test_header_audit(spark):
    full_header = ",".join(SHEET_COLUMNS)
    contents = [
        full_header.lower().replace("_", " ") + ", ,",
        full_header.replace("TOTAL_VALUE_INR", "Total Value (INR)").replace("DATE,", "")
        + ",HS,b",
        full_header.replace("HS_CODE", "HS,hs") + ",x,X,X",
        "",
        '"Date,IEC\n1,2',
    ]
    assert [
        row[1:]
        for row in rows(
            parse_csv_files(create_csv_files_df(spark, contents)).files,
            "file_id",
            *AUDIT_COLUMNS,
        )
    ] == [
        ("ok", "", "", ""),
        ("ok", "DATE,TOTAL_VALUE_INR", "B,HS,TOTAL_VALUE_(INR)", ""),
        ("clash", "", "X", "HS_CODE,X"),
        ("unreadable", None, None, None),
        ("unreadable", None, None, None),
    ]


def test_long_quoted_field_is_not_truncated(spark):
    text = 'a"\n,' * 200_000
    content = 'Goods Description\n"' + text.replace('"', '""') + '"'
    assert rows(
        parse_csv_files(create_csv_files_df(spark, [content])).lines,
        "GOODS_DESCRIPTION",
    ) == [(text,)]


def test_folder_ingest_accounts_for_every_file_and_record(spark, tmp_path):
    inbox = tmp_path / "in box"
    (inbox / "march").mkdir(parents=True)
    (inbox / "file_id=7__a b+c%.csv").write_text('IEC,Sl. No.\n007,1\n008\n"009"x,3\n')
    (inbox / "march" / "LATE.CSV").write_bytes(b"iec\ncaf\xe9\n")
    (inbox / "march" / "empty é.csv").write_text("")
    (inbox / "twice.csv").write_text("IEC,iec\n1,2\n")
    (inbox / "_partial").mkdir()
    for hidden_path in ("_late.csv", "march/.upload.csv", "_partial/copy.csv"):
        (inbox / hidden_path).write_text("IEC\n999\n")
    (inbox / "notes.txt").write_text("IEC\n999\n")
    store = ingest_csv_files(spark, str(inbox), str(tmp_path / "out"))
    lines_by_iec = {row.IEC: row for row in store.read("raw_lines").collect()}
    assert set(lines_by_iec) == {"007", "caf\N{REPLACEMENT CHARACTER}"}
    assert (lines_by_iec["007"].file_id, lines_by_iec["007"].extra_cells) == (
        7,
        {"SL._NO.": "1"},
    )
    assert rows(store.read("malformed_records"), "file_name", "record", "reason") == [
        ("a b+c%.csv", '"009"x,3', "broken quoting"),
        ("a b+c%.csv", "008", "expected 2 fields, found 1"),
    ]
    assert rows(store.read("rejected_files"), "file_name", "reason") == [
        (".upload.csv", "hidden name"),
        ("_late.csv", "hidden name"),
        ("copy.csv", "hidden name"),
        ("empty é.csv", "no header"),
        ("twice.csv", "headers named twice: IEC"),
    ]


def test_empty_folder_produces_empty_tables(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    store = ingest_csv_files(spark, str(tmp_path / "inbox"), str(tmp_path / "out"))
    assert [store.read(name).count() for name in store.tables] == [0, 0, 0]
