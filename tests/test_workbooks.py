import io
import random
import zipfile
from datetime import datetime, timedelta
from pathlib import Path
from xml.dom.minidom import parseString

from quayside.functions.cells import MISSING_MARKERS
from quayside.queries import inputs
from quayside.schema import SHEET_COLUMNS
from quayside.sources import xlsx
from quayside.sources.workbooks import audit_workbooks, parse_workbooks, read_workbooks
from tests.helpers import assert_same_rows, at, rows, table
from tests.workbook_builder import RawXmlCell, make_formatted_cell, workbook


def create_workbook_files_df(spark, contents):
    records = [
        (file_id, "a.xlsx", at("2024-01-01"), content)
        for file_id, content in enumerate(contents)
    ]
    return table(spark, "workbook_files", records)


def read_first_sheet_as_dict(content):
    return dict(xlsx.read_first_sheet(content))


def test_decodes_all_cell_types():
    expected_by_cell = {
        " a & <b>\n": " a & <b>\n",
        "one_x000D_two _x005F_x000D_": "one\rtwo _x000D_",
        RawXmlCell(
            't="inlineStr"',
            "<is><r><t>ri</t></r><r><rPr><b/></rPr><t>ch</t></r><rPh><t>hint</t></rPh></is>",
        ): "rich",
        73239990: "73239990",
        RawXmlCell("", "<v>1.2500E+3</v>"): "1.2500E+3",
        RawXmlCell("", "<f>A1*2</f><v>84</v>"): "84",
        RawXmlCell('t="str"', "<f>A1</f><v>text</v>"): "text",
        RawXmlCell('t="e"', "<v>#DIV/0!</v>"): None,
        RawXmlCell("", "<f>A1*3</f>"): None,
        RawXmlCell('t="b"', "<v>1</v>"): "TRUE",
        RawXmlCell('t="d"', "<v>2021-03-04T05:06:07.000Z</v>"): "2021-03-04 05:06:07",
        make_formatted_cell(44259, 14): "2021-03-04 00:00:00",
        make_formatted_cell(44259.4999999, 22): "2021-03-04 12:00:00",
        make_formatted_cell(44259.9999999, r"dd\-mmm\-yyyy"): "2021-03-05 00:00:00",
        make_formatted_cell(59, 14): "1900-02-28 00:00:00",
        make_formatted_cell(61, 14): "1900-03-01 00:00:00",
        make_formatted_cell("1e300", 14): "1e300",
        make_formatted_cell(3, '0.00 "days"'): "3",
        make_formatted_cell(4, "[Red]0.00"): "4",
        make_formatted_cell(5, 4): "5",
    }
    assert read_first_sheet_as_dict(workbook([list(expected_by_cell)])) == {
        1: list(expected_by_cell.values())
    }


def test_supports_1904_date_system():
    assert read_first_sheet_as_dict(
        workbook([[make_formatted_cell(42797, 14)]], from_1904=True)
    ) == {1: ["2021-03-04 00:00:00"]}


def test_sparse_rows_and_cells_preserve_positions():
    sheet = {1: ["a"], 3: [RawXmlCell('s="1"')], 9: [None] * 27 + ["far"]}
    assert read_first_sheet_as_dict(workbook(sheet)) == {1: ["a"], 9: sheet[9]}
    assert read_first_sheet_as_dict(workbook([["a", "b"], ["c"]], addresses=False)) == {
        1: ["a", "b"],
        2: ["c"],
    }


def test_invalid_files_are_quarantined_and_yield_no_lines(spark):
    # The corrupt archives below are synthetic test data.
    valid_sheet = [["Date", None, "hs"], ["N/A", "under no header", 8215]]
    contents = [
        workbook(valid_sheet),
        workbook(valid_sheet[:1]),
        workbook([["Date", " date"], ["1", "2"]]),
        b"",
        workbook(valid_sheet)[:300],
        workbook({2: ["no header row"]}),
        workbook(
            valid_sheet,
            replace={
                "xl/worksheets/sheet2.xml": '<worksheet><row r="1"><c><v>1</v></c></row><row'
            },
        ),
        workbook(valid_sheet, replace={"xl/sharedStrings.xml": None}),
    ]
    parsed = parse_workbooks(create_workbook_files_df(spark, contents))
    assert [row[1] for row in rows(parsed.files, "file_id", "status")] == [
        "ok",
        "ok",
        "clash",
    ] + ["unreadable"] * 5
    assert rows(parsed.lines, "file_id", "row_no", "DATE", "HS_CODE") == [
        (0, 2, None, "8215")
    ]
    assert [
        bool(reason)
        for (reason,) in rows(parsed.quarantine()["rejected_files"], "reason")
    ] == [True] * 6


def test_corrupt_data_row_rejects_whole_file_but_passes_header_audit(spark):
    # The last cell is synthetic test data with an out-of-range shared string index.
    sheets = [
        [["Date"], *[[1]] * n_valid_rows, [RawXmlCell('t="s"', "<v>99</v>")]]
        for n_valid_rows in (0, 2 * xlsx.ROWS_PER_PART + 1)
    ]
    files_df = create_workbook_files_df(spark, map(workbook, sheets))
    parsed = parse_workbooks(files_df)
    assert (rows(parsed.files, "status"), parsed.lines.count()) == (
        [("unreadable",)] * 2,
        0,
    )
    assert rows(audit_workbooks(files_df), "status") == [("ok",)] * 2


def test_header_audit_matches_full_parse_and_writes_no_scratch_data(spark, medium_dir):
    files_df = inputs.table(spark, medium_dir, "workbook_files")
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    expected = rows(parse_workbooks(files_df).files)
    paths_before = set(scratch_dir.iterdir())
    assert rows(audit_workbooks(files_df)) == expected
    assert set(scratch_dir.iterdir()) == paths_before


def test_corrupt_archives_do_not_fail_job(spark):
    # Generate synthetic corrupt archives by overwriting one random byte in each.
    rng = random.Random(12)
    valid_content = workbook([["Date"], [make_formatted_cell(44259, 14)]])
    corrupt_contents = []
    for _ in range(3000):
        offset = rng.randrange(len(valid_content))
        corrupt_contents.append(
            valid_content[:offset] + rng.randbytes(1) + valid_content[offset + 1 :]
        )
    assert parse_workbooks(
        create_workbook_files_df(spark, corrupt_contents)
    ).files.count() == len(corrupt_contents)


def test_lines_round_trip_through_workbook_folder(spark, medium_dir, tmp_path):
    lines = rows(inputs.load_raw_lines(spark, medium_dir), *SHEET_COLUMNS)[
        : xlsx.ROWS_PER_PART + 100
    ]
    (tmp_path / "long.xlsx").write_bytes(workbook([SHEET_COLUMNS, *lines[50:]]))
    (tmp_path / "mirrored.xlsx").write_bytes(
        workbook([row[::-1] for row in (SHEET_COLUMNS, *lines[:50])])
    )
    assert_same_rows(
        rows(read_workbooks(spark, str(tmp_path)), *SHEET_COLUMNS),
        [
            [None if cell in MISSING_MARKERS else cell for cell in line]
            for line in lines
        ],
    )


def read_workbook_lines_with_dom(content):
    """Parse a workbook's lines with a DOM-based reference implementation that shares no code with the decoder."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return []
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return (
            parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    format_ids = [
        style.getAttribute("numFmtId")
        for style in find_elements("xl/styles.xml", "cellXfs")[0].childNodes
    ]
    epoch_offset_days = 1462 * (
        find_elements("xl/workbook.xml", "workbookPr")[0].getAttribute("date1904")
        == "1"
    )
    sheet = {}
    for cell in find_elements(
        "xl/"
        + targets[find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")],
        "c",
    ):
        cell_type = cell.getAttribute("t")
        value = get_text(cell, "v") or get_text(cell, "t")
        if (
            value
            and not cell_type
            and format_ids[int(cell.getAttribute("s") or 0)] != "0"
        ):
            value = str(
                datetime(1899, 12, 30)
                + timedelta(
                    days=epoch_offset_days, seconds=round(float(value) * 86_400)
                )
            )
        if value:
            value = (
                shared_strings[int(value)]
                if cell_type == "s"
                else "" if cell_type == "e" else value
            )
            sheet.setdefault(int(cell.parentNode.getAttribute("r")), {})[
                cell.getAttribute("r")[0]
            ] = value
    headers = {column: header.strip() for column, header in sheet.pop(1).items()}
    name_by_column = {
        column: header.upper().replace(" ", "_")
        for column, header in headers.items()
        if header
    }
    column_by_name = {name: column for column, name in name_by_column.items()}
    if len(column_by_name) < len(name_by_column):
        return []
    column_by_name.setdefault("HS_CODE", column_by_name.get("HS"))
    values_by_row = {
        row_no: [cells.get(column_by_name.get(name)) for name in SHEET_COLUMNS]
        for row_no, cells in sheet.items()
    }
    return [
        (
            row_no,
            *(
                None if cell in MISSING_MARKERS else cell
                for cell in values_by_row[row_no]
            ),
        )
        for row_no in values_by_row
    ]


def test_sample_workbooks_match_dom_reference_parser(spark, medium_dir):
    files_df = inputs.table(spark, medium_dir, "workbook_files")
    contents = rows(files_df, "file_id", "content")
    assert_same_rows(
        rows(parse_workbooks(files_df).lines.drop("extra_cells")),
        [
            (file_id, *line)
            for file_id, content in contents
            for line in read_workbook_lines_with_dom(content)
        ],
    )
