"""Build minimal .xlsx archives for tests."""

import io
import zipfile
from dataclasses import dataclass
from xml.sax.saxutils import escape, quoteattr

# These XML namespaces are test placeholders, so readers must match on local names.
_MAIN = "urn:test:spreadsheet"
_LINKS = "urn:test/relationships"

# Number formats for the cell styles in every generated workbook, in style index order.
NUMBER_FORMATS = ("General", 14, 22, r"dd\-mmm\-yyyy", '0.00 "days"', "[Red]0.00", 4)


@dataclass(frozen=True)
class RawXmlCell:
    """A cell defined by its raw XML attributes and content."""

    attributes: str
    content: str = ""


def make_formatted_cell(number, number_format):
    return RawXmlCell(f's="{NUMBER_FORMATS.index(number_format)}"', f"<v>{number}</v>")


def _get_column_letters(col_index):
    return (_get_column_letters(col_index // 26 - 1) if col_index >= 26 else "") + chr(
        ord("A") + col_index % 26
    )


def _build_relationships_xml(*targets):
    relationships = (
        f'<Relationship Id="rId{rel_id}" Type="{_LINKS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in enumerate(targets, start=1)
    )
    return f'<Relationships xmlns="{_LINKS}">{"".join(relationships)}</Relationships>'


def _build_styles_xml():
    format_ids = [
        fmt if isinstance(fmt, int) else 164 + index
        for index, fmt in enumerate(NUMBER_FORMATS)
    ]
    custom_formats = "".join(
        f'<numFmt numFmtId="{format_id}" formatCode={quoteattr(fmt)}/>'
        for format_id, fmt in zip(format_ids, NUMBER_FORMATS)
        if isinstance(fmt, str)
    )
    cell_styles = "".join(f'<xf numFmtId="{format_id}"/>' for format_id in format_ids)
    return f'<styleSheet xmlns="{_MAIN}"><numFmts>{custom_formats}</numFmts><cellXfs>{cell_styles}</cellXfs></styleSheet>'


def workbook(rows, from_1904=False, addresses=True, replace=None):
    """Return the bytes of an .xlsx archive with ``rows`` in its first tab, which is stored as ``sheet2.xml``.

    ``rows`` is a list, or a dict keyed by row number. Strings are written as shared strings and None cells are
    omitted. ``replace`` maps archive part names to replacement content, or to None to drop the part.
    """
    shared_strings = []

    def build_cell_xml(address, value):
        if isinstance(value, str):
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value)}</t></si>'
            )
            value = RawXmlCell('t="s"', f"<v>{len(shared_strings) - 1}</v>")
        elif not isinstance(value, RawXmlCell):
            value = RawXmlCell("", f"<v>{value}</v>")
        return (
            f"<c {format_address_attr(address)} {value.attributes}>{value.content}</c>"
        )

    def format_address_attr(address):
        return f'r="{address}"' if addresses else ""

    def build_sheet_xml(numbered_rows):
        rows_xml = "".join(
            f"<row {format_address_attr(row_number)}>"
            + "".join(
                build_cell_xml(f"{_get_column_letters(col_index)}{row_number}", value)
                for col_index, value in enumerate(cells)
                if value is not None
            )
            + "</row>"
            for row_number, cells in numbered_rows
        )
        return (
            f'<worksheet xmlns="{_MAIN}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )

    parts = {
        "_rels/.rels": _build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}"><workbookPr date1904="{int(from_1904)}"/><sheets>'
            '<sheet name="Imports" sheetId="7" r:id="rId2"/><sheet name="Cover" sheetId="1" r:id="rId1"/>'
            "</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/styles.xml": _build_styles_xml(),
        "xl/worksheets/sheet1.xml": build_sheet_xml(
            [(1, ["Date"]), (2, ["1999-01-01"])]
        ),
        "xl/worksheets/sheet2.xml": build_sheet_xml(
            rows.items() if isinstance(rows, dict) else enumerate(rows, start=1)
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN}">{"".join(shared_strings)}</sst>',
        **(replace or {}),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for part_name, part_content in parts.items():
            if part_content is not None:
                archive.writestr(part_name, part_content)
    return buffer.getvalue()
