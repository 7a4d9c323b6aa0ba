"""Decode ``.xlsx`` bytes into rows of strings, the only step that Spark has no built-in function for.

This module runs on executors and imports nothing else from the package, so it can be pickled by value.
XML elements are matched by local name because namespaces differ between producers.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timedelta
from itertools import islice
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse

import pyarrow as pa

# Large sheets are emitted in parts of this many rows. Output batches are flushed at the same threshold.
ROWS_PER_PART = 5000

# IDs of the built-in date and time number formats, including the East Asian ones.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile("_x(00[0-9A-Fa-f]{2})_")
_LAST_ROW, _LAST_COLUMN = 2**31 - 1, 16_384

# Exceptions that the standard library raises for a corrupt archive or XML part.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
    ParseError,
    LookupError,
    ValueError,
)

_CELLS = pa.list_(pa.string())
_DECODED_FIELDS = (
    pa.field("part", pa.int32()),
    pa.field("problem", pa.string()),
    pa.field("headers", _CELLS),
    pa.field("rows", pa.list_(pa.struct([("row_no", pa.int32()), ("cells", _CELLS)]))),
)


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the paths that ``part`` references, keyed by relationship ID and by the last segment of the type URI."""
    folder, name = posixpath.split(part)
    paths = {}
    for rel in fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
            "/"
        )
        paths[rel.attrib["Id"]] = paths[rel.attrib["Type"].rpartition("/")[2]] = path
    return paths


def _text(string: Element) -> str:
    """Extract plain or rich text as a single string, excluding phonetic hints."""
    runs = (
        child if child.tag.rpartition("}")[2] == "r" else [child] for child in string
    )
    text = "".join(
        node.text or ""
        for run in runs
        for node in run
        if node.tag.rpartition("}")[2] == "t"
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _find_date_styles(styles: Element) -> set[str]:
    """Return the indices of the cell styles that use a date or time format."""
    is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        symbols = _FORMAT_LITERALS.sub("", custom_format.attrib["formatCode"])
        is_date[int(custom_format.attrib["numFmtId"])] = bool(
            re.search("[dmyhs]", symbols, re.IGNORECASE)
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date.get(format_id)
    }


def _format_date_serial(stored: str, from_1904: bool) -> str:
    """Format an Excel date serial as a timestamp, rounded to the second. Invalid serials are returned unchanged."""
    try:
        days = float(stored)
        # Excel's 1900 date system includes the nonexistent date 29 February 1900.
        epoch = (
            datetime(1904, 1, 1)
            if from_1904
            else datetime(1899, 12, 31 if days < 60 else 30)
        )
        return (epoch + timedelta(seconds=(days * 86_400 + 0.5) // 1)).isoformat(" ")
    except (ValueError, OverflowError):
        return stored


def _parse_column_index(address: str) -> int:
    index = 0
    for letter in address.rstrip("0123456789"):
        index = 26 * index + int(letter, 36) - 9
    if not 0 < index <= _LAST_COLUMN:
        raise ValueError(f"no such cell: {address}")
    return index - 1


def _iter_elements(archive: zipfile.ZipFile, part: str, name: str) -> Iterator[Element]:
    """Lazily parse and yield the elements with the given local name, clearing each one after use."""
    for _, node in iterparse(archive.open(part)):
        if node.tag.rpartition("}")[2] == name:
            yield node
            node.clear()


def _make_shared_string_lookup(
    archive: zipfile.ZipFile, part: str | None
) -> Callable[[int], str]:
    cache = []
    pending = map(_text, _iter_elements(archive, part, "si") if part else ())

    def get_shared_string(index: int) -> str:
        if index >= len(cache):
            cache.extend(islice(pending, index + 1 - len(cache)))
        return cache[index]

    return get_shared_string


def read_first_sheet(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """Lazily yield the row number and cells of each non-empty row in the first sheet. Error cells are None."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    workbook = fromstring(archive.read(workbook_path))
    part_paths = _read_relationships(archive, workbook_path)
    from_1904 = any(
        node.get("date1904") in ("1", "true")
        for node in workbook.iterfind("{*}workbookPr")
    )
    sheet_attrs = {
        name.rpartition("}")[2]: value
        for name, value in workbook.findall("{*}sheets/{*}sheet")[0].items()
    }
    get_shared_string = _make_shared_string_lookup(
        archive, part_paths.get("sharedStrings")
    )
    date_styles = (
        _find_date_styles(fromstring(archive.read(part_paths["styles"])))
        if "styles" in part_paths
        else set()
    )

    def parse_cell(cell: Element, namespace: str) -> str | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(namespace + "v")
        if cell_type == "inlineStr":
            return "".join(map(_text, cell.iterfind(namespace + "is")))
        if not raw_value:
            return ""
        match cell_type:
            case "n" if cell.get("s", "0") in date_styles:
                return _format_date_serial(raw_value, from_1904)
            case "s":
                return get_shared_string(int(raw_value))
            case "d":
                return re.sub(r"(\.[0-9]+)?Z?\Z", "", raw_value).replace("T", " ")
            case "b":
                return "FALSE" if raw_value == "0" else "TRUE"
            case "e":
                return None
        return raw_value

    row_no = 0
    for node in _iter_elements(archive, part_paths[sheet_attrs["id"]], "row"):
        row_no, namespace, column, cells = (
            int(node.get("r", row_no + 1)),
            node.tag.removesuffix("row"),
            -1,
            {},
        )
        if not 0 < row_no <= _LAST_ROW:
            raise ValueError(f"no such row: {row_no}")
        for cell in node.findall(namespace + "c"):
            column = (
                _parse_column_index(cell.attrib["r"])
                if "r" in cell.attrib
                else column + 1
            )
            if (text := parse_cell(cell, namespace)) != "":
                cells[column] = text
        if cells:
            yield row_no, [cells.get(column) for column in range(max(cells) + 1)]


def _iter_workbook_parts(content: bytes, rows_per_part: int) -> Iterator[dict]:
    """Yield a workbook's rows in numbered parts. Part 0 comes last, as it reports any ``problem`` in the sheet."""
    try:
        rows = read_first_sheet(content)
        row_no, headers = next(rows, (None, None))
        first_part = (
            {"headers": headers, "rows": list(islice(rows, rows_per_part))}
            if row_no == 1
            else {}
        )
        part = 0
        while first_part and (chunk := list(islice(rows, rows_per_part))):
            part += 1
            yield {"part": part, "headers": headers, "rows": chunk}
    except _DAMAGE as error:
        first_part = {"problem": f"not a readable workbook: {error}"}
    yield {"part": 0, **first_part}


def decode_batches(
    batches: Iterable[pa.RecordBatch], rows_per_part: int = ROWS_PER_PART
) -> Iterator[pa.RecordBatch]:
    """Decode each delivery's ``content`` into headers and rows, or an error message in ``problem``.

    If ``rows_per_part`` is 0, only the headers are read.
    """
    for batch in batches:
        metadata = batch.drop_columns("content")
        schema = pa.schema([*metadata.schema, *_DECODED_FIELDS])
        parts = []
        buffered_rows = 0
        for file_metadata, content in zip(metadata.to_pylist(), batch["content"]):
            for part in _iter_workbook_parts(content.as_py() or b"", rows_per_part):
                parts.append(file_metadata | part)
                buffered_rows += len(part.get("rows", ()))
                if buffered_rows >= ROWS_PER_PART:
                    yield pa.RecordBatch.from_pylist(parts, schema)
                    parts, buffered_rows = [], 0
        if parts:
            yield pa.RecordBatch.from_pylist(parts, schema)
