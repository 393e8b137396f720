"""Read cell values from an xlsx workbook. Runs on executors and depends only on the standard library."""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions raised while unzipping or parsing a truncated, encrypted or corrupt file.
WORKBOOK_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    ValueError,
    RuntimeError,
)

Cell = str | float


def cell_text(cell: Cell | None) -> str | None:
    """Format numbers in plain decimal notation, with no decimal part for integers. Return other values unchanged."""
    if not isinstance(cell, float):
        return cell
    return str(int(cell)) if cell.is_integer() else format(Decimal(repr(cell)), "f")


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


class Workbook:
    """Reads sheets from the raw bytes of an xlsx workbook."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_root = ElementTree.fromstring(self._archive.read("xl/workbook.xml"))
        relationships = ElementTree.fromstring(
            self._archive.read("xl/_rels/workbook.xml.rels")
        )
        self._namespace = workbook_root.tag.removesuffix("workbook")
        part_paths = {
            rel.attrib["Id"]: posixpath.normpath(
                posixpath.join("xl", rel.attrib["Target"])
            ).lstrip("/")
            for rel in relationships
        }
        self._sheet_parts = {
            sheet.attrib["name"]: part_paths[rel_id]
            for sheet in workbook_root.iter(self._namespace + "sheet")
            for attribute, rel_id in sheet.attrib.items()
            if attribute.endswith("}id")
        }
        self._shared_text = [
            self._rich_text(item)
            for rel in relationships
            if rel.attrib["Type"].endswith("/sharedStrings")
            for item in self._elements(part_paths[rel.attrib["Id"]], "si")
        ]

    @property
    def sheet_names(self) -> list[str]:
        """The sheet names in tab order."""
        return list(self._sheet_parts)

    def rows(self, sheet_name: str) -> Iterator[dict[int, Cell]]:
        """Yield each row that has a value, as a mapping from column number to value."""
        for row in self._elements(self._sheet_parts[sheet_name], "row"):
            values, column = {}, 0
            for cell in row.findall(self._namespace + "c"):
                address = cell.get("r")
                column = _column_number(address) if address else column + 1
                value = self._value(cell)
                if value is not None:
                    values[column] = value
            if values:
                yield values

    def _elements(self, part_path: str, tag_name: str) -> Iterator[Element]:
        tag = self._namespace + tag_name
        with self._archive.open(part_path) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag == tag:
                    yield element
                    element.clear()

    def _rich_text(self, item: Element) -> str:
        runs = [item, *item.findall(self._namespace + "r")]
        return "".join(run.findtext(self._namespace + "t", "") for run in runs)

    def _value(self, cell: Element) -> Cell | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            item = cell.find(self._namespace + "is")
            return None if item is None else self._rich_text(item)
        raw_value = cell.findtext(self._namespace + "v")
        if cell_type == "n":
            return float(raw_value) if raw_value else None
        if cell_type == "s":
            return self._shared_text[int(raw_value)] if raw_value else None
        if cell_type == "b":
            return "TRUE" if raw_value == "1" else "FALSE"
        return raw_value
