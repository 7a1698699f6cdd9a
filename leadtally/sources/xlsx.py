"""Read the cell values of an .xlsx file as strings. Runs inside Spark tasks, one file at a time."""

import math
import posixpath
import re
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

# Exceptions that reading a truncated, encrypted or malformed file can raise.
READ_ERRORS = (
    BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    OSError,
    RuntimeError,
    LookupError,
    ValueError,
    ArithmeticError,
)

MAX_COLUMNS = 16_384
MAX_ROWS = 1_048_576

_SHARED_STRINGS = "xl/sharedStrings.xml"
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


class NumericText(str):
    """The string value of a cell that is stored as a number."""


class Workbook:
    """An open .xlsx archive. ``sheets`` maps each sheet name, in tab order, to the path of its XML part."""

    def __init__(self, archive: ZipFile) -> None:
        self._archive = archive
        root = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        self._namespace = root.tag.removesuffix("workbook")
        self._column_numbers: dict[str, int] = {}

        rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
        part_paths = {
            rel.get("Id"): posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            )[1:]
            for rel in rels
        }
        self.sheets = {}
        for sheet in root.iter(f"{self._namespace}sheet"):
            attributes = {
                name.rpartition("}")[2]: value for name, value in sheet.attrib.items()
            }
            self.sheets[attributes["name"]] = part_paths[attributes["id"]]

        string_items = (
            self._elements(_SHARED_STRINGS, "si")
            if _SHARED_STRINGS in archive.namelist()
            else ()
        )
        self._strings = [self._rich_text(item) for item in string_items]

    def rows(self, sheet_name: str) -> Iterator[tuple[int, list[str | None]]]:
        """Yield the row number and cell values, from column A, of each non-empty row. Empty cells are ``None``."""
        row_no = 0
        for row in self._elements(self.sheets[sheet_name], "row"):
            row_no = int(row.get("r", row_no + 1))
            if not 0 < row_no <= MAX_ROWS:
                raise ValueError(f"no sheet has a row {row_no}")
            values_by_column, column_no = {}, 0
            for cell in row:
                letters = cell.get("r", "").rstrip("0123456789")
                column_no = self._column_number(letters) if letters else column_no + 1
                if text := self._cell_text(cell):
                    values_by_column[column_no] = text
            if values_by_column:
                yield row_no, list(
                    map(values_by_column.get, range(1, max(values_by_column) + 1))
                )

    def _elements(
        self, part_path: str, local_name: str
    ) -> Iterator[ElementTree.Element]:
        tag = self._namespace + local_name
        with self._archive.open(part_path) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag == tag:
                    yield element
                    element.clear()

    def _cell_text(self, cell: ElementTree.Element) -> str | None:
        raw = cell.findtext(f"{self._namespace}v")
        if not raw:
            inline_string = cell.find(f"{self._namespace}is")
            return None if inline_string is None else self._rich_text(inline_string)
        cell_type = cell.get("t", "n")
        if cell_type == "s":
            return self._strings[int(raw)]
        return (
            NumericText(raw if raw.isdigit() else _normalize_number(raw))
            if cell_type == "n"
            else raw
        )

    def _rich_text(self, item: ElementTree.Element) -> str:
        """Concatenate rich text runs, skipping phonetic guides, and unescape characters that XML cannot represent."""
        runs = [item, *item.findall(f"{self._namespace}r")]
        text = "".join([run.findtext(f"{self._namespace}t", "") for run in runs])
        return (
            _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
            if "_x" in text
            else text
        )

    def _column_number(self, letters: str) -> int:
        if letters not in self._column_numbers:
            number = sum(
                (ord(letter) - ord("A") + 1) * 26**power
                for power, letter in enumerate(reversed(letters))
            )
            if not 0 < number <= MAX_COLUMNS:
                raise ValueError(f"no sheet has a column {letters}")
            self._column_numbers[letters] = number
        return self._column_numbers[letters]


def _normalize_number(raw: str) -> str:
    """Format integers as plain digits, so a phone number stored as ``9.9958E+12`` or ``123.0`` still matches."""
    number = Decimal(raw)
    is_integer = math.isfinite(number) and number == number.to_integral_value()
    return str(int(number)) if is_integer else raw
