"""Build minimal .xlsx files for tests."""

from collections.abc import Mapping, Sequence
from io import BytesIO
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

NAMESPACES = (
    'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)


def make_workbook(sheets: Mapping[str, Sequence[Sequence[object]] | str]) -> bytes:
    """Build a workbook from a mapping of sheet names to lists of rows or raw row XML.

    Text is stored as shared strings and numbers as numeric cells. Parts are deliberately numbered in reverse tab order.
    """
    shared_strings: list[str] = []

    def render_cell(value: object, cell_ref: str) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'
        shared_strings.append(value)
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(cells: Sequence[object], row_no: int) -> str:
        cells_xml = "".join(
            render_cell(value, f"{chr(ord('A') + i)}{row_no}")
            for i, value in enumerate(cells)
        )
        return f'<row r="{row_no}">{cells_xml}</row>'

    parts = {
        name: f"sheet{len(sheets) - position}" for position, name in enumerate(sheets)
    }
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="{part}"/>' for name, part in parts.items()
    )
    rels_xml = "".join(
        f'<Relationship Id="{part}" Target="worksheets/{part}.xml"/>'
        for part in parts.values()
    )
    buffer = BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        archive.writestr(
            "xl/workbook.xml",
            f"<workbook {NAMESPACES}><sheets>{sheets_xml}</sheets></workbook>",
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        for name, rows in sheets.items():
            data = (
                rows
                if isinstance(rows, str)
                else "".join(render_row(cells, i) for i, cells in enumerate(rows, 1))
            )
            worksheet_xml = (
                f"<worksheet {NAMESPACES}><sheetData>{data}</sheetData></worksheet>"
            )
            archive.writestr(f"xl/worksheets/{parts[name]}.xml", worksheet_xml)
        strings_xml = "".join(
            f'<si><t xml:space="preserve">{escape(text)}</t></si>'
            for text in shared_strings
        )
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {NAMESPACES}>{strings_xml}</sst>"
        )
    return buffer.getvalue()
