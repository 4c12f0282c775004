"""A builder for small .xlsx files and a naive reference reader."""

import io
import re
import zipfile
from collections.abc import Mapping, Sequence
from xml.etree.ElementTree import fromstring
from xml.sax.saxutils import escape, quoteattr

import numpy as np

from tests.support.sheets import Row

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def build_sheet_xml(sheet: Sequence[Row]) -> str:
    """Serialize rows as sheet XML with inline strings and no explicit cell references."""

    def build_cell_xml(cell: str | None) -> str:
        return (
            "<c/>"
            if cell is None
            else f'<c t="inlineStr"><is><t>{escape(cell)}</t></is></c>'
        )

    body = "".join(f"<row>{''.join(map(build_cell_xml, row))}</row>" for row in sheet)
    return f"<sheetData>{body}</sheetData>"


def workbook(
    tabs: Mapping[str, str | Sequence[Row]], shared_strings: str = ""
) -> bytes:
    """Build a workbook from rows or raw XML per tab, numbering sheet files in reverse tab order."""

    def build_relationships_xml(*targets: tuple[str, str]) -> str:
        entries = (
            f'<Relationship Id="rId{i}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(entries)}</Relationships>"

    members = [f"worksheets/sheet{len(tabs) - i}.xml" for i in range(len(tabs))]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(tab)} r:id="rId{i}"/>' for i, tab in enumerate(tabs)
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "_rels/.rels",
            build_relationships_xml(("officeDocument", "/xl/workbook.xml")),
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        )
        targets = [
            *(("worksheet", member) for member in members),
            ("sharedStrings", "strings.xml"),
        ]
        archive.writestr(
            "xl/_rels/workbook.xml.rels", build_relationships_xml(*targets)
        )
        archive.writestr(
            "xl/strings.xml", f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>'
        )
        for member, sheet in zip(members, tabs.values()):
            body = sheet if isinstance(sheet, str) else build_sheet_xml(sheet)
            archive.writestr(
                f"xl/{member}",
                f'<worksheet xmlns="{SPREADSHEET_NS}">{body}</worksheet>',
            )
    return buffer.getvalue()


def read_reference_workbook(content: bytes | None) -> dict[str, list[Row]] | None:
    """Read each tab of a sample workbook as a padded matrix. Return ``None`` for non-ZIP input."""
    if not content or not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(member: str, tag: str) -> list:
        if f"xl/{member}" not in archive.namelist():
            return []
        return fromstring(archive.read(f"xl/{member}")).findall(f".//{{*}}{tag}")

    shared_strings = [
        "".join(item.itertext()) for item in find_elements("sharedStrings.xml", "si")
    ]
    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.get("Id"): rel.get("Target").removeprefix("/xl/") for rel in relationships
    }
    tabs = {}
    for tab in find_elements("workbook.xml", "sheet"):
        member, cells = targets[tab.get(f"{{{RELATIONSHIPS_NS}}}id")], {}
        for cell in find_elements(member, "c"):
            cell_type = cell.get("t")
            value = cell.findtext("{*}v")
            if cell_type == "s":
                value = shared_strings[int(value)]
            elif cell_type == "inlineStr":
                value = "".join(cell.itertext())
            elif cell_type is None and value:
                value = np.format_float_positional(float(value), trim="-")
            if value and cell_type != "e":
                cells[_parse_cell_address(cell.get("r"))] = value
        for merged in find_elements(member, "mergeCell"):
            (top, left), (bottom, right) = map(
                _parse_cell_address, merged.get("ref").split(":")
            )
            covered = {
                (r, c) for r in range(top, bottom + 1) for c in range(left, right + 1)
            }
            cells = {
                pos: text
                for pos, text in cells.items()
                if pos not in covered - {(top, left)}
            }
        height, width = (
            max((pos[axis] + 1 for pos in cells), default=0) for axis in (0, 1)
        )
        tabs[tab.get("name")] = [
            [cells.get((r, c)) for c in range(width)] for r in range(height)
        ]
    return tabs


def _parse_cell_address(text: str) -> tuple[int, int]:
    letters, digits = re.fullmatch(r"([A-Z]+)(\d+)", text).groups()
    column = sum(
        (ord(letter) - 64) * 26**power for power, letter in enumerate(reversed(letters))
    )
    return int(digits) - 1, column - 1
