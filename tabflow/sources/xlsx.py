"""Stream cell text from an .xlsx file, row by row. Runs on executors; Spark has no .xlsx reader."""

import lzma
import posixpath
import re
import struct
import zipfile
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from decimal import Decimal
from functools import cached_property, reduce
from typing import BinaryIO, NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions that zip and XML parsing can raise for a corrupt or non-.xlsx file.
DECODE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Limits of the .xlsx format.
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384
MAX_STRINGS = 2**31 - 1
MAX_EXPONENT = 324

_MERGED_RANGE_PATTERN = re.compile(
    rb"""<(?:\w+:)?mergeCell\s+ref=["']([A-Z]+)(\d+):([A-Z]+)(\d+)["']"""
)
_ESCAPED_CHARACTER_PATTERN = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")


class MergedRange(NamedTuple):
    top: int
    left: int
    bottom: int
    right: int


class Workbook:
    """An open workbook. ``tabs`` lists each tab's name and archive member, in tab order."""

    def __init__(self, file: BinaryIO):
        self._archive = zipfile.ZipFile(file)
        self.sizes = Counter(
            {info.filename: info.file_size for info in self._archive.infolist()}
        )
        workbook_member = dict(self._links("").values())["officeDocument"]
        relationships = self._links(workbook_member)
        self.tabs = [
            (tab.attrib["name"], relationships[_get_local_attributes(tab)["id"]][1])
            for tab in self._elements(workbook_member, "sheet")
        ]
        self.string_table = dict(relationships.values()).get("sharedStrings")
        self._columns: dict[str, int] = {}

    def strings(self) -> Iterator[str]:
        """Iterate over the shared strings in index order."""
        return map(
            _extract_text,
            self._elements(self.string_table, "si") if self.string_table else (),
        )

    def rows(self, member: str, look_up: bool = True) -> Iterator[tuple[int, list]]:
        """Yield the index and cells of each non-blank row, without trailing blank cells.

        If ``look_up`` is false, shared strings are returned as indices into the string table.
        """
        strings = self._strings if look_up else range(MAX_STRINGS)
        pending_ranges, active_ranges = (
            sorted(self._merged_ranges(member), reverse=True),
            [],
        )
        row_idx = -1
        for row in self._elements(member, "row"):
            previous_idx, row_idx = row_idx, int(row.get("r", row_idx + 2)) - 1
            if not previous_idx < row_idx < MAX_ROWS:
                raise ValueError(f"row {row_idx + 1} is out of order or out of range")
            values = self._values(row, strings)

            while pending_ranges and pending_ranges[-1].top <= row_idx:
                active_ranges.append(pending_ranges.pop())
            active_ranges = [
                merged for merged in active_ranges if merged.bottom >= row_idx
            ]
            for merged in active_ranges:
                for col_idx in range(
                    merged.left + (merged.top == row_idx), merged.right + 1
                ):
                    values.pop(col_idx, None)
            if values:
                yield row_idx, [
                    values.get(col_idx) for col_idx in range(max(values) + 1)
                ]

    @cached_property
    def _strings(self) -> list[str]:
        return list(self.strings())

    def _values(
        self, row: Element, strings: Sequence[str | int]
    ) -> dict[int, str | int]:
        namespace = row.tag.removesuffix("row")
        value_tag = f"{namespace}v"
        values = {}
        col_idx = -1
        for cell in row.findall(f"{namespace}c"):
            letters = cell.get("r", "").rstrip("0123456789")
            if letters and letters not in self._columns:
                self._columns[letters] = _parse_column_index(letters)
            col_idx = self._columns[letters] if letters else col_idx + 1

            cell_type = cell.get("t", "n")
            raw_value = cell.findtext(value_tag)
            if cell_type == "inlineStr":
                value = "".join(map(_extract_text, cell.findall(f"{namespace}is")))
            elif not raw_value or cell_type == "e":
                continue
            elif cell_type == "n":
                value = _normalise_decimal(raw_value)
            elif cell_type == "s":
                value = strings[int(raw_value) if int(raw_value) >= 0 else MAX_STRINGS]
            elif cell_type == "b":
                value = "TRUE" if raw_value == "1" else "FALSE"
            else:
                value = _unescape(raw_value)
            if value != "":
                values[col_idx] = value
        return values

    def _elements(self, member: str, name: str) -> Iterator[Element]:
        """Yield the elements named ``name`` in any namespace, freeing each after use."""
        tag_suffix = f"}}{name}"
        builder = ElementTree.TreeBuilder()
        document = builder.start("", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._archive.open(member) as stream:
            for _, element in ElementTree.iterparse(stream, parser=parser):
                if element.tag.endswith(tag_suffix) or element.tag == name:
                    yield element
                    element.clear()
                    document[0].clear()

    def _links(self, member: str) -> dict[str, tuple[str, str]]:
        """Map each relationship ID of ``member`` to its type and target archive member."""
        folder, name = posixpath.split(member)
        relationships = {}
        for rel in self._elements(
            posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
        ):
            target = posixpath.normpath(posixpath.join(folder, rel.attrib["Target"]))
            relationships[rel.attrib["Id"]] = (
                posixpath.basename(rel.attrib["Type"]),
                target.lstrip("/"),
            )
        return relationships

    def _merged_ranges(self, member: str) -> set[MergedRange]:
        """Find merged ranges. They follow the cell data, so a fast byte scan avoids buffering the sheet."""
        ranges, window = set(), b""
        with self._archive.open(member) as stream:
            while chunk := stream.read(1 << 20):
                window = window[-200:] + chunk
                if b"mergeCell" in window:
                    for left, top, right, bottom in _MERGED_RANGE_PATTERN.findall(
                        window
                    ):
                        left, right = _parse_column_index(
                            left.decode()
                        ), _parse_column_index(right.decode())
                        ranges.add(
                            MergedRange(int(top) - 1, left, int(bottom) - 1, right)
                        )
        return ranges


def _get_local_attributes(element: Element) -> dict[str, str]:
    return {name.rpartition("}")[2]: value for name, value in element.attrib.items()}


def _parse_column_index(letters: str) -> int:
    number = reduce(
        lambda acc, letter: acc * 26 + ord(letter) - ord("A") + 1, letters, 0
    )
    if not 0 < number <= MAX_COLUMNS:
        raise ValueError(f"column {letters} is out of range")
    return number - 1


def _extract_text(item: Element) -> str:
    """Return the plain text or concatenated rich-text runs, excluding phonetic hints."""
    namespace = item.tag[: item.tag.find("}") + 1]
    runs = (item, *item.findall(f"{namespace}r"))
    return _unescape("".join(run.findtext(f"{namespace}t", "") for run in runs))


def _unescape(text: str) -> str:
    """Decode escapes such as ``_x000D_``, used for characters that XML cannot represent."""
    return _ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _normalise_decimal(raw_value: str) -> str:
    """Normalise a number to plain notation, e.g. ``2015.0`` to ``2015`` and ``1E2`` to ``100``."""
    if raw_value.isdigit():
        return raw_value.lstrip("0") or "0"
    number = Decimal(raw_value)
    if not number:
        return "0"
    if abs(number.adjusted()) > MAX_EXPONENT:
        raise ValueError(f"number {raw_value} is out of range")
    formatted = f"{number:f}"
    return formatted.rstrip("0").rstrip(".") if "." in formatted else formatted
