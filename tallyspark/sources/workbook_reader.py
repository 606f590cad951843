"""Reading the sheets of one workbook (.xlsx, .xlsm), row by row, with Python's standard modules.

Cells come as text: numbers as plain decimals, truth values as True or False, and cells
with a date format as ISO days with the time unless it is midnight.  A sheet is read as
a stream, so its size does not matter.
"""

from __future__ import annotations

import datetime
import io
import re
import zipfile
import zlib
from decimal import Decimal
from functools import cached_property
from typing import Iterator
from xml.etree import ElementTree

# What the standard modules raise on workbooks that are cut short, damaged or encrypted.
UNREADABLE = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, EOFError, LookupError,
              ValueError, RuntimeError, ArithmeticError)

# Numbers of the built-in formats that show a day or a time, several of them regional.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Parts of a format code that are no date letters: quoted text, escaped characters, colours and conditions.
_LITERALS = re.compile(r'"[^"]*"|\\.|_.|\*.|\[(?![hms]+\])[^\]]*\]', re.I)
# The day before serial number 1, for workbooks that count from 1900 and from 1904.
_DAY_0 = {False: datetime.datetime(1899, 12, 30), True: datetime.datetime(1904, 1, 1)}


def _name(element: ElementTree.Element) -> str:
    return element.tag.rsplit("}", 1)[-1]


def _children(element: ElementTree.Element, name: str) -> list[ElementTree.Element]:
    return [child for child in element if _name(child) == name]


def _text(element: ElementTree.Element) -> str:
    """The text of a string item, in one piece or in formatted runs, without reading aids."""
    return "".join(t.text or "" for part in (element, *_children(element, "r")) for t in _children(part, "t"))


def column_index(reference: str) -> int:
    """Position of a cell's column, counted from 0: 'C7' is 2."""
    n = 0
    for letter in re.match("[A-Z]*", reference)[0]:
        n = n * 26 + ord(letter) - 64
    return n - 1


def plain_number(text: str) -> str:
    """'34.0' as '34', '1.5E3' as '1500'."""
    if re.fullmatch(r"-?[0-9]+", text):
        return str(int(text))
    number = format(Decimal(repr(float(text))), "f")
    return number.rstrip("0").rstrip(".") if "." in number else number


def date_text(serial: float, from_1904: bool) -> str:
    """A day number as 'yyyy-MM-dd', with ' HH:mm:ss' unless it is midnight."""
    if not from_1904 and 0 < serial < 60:
        serial += 1  # workbooks count a 29 February 1900
    days, part = divmod(serial, 1)
    moment = _DAY_0[from_1904] + datetime.timedelta(days=days, milliseconds=round(part * 86_400_000))
    return moment.strftime("%Y-%m-%d") if moment.time() == datetime.time() else moment.strftime("%Y-%m-%d %H:%M:%S")


class Workbook:
    """A workbook held in memory as its file's bytes."""

    def __init__(self, content: bytes):
        self._zip = zipfile.ZipFile(io.BytesIO(content))
        self._book = ElementTree.fromstring(self._zip.read("xl/workbook.xml"))

    def _part(self, path: str) -> ElementTree.Element | None:
        return ElementTree.fromstring(self._zip.read(path)) if path in self._zip.namelist() else None

    @cached_property
    def sheets(self) -> list[tuple[str, str]]:
        """(name, path of the part) of every sheet, in the workbook's order."""
        relations = self._part("xl/_rels/workbook.xml.rels")
        target = {} if relations is None else {r.get("Id"): r.get("Target", "").lstrip("/") for r in relations}
        found = []
        for sheets in _children(self._book, "sheets"):
            for i, sheet in enumerate(_children(sheets, "sheet"), start=1):
                rid = next((value for key, value in sheet.items() if key.endswith("}id")), None)
                path = target.get(rid, f"worksheets/sheet{i}.xml")
                found.append((sheet.get("name"), path if path.startswith("xl/") else f"xl/{path}"))
        return found

    @cached_property
    def from_1904(self) -> bool:
        return any(p.get("date1904") in ("1", "true") for p in _children(self._book, "workbookPr"))

    @cached_property
    def _shared(self) -> list[str]:
        root = self._part("xl/sharedStrings.xml")
        return [] if root is None else [_text(item) for item in _children(root, "si")]

    @cached_property
    def _dated(self) -> list[bool]:
        """For each cell style, whether it shows a date."""
        root = self._part("xl/styles.xml")
        if root is None:
            return []
        own = {f.get("numFmtId"): f.get("formatCode", "") for fs in _children(root, "numFmts") for f in _children(fs, "numFmt")}

        def dated(number: str) -> bool:
            if number in own:
                return bool(re.search("[dmyhs]", _LITERALS.sub("", own[number].split(";")[0]), re.I))
            return int(number) in _DATE_FORMATS

        return [dated(x.get("numFmtId", "0")) for xs in _children(root, "cellXfs") for x in _children(xs, "xf")]

    def _value(self, cell: ElementTree.Element) -> str | None:
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            return "".join(_text(item) for item in _children(cell, "is"))
        value = next((v.text for v in _children(cell, "v")), None)
        if value is None or kind == "e":
            return None
        if kind == "s":
            return self._shared[int(value)]
        if kind == "b":
            return str(value.strip() == "1")
        if kind != "n":
            return value.replace("T00:00:00", "").replace("T", " ") if kind == "d" else value
        style = int(cell.get("s", 0))
        if style < len(self._dated) and self._dated[style]:
            return date_text(float(value), self.from_1904)
        return plain_number(value)

    def rows(self, path: str) -> Iterator[tuple[int, dict[int, str | None]]]:
        """(row number, {column: value}) of a sheet; raises where the sheet breaks off."""
        number = 0
        with self._zip.open(path) as part:
            inside = []
            for event, element in ElementTree.iterparse(part, ("start", "end")):
                if event == "start":
                    inside.append(element)
                    continue
                inside.pop()
                if _name(element) != "row":
                    continue
                number, column, cells = int(element.get("r", number + 1)), -1, {}
                for cell in _children(element, "c"):
                    column = column_index(cell.get("r")) if cell.get("r") else column + 1
                    cells[column] = self._value(cell)
                yield number, cells
                inside[-1].clear()  # the sheet's rows so far
