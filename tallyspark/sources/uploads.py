"""Uploaded spreadsheet files, held as whole binaries in a table (path, content).

Each file of the table is parsed inside one task with Python's standard ``csv``,
``zipfile`` and XML modules; Spark spreads the files over tasks.  Only the distinct column
names come to the driver, to fix the output columns.  A CSV file too large for that stays
in its store and is read in ranges (``scan_large_csv``).

CSV: the delimiter (',', ';' or tab) is sniffed per file from its header line; a
byte-order mark is dropped; quoted fields may hold delimiters, quotes and line
breaks; empty cells, 'NA' and 'N/A' are null.  A repeated header name gets '.1',
'.2' and so on.  ``row_no`` counts records as a spreadsheet numbers rows: the
header is row 1, the first data record row 2.

Workbooks (.xlsx and .xlsm): sheets are listed from the workbook part in their own
order; cells may be inline strings, shared strings or numbers, and empty cells may be
absent.  A sheet that breaks off gives no rows at all; like a workbook that does not
open, it is reported with the reason and leaves all others as they are.
"""

from __future__ import annotations

import csv
import io
from itertools import islice
from typing import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.text import strip_ws
from tallyspark.sources.workbook_reader import UNREADABLE, Workbook

NULL_TOKENS = ("", "NA", "N/A")
# Texts that stand for a missing value in sheets of any shape.
MISSING = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
           "NULL", "NaN", "None", "n/a", "nan", "null")
_ROWS_AT_ONCE = 10_000
WORKBOOK_ENDINGS = (".xlsx", ".xlsm")
csv.field_size_limit(2 ** 31 - 1)  # a file may be one long cell
_DELIMITERS = (",", ";", "\t")


def unique_names(names: Iterable[str]) -> list[str]:
    """Header names with repeats renamed 'X', 'X.1', 'X.2' in order."""
    seen: dict[str, int] = {}
    out = []
    for name in names:
        if name in seen:
            seen[name] += 1
            candidate = f"{name}.{seen[name]}"
            while candidate in seen:
                seen[name] += 1
                candidate = f"{name}.{seen[name]}"
            seen[candidate] = 0
            out.append(candidate)
        else:
            seen[name] = 0
            out.append(name)
    return out


def header_names(cells: Iterable[str]) -> list[str]:
    """The names of a header's columns; a missing one is 'Unnamed: n'."""
    return unique_names([name or f"Unnamed: {i}" for i, name in enumerate(cells)])


def _column_names(names: Sequence[str]) -> list[str]:
    """Output names for header names: case does not tell columns apart, and two are taken."""
    taken, out = {"path", "row_no"}, []
    for name in names:
        new, n, others = name, 0, {x.lower() for x in names if x != name}
        while new.lower() in taken or n and new.lower() in others:
            n += 1
            new = f"{name}.{n}"
        taken.add(new.lower())
        out.append(new)
    return out


# Columns of a sales sheet; the second Amount is told apart by its number.
SALES_HEADER = ["Type", "POS", "Number", "Date", "TaxID", "Amount", "Amount.1", "Comment"]


def sniff_delimiter(header_line: str) -> str:
    """The most frequent of ',', ';' and tab in the header line (',' on a tie)."""
    counts = [(header_line.count(d), -i, d) for i, d in enumerate(_DELIMITERS)]
    return max(counts)[2]


def _decode(content: bytes) -> str:
    return content.decode("utf-8-sig", errors="replace")


def csv_records(content: bytes) -> tuple[list[str], Iterator[tuple[int, list[str]]]]:
    """(header names, iterator of (row_no, cells)) of one CSV file."""
    text = _decode(content)
    first = text.split("\n", 1)[0].rstrip("\r")
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=sniff_delimiter(first))
    header = header_names(next(reader, []))

    def rows():
        row_no = 1
        for cells in reader:
            if not cells or (len(cells) == 1 and cells[0] == ""):
                continue
            row_no += 1
            yield row_no, cells

    return header, rows()


def _cell(value):
    if value is None:
        return None
    return None if value in NULL_TOKENS else value


def _csv_headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            header = csv_records(bytes(content))[0]
            if header:
                yield pd.DataFrame({"path": [path] * len(header), "place": range(len(header)), "name": header})


def csv_columns(files: DataFrame) -> list[str]:
    """Column names of all CSV files, in the order of the first file (by path) that has each."""
    headers = files.select("path", "content").mapInPandas(_csv_headers, "path string, place int, name string")
    first = headers.groupBy("name").agg(F.min(F.struct("path", "place")).alias("first"))
    return [r["name"] for r in first.orderBy("first").collect()]  # a row for each column


def _csv_batches(names: list[str]):
    columns = ["path", "row_no", *(f"c{i}" for i in range(len(names)))]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path, content in _each_file(batches):
            header, rows = csv_records(content)
            place = {name: i for i, name in enumerate(header)}
            places = [place.get(name, len(header)) for name in names]
            records = ([path, row_no, *(_cell(cells[i]) if i < min(len(cells), len(header)) else None for i in places)]
                       for row_no, cells in rows)
            while some := list(islice(records, _ROWS_AT_ONCE)):
                yield pd.DataFrame(some, columns=columns)

    return parse


def _schema(names: list[str], extra: str = "") -> str:
    cols = ", ".join(f"`{n}` string" for n in names)
    return f"path string, {extra}row_no long" + (f", {cols}" if cols else "")


def scan_csv(files: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Data records of every '.csv' file: path, row_no and one text column per header name.

    Columns are ``names`` or, by default, those of all files; cells are matched by
    header name, and absent ones are null.  A name that is taken, if only in other case, gets
    a number: 'path' becomes 'path.1'.
    """
    csv_files = files.filter(F.lower(F.col("path")).endswith(".csv")).select("path", "content")
    names = names if names is not None else csv_columns(csv_files)
    cells = "".join(f", c{i} string" for i in range(len(names)))
    rows = csv_files.mapInPandas(_csv_batches(names), f"path string, row_no long{cells}")
    return rows.toDF("path", "row_no", *_column_names(names))


def scan_large_csv(spark: SparkSession, path: str) -> DataFrame:
    """The records of one large CSV file in a store, read by many tasks, as ``scan_csv`` gives them.

    Each task reads a range of lines.  A line starts a record where the quotes before it
    are even in number; they are summed by range, so no task needs the file before its own.
    Fields with a quote inside must be quoted themselves.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
    head = lines.where("block = 0").orderBy("line").select("value").first()
    first = head[0].lstrip("\ufeff").rstrip("\r") if head else ""
    delimiter = sniff_delimiter(first)
    quotes = F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))
    lines = lines.withColumn("quotes", quotes.cast("long"))

    def before(df: DataFrame, count: str) -> DataFrame:
        """``count`` summed over all lines up to each one, by blocks and then within them."""
        blocks = df.groupBy("block").agg(F.sum(count).alias("sum"))
        earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # a row for each range of the file
        blocks = blocks.select("block", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("earlier"))
        within = Window.partitionBy("block").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
        return df.join(F.broadcast(blocks), "block").withColumn(f"{count}_so_far", F.sum(count).over(within) + F.col("earlier")).drop("earlier")

    lines = before(lines, "quotes")
    starts = (F.col("quotes_so_far") - F.col("quotes")) % 2 == 0
    blank = starts & F.col("value").isin("", "\r", "\ufeff")
    lines = before(lines.where(~blank).withColumn("start", starts.cast("long")), "start")
    records = lines.groupBy(F.col("start_so_far").alias("row_no")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("block", "line", "value"))), lambda x: x["value"]), "\n").alias("record"))

    header_record = records.where("row_no = 1").first()
    names = header_names(next(csv.reader([header_record["record"].lstrip("\ufeff").rstrip("\r")], delimiter=delimiter))) if header_record else []

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = (next(csv.reader(io.StringIO(record, newline=""), delimiter=delimiter)) for record in batch["record"])
            rows = [[_cell(row[i]) if i < len(row) else None for i in range(len(names))] for row in cells]
            out = pd.DataFrame(rows, columns=[f"c{i}" for i in range(len(names))], index=batch.index)
            out.insert(0, "row_no", batch["row_no"])
            yield out

    cells = "".join(f", c{i} string" for i in range(len(names)))
    rows = records.where("row_no > 1").mapInPandas(parse, f"row_no long{cells}")
    return rows.select(F.lit(path).alias("path"), "*").toDF("path", "row_no", *_column_names(names))


def decimal_comma_number(c) -> F.Column:
    """A number written with ',' as decimal mark and no thousands marks, else null."""
    t = strip_ws(c)
    return F.when(t.rlike(r"^-?[0-9]+(,[0-9]+)?$"), F.translate(t, ",", ".")).cast("double")


# Workbooks -------------------------------------------------------------------


def workbook_sheets(content: bytes):
    """(position, sheet name, rows iterator) for each sheet of a workbook; a row is (number, cells)."""
    book = Workbook(content)
    for position, (name, part) in enumerate(book.sheets, start=1):
        yield position, name, ((number, [cells.get(i) for i in range(max(cells, default=-1) + 1)]) for number, cells in book.rows(part))


def _workbooks(files: DataFrame) -> DataFrame:
    path = F.lower(F.col("path"))
    return files.filter(path.endswith(WORKBOOK_ENDINGS[0]) | path.endswith(WORKBOOK_ENDINGS[1])).select(
        "path", "content")


def _each_file(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            yield path, bytes(content)


def _sheet_catalogue(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            try:
                out += [(path, position, name, None)
                        for position, (name, _) in enumerate(Workbook(bytes(content)).sheets, start=1)]
            except UNREADABLE as err:
                out.append((path, None, None, f"{type(err).__name__}: {err}"))
        yield pd.DataFrame(out, columns=["path", "position", "sheet", "reason"]).astype({"position": "Int32"})


def sheet_catalogue(files: DataFrame) -> DataFrame:
    """(path, position, sheet, reason) for every workbook; unreadable ones have a reason."""
    return _workbooks(files).mapInPandas(
        _sheet_catalogue, "path string, position int, sheet string, reason string")


def _read_through(book: Workbook, part: str) -> dict[int, str | None]:
    """The first row of a sheet that can be read to its end; raises if it can't."""
    first = {}
    for number, cells in book.rows(part):
        if number == 1:
            first = cells
    return first


def _workbook_batches(names: list[str]):
    columns = ["path", "sheet", "reason", "row_no", *names]

    def frame(path, sheet, reason, records) -> pd.DataFrame:
        return pd.DataFrame([[path, sheet, reason, *r] for r in records], columns=columns).astype(
            {"row_no": "Int64"})

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nothing = [[None] * (len(names) + 1)]
        for path, content in _each_file(batches):
            try:
                book = Workbook(content)
                sheets = book.sheets
            except UNREADABLE as err:
                yield frame(path, None, f"{type(err).__name__}: {err}", nothing)
                continue
            for sheet, part in sheets:
                try:
                    first = _read_through(book, part)
                except UNREADABLE as err:
                    yield frame(path, sheet, f"{type(err).__name__}: {err}", nothing)
                    continue
                if unique_names([first.get(i) or "" for i in range(max(first, default=-1) + 1)]) == names:
                    rows = ([number, *(_cell(cells.get(i)) for i in range(len(names)))]
                            for number, cells in book.rows(part) if number > 1)
                    while records := list(islice(rows, _ROWS_AT_ONCE)):
                        yield frame(path, sheet, None, records)

    return parse


def read_workbooks(files: DataFrame, names: list[str] = SALES_HEADER) -> DataFrame:
    """``scan_workbooks`` with a ``reason`` column, null in data rows.

    Every workbook that does not open, and every sheet that cannot be read to its end,
    whatever it holds, adds one row with the reason; ``sheet`` is null for a workbook.
    """
    return _workbooks(files).mapInPandas(
        _workbook_batches(names), _schema(names, "sheet string, reason string, "))


def scan_workbooks(files: DataFrame, names: list[str] = SALES_HEADER) -> DataFrame:
    """Data rows of every sheet of every workbook whose header is ``names``.

    Columns: path, sheet, row_no (the sheet's own row number) and one text column
    per header name.  Sheets of another shape (a notes sheet) are skipped.
    """
    return read_workbooks(files, names).where("reason IS NULL").drop("reason")


def _sheet_cells(sheets: Sequence[str] | None):
    columns = ["path", "sheet", "row_no", "column_name", "value"]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path, content in _each_file(batches):
            try:
                book = Workbook(content)
                chosen = [x for x in book.sheets if sheets is None or x[0] in sheets]
            except UNREADABLE:
                continue
            for sheet, part in chosen:
                try:
                    first = _read_through(book, part)
                except UNREADABLE:
                    continue
                header = unique_names([first.get(i) or f"Unnamed: {i}" for i in range(max(first, default=-1) + 1)])
                cells = ((path, sheet, number, header[i] if i < len(header) else f"Unnamed: {i}", value)
                         for number, row in book.rows(part) if number > 1
                         for i, value in row.items() if value is not None and value not in MISSING)
                while some := list(islice(cells, _ROWS_AT_ONCE)):
                    yield pd.DataFrame(some, columns=columns)

    return parse


def read_sheets(files: DataFrame, sheets: Sequence[str] | None = None) -> DataFrame:
    """Filled cells of workbook sheets of any shape, each under its sheet's own header.

    ``sheets`` chooses sheets by name (all by default).  Row 1 is the header; a repeated
    name gets '.1' and so on, a missing one is 'Unnamed: n', with columns counted from 0.
    Columns: path, sheet, row_no, column_name and value, as text.  Workbooks that do not
    open and sheets that break off give no rows.
    """
    return _workbooks(files).mapInPandas(
        _sheet_cells(sheets), "path string, sheet string, row_no long, column_name string, value string")


def sheet_table(files: DataFrame, sheet: str) -> DataFrame:
    """The rows of the sheets named ``sheet`` as a table with a text column per header name."""
    cells = read_sheets(files, [sheet])
    return cells.groupBy("path", "row_no").pivot("column_name").agg(F.first("value"))
