"""Writing report sections as .xlsx workbooks, one per group, on the executors.

A sheet holds at most ``MAX_SHEET_ROWS`` data rows; longer sections continue on
sheets named with ' 2', ' 3' and so on.  Each sheet part is rendered by its own
task from at most that many rows, and written to the shared folder; one small
task per workbook then streams its parts into the zip container.  Rows are rendered
as they arrive, so no task holds a sheet in memory.

Cells are inline strings or numbers; in sheets marked for highlighting, the
cells of columns named '*_A' and '*_B' are filled light yellow.  Part files must
be on a file system the Python workers can open (a local or mounted folder).
"""

from __future__ import annotations

import os
import shutil
import zipfile
from itertools import groupby
from operator import itemgetter
from typing import Iterator, Sequence
from xml.sax.saxutils import escape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tallyspark.operators.ordering import ordinal_within_group
from tallyspark.session import written

MAX_SHEET_ROWS = 1_048_575
MAX_SHEET_NAME = 31
_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _column_letter(i: int) -> str:
    out = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        out = chr(65 + r) + out
    return out


def _cell(ref: str, value, style: str) -> str:
    if value is None or (isinstance(value, float) and pd.isna(value)):
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}"{style} t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return f'<c r="{ref}"{style}><v>{value}</v></c>'
    text = escape(str(value))
    return f'<c r="{ref}"{style} t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def render_rows(columns: Sequence[str], rows: Iterator[tuple], highlight: bool) -> Iterator[str]:
    """XML <row> elements: the header as row 1, then one row per data tuple."""
    letters = [_column_letter(i) for i in range(len(columns))]
    marked = [highlight and (c.endswith("_A") or c.endswith("_B")) for c in columns]
    yield '<row r="1">' + "".join(_cell(f"{l}1", c, "") for l, c in zip(letters, columns)) + "</row>"
    for n, values in enumerate(rows, start=2):
        cells = "".join(
            _cell(f"{l}{n}", v, ' s="1"' if m else "") for l, v, m in zip(letters, values, marked)
        )
        yield f'<row r="{n}">{cells}</row>'


def sheet_name(base: str, chunk: int) -> str:
    name = base if chunk == 0 else f"{base} {chunk + 1}"
    return name[:MAX_SHEET_NAME]


def _part_writer(staging: str, columns: list[str], titles: dict[str, str], highlight: set[str]):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        # Rows come sheet by sheet and in order, so each is written as it arrives.
        for (group, section, chunk), sheet in groupby(rows, key=itemgetter(0, 1, 2)):
            folder = os.path.join(_local(staging), str(group))
            os.makedirs(folder, exist_ok=True)
            path = os.path.join(folder, f"{section}-{chunk}.xml")
            with open(path + ".part", "w", encoding="utf-8") as fh:
                for n, line in enumerate(render_rows(columns, (row[3:] for row in sheet), section in highlight)):
                    fh.write(line)
            os.replace(path + ".part", path)
            yield pa.RecordBatch.from_pydict({
                "group": pa.array([group], pa.string()), "section": [section], "chunk": [chunk],
                "sheet": [sheet_name(titles[section], chunk)], "rows": [n], "part": [path],
            })

    return write


def _assembler(out_dir: str, columns: list[str], order: list[str], titles: dict[str, str],
               highlight: set[str]):
    def assemble(pdf: pd.DataFrame) -> pd.DataFrame:
        group = pdf["group"].iloc[0]
        pdf = pdf.assign(__o=pdf["section"].map({s: i for i, s in enumerate(order)}))
        pdf = pdf.sort_values(["__o", "chunk"])
        target = os.path.join(_local(out_dir), f"{group}.xlsx")
        os.makedirs(os.path.dirname(target), exist_ok=True)
        sheets = list(pdf.itertuples(index=False))
        with zipfile.ZipFile(target + ".part", "w", zipfile.ZIP_DEFLATED) as z:
            z.writestr("[Content_Types].xml", _content_types(len(sheets)))
            z.writestr("_rels/.rels", _ROOT_RELS)
            z.writestr("xl/workbook.xml", _workbook([s.sheet for s in sheets]))
            z.writestr("xl/_rels/workbook.xml.rels", _workbook_rels(len(sheets)))
            z.writestr("xl/styles.xml", _STYLES)
            for i, s in enumerate(sheets, start=1):
                with z.open(f"xl/worksheets/sheet{i}.xml", "w") as out:
                    out.write(f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{_MAIN}"><sheetData>'.encode())
                    if isinstance(s.part, str) and s.part:
                        with open(s.part, "rb") as part:
                            shutil.copyfileobj(part, out, 1 << 20)
                    else:
                        out.write("".join(render_rows(columns, iter(()), s.section in highlight)).encode())
                    out.write(b"</sheetData></worksheet>")
        os.replace(target + ".part", target)
        return pd.DataFrame({"workbook": [f"{group}.xlsx"] * len(sheets),
                             "sheet": [s.sheet for s in sheets],
                             "rows": [int(s.rows) for s in sheets]})

    return assemble


def write_workbooks(rows: DataFrame, group_col: str, section_col: str, order_cols: list[str],
                    columns: list[str], titles: dict[str, str], out_dir: str, staging: str,
                    highlight: Sequence[str] = ()) -> DataFrame:
    """Write one workbook per value of ``group_col``; return (workbook, sheet, rows).

    ``titles`` maps each section to its sheet title, in sheet order; every
    section gets a sheet in every workbook, empty sections a header-only sheet.
    Rows are numbered within (group, section) by ``order_cols`` without putting a
    section in one task, then cut into sheet-sized chunks.
    """
    order = list(titles)
    highlight = set(highlight)
    keyed = rows.select(
        F.col(group_col).alias("__group"), F.col(section_col).alias("__section"),
        *[F.col(c) for c in columns],
        F.struct(*[F.col(c) for c in order_cols], F.monotonically_increasing_id()).alias("__ord"),
        F.struct(F.col(group_col), F.col(section_col)).alias("__gs"),
    )
    numbered = ordinal_within_group(keyed, "__gs", "__ord", out="__pos").withColumn(
        "__chunk", ((F.col("__pos") - 1) / MAX_SHEET_ROWS).cast("long"))
    part_schema = "group string, section string, chunk long, sheet string, rows long, part string"
    # Moments are written as the session's local time.
    values = [F.col(c).cast("timestamp_ntz").alias(c) if isinstance(rows.schema[c].dataType, TimestampType) else F.col(c)
              for c in columns]
    sheet = [F.col("__group").cast("string").alias("__group"), "__section", "__chunk"]
    sorted_rows = numbered.repartition("__group", "__section", "__chunk").sortWithinPartitions(
        "__group", "__section", "__chunk", "__pos").select(*sheet, *values)
    parts = written(sorted_rows.mapInArrow(_part_writer(staging, columns, titles, highlight), part_schema), "workbook-parts")
    groups = parts.select("group").distinct()
    every = groups.withColumn("section", F.explode(F.array(*[F.lit(s) for s in order])))
    empty = every.join(parts.select("group", "section"), ["group", "section"], "left_anti").select(
        "group", "section", F.lit(0).cast("long").alias("chunk"),
        F.substring(F.col("section"), 1, 0).alias("sheet"), F.lit(0).cast("long").alias("rows"),
        F.lit(None).cast("string").alias("part"))
    title = F.create_map(*[x for s in order for x in (F.lit(s), F.lit(titles[s][:MAX_SHEET_NAME]))])
    empty = empty.withColumn("sheet", title[F.col("section")])
    plan = parts.unionByName(empty)
    return plan.groupBy("group").applyInPandas(
        _assembler(out_dir, columns, order, titles, highlight),
        "workbook string, sheet string, rows long")


def _content_types(n: int) -> str:
    sheets = "".join(
        f'<Override PartName="/xl/worksheets/sheet{i}.xml" '
        'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
        for i in range(1, n + 1))
    return (
        '<?xml version="1.0" encoding="UTF-8"?>'
        '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        '<Override PartName="/xl/workbook.xml" '
        'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
        '<Override PartName="/xl/styles.xml" '
        'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>'
        f"{sheets}</Types>")


_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>')

# Light yellow fill (FFFF99) as cell style 1.
_STYLES = (
    f'<?xml version="1.0" encoding="UTF-8"?><styleSheet xmlns="{_MAIN}">'
    '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills count="3"><fill><patternFill patternType="none"/></fill>'
    '<fill><patternFill patternType="gray125"/></fill>'
    '<fill><patternFill patternType="solid"><fgColor rgb="FFFFFF99"/><bgColor rgb="FFFFFF99"/>'
    '</patternFill></fill></fills>'
    '<borders count="1"><border/></borders>'
    '<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>'
    '<cellXfs count="2"><xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0"/>'
    '<xf numFmtId="0" fontId="0" fillId="2" borderId="0" xfId="0" applyFill="1"/></cellXfs>'
    '</styleSheet>')


def _workbook(names: list[str]) -> str:
    sheets = "".join(
        f'<sheet name="{escape(n, {chr(34): "&quot;"})}" sheetId="{i}" r:id="rId{i}"/>'
        for i, n in enumerate(names, start=1))
    return (f'<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="{_MAIN}" xmlns:r="{_RELS}">'
            f"<sheets>{sheets}</sheets></workbook>")


def _workbook_rels(n: int) -> str:
    rels = "".join(
        f'<Relationship Id="rId{i}" '
        'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
        f'Target="worksheets/sheet{i}.xml"/>' for i in range(1, n + 1))
    styles = (f'<Relationship Id="rId{n + 1}" '
              'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/styles" '
              'Target="styles.xml"/>')
    return ('<?xml version="1.0" encoding="UTF-8"?>'
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f"{rels}{styles}</Relationships>")
