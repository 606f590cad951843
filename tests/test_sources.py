"""Uploaded CSV files and workbooks, written and read back in fresh folders."""

import io
import os
import tempfile
import zipfile

import pyarrow as pa
from pyspark.sql import functions as F

from tallyspark.session import configure
from tallyspark.sources import uploads
from tallyspark.sources.workbook_writer import _part_writer, write_workbooks


def _files(spark, items):
    import datetime

    rows = [(p, datetime.datetime(2026, 1, 1), len(c), bytearray(c)) for p, c in items]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, length long, content binary")


def test_csv_delimiters_quotes_and_repeated_header(spark):
    configure(spark)
    # Made-up upload files for the test: a BOM, CRLF, ';' and tab delimiters, quoted breaks.
    comma = "﻿Type,POS,Amount,Amount,Comment\r\n1,2,\"1,5\",NA,\"dijo \"\"ok\"\"\"\r\n6,7,N/A,,\"línea\ncortada\"\r\n"
    semi = "Type;POS;Amount;Amount;Comment\n81;1;2272,58;778,09;x\n"
    tab = "Type\tPOS\tAmount\tAmount\tComment\n11\t3\t-12\t1.980,04\t\n"
    files = _files(spark, [("u/a.csv", comma.encode()), ("u/b.csv", semi.encode()),
                           ("u/c.csv", tab.encode()), ("u/d.xlsx", b"not a zip")])
    rows = {(r["path"], r["row_no"]): r for r in uploads.scan_csv(files).collect()}
    assert sorted(rows) == [("u/a.csv", 2), ("u/a.csv", 3), ("u/b.csv", 2), ("u/c.csv", 2)]
    first = rows[("u/a.csv", 2)]
    assert first["Amount"] == "1,5" and first["Amount.1"] is None and first["Comment"] == 'dijo "ok"'
    assert rows[("u/a.csv", 3)]["Comment"] == "línea\ncortada"
    values = uploads.scan_csv(files).select(
        "path", uploads.decimal_comma_number(F.col("Amount")).alias("x"),
        uploads.decimal_comma_number(F.col("`Amount.1`")).alias("y")).collect()
    got = sorted(((r["path"], r["x"], r["y"]) for r in values), key=repr)
    assert got == sorted([("u/a.csv", 1.5, None), ("u/a.csv", None, None),
                          ("u/b.csv", 2272.58, 778.09), ("u/c.csv", -12.0, None)], key=repr)


def test_columns_of_every_csv_file_are_kept(spark):
    configure(spark)
    # Made-up upload files for the test; the second has a column of its own.
    files = _files(spark, [("u/a.csv", b"X,Y\n1,2\n"), ("u/b.csv", b"Y;Z\n\xc2\xa03,5\t;4\n"), ("u/c.csv", b"")])
    rows = uploads.scan_csv(files)
    assert rows.columns == ["path", "row_no", "X", "Y", "Z"]
    assert sorted((r["path"], r["X"], r["Z"]) for r in rows.collect()) == [("u/a.csv", "1", None), ("u/b.csv", None, "4")]
    assert [r[0] for r in rows.where("Z = '4'").select(uploads.decimal_comma_number(F.col("Y"))).collect()] == [3.5]


def _xlsx(sheets):
    buf = io.BytesIO()
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(buf, "w") as z:
        entries = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>'
                          for i, (n, _) in enumerate(sheets, start=1))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>{entries}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml"/>'
                       for i in range(1, len(sheets) + 1))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        for i, (_, rows) in enumerate(sheets, start=1):
            body = ""
            for r, cells in enumerate(rows, start=1):
                cs = "".join(f'<c r="{chr(65 + j)}{r}" t="inlineStr"><is><t>{v}</t></is></c>'
                             for j, v in enumerate(cells) if v is not None)
                body += f'<row r="{r}">{cs}</row>'
            z.writestr(f"xl/worksheets/sheet{i}.xml", f'<worksheet xmlns="{ns}"><sheetData>{body}</sheetData></worksheet>')
    return buf.getvalue()


def test_sheet_catalogue_and_rows(spark):
    configure(spark)
    header = ["Type", "POS", "Amount", "Amount"]
    book = _xlsx([("Ventas", [header, ["1", None, "3,5", "4"]]), ("Ventas 2", [header, ["6", "2", None, "1"]]),
                  ("Notas", [["texto libre"]])])
    files = _files(spark, [("u/a.xlsx", book), ("u/broken.xlsx", b"PK junk")])
    cat = sorted((r["path"], r["position"], r["sheet"], r["reason"] is None)
                 for r in uploads.sheet_catalogue(files).collect())
    assert cat[:3] == [("u/a.xlsx", 1, "Ventas", True), ("u/a.xlsx", 2, "Ventas 2", True),
                       ("u/a.xlsx", 3, "Notas", True)]
    assert cat[3][0] == "u/broken.xlsx" and cat[3][3] is False
    rows = sorted((r["sheet"], r["row_no"], r["POS"], r["Amount"], r["Amount.1"])
                  for r in uploads.scan_workbooks(files, header[:3] + ["Amount.1"]).collect())
    assert rows == [("Ventas", 2, None, "3,5", "4"), ("Ventas 2", 2, "2", None, "1")]


def test_broken_sheets_and_books_are_reported_and_change_nothing_else(spark):
    configure(spark)
    # Made-up workbooks for the test: one is whole, one has a sheet cut short, one does not open.
    header = ["Type", "POS"]
    whole = _xlsx([("Notas", [["Type"]]), ("Ventas", [header, ["1", "NA"]])])
    buf = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(_xlsx([("Uno", [header, ["6", "2"]]), ("Dos", [["texto"], ["x"]])]))) as src:
        with zipfile.ZipFile(buf, "w") as z:
            for name in src.namelist():
                data = src.read(name)
                z.writestr(name, data[:-40] if name.endswith("sheet2.xml") else data)
    files = _files(spark, [("u/a.XLSM", whole), ("u/b.xlsx", buf.getvalue()), ("u/c.xlsx", whole[:-30]), ("u/d.xlsx", b"")])
    rows = uploads.read_workbooks(files, header).collect()
    assert sorted((r["path"], r["sheet"], r["row_no"], r["Type"], r["POS"]) for r in rows if r["reason"] is None) == [
        ("u/a.XLSM", "Ventas", 2, "1", None), ("u/b.xlsx", "Uno", 2, "6", "2")]
    assert sorted((r["path"], r["sheet"] or "") for r in rows if r["reason"]) == [
        ("u/b.xlsx", "Dos"), ("u/c.xlsx", ""), ("u/d.xlsx", "")]
    assert uploads.scan_workbooks(files, header).count() == 2


def test_workbook_round_trip(spark):
    configure(spark)
    out = tempfile.mkdtemp(prefix="books-")
    rows = spark.createDataFrame(
        [("A", "matches", "k1", 1, "x"), ("A", "matches", "k2", 2, "y"), ("B", "differences", "k3", 3, "z")],
        "grp string, section string, key string, n long, amount_A string")
    titles = {"matches": "Matches", "differences": "Differences"}
    manifest = write_workbooks(rows, "grp", "section", ["key"], ["key", "n", "amount_A"], titles,
                               os.path.join(out, "books"), os.path.join(out, "parts"),
                               highlight=["differences"]).collect()
    assert sorted((m["workbook"], m["sheet"], m["rows"]) for m in manifest) == [
        ("A.xlsx", "Differences", 0), ("A.xlsx", "Matches", 2),
        ("B.xlsx", "Differences", 1), ("B.xlsx", "Matches", 0)]
    with open(os.path.join(out, "books", "A.xlsx"), "rb") as fh:
        content = fh.read()
    sheets = [(pos, name, [cells for _, cells in rows_]) for pos, name, rows_ in
              uploads.workbook_sheets(content)]
    assert [s[1] for s in sheets] == ["Matches", "Differences"]
    assert sheets[0][2] == [["key", "n", "amount_A"], ["k1", "1", "x"], ["k2", "2", "y"]]
    assert sheets[1][2] == [["key", "n", "amount_A"]]
    with zipfile.ZipFile(io.BytesIO(open(os.path.join(out, "books", "B.xlsx"), "rb").read())) as z:
        diff_sheet = z.read("xl/worksheets/sheet2.xml").decode()
    assert 's="1"' in diff_sheet  # the amount_A cell of the differences sheet is filled


def test_sheet_rows_are_written_as_they_arrive(tmp_path):
    sizes = []

    def batches():
        for start in range(0, 5000, 1000):
            part = tmp_path / "A" / "m-0.xml.part"
            sizes.append(part.stat().st_size if part.exists() else 0)
            yield pa.RecordBatch.from_pydict({
                "__group": ["A"] * 1000, "__section": ["m"] * 1000, "__chunk": [0] * 1000,
                "n": [None, *range(start + 1, start + 1000)]})

    sheet, = _part_writer(str(tmp_path), ["n"], {"m": "Matches"}, set())(batches())
    assert sheet.to_pylist() == [{"group": "A", "section": "m", "chunk": 0, "sheet": "Matches", "rows": 5000,
                                  "part": str(tmp_path / "A" / "m-0.xml")}]
    assert sizes == sorted(set(sizes))
    assert (tmp_path / "A" / "m-0.xml").read_text().endswith('<row r="5001"><c r="A5001"><v>4999</v></c></row>')


def _typed_book(date1904=False, rows=""):
    """A made-up workbook with shared texts, numbers, dates, truth values, an error and a formula."""
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}"><workbookPr date1904="{int(date1904)}"/><sheets>'
                                      '<sheet name="Datos" sheetId="1"/></sheets></workbook>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{ns}"><numFmts><numFmt numFmtId="170" formatCode="[Red]&quot;día&quot; 0.0"/>'
                                    '<numFmt numFmtId="171" formatCode="dd/mm/yyyy hh:mm"/></numFmts><cellXfs><xf numFmtId="0"/>'
                                    '<xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}"><si><t>Fecha</t></si><si><r><t>Im</t></r><r><t>porte</t></r></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml", f"""<worksheet xmlns="{ns}"><sheetData>
            <row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>1</v></c></row>
            <row r="3"><c r="A3" s="1"><v>46048</v></c><c r="B3" s="2"><v>34.0</v></c><c r="C3"><v>1.5E-3</v></c>
                <c r="E3" t="b"><v>1</v></c></row>
            <row r="4"><c r="A4" s="3"><v>46048.75</v></c><c r="B4" t="e"><v>#REF!</v></c><c r="C4" t="str"><f>A1</f><v>x</v></c>
                <c r="D4" t="inlineStr"><is><t>NA</t></is></c></row>{rows}</sheetData></worksheet>""")
    return buf.getvalue()


def test_sheets_of_any_shape_with_dates(spark):
    configure(spark)
    files = _files(spark, [("u/a.xlsx", _typed_book()), ("u/b.XLSM", _typed_book(date1904=True)), ("u/c.xlsx", b"PK"),
                           ("u/d.xlsx", _typed_book(rows="<row>")), ("u/e.csv", b"A\n1\n")])
    found = sorted(tuple(r) for r in uploads.read_sheets(files).collect())
    assert found == [
        (path, "Datos", row, name, value) for path, day in (("u/a.xlsx", "2026-01-26"), ("u/b.XLSM", "2030-01-27"))
        for row, name, value in ((3, "Fecha", day), (3, "Importe", "34"), (3, "Importe.1", "0.0015"), (3, "Unnamed: 4", "True"),
                                 (4, "Fecha", f"{day} 18:00:00"), (4, "Importe.1", "x"))]
    assert uploads.read_sheets(files, ["Otra"]).count() == 0
    table = uploads.sheet_table(files, "Datos")
    assert sorted(table.columns) == ["Fecha", "Importe", "Importe.1", "Unnamed: 4", "path", "row_no"] and table.count() == 4


def test_a_large_sheet_is_read_as_a_stream():
    import tracemalloc

    from tallyspark.sources.workbook_reader import Workbook

    row = '<row><c><v>12345</v></c><c t="inlineStr"><is><t>some text</t></is></c></row>'
    content = _typed_book(rows=row * 100_000)
    tracemalloc.start()
    book = Workbook(content)
    assert sum(1 for _ in book.rows(book.sheets[0][1])) == 100_003
    assert tracemalloc.get_traced_memory()[1] < 5_000_000
    tracemalloc.stop()


def test_any_header_can_be_stored(spark):
    configure(spark)
    # Made-up upload files for the test: names that are taken, quoted oddly or differ in case only.
    files = _files(spark, [("u/a.csv", b"path,row_no,a`b,Amount,\n1,2,3,4,5\n"), ("u/b.csv", b"amount;PATH;Amount;Amount\n6;7;8;9\n")])
    rows = uploads.scan_csv(files)
    target = os.path.join(tempfile.mkdtemp(prefix="csv-"), "rows")
    rows.write.parquet(target)
    back = spark.read.parquet(target)
    assert back.columns == rows.columns == ["path", "row_no", "path.1", "row_no.1", "a`b", "Amount", "Unnamed: 4", "amount.2", "PATH.2", "Amount.1"]
    assert {r["path"]: tuple(r)[1:] for r in back.collect()} == {
        "u/a.csv": (2, "1", "2", "3", "4", "5", None, None, None), "u/b.csv": (2, None, None, None, "8", None, "6", "7", "9")}


def test_a_large_csv_file_is_read_in_ranges(spark):
    configure(spark)
    # A made-up file for the test, with line breaks and delimiters inside quotes and blank lines between.
    lines = ["﻿Type;Text;Text"]
    for i in range(3000):
        lines.append(f'{i};"línea {i}\r\n""cortada""; dos\n";{"NA" if i % 3 else "x"}')
        lines += [""] * (i % 50 == 0)
    content = "\r\n".join(lines).encode()
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "large.csv")
    with open(path, "wb") as out:
        out.write(content)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    try:
        rows = uploads.scan_large_csv(spark, path)
        assert spark.read.text(path, lineSep="\n").rdd.getNumPartitions() > 5
        found = sorted(tuple(r)[1:] for r in rows.select("path", "row_no", "Type", "Text", F.coalesce("`Text.1`", F.lit("-"))).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    whole = uploads.scan_csv(_files(spark, [("a.csv", content)]))
    assert found == sorted(tuple(r)[1:] for r in whole.select("path", "row_no", "Type", "Text", F.coalesce("`Text.1`", F.lit("-"))).collect())
    assert len(found) == 3000
