"""Jobs on uploaded CSV files and workbooks.

The intake report takes the small files of all branches from upload to reconciliation
against the tax authority's register, so each branch learns what became of its file.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.compare import blank_text
from tallyspark.functions.staged import add_canonicals, add_day, add_number
from tallyspark.operators.reconcile import RIGHT, STATUS
from tallyspark.operators.vouchers import add_voucher_code
from tallyspark.plans.reference_sql import standardized, values_differ, voucher_code
from tallyspark.plans.sales_authority import authority, reconciliation, sales_with_codes, tagged_sections
from tallyspark.session import job, output_dir
from tallyspark.sources.sections import SECTION, read_section, write_sections
from tallyspark.sources.tables import read_table
from tallyspark.sources import uploads

log = logging.getLogger(__name__)


def files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "uploaded_files")


@job
def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Data records of the uploaded CSV files, every cell as text."""
    return uploads.scan_csv(files(spark, folder))


@job
def scan_csv_decimal_comma(spark: SparkSession, folder: str) -> DataFrame:
    """The two amount columns of the uploaded CSV files read with ',' as decimal mark."""
    df = uploads.scan_csv(files(spark, folder))
    return df.select(
        "path", "row_no",
        uploads.decimal_comma_number(F.col("Amount")).alias("amount_value"),
        uploads.decimal_comma_number(F.col("`Amount.1`")).alias("amount_1_value"),
    )


@job
def list_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """The sheets of every uploaded workbook with their position.

    Unreadable workbooks are written, with the reason, to their own dataset and
    counted in the log; they contribute no sheet rows.
    """
    books = files(spark, folder).where(F.col("path").endswith(".xlsx"))
    catalogue = uploads.sheet_catalogue(books).withColumn(
        SECTION, F.when(F.col("reason").isNull(), F.lit("sheets")).otherwise(F.lit("unreadable")))
    path = output_dir(spark, "list_sheets")
    schema = write_sections(catalogue, path)
    bad = read_section(spark, path, "unreadable", schema).count()
    if bad:
        log.warning("%d unreadable workbooks are listed in %s", bad, path)
    return read_section(spark, path, "sheets", schema).select("path", "position", "sheet")


@job
def scan_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows of every sheet of the uploaded workbooks that has the sales header."""
    return uploads.scan_workbooks(files(spark, folder))


@job
def read_sheets_by_own_header(spark: SparkSession, folder: str) -> DataFrame:
    """Every filled cell of the branches' workbooks, under the header of its own sheet."""
    return uploads.read_sheets(read_table(spark, folder, "branch_uploads"))


def _branch_records(branch_files: DataFrame) -> DataFrame:
    """Records of CSV files and workbooks as sales rows, and what could not be read."""
    used = {"Type": "voucher_type", "POS": "point_of_sale", "Number": "voucher_number",
            "TaxID": "customer_tax_id", "Amount": "amount"}
    cells = [F.col(name).alias(column) for name, column in used.items()]
    place = ["path", "sheet", "row_no", "reason"]
    csv_rows = uploads.scan_csv(branch_files, list(used)).withColumns(
        {"sheet": F.lit(None).cast("string"), "reason": F.lit(None).cast("string")})
    return csv_rows.select(*place, *cells).unionByName(
        uploads.read_workbooks(branch_files).select(*place, *cells))


@job
def upload_intake_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per branch file: its state and how many records were read, matched, missing and different.

    Files are parsed once, into the sections ``records`` and ``set_aside``; the latter
    names unreadable workbooks and sheets with the reason.  The records are reconciled
    with the register, and the sections matches, only_a and differences are written with
    the place of each record.  A file without records has zeros.
    """
    path = output_dir(spark, "upload_intake_report")
    branch_files = read_table(spark, folder, "branch_uploads")
    parsed = _branch_records(branch_files).withColumn(
        SECTION, F.when(F.col("reason").isNull(), F.lit("records")).otherwise(F.lit("set_aside")))
    schema = write_sections(parsed, f"{path}/parsed")
    records = read_section(spark, f"{path}/parsed", "records", schema).drop("reason")
    aside = read_section(spark, f"{path}/parsed", "set_aside", schema)

    sales = add_voucher_code(records, read_table(spark, folder, "voucher_types"), "voucher_type",
                             "point_of_sale", "voucher_number", "voucher_code")
    tagged = tagged_sections(reconciliation(spark, folder, a=sales)).where(F.col(STATUS) != RIGHT)
    tagged = tagged.select("path", "sheet", "row_no", "voucher_code", F.col("customer_tax_id").alias("tax_id"),
                           "record_id", "amount_A", F.col("amount_B").alias("total_B"), "diff_columns", SECTION)
    schema = write_sections(tagged, f"{path}/sections")

    # One row per event of a file, counted together; the files themselves give the zeros.
    events = [branch_files.select("path", F.lit("file").alias("event")),
              records.select("path", F.lit("record")),
              aside.select("path", F.when(F.col("sheet").isNull(), "unreadable").otherwise("partial"))]
    events += [read_section(spark, f"{path}/sections", name, schema).select("path", F.lit(name))
               for name in ("matches", "only_a", "differences")]
    seen = events[0]
    for more in events[1:]:
        seen = seen.union(more)

    def count(event: str):
        return F.count_if(F.col("event") == event)

    return seen.groupBy("path").agg(
        F.when(count("unreadable") > 0, "unreadable").when(count("partial") > 0, "partial")
        .otherwise("read").alias("state"),
        count("record").alias("records"), count("matches").alias("matches"),
        count("only_a").alias("only_a"), count("differences").alias("differences"))


@job
def trace_vouchers_across_sources(spark: SparkSession, folder: str) -> DataFrame:
    """For every voucher: how many rows each source has of it, and whether their amounts differ.

    Rows of all sources are standardised alike and grouped once by voucher code and tax
    ID, so a source more costs no join more.
    """
    types = read_table(spark, folder, "voucher_types")
    records = _branch_records(read_table(spark, folder, "branch_uploads")).where("reason IS NULL")
    uploaded = add_voucher_code(records, types, "voucher_type", "point_of_sale", "voucher_number", "voucher_code")
    sources = {"uploads": (uploaded, "customer_tax_id", "amount"),
               "sales": (sales_with_codes(spark, folder), "customer_tax_id", "amount"),
               "authority": (authority(spark, folder), "counterpart_tax_id", "total")}
    rows = reduce(DataFrame.union, [
        df.select(F.lit(name).alias("source"), "voucher_code", F.col(tax_id).alias("tax_id"), F.col(amount).alias("amount"))
        for name, (df, tax_id, amount) in sources.items()])
    rows = add_canonicals(rows, [("voucher_code", "voucher_code", False), ("tax_id", "tax_id", True)])
    rows = add_day(add_number(rows, "number", "amount"), "day", "amount")
    # Amounts that are no numbers are equal as days or as texts.
    other = F.when(F.col("number").isNull(), F.coalesce(F.col("day").cast("string"), blank_text(F.col("amount"))))
    rows = rows.withColumn("other", other)
    differ = (F.min("number") != F.max("number")) | (F.min("other") != F.max("other")) | (
        F.min("number").isNotNull() & F.min("other").isNotNull())
    return rows.groupBy("voucher_code", "tax_id").agg(
        *[F.count_if(F.col("source") == name).alias(name) for name in sources], F.coalesce(differ, F.lit(False)).alias("amounts_differ"))


# Reference SQL (DuckDB) stating what the intake report counts, over the records of all
# files as the view ``records`` with the columns of a sales row.

def _intake_counts_sql() -> str:
    a = standardized(standardized(standardized(voucher_code("SELECT * FROM records"), "voucher_code", "v"),
                                  "customer_tax_id", "t"), "amount", "m")
    b = standardized(standardized(standardized("SELECT * FROM tax_authority_records", "voucher_code", "v"),
                                  "counterpart_tax_id", "t"), "total", "m")
    return (
        f"WITH a AS ({a}), b AS ({b}), j AS (SELECT a.path, b.record_id, {values_differ('a.m', 'b.m')} AS differs "
        "FROM a LEFT JOIN b ON a.v_key = b.v_key AND a.t_id = b.t_id), "
        "n AS (SELECT path, count(*) AS records FROM records GROUP BY path), "
        "c AS (SELECT path, count(record_id) AS matches, count(*) - count(record_id) AS only_a, "
        "count_if(record_id IS NOT NULL AND differs) AS differences FROM j GROUP BY path) "
        "SELECT path, coalesce(records, 0), coalesce(matches, 0), coalesce(only_a, 0), coalesce(differences, 0) "
        "FROM branch_uploads LEFT JOIN n USING (path) LEFT JOIN c USING (path)")


UPLOAD_INTAKE_COUNTS_SQL = _intake_counts_sql()


def _voucher_trace_sql() -> str:
    def source(name: str, rows: str, tax_id: str, amount: str) -> str:
        return (f"SELECT '{name}' AS source, v_key, t_id, coalesce(m_num::VARCHAR, m_day::VARCHAR, coalesce(m_s, '')) AS amount FROM ("
                + standardized(standardized(standardized(rows, "voucher_code", "v"), tax_id, "t"), amount, "m") + ")")

    return (
        "SELECT v_key, t_id, count_if(source = 'uploads'), count_if(source = 'sales'), count_if(source = 'authority'), "
        "count(DISTINCT amount) > 1 FROM ("
        + " UNION ALL ".join([
            source("uploads", voucher_code("SELECT * FROM records"), "customer_tax_id", "amount"),
            source("sales", voucher_code("SELECT * FROM sales_register"), "customer_tax_id", "amount"),
            source("authority", "SELECT * FROM tax_authority_records", "counterpart_tax_id", "total")])
        + ") GROUP BY v_key, t_id")


VOUCHERS_ACROSS_SOURCES_SQL = _voucher_trace_sql()
