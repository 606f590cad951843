"""Issued sales vouchers against the tax authority's register.

Side A is the sales system export with a voucher code built from type, point of
sale and number; side B is the authority's register.  Both key parts must be
equal: the voucher codes as canonical keys and the customer tax IDs in ID form.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyspark.functions.staged import add_day, add_id_text, add_key_text
from tallyspark.operators.reconcile import BOTH, LEFT, RIGHT, STATUS, ComparePair, KeyPair, reconcile
from tallyspark.operators.vouchers import add_voucher_code
from tallyspark.session import job, output_dir, progress_dir, written
from tallyspark.sources.publication import Publication
from tallyspark.sources.sections import SECTION, read_section, section_counts, write_dataset, write_sections
from tallyspark.sources.tables import read_table

log = logging.getLogger(__name__)

KEYS = [
    KeyPair("voucher_code", "voucher_code"),
    KeyPair("customer_tax_id", "counterpart_tax_id", id_mode=True),
]
AMOUNT = [ComparePair("amount", "total")]
ALL_COMPARES = [
    ComparePair("amount", "total"),
    ComparePair("issue_date", "issued_on"),
    ComparePair("customer_name", "counterpart_name"),
]
RESULT_COLUMNS = ["match_status", "voucher_code", "tax_id", "entry_id", "record_id", "diff_columns"]


def sales_with_codes(spark: SparkSession, folder: str, letter: bool = False) -> DataFrame:
    """Every sales row (repeats kept) with its voucher code."""
    sales = read_table(spark, folder, "sales_register")
    types = read_table(spark, folder, "voucher_types")
    return add_voucher_code(sales, types, "voucher_type", "point_of_sale", "voucher_number",
                            "voucher_code", letter_out="letter" if letter else None)


def authority(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tax_authority_records")


def reconciliation(spark: SparkSession, folder: str, compares=AMOUNT, a=None, b=None, carry=None):
    """The sales-against-register reconciliation; ``carry`` as in ``reconcile``."""
    a = sales_with_codes(spark, folder) if a is None else a
    b = authority(spark, folder) if b is None else b
    return reconcile(a, b, KEYS, compares, carry=carry)


def tagged_sections(result) -> DataFrame:
    """Reconciliation rows tagged with their report section; a differing pair is in two."""
    rows = result.rows
    sections = (
        F.when((F.col(STATUS) == BOTH) & (F.col("diff_columns") != ""),
               F.array(F.lit("matches"), F.lit("differences")))
        .when(F.col(STATUS) == BOTH, F.array(F.lit("matches")))
        .when(F.col(STATUS) == LEFT, F.array(F.lit("only_a")))
        .otherwise(F.array(F.lit("only_b")))
    )
    return rows.withColumn(SECTION, F.explode(sections))


@job
def reconcile_sales_authority(spark: SparkSession, folder: str) -> DataFrame:
    """Matches, one-sided rows and amount differences of sales against the register.

    Writes the sections matches, only_a, only_b and differences in one job, logs
    their counts, and returns the rows read back from the written data.
    """
    result = reconciliation(spark, folder, carry=["entry_id", "record_id"])
    path = output_dir(spark, "reconcile_sales_authority")
    schema = write_sections(_tag_result(result), path)
    counts = {r["section"]: r["rows"] for r in section_counts(
        spark, path, ["matches", "only_a", "only_b", "differences"]).collect()}
    log.info("reconcile_sales_authority sections at %s: %s", path, counts)
    parts = [read_section(spark, path, s, schema) for s in ("matches", "only_a", "only_b")]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(*RESULT_COLUMNS)


def _tag_result(result) -> DataFrame:
    tagged = tagged_sections(result)
    return tagged.select(*[F.col(c) for c in ["match_status", "voucher_code"]],
                         F.col("customer_tax_id").alias("tax_id"), "entry_id", "record_id",
                         "diff_columns", SECTION)


@job
def reconcile_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row: matches, only_a, only_b and differing pairs."""
    return reconciliation(spark, folder, carry=[]).summary()


@job
def reconcile_summary_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The summary counts per month of issue ('yyyy-MM'; null when not a day).

    Pairs and A-only rows take the month of the sales issue date, B-only rows
    that of the register's issue date.
    """
    rows = reconciliation(spark, folder, carry=["issue_date", "issued_on"]).rows
    rows = add_day(rows, "__a_day", F.col("issue_date"))
    rows = add_day(rows, "__b_day", F.col("issued_on"))
    day = F.when(F.col(STATUS) == RIGHT, F.col("__b_day")).otherwise(F.col("__a_day"))
    return (
        rows.withColumn("month", F.date_format(day, "yyyy-MM"))
        .groupBy("month")
        .agg(
            F.count_if(F.col(STATUS) == BOTH).alias("matches"),
            F.count_if(F.col(STATUS) == LEFT).alias("only_a"),
            F.count_if(F.col(STATUS) == RIGHT).alias("only_b"),
            F.count_if((F.col(STATUS) == BOTH) & (F.col("diff_columns") != "")).alias("differences"),
        )
    )


@job
def diff_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per matched pair: the sales amount, the register total and whether they differ."""
    r = reconciliation(spark, folder, carry=["entry_id", "record_id"])
    return r.pairs_with_flags().select(
        "entry_id", "record_id", F.col("amount_A").alias("amount"),
        F.col("amount_B").alias("total"), F.col("__differs__amount").alias("differs"),
    )


@job
def diff_report(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs with any difference in amount, issue date or name, with only the differing values."""
    r = reconciliation(spark, folder, compares=ALL_COMPARES, carry=["entry_id", "record_id"])
    d = r.differences(extra=["entry_id", "record_id"])
    return d.select(
        "voucher_code", F.col("customer_tax_id").alias("tax_id"), "entry_id", "record_id",
        "diff_columns", "amount_A", "amount_B", "issue_date_A", "issue_date_B",
        "customer_name_A", "customer_name_B",
    )


@job
def diff_column_counts(spark: SparkSession, folder: str) -> DataFrame:
    """For each compared column, the number of pairs that differ in it (zeros included)."""
    return reconciliation(spark, folder, compares=ALL_COMPARES, carry=[]).difference_counts()


@job
def diff_relaxed(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs on voucher code alone; tax IDs compared in ID mode, names by containment."""
    a = sales_with_codes(spark, folder)
    b = authority(spark, folder)
    r = reconcile(
        a, b, [KeyPair("voucher_code", "voucher_code")],
        [ComparePair("customer_tax_id", "counterpart_tax_id", id_mode=True),
         ComparePair("customer_name", "counterpart_name", approximate=True)],
    )
    return r.pairs_with_flags().select(
        "entry_id", "record_id",
        F.col("__differs__customer_tax_id").alias("tax_id_differs"),
        F.col("__differs__customer_name").alias("name_differs"),
    )


@job
def blank_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and register rows whose voucher code or tax ID key is blank, set aside.

    Such rows would match each other in bulk; listing them separately keeps them
    out of the reconciliation.  Written as their own dataset.
    """
    a = sales_with_codes(spark, folder)
    a = add_key_text(a, "__vc", F.col("voucher_code"))
    a = add_id_text(a, "__tx", F.col("customer_tax_id"))
    b = authority(spark, folder)
    b = add_key_text(b, "__vc", F.col("voucher_code"))
    b = add_id_text(b, "__tx", F.col("counterpart_tax_id"))

    def blanks(df: DataFrame, side: str, rid: str) -> DataFrame:
        parts = F.concat_ws(", ", F.when(F.col("__vc") == "", F.lit("voucher_code")),
                            F.when(F.col("__tx") == "", F.lit("tax_id")))
        return df.select(F.lit(side).alias("side"), F.col(rid).cast("long").alias("row_id"),
                         parts.alias("blank_parts")).filter(F.col("blank_parts") != "")

    rows = blanks(a, "a", "entry_id").unionByName(blanks(b, "b", "record_id"))
    return write_dataset(rows, output_dir(spark, "blank_key_rows"))


@job
def key_overlap_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct voucher codes on each side and on both, counted exactly.

    One grouping by key says which sides have it.  Sketches would be cheaper, but their
    error is that of the larger side and hides a small overlap.
    """
    a = add_key_text(sales_with_codes(spark, folder), "k", F.col("voucher_code"))
    b = add_key_text(authority(spark, folder), "k", F.col("voucher_code"))
    keys = a.select("k", F.lit(True).alias("in_a")).unionByName(b.select("k", F.lit(False).alias("in_a")))
    sides = keys.groupBy("k").agg(F.bool_or("in_a").alias("a"), F.bool_or(~F.col("in_a")).alias("b"))
    return sides.agg(*[F.count_if(found).cast("double").alias(name) for name, found in (
        ("distinct_a", F.col("a")), ("distinct_b", F.col("b")), ("distinct_both", F.col("a") & F.col("b")))])


@job
def unmatched_with_registry_names(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows missing from the register, named from the latest registry entry per tax ID."""
    rows = reconciliation(spark, folder, carry=["entry_id", "record_id"]).only_a().select(
        "entry_id", F.col("customer_tax_id").alias("tax_id"))
    reg = add_id_text(read_table(spark, folder, "taxpayer_registry"), "__id", F.col("tax_id"))
    latest = (
        reg.filter(F.col("__id") != "")
        .groupBy("__id")
        .agg(F.max_by(F.col("legal_name"),
                      F.struct(F.col("updated_at"), -F.col("registry_id"))).alias("legal_name"))
    )
    return rows.join(latest, rows["tax_id"] == latest["__id"], "left").select(
        "entry_id", "tax_id", "legal_name")


@job
def preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """First ``n`` rows of each section in key order, with their rank."""
    rows = _tag_result(reconciliation(spark, folder, carry=["entry_id", "record_id"]))
    w = Window.partitionBy(SECTION).orderBy(
        F.col("voucher_code").asc(), F.col("tax_id").asc(),
        F.col("entry_id").asc_nulls_first(), F.col("record_id").asc_nulls_first())
    # Each section keeps its top rows per task before the final ranking.
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select(SECTION, F.col("rank").cast("int"), "voucher_code", "tax_id", "entry_id", "record_id")
    )


REPORT_SECTIONS = ["matches", "differences", "only_a", "only_b"]
PREPARED_INPUTS = ["prepared_a", "prepared_b"]


def _report_rows(result) -> DataFrame:
    return tagged_sections(result).withColumn("total_B", F.when(F.col(SECTION) == "differences", F.col("amount_B")))


def _write_report_to(path: str, a: DataFrame, b: DataFrame, result) -> None:
    """Write the report sections and both prepared inputs."""
    write_sections(_report_rows(result), f"{path}/sections")
    write_dataset(a, f"{path}/prepared_a")
    write_dataset(b, f"{path}/prepared_b")


def _report_counts(spark: SparkSession, path: str) -> DataFrame:
    """The number of rows written in each section."""
    counts = section_counts(spark, f"{path}/sections", REPORT_SECTIONS)
    for name in PREPARED_INPUTS:
        counts = counts.unionByName(spark.read.parquet(f"{path}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias(SECTION), "rows"))
    return counts


@job
def write_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report sections and prepared inputs; return each section's written row count."""
    a, b, path = sales_with_codes(spark, folder), authority(spark, folder), output_dir(spark, "write_report")
    _write_report_to(path, a, b, reconciliation(spark, folder, a=a, b=b))
    return _report_counts(spark, path)


@job
def publish_report(spark: SparkSession, folder: str, cutoff: str = "2026-01-01") -> DataFrame:
    """Publish the report as it stood at ``cutoff``, then the one of all rows, and break off a third.

    After each run, a reader asks for the current report and counts its sections; the run
    that breaks off changes nothing for readers.  Every run matches, compares and writes
    anew; voucher codes and keys depend on single rows and are worked out once for all runs.
    """
    place = Publication(spark, progress_dir(spark, "publish_report", folder))
    a, b = written(sales_with_codes(spark, folder), "coded"), authority(spark, folder)
    everything = reconciliation(spark, folder, a=a, b=b)
    loaded = F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")
    runs = [(a.where(loaded), everything.with_a_rows(loaded)), (a, everything), (a, everything)]
    seen = []
    for run, (side, result) in enumerate(runs, start=1):
        path = place.new_folder()
        if run < 3:
            _write_report_to(path, side, b, result)
            place.publish(path, str(run))
        else:
            first = _report_rows(result).where(F.col(SECTION) == REPORT_SECTIONS[0])
            write_sections(first, f"{path}/sections")
        current = place.current()
        seen.append(_report_counts(spark, current.path).select(
            F.lit(run).alias("run"), SECTION, F.lit(int(current.label)).alias("shown_run"), "rows"))
    return seen[0].union(seen[1]).union(seen[2])


# Sheets of the per-letter workbooks, in order.
WORKBOOK_SHEETS = {"matches": "Matches", "only_a": "Only in A", "only_b": "Only in B",
                   "differences": "Differences"}
WORKBOOK_COLUMNS = ["match_status", "voucher_code", "tax_id", "entry_id", "record_id",
                    "diff_columns", "amount_A", "amount_B"]


@job
def write_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """One workbook per voucher letter (A, B, C, Z or 'none') with the four report sheets.

    Returns the manifest read back from the written files' plan: workbook, sheet
    and its number of data rows.
    """
    from tallyspark.sources.workbook_writer import write_workbooks as write_books

    tagged = tagged_sections(reconciliation(spark, folder)).withColumnRenamed(
        "customer_tax_id", "tax_id")
    last = F.substring(F.col("voucher_code"), -1, 1)
    group = F.when(last.isin("A", "B", "C", "Z"), last).otherwise(F.lit("none"))
    tagged = tagged.withColumn("__book", group)
    path = output_dir(spark, "write_workbooks")
    manifest = write_books(
        tagged, "__book", SECTION, ["voucher_code", "tax_id", "entry_id", "record_id"],
        WORKBOOK_COLUMNS, WORKBOOK_SHEETS, f"{path}/books", f"{path}/parts",
        highlight=["differences"])
    return write_dataset(manifest, f"{path}/manifest")


# Reference SQL (DuckDB) stating what some of these jobs return.

def _sales_register_pairs_sql() -> str:
    from tallyspark.plans.reference_sql import standardized, values_differ, voucher_code

    a = standardized(standardized(standardized(voucher_code("SELECT * FROM sales_register"),
                                               "voucher_code", "v"), "customer_tax_id", "t"),
                     "amount", "m")
    b = standardized(standardized(standardized("SELECT * FROM tax_authority_records",
                                               "voucher_code", "v"), "counterpart_tax_id", "t"),
                     "total", "m")
    return (
        f"WITH a AS ({a}), b AS ({b}), j AS (SELECT a.entry_id, b.record_id, a.amount, b.total, "
        f"coalesce(a.v_key, b.v_key) AS voucher_code, coalesce(a.t_id, b.t_id) AS tax_id, "
        f"a.entry_id IS NOT NULL AS in_a, b.record_id IS NOT NULL AS in_b, "
        f"{values_differ('a.m', 'b.m')} AS differs "
        f"FROM a FULL OUTER JOIN b ON a.v_key = b.v_key AND a.t_id = b.t_id) "
    )


SALES_REGISTER_MATCH_SQL = _sales_register_pairs_sql() + (
    "SELECT CASE WHEN in_a AND in_b THEN 'both' WHEN in_a THEN 'left_only' ELSE 'right_only' END "
    "AS match_status, voucher_code, tax_id, entry_id, record_id, "
    "CASE WHEN in_a AND in_b THEN CASE WHEN differs THEN 'amount' ELSE '' END END AS diff_columns FROM j")
SALES_REGISTER_COUNTS_SQL = _sales_register_pairs_sql() + (
    "SELECT count_if(in_a AND in_b) AS matches, count_if(in_a AND NOT in_b) AS only_a, "
    "count_if(in_b AND NOT in_a) AS only_b, count_if(in_a AND in_b AND differs) AS differences FROM j")
SALES_REGISTER_AMOUNT_TEST_SQL = _sales_register_pairs_sql() + (
    "SELECT entry_id, record_id, amount, total, differs FROM j WHERE in_a AND in_b")


def _sales_register_keys_sql() -> str:
    from tallyspark.plans.reference_sql import standardized, voucher_code

    a = standardized(standardized(voucher_code("SELECT * FROM sales_register"), "voucher_code", "v"),
                     "customer_tax_id", "t")
    b = standardized(standardized("SELECT * FROM tax_authority_records", "voucher_code", "v"),
                     "counterpart_tax_id", "t")
    return f"WITH a AS ({a}), b AS ({b}) "


BLANK_KEY_ROWS_SQL = _sales_register_keys_sql() + (
    "SELECT side, row_id, blank_parts FROM ("
    "SELECT 'a' AS side, entry_id AS row_id, concat_ws(', ', CASE WHEN v_key = '' THEN 'voucher_code' END, "
    "CASE WHEN t_id = '' THEN 'tax_id' END) AS blank_parts FROM a "
    "UNION ALL SELECT 'b', record_id, concat_ws(', ', CASE WHEN v_key = '' THEN 'voucher_code' END, "
    "CASE WHEN t_id = '' THEN 'tax_id' END) FROM b) WHERE blank_parts <> ''")


def _unmatched_names_sql() -> str:
    from tallyspark.plans.reference_sql import standardized

    registry = standardized("SELECT * FROM taxpayer_registry", "tax_id", "r")
    return _sales_register_keys_sql() + (
        f", reg AS (SELECT r_id, arg_max(legal_name, (updated_at, -registry_id)) AS legal_name "
        f"FROM ({registry}) WHERE r_id <> '' GROUP BY r_id) "
        "SELECT a.entry_id, a.t_id AS tax_id, reg.legal_name FROM a "
        "LEFT JOIN reg ON reg.r_id = a.t_id "
        "WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.v_key = a.v_key AND b.t_id = a.t_id)")


UNMATCHED_WITH_REGISTRY_NAMES_SQL = _unmatched_names_sql()


# The prepared-sides pipeline: dollar amounts are rescaled to pesos at this rate.
PREPARED_USD_RATE = 1050.0


def prepared_sides(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Side A and side B after code building, value updates and filters, in that order."""
    from tallyspark.functions.staged import add_number
    from tallyspark.operators.rules import Rule, filter_rows
    from tallyspark.operators.updates import Update, apply_updates

    a = add_number(sales_with_codes(spark, folder), "amount_value", "amount")
    a = apply_updates(a, [Update(Rule("currency", "equals", "USD"), "amount_value", "multiply",
                                 PREPARED_USD_RATE)])
    a = filter_rows(a, [Rule("amount_value", "not_null")])
    b = filter_rows(authority(spark, folder), [Rule("currency", "equals", "PES")])
    b = add_number(b, "total_value", "total")
    return a, b


@job
def reconcile_prepared_sides(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the prepared sides, compare the amounts and add the gap to matched pairs.

    Partners of rows removed by a side's filter become one-sided.  Writes the
    sections matches, only_a, only_b and differences in one job and both prepared
    sides as their own datasets.
    """
    from tallyspark.operators.formulas import Formula, Step, add_formulas

    a, b = prepared_sides(spark, folder)
    result = reconcile(a, b, KEYS, [ComparePair("amount_value", "total_value")])
    tagged = tagged_sections(result)
    gap = add_formulas(tagged, [Formula("gap", "amount_value_A", (Step("-", "amount_value_B"),))])
    gap = gap.withColumn("gap", F.when(F.col(STATUS) == BOTH, F.col("gap")))
    # The rescaled amounts stand for the amount column, so differences name it.
    gap = gap.withColumn("diff_columns", F.regexp_replace("diff_columns", "^amount_value$", "amount"))
    path = output_dir(spark, "reconcile_prepared_sides")
    out = gap.select(STATUS, "voucher_code", F.col("customer_tax_id").alias("tax_id"), "entry_id",
                     "record_id", "diff_columns", "gap", SECTION)
    schema = write_sections(out, f"{path}/sections")
    write_dataset(a, f"{path}/prepared_a")
    write_dataset(b, f"{path}/prepared_b")
    parts = [read_section(spark, f"{path}/sections", s, schema) for s in ("matches", "only_a", "only_b")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _prepared_sides_sql() -> str:
    from tallyspark.plans.reference_sql import standardized, values_differ, voucher_code

    a = standardized(standardized(standardized(voucher_code("SELECT * FROM sales_register"),
                                               "voucher_code", "v"), "customer_tax_id", "t"),
                     "amount", "m")
    a = (f"SELECT * FROM (SELECT *, CASE WHEN currency = 'USD' THEN m_num * 1050 + 0.0 ELSE m_num END "
         f"AS amount_value FROM ({a})) WHERE amount_value IS NOT NULL")
    a = standardized(a, "amount_value", "x")
    b = standardized(standardized(standardized(
        "SELECT * FROM tax_authority_records WHERE currency = 'PES'", "voucher_code", "v"),
        "counterpart_tax_id", "t"), "total", "m")
    b = standardized(f"SELECT *, m_num AS total_value FROM ({b})", "total_value", "x")
    return (
        f"WITH a AS ({a}), b AS ({b}) "
        "SELECT CASE WHEN a.entry_id IS NOT NULL AND b.record_id IS NOT NULL THEN 'both' "
        "WHEN a.entry_id IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS match_status, "
        "coalesce(a.v_key, b.v_key) AS voucher_code, coalesce(a.t_id, b.t_id) AS tax_id, "
        "a.entry_id, b.record_id, "
        f"CASE WHEN a.entry_id IS NOT NULL AND b.record_id IS NOT NULL THEN "
        f"CASE WHEN {values_differ('a.x', 'b.x')} THEN 'amount' ELSE '' END END AS diff_columns, "
        "CASE WHEN a.entry_id IS NOT NULL AND b.record_id IS NOT NULL THEN "
        "a.amount_value - b.total_value + 0.0 END AS gap "
        "FROM a FULL OUTER JOIN b ON a.v_key = b.v_key AND a.t_id = b.t_id")


PREPARED_SIDES_MATCH_SQL = _prepared_sides_sql()


_SECTIONS_SQL = (
    f"WITH r AS ({SALES_REGISTER_MATCH_SQL}), s AS ("
    "SELECT CASE match_status WHEN 'both' THEN 'matches' WHEN 'left_only' THEN 'only_a' ELSE 'only_b' END AS section, "
    "* FROM r UNION ALL SELECT 'differences', * FROM r WHERE diff_columns <> '') ")
SECTION_PREVIEW_SQL = _SECTIONS_SQL + (
    "SELECT section, row_number() OVER (PARTITION BY section ORDER BY voucher_code, tax_id, entry_id NULLS FIRST, "
    "record_id NULLS FIRST) AS rank, voucher_code, tax_id, entry_id, record_id FROM s QUALIFY rank <= 10")
REPORT_SECTION_ROWS_SQL = _SECTIONS_SQL + (
    "SELECT section, count(*) FROM s GROUP BY section UNION ALL SELECT 'prepared_a', count(*) FROM sales_register "
    "UNION ALL SELECT 'prepared_b', count(*) FROM tax_authority_records")
DISTINCT_VOUCHER_CODES_SQL = _sales_register_keys_sql() + (
    "SELECT (SELECT count(DISTINCT v_key) FROM a), (SELECT count(DISTINCT v_key) FROM b), "
    "(SELECT count(DISTINCT v_key) FROM a WHERE v_key IN (SELECT v_key FROM b))")


def _sales_register_dates_names_sql() -> str:
    from tallyspark.plans.reference_sql import standardized, values_differ

    sides = standardized(standardized(standardized(
        "SELECT r.*, a.issue_date, b.issued_on, a.customer_name, b.counterpart_name FROM r "
        "LEFT JOIN (SELECT DISTINCT ON (entry_id) * FROM sales_register) a USING (entry_id) "
        "LEFT JOIN tax_authority_records b USING (record_id)", "issue_date", "i"), "issued_on", "o"),
        "customer_name", "c")
    return (f"WITH r AS ({SALES_REGISTER_MATCH_SQL}), s AS ({standardized(sides, 'counterpart_name', 'n')}), "
            f"d AS (SELECT *, {values_differ('i', 'o')} AS other_day, {values_differ('c', 'n')} AS other_name FROM s) ")


COUNTS_BY_MONTH_SQL = _sales_register_dates_names_sql() + (
    "SELECT strftime(CASE WHEN match_status = 'right_only' THEN o_day ELSE i_day END, '%Y-%m') AS month, "
    "count_if(match_status = 'both'), count_if(match_status = 'left_only'), count_if(match_status = 'right_only'), "
    "count_if(diff_columns <> '') FROM d GROUP BY month")
DIFFERING_COLUMNS_SQL = _sales_register_dates_names_sql() + (
    "SELECT 'amount', count_if(diff_columns <> '') FROM d UNION ALL "
    "SELECT 'issue_date', count_if(other_day) FROM d WHERE match_status = 'both' UNION ALL "
    "SELECT 'customer_name', count_if(other_name) FROM d WHERE match_status = 'both'")
