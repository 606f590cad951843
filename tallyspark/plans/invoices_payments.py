"""Purchase invoices against supplier payments.

Invoices are side A and payments side B.  The full match needs both the supplier
tax ID (ID form) and the invoice code (canonical key); split payments pair with
their invoice twice.  Approximate variants pair each invoice with at most one
payment whose reference contains, or is contained in, the invoice code.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.staged import add_canonicals, add_key_text, add_number
from tallyspark.operators.align import align_columns
from tallyspark.operators.formulas import Formula, Step, add_formulas
from tallyspark.operators.key_search import shared_values
from tallyspark.operators.reconcile import BOTH, LEFT, RIGHT, STATUS, ComparePair, KeyPair, reconcile
from tallyspark.operators.rules import Rule, filter_rows, relative_day
from tallyspark.plans.reference_sql import standardized
from tallyspark.plans.sales_authority import tagged_sections
from tallyspark.session import job, output_dir
from tallyspark.sources.sections import SECTION, read_section, write_sections
from tallyspark.sources.tables import read_table

MAPPINGS = [("supplier_tax_id", "payee_tax_id"), ("invoice_code", "payment_ref"), ("amount", "amount")]
FULL_KEYS = [
    KeyPair("supplier_tax_id", "payee_tax_id", id_mode=True),
    KeyPair("invoice_code", "payment_ref"),
]
AMOUNT = [ComparePair("amount", "amount")]


def invoices(spark: SparkSession, folder: str, spread: bool = True) -> DataFrame:
    return read_table(spark, folder, "purchase_invoices", spread)


def payments(spark: SparkSession, folder: str, spread: bool = True) -> DataFrame:
    return read_table(spark, folder, "supplier_payments", spread)


def align_payment_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Payments with their mapped columns renamed to the invoice table's names."""
    p = payments(spark, folder)
    return align_columns(p, MAPPINGS, invoices(spark, folder).columns)


def full_reconciliation(spark: SparkSession, folder: str, keep_b_keys: bool = False):
    return reconcile(invoices(spark, folder), payments(spark, folder), FULL_KEYS, AMOUNT,
                     keep_b_keys=keep_b_keys)


@job
def reconcile_invoices_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices and payments matched on supplier tax ID and invoice code, amounts compared.

    Writes the sections matches, only_a, only_b and differences in one job and
    returns the rows read back.
    """
    result = full_reconciliation(spark, folder)
    tagged = tagged_sections(result).select(
        STATUS, F.col("supplier_tax_id").alias("tax_id"), "invoice_code", "invoice_id",
        "payment_id", F.when(F.col(STATUS) == BOTH, F.col("diff_columns") != "").alias(
            "amount_differs"), SECTION)
    path = output_dir(spark, "reconcile_invoices_payments")
    schema = write_sections(tagged, path)
    parts = [read_section(spark, path, s, schema) for s in ("matches", "only_a", "only_b")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).select(
        STATUS, "tax_id", "invoice_code", "invoice_id", "payment_id", "amount_differs")


@job
def keep_b_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Matched pairs with the payment side's raw key after each canonical key."""
    m = full_reconciliation(spark, folder, keep_b_keys=True).matches()
    return m.select("invoice_id", "payment_id", F.col("supplier_tax_id").alias("tax_id"),
                    "payee_tax_id", "invoice_code", "payment_ref")


@job
def select_report_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Matches and differences projected to keys plus chosen columns, without the status."""
    pairs = full_reconciliation(spark, folder).matches()
    differs = F.col("diff_columns") != ""
    sections = F.when(differs, F.array(F.lit("matches"), F.lit("differences"))).otherwise(F.array(F.lit("matches")))
    return pairs.withColumn(SECTION, F.explode(sections)).select(
        SECTION, "invoice_id", "payment_id", F.col("supplier_tax_id").alias("tax_id"), "invoice_code",
        F.when(F.col(SECTION) == "differences", F.col("diff_columns")).alias("diff_columns"), "supplier_name", "amount_A", "amount_B")


@job
def calculated_column(spark: SparkSession, folder: str) -> DataFrame:
    """Matched pairs with paid_ratio = payment amount ÷ invoice amount."""
    m = full_reconciliation(spark, folder).matches()
    m = add_formulas(m, [Formula("paid_ratio", "amount_B", (Step("/", "amount_A"),))])
    return m.select("invoice_id", "payment_id", "paid_ratio")


@job
def suggest_key_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of invoices and payments hold the same values, to choose keys from."""
    return shared_values(read_table(spark, folder, "purchase_invoices", spread=False),
                         read_table(spark, folder, "supplier_payments", spread=False))


@job
def reconcile_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer match on invoice code alone (canonical keys); duplicates multiply."""
    r = reconcile(invoices(spark, folder), payments(spark, folder),
                  [KeyPair("invoice_code", "payment_ref")])
    return r.rows.select(STATUS, "invoice_code", "invoice_id", "payment_id", "amount_A", "amount_B")


@job
def reconcile_default_key(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices and payments matched on the first column name they share, at ten digits.

    What a user gets who names no key: here the amount decides.
    """
    r = reconcile(invoices(spark, folder), payments(spark, folder), key_digits=10)
    return r.rows.select(STATUS, *r.keys, "invoice_id", "payment_id")


@job
def reconcile_payment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """What was invoiced and what was paid per supplier and invoice code, and the gap.

    Instalments add up before they are compared.  Each side is summed by key in one
    grouping over both, so a key with many rows is reduced before the shuffle.
    """
    a = add_number(invoices(spark, folder), "invoiced", "amount").select(
        F.col("supplier_tax_id").alias("tax_id"), "invoice_code", F.lit(1).alias("invoices"), F.lit(0).alias("payments"),
        F.col("invoiced").isNull().cast("int").alias("unreadable"), "invoiced", F.lit(0.0).alias("paid"))
    b = payments(spark, folder).select(
        "payee_tax_id", "payment_ref", F.lit(0), F.lit(1), F.lit(0), F.lit(0.0), F.col("amount").cast("double"))
    rows = add_canonicals(a.union(b), [("tax_id", "tax_id", True), ("invoice_code", "invoice_code", False)])
    totals = rows.groupBy("tax_id", "invoice_code").agg(
        *[F.sum(c).alias(c) for c in ("invoices", "payments", "unreadable")],
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("invoiced", "paid")])
    return totals.withColumn("gap", F.round(F.col("invoiced") - F.col("paid"), 2))


@job
def key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical invoice keys reached by two or more distinct raw texts, with side counts."""
    a = invoices(spark, folder).select(F.col("invoice_code").alias("raw"), F.lit(1).alias("a"),
                                       F.lit(0).alias("b"))
    b = payments(spark, folder).select(F.col("payment_ref").alias("raw"), F.lit(0).alias("a"),
                                       F.lit(1).alias("b"))
    # Pre-aggregate per raw text (map-side combine), then standardise distinct texts only.
    per_raw = a.unionByName(b).groupBy("raw").agg(F.sum("a").alias("ra"), F.sum("b").alias("rb"))
    keyed = add_key_text(per_raw, "key_text", "raw")
    return (
        keyed.groupBy("key_text")
        .agg(F.count("raw").alias("raw_forms"), F.sum("ra").cast("long").alias("rows_a"),
             F.sum("rb").cast("long").alias("rows_b"))
        .filter(F.col("raw_forms") >= 2)
    )


@job
def standardize_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment reference and its canonical key text."""
    df = payments(spark, folder).select("payment_id", "payment_ref")
    return add_key_text(df, "key_text", "payment_ref")


def _approximate(spark: SparkSession, folder: str, keys) -> DataFrame:
    r = reconcile(invoices(spark, folder), payments(spark, folder), keys,
                  a_order=["invoice_id"], b_order=["payment_id"],
                  a_id="invoice_id", b_id="payment_id")
    return r.rows.select("invoice_id", "payment_id", "invoice_code", STATUS)


@job
def reconcile_approximate(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices in id order each take the first free payment whose reference contains
    or is contained in the invoice code."""
    return _approximate(spark, folder, [KeyPair("invoice_code", "payment_ref", approximate=True)])


@job
def reconcile_mixed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """As ``reconcile_approximate``, but the supplier tax IDs must also be equal (ID form)."""
    keys = [KeyPair("supplier_tax_id", "payee_tax_id", id_mode=True),
            KeyPair("invoice_code", "payment_ref", approximate=True)]
    return _approximate(spark, folder, keys)


@job
def filter_after(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices whose due date reads as a moment after 30 June 2026."""
    df = invoices(spark, folder).select("invoice_id", "due_date")
    return filter_rows(df, [Rule("due_date", "after", "2026-06-30")])


@job
def filter_not_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices whose status is anything but exactly 'open' (null included)."""
    df = invoices(spark, folder, spread=False).select("invoice_id", "status")
    return filter_rows(df, [Rule("status", "not_equals", "open")])


# The as-of day the relative-date filter is pinned to.
RELATIVE_AS_OF = _dt.date(2026, 3, 15)


@job
def filter_relative_date(spark: SparkSession, folder: str) -> DataFrame:
    """Payments made after the first day of last month, relative to the pinned as-of day."""
    df = payments(spark, folder, spread=False).select("payment_id", "paid_on")
    day = relative_day("last_month", RELATIVE_AS_OF)
    return filter_rows(df, [Rule("paid_on", "after", day)])


@job
def align_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Payments renamed to the invoice table's column names."""
    return align_payment_columns(spark, folder).select(
        "payment_id", "supplier_tax_id", "invoice_code", "paid_on", "amount", "method")


# Reference SQL (DuckDB) stating what some of these jobs return.

PAYMENT_REFERENCE_KEYS_SQL = (
    "SELECT payment_id, payment_ref, k_key AS key_text FROM ("
    + standardized("SELECT payment_id, payment_ref FROM supplier_payments", "payment_ref", "k") + ")")
INVOICES_DUE_AFTER_JUNE_2026_SQL = (
    "SELECT invoice_id, due_date FROM ("
    + standardized("SELECT invoice_id, due_date FROM purchase_invoices", "due_date", "d")
    + ") WHERE d_mom > TIMESTAMP '2026-06-30 00:00:00'")
INVOICES_NOT_OPEN_SQL = (
    "SELECT invoice_id, status FROM purchase_invoices WHERE status IS DISTINCT FROM 'open'")
PAYMENTS_AFTER_LAST_MONTH_SQL = (
    "SELECT payment_id, paid_on FROM supplier_payments WHERE paid_on > TIMESTAMP '2026-02-01 00:00:00'")
INVOICE_CODE_OUTER_MATCH_SQL = (
    "WITH a AS (" + standardized("SELECT invoice_id, invoice_code, amount FROM purchase_invoices",
                                 "invoice_code", "k") + "), "
    "b AS (" + standardized("SELECT payment_id, payment_ref, amount FROM supplier_payments",
                            "payment_ref", "k") + ") "
    "SELECT CASE WHEN a.invoice_id IS NOT NULL AND b.payment_id IS NOT NULL THEN 'both' "
    "WHEN a.invoice_id IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS match_status, "
    "coalesce(a.k_key, b.k_key) AS invoice_code, a.invoice_id, b.payment_id, "
    "a.amount AS amount_A, b.amount AS amount_B FROM a FULL OUTER JOIN b ON a.k_key = b.k_key")


def _invoice_payment_pairs_sql() -> str:
    from tallyspark.plans.reference_sql import values_differ

    a = standardized(standardized(standardized("SELECT * FROM purchase_invoices", "supplier_tax_id", "t"),
                                  "invoice_code", "k"), "amount", "m")
    b = standardized(standardized(standardized("SELECT * FROM supplier_payments", "payee_tax_id", "t"),
                                  "payment_ref", "k"), "amount", "m")
    return (
        f"WITH a AS ({a}), b AS ({b}), j AS (SELECT a.invoice_id, b.payment_id, a.supplier_name, "
        f"a.amount AS amount_A, b.amount AS amount_B, b.payee_tax_id, b.payment_ref, "
        f"coalesce(a.t_id, b.t_id) AS tax_id, coalesce(a.k_key, b.k_key) AS invoice_code, "
        f"a.invoice_id IS NOT NULL AS in_a, b.payment_id IS NOT NULL AS in_b, "
        f"{values_differ('a.m', 'b.m')} AS differs "
        f"FROM a FULL OUTER JOIN b ON a.t_id = b.t_id AND a.k_key = b.k_key) "
    )


INVOICE_PAYMENT_MATCH_SQL = _invoice_payment_pairs_sql() + (
    "SELECT CASE WHEN in_a AND in_b THEN 'both' WHEN in_a THEN 'left_only' ELSE 'right_only' END "
    "AS match_status, tax_id, invoice_code, invoice_id, payment_id, "
    "CASE WHEN in_a AND in_b THEN differs END AS amount_differs FROM j")
INVOICE_PAYMENT_RAW_KEYS_SQL = _invoice_payment_pairs_sql() + (
    "SELECT invoice_id, payment_id, tax_id, payee_tax_id, invoice_code, payment_ref FROM j "
    "WHERE in_a AND in_b")
INVOICE_PAYMENT_REPORT_COLUMNS_SQL = _invoice_payment_pairs_sql() + (
    "SELECT 'matches' AS section, invoice_id, payment_id, tax_id, invoice_code, "
    "CAST(NULL AS VARCHAR) AS diff_columns, supplier_name, amount_A, amount_B FROM j WHERE in_a AND in_b "
    "UNION ALL SELECT 'differences', invoice_id, payment_id, tax_id, invoice_code, 'amount', "
    "supplier_name, amount_A, amount_B FROM j WHERE in_a AND in_b AND differs")
INVOICE_PAYMENT_RATIO_SQL = (
    "SELECT invoice_id, payment_id, CASE WHEN m_num <> 0 THEN amount_B / m_num + 0.0 END AS paid_ratio "
    "FROM (" + standardized(_invoice_payment_pairs_sql() + "SELECT * FROM j WHERE in_a AND in_b",
                            "amount_A", "m") + ")")
SHARED_AMOUNT_MATCH_SQL = (
    "WITH a AS (" + standardized("SELECT invoice_id, amount FROM purchase_invoices", "amount", "k", 10) + "), "
    "b AS (" + standardized("SELECT payment_id, amount FROM supplier_payments", "amount", "k", 10) + ") "
    "SELECT CASE WHEN invoice_id IS NULL THEN 'right_only' WHEN payment_id IS NULL THEN 'left_only' ELSE 'both' END, "
    "coalesce(a.k_key, b.k_key) AS amount, invoice_id, payment_id FROM a FULL OUTER JOIN b ON a.k_key = b.k_key")
PAYMENT_TOTALS_SQL = (
    "WITH a AS (" + standardized(standardized(standardized("SELECT * FROM purchase_invoices", "supplier_tax_id", "t"),
                                              "invoice_code", "k"), "amount", "m") + "), "
    "b AS (" + standardized(standardized("SELECT * FROM supplier_payments", "payee_tax_id", "t"),
                            "payment_ref", "k") + "), "
    "u AS (SELECT t_id, k_key, 1 AS i, 0 AS p, CAST(m_num IS NULL AS INTEGER) AS bad, m_num AS due, 0 AS paid FROM a "
    "UNION ALL SELECT t_id, k_key, 0, 1, 0, 0, amount FROM b) "
    "SELECT t_id, k_key, sum(i), sum(p), sum(bad), coalesce(sum(due), 0), coalesce(sum(paid), 0), "
    "round(coalesce(sum(due), 0) - coalesce(sum(paid), 0), 2) + 0.0 FROM u GROUP BY t_id, k_key")
KEY_COLLISIONS_SQL = (
    "SELECT k_key, count(DISTINCT raw), count_if(side = 'a'), count_if(side = 'b') FROM ("
    + standardized("SELECT 'a' AS side, invoice_code AS raw FROM purchase_invoices "
                   "UNION ALL SELECT 'b', payment_ref FROM supplier_payments", "raw", "k")
    + ") GROUP BY k_key HAVING count(DISTINCT raw) >= 2")


def _shared_values_sql() -> str:
    def forms(table: str, columns: dict[str, bool]) -> str:
        """(column, mode, form); the flag says whether the column is text."""
        parts = []
        for name, is_text in columns.items():
            plain = standardized(f"SELECT {name} AS v FROM {table} WHERE {name} IS NOT NULL", "v", "p")
            ident = plain if is_text else standardized(f"SELECT p_key FROM ({plain})", "p_key", "p")
            parts += [f"SELECT '{name}' AS c, 'plain' AS mode, p_key AS form FROM ({plain})",
                      f"SELECT '{name}', 'id', p_id FROM ({ident})"]
        return "SELECT DISTINCT * FROM (" + " UNION ALL ".join(parts) + ") WHERE form <> ''"

    a = forms("purchase_invoices", {
        "invoice_id": False, "supplier_tax_id": True, "supplier_name": True, "invoice_code": True, "invoice_date": True,
        "due_date": True, "currency": True, "amount": True, "status": True})
    b = forms("supplier_payments", {
        "payment_id": False, "payee_tax_id": True, "payment_ref": True, "paid_on": False, "amount": False, "method": True})
    return (
        f"WITH a AS ({a}), b AS ({b}), na AS (SELECT c, mode, count(*) AS n FROM a GROUP BY ALL), "
        "nb AS (SELECT c, mode, count(*) AS n FROM b GROUP BY ALL), "
        "s AS (SELECT a.c AS ca, b.c AS cb, mode, count(*) AS n FROM a JOIN b USING (mode, form) GROUP BY ALL) "
        "SELECT na.c AS column_a, nb.c AS column_b, mode, na.n AS distinct_a, nb.n AS distinct_b, coalesce(s.n, 0) AS shared "
        "FROM na JOIN nb USING (mode) LEFT JOIN s ON s.ca = na.c AND s.cb = nb.c AND s.mode = na.mode")


SHARED_KEY_VALUES_SQL = _shared_values_sql()
