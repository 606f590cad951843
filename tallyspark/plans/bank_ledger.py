"""Bank statement lines against accounting ledger entries.

The two sides share references written differently ('K10300443' against
'10300443', '000010088178' against '10088178').  Exact jobs compare canonical
keys; the one-to-one job pairs references that contain each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.compare import blank_text
from tallyspark.functions.staged import add_day, add_values_differ
from tallyspark.operators.containment import containment_pairs
from tallyspark.operators.reconcile import BOTH, LEFT, RIGHT, STATUS, ComparePair, KeyPair, reconcile
from tallyspark.operators.rules import Rule, Transform, filter_rows
from tallyspark.operators.updates import Update, apply_updates
from tallyspark.plans.reference_sql import contains_pair, standardized, strip
from tallyspark.plans.sales_authority import tagged_sections
from tallyspark.session import job, output_dir
from tallyspark.sources.sections import SECTION, read_section, write_dataset, write_sections
from tallyspark.sources.tables import read_table


def statement(spark: SparkSession, folder: str, spread: bool = True) -> DataFrame:
    return read_table(spark, folder, "bank_statement", spread)


def ledger(spark: SparkSession, folder: str, spread: bool = True) -> DataFrame:
    return read_table(spark, folder, "ledger_entries", spread)


def _exact(spark: SparkSession, folder: str):
    a = statement(spark, folder).select("line_id", "reference")
    b = ledger(spark, folder).select("entry_id", "reference")
    return reconcile(a, b, [KeyPair("reference", "reference")], match_blank_keys=False)


@job
def matched_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a bank line and a ledger entry with equal canonical reference."""
    return _exact(spark, folder).matches().select("line_id", "entry_id", "reference")


@job
def unmatched_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bank lines and ledger entries without a partner under exact reference matching."""
    a = statement(spark, folder).select("line_id", F.col("reference").alias("raw"))
    b = ledger(spark, folder).select("entry_id", F.col("reference").alias("raw"))
    a = a.withColumn("reference", F.col("raw"))
    b = b.withColumn("reference", F.col("raw"))
    r = reconcile(a, b, [KeyPair("reference", "reference")], match_blank_keys=False)
    left = F.col(STATUS) == LEFT
    return r.rows.where(F.col(STATUS) != BOTH).select(
        F.when(left, "only_a").otherwise("only_b").alias("side"), F.when(left, F.col("line_id")).otherwise(F.col("entry_id")).alias("row_id"),
        F.when(left, F.col("raw_A")).otherwise(F.col("raw_B")).alias("reference"))


@job
def containment_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of distinct trimmed references where one contains the other."""
    a = statement(spark, folder).filter(F.col("reference").isNotNull()).select(
        blank_text(F.col("reference")).alias("a_key"))
    b = ledger(spark, folder).filter(F.col("reference").isNotNull()).select(
        blank_text(F.col("reference")).alias("b_key"))
    return containment_pairs(a, b, "a_key", "b_key")


DEBIT_SIGN = Update(Rule("kind", "equals", "DEBITO"), "amount", "negate")


def bank_ledger_reconciliation(spark: SparkSession, folder: str, compare_key: bool = False):
    """Debits negated, then one-to-one pairing on references that contain each other."""
    a = apply_updates(statement(spark, folder), [DEBIT_SIGN])
    b = ledger(spark, folder)
    compares = [ComparePair("amount", "amount")]
    if compare_key:
        compares.append(ComparePair("reference", "reference"))
    return reconcile(a, b, [KeyPair("reference", "reference", approximate=True)], compares,
                     a_order=["line_id"], b_order=["entry_id"], a_id="line_id")


@job
def reconcile_bank_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Bank lines paired one-to-one with ledger entries; amounts compared; sections written."""
    r = bank_ledger_reconciliation(spark, folder)
    tagged = tagged_sections(r).select(
        "line_id", "entry_id", STATUS,
        F.when(F.col(STATUS) == BOTH, F.col("diff_columns") != "").alias("amount_differs"),
        SECTION)
    path = output_dir(spark, "reconcile_bank_ledger")
    schema = write_sections(tagged, path)
    parts = [read_section(spark, path, s, schema) for s in ("matches", "only_a", "only_b")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).select(
        "line_id", "entry_id", STATUS, "amount_differs")


@job
def month_end_bank_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: both totals, what is open on each side, and the differences that explain the rest.

    A pair is open on the side that comes first until the month of its later side, so
    every row counts in one month and every pair in another, and running sums over the
    months give each month end.
    """
    rows = bank_ledger_reconciliation(spark, folder).rows

    def cents(amount: str):
        exact = F.nanvl(F.col(amount).cast("double"), F.lit(0.0)).cast("decimal(28,6)")
        return F.coalesce(exact, F.lit(0)).cast("decimal(28,6)")

    def month(moment: str):
        return F.trunc(F.col(moment).cast("date"), "month")

    def event(when, kind: str):
        return F.struct(when.alias("month"), F.lit(kind).alias("kind"), cents("amount_A").alias("bank"), cents("amount_B").alias("ledger"))

    bank, entry = month("value_date"), month("posted_at")
    events = rows.select(F.explode(F.array(
        event(bank, "bank"), event(entry, "entry"), event(F.when(F.col(STATUS) == BOTH, F.greatest(bank, entry)), "pair"),
    )).alias("x")).select("x.*").where("month IS NOT NULL")

    def total(column: str, kind: str):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(column))), F.lit(0))

    monthly = events.groupBy("month").agg(
        total("bank", "bank").alias("bank"), total("ledger", "entry").alias("ledger"),
        total("bank", "pair").alias("paired_bank"), total("ledger", "pair").alias("paired_ledger"),
        *[F.count_if(F.col("kind") == kind).alias(name) for name, kind in (("lines", "bank"), ("entries", "entry"), ("pairs", "pair"))])
    monthly = write_dataset(monthly, output_dir(spark, "month_end_bank_reconciliation"))
    span = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL")
    months = span.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    # One row a month: the running sums need no more than a task.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    sums = months.join(monthly, "month", "left").select("month", *[
        F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in monthly.columns if c != "month"])

    def rounded(value):
        return F.round(value, 2).cast("double")

    return sums.select(
        F.date_format("month", "yyyy-MM").alias("month"), rounded(F.col("bank")).alias("bank_total"),
        rounded(F.col("ledger")).alias("ledger_total"), (F.col("lines") - F.col("pairs")).alias("open_bank_lines"),
        rounded(F.col("bank") - F.col("paired_bank")).alias("open_bank"),
        (F.col("entries") - F.col("pairs")).alias("open_ledger_entries"),
        rounded(F.col("ledger") - F.col("paired_ledger")).alias("open_ledger"),
        rounded(F.col("paired_bank") - F.col("paired_ledger")).alias("differences"))


@job
def diff_on_key(spark: SparkSession, folder: str) -> DataFrame:
    """Approximately matched pairs with their raw references and whether those differ."""
    r = bank_ledger_reconciliation(spark, folder, compare_key=True)
    return r.pairs_with_flags().select(
        "line_id", "entry_id", "reference_A", "reference_B",
        F.col("__differs__reference").alias("differs"))


@job
def reconcile_in_two_passes(spark: SparkSession, folder: str) -> DataFrame:
    """Pair bank and ledger rows by reference, then the rest by day and signed amount.

    Blank references, days and amounts pair with nothing.  The result is written as the
    sections ``pairs`` and ``open``, the latter with the rows left for someone to look at.
    """
    path = output_dir(spark, "reconcile_in_two_passes")
    bank = add_day(apply_updates(statement(spark, folder), [DEBIT_SIGN]), "bank_day", "posted_on")
    bank = bank.select("line_id", "reference", "bank_day", F.col("amount").alias("bank_amount"))
    entries = ledger(spark, folder).select("entry_id", "reference", F.col("entry_date").cast("date").alias("entry_day"),
                                           F.col("amount").alias("entry_amount"))
    first = write_dataset(reconcile(bank, entries, [KeyPair("reference", "reference")],
                                    match_blank_keys=False).rows, f"{path}/by_reference")
    second = reconcile(
        first.where(F.col(STATUS) == LEFT).select("line_id", "bank_day", "bank_amount"),
        first.where(F.col(STATUS) == RIGHT).select("entry_id", "entry_day", "entry_amount"),
        [KeyPair("bank_day", "entry_day"), KeyPair("bank_amount", "entry_amount")],
        match_blank_keys=False).rows

    def result(rows: DataFrame, pass_no: int) -> DataFrame:
        return rows.select(STATUS, F.when(F.col(STATUS) == BOTH, pass_no).alias("pass_no"), "line_id", "entry_id")

    rows = result(first.where(F.col(STATUS) == BOTH), 1).union(result(second, 2))
    section = F.when(F.col(STATUS) == BOTH, "pairs").otherwise("open")
    schema = write_sections(rows.withColumn(SECTION, section), f"{path}/sections")
    return read_section(spark, f"{path}/sections", "pairs", schema).union(
        read_section(spark, f"{path}/sections", "open", schema))


@job
def conditional_update(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered updates of bank amounts: debits negated, dollars rescaled, a no-op division."""
    updates = [
        DEBIT_SIGN,
        Update(Rule("currency", "equals", "USD"), "amount", "multiply", 1050),
        Update(Rule("amount", "less", -1000000), "amount", "divide", 0),
    ]
    df = statement(spark, folder).select("line_id", "kind", "currency", "amount")
    return apply_updates(df, updates).select("line_id", "amount")


@job
def filter_and_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger entries kept by either rule, each rule's transform applied in order."""
    df = ledger(spark, folder, spread=False).select("entry_id", F.col("amount").cast("double").alias("amount"))
    rules = [
        Rule("amount", "less", 0, transforms=(_t("negate"),)),
        Rule("amount", "greater", 1000, transforms=(_t("divide", 1000),)),
    ]
    return filter_rows(df, rules, "OR")


def _t(op, operand=None):
    return Transform("amount", op, operand)


@job
def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Bank lines whose kind is exactly DEBITO."""
    df = statement(spark, folder, spread=False).select("line_id", "kind")
    return filter_rows(df, [Rule("kind", "equals", "DEBITO")])


@job
def filter_less(spark: SparkSession, folder: str) -> DataFrame:
    """Bank lines with an amount below 100."""
    df = statement(spark, folder, spread=False).select("line_id", "amount")
    return filter_rows(df, [Rule("amount", "less", 100)])


@job
def filter_contains(spark: SparkSession, folder: str) -> DataFrame:
    """Bank lines whose description matches 'transf\\.? recib' anywhere, any case."""
    df = statement(spark, folder, spread=False).select("line_id", "description")
    return filter_rows(df, [Rule("description", "contains", r"transf\.? recib")])


@job
def filter_any(spark: SparkSession, folder: str) -> DataFrame:
    """Bank lines that are debits, or above 50000, or without a reference."""
    df = statement(spark, folder, spread=False).select("line_id", "kind", "amount", "reference")
    rules = [Rule("kind", "equals", "DEBITO"), Rule("amount", "greater", 50000),
             Rule("reference", "is_null")]
    return filter_rows(df, rules, "OR")


@job
def filter_between(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger entries with an amount between -1000 and 1000, both included."""
    df = ledger(spark, folder, spread=False).select("entry_id", "amount")
    return filter_rows(df, [Rule("amount", "between", -1000, 1000)], types={"amount": "float"})


@job
def filter_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger entries that carry a counterparty tax ID (an empty text counts)."""
    df = ledger(spark, folder, spread=False).select("entry_id", "counterparty_tax_id")
    return filter_rows(df, [Rule("counterparty_tax_id", "not_null")])


# Reference SQL (DuckDB) stating what some of these jobs return.

BANK_DEBIT_LINES_SQL = "SELECT line_id, kind FROM bank_statement WHERE kind = 'DEBITO'"
BANK_SMALL_AMOUNTS_SQL = (
    "SELECT line_id, amount FROM bank_statement WHERE amount < 100 AND NOT isnan(amount)")
BANK_TRANSFER_RECEIVED_SQL = (
    "SELECT line_id, description FROM bank_statement "
    "WHERE regexp_matches(description, 'transf\\.? recib', 'i')")
BANK_ANY_RULE_SQL = (
    "SELECT line_id, kind, amount, reference FROM bank_statement "
    "WHERE kind = 'DEBITO' OR amount > 50000 OR reference IS NULL")
LEDGER_SMALL_AMOUNTS_SQL = (
    "SELECT entry_id, amount FROM ledger_entries WHERE amount BETWEEN -1000 AND 1000")
LEDGER_WITH_COUNTERPARTY_SQL = (
    "SELECT entry_id, counterparty_tax_id FROM ledger_entries WHERE counterparty_tax_id IS NOT NULL")
BANK_AMOUNTS_UPDATED_SQL = (
    "WITH s1 AS (SELECT line_id, currency, CASE WHEN kind = 'DEBITO' THEN amount * -1 + 0.0 "
    "ELSE amount END AS amount FROM bank_statement), "
    "s2 AS (SELECT line_id, CASE WHEN currency = 'USD' THEN amount * 1050 + 0.0 ELSE amount END "
    "AS amount FROM s1) SELECT line_id, amount FROM s2")
LEDGER_FILTERED_TRANSFORMED_SQL = (
    "WITH kept AS (SELECT entry_id, CAST(amount AS DOUBLE) AS amount FROM ledger_entries "
    "WHERE amount < 0 OR amount > 1000), "
    "r1 AS (SELECT entry_id, CASE WHEN amount < 0 THEN amount * -1 + 0.0 ELSE amount END AS amount "
    "FROM kept) SELECT entry_id, CASE WHEN amount > 1000 THEN amount / 1000 + 0.0 ELSE amount END "
    "AS amount FROM r1")
REFERENCE_PAIRS_SQL = (
    "WITH a AS (" + standardized("SELECT line_id, reference FROM bank_statement", "reference", "r") + "), "
    "b AS (" + standardized("SELECT entry_id, reference FROM ledger_entries", "reference", "r") + ") "
    "SELECT a.line_id, b.entry_id, a.r_key AS reference FROM a JOIN b ON a.r_key = b.r_key "
    "WHERE a.r_key <> ''")
REFERENCES_WITHOUT_PARTNER_SQL = (
    "WITH a AS (" + standardized("SELECT line_id, reference FROM bank_statement", "reference", "r") + "), "
    "b AS (" + standardized("SELECT entry_id, reference FROM ledger_entries", "reference", "r") + ") "
    "SELECT 'only_a' AS side, line_id AS row_id, reference FROM a "
    "WHERE r_key = '' OR r_key NOT IN (SELECT r_key FROM b) "
    "UNION ALL SELECT 'only_b', entry_id, reference FROM b "
    "WHERE r_key = '' OR r_key NOT IN (SELECT r_key FROM a)")
CONTAINED_REFERENCES_SQL = (
    "WITH a AS (SELECT DISTINCT " + strip("reference") + " AS a_key FROM bank_statement "
    "WHERE reference IS NOT NULL), b AS (SELECT DISTINCT " + strip("reference") + " AS b_key "
    "FROM ledger_entries WHERE reference IS NOT NULL) "
    "SELECT a_key, b_key FROM a, b WHERE " + contains_pair("a_key", "b_key"))


def _two_passes_sql() -> str:
    a = "SELECT line_id, reference, posted_on, if(kind = 'DEBITO', -amount, amount) AS amount FROM bank_statement"
    b = "SELECT row_number() OVER () AS n, entry_id, reference, CAST(entry_date AS DATE) AS day, amount FROM ledger_entries"
    a = standardized(standardized(standardized(a, "reference", "r"), "posted_on", "d"), "amount", "m")
    b = standardized(standardized(b, "reference", "r"), "amount", "m")
    return (
        f"WITH a AS ({a}), b AS MATERIALIZED ({b}), "
        "p1 AS (SELECT line_id, n, entry_id FROM a JOIN b ON a.r_key = b.r_key AND a.r_key <> ''), "
        "a2 AS (SELECT * FROM a WHERE line_id NOT IN (SELECT line_id FROM p1)), "
        "b2 AS (SELECT * FROM b WHERE n NOT IN (SELECT n FROM p1)), "
        "p2 AS (SELECT line_id, n, entry_id FROM a2 JOIN b2 ON a2.d_day = b2.day AND a2.m_key = b2.m_key AND a2.m_key <> '') "
        "SELECT 'both', 1, line_id, entry_id FROM p1 UNION ALL SELECT 'both', 2, line_id, entry_id FROM p2 "
        "UNION ALL SELECT 'left_only', NULL, line_id, NULL FROM a2 WHERE line_id NOT IN (SELECT line_id FROM p2) "
        "UNION ALL SELECT 'right_only', NULL, NULL, entry_id FROM b2 WHERE n NOT IN (SELECT n FROM p2)")


TWO_PASSES_SQL = _two_passes_sql()
