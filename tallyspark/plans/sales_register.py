"""Single-table jobs on the sales register: standardised columns, voucher codes, filters.

The filter job derives a voucher code, rescales foreign-currency amounts, keeps
the rows passing every rule and writes them: scan, project, filter and write in
one stage with no shuffle.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.staged import add_day, add_number
from tallyspark.operators.profile import numeric_columns as numeric_column_profile
from tallyspark.operators.rules import Rule, filter_rows, rule_flags
from tallyspark.operators.updates import Update, apply_updates
from tallyspark.operators.vouchers import add_voucher_code, add_voucher_letter, voucher_problems
from tallyspark.plans.reference_sql import NUMBER, standardized, strip
from tallyspark.plans.reference_sql import voucher_code as sql_voucher_code
from tallyspark.plans.sales_authority import sales_with_codes
from tallyspark.session import job, output_dir
from tallyspark.sources.sections import write_dataset
from tallyspark.sources.tables import read_table

log = logging.getLogger(__name__)

# The filter job: amounts in US dollars are rescaled to pesos at this rate.
USD_RATE = 1050.0


def sales(spark: SparkSession, folder: str, spread: bool = True) -> DataFrame:
    return read_table(spark, folder, "sales_register", spread)


@job
def standardize_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Each sales row's amount text and the number it stands for."""
    df = sales(spark, folder).select("entry_id", "amount")
    return add_number(df, "amount_value", "amount")


@job
def standardize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each sales row's issue date text and its calendar day (day first, time ignored)."""
    df = sales(spark, folder).select("entry_id", "issue_date")
    return add_day(df, "issue_day", "issue_date")


@job
def voucher_type_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each sales row's voucher type text and its tax letter ('' when none)."""
    df = sales(spark, folder).select("entry_id", "voucher_type")
    return add_voucher_letter(df, read_table(spark, folder, "voucher_types"), "voucher_type")


@job
def voucher_code(spark: SparkSession, folder: str) -> DataFrame:
    """Each sales row's voucher code: point of sale, number and type letter."""
    return sales_with_codes(spark, folder).select("entry_id", "voucher_code")


@job
def voucher_code_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows whose voucher code was built from unusable parts, written as a quarantine."""
    df = sales(spark, folder).select("entry_id", "voucher_type", "point_of_sale", "voucher_number")
    df = add_voucher_code(df, read_table(spark, folder, "voucher_types"), "voucher_type",
                          "point_of_sale", "voucher_number", letter_out="letter")
    listed = df.select(
        "entry_id", "voucher_code",
        voucher_problems(df, "letter", "point_of_sale", "voucher_number").alias("problems"),
    ).filter(F.col("problems") != "")
    return write_dataset(listed, output_dir(spark, "voucher_code_problems"))


@job
def numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Sales register columns usable in arithmetic."""
    return numeric_column_profile(sales(spark, folder))


@job
def filter_before(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows whose issue date reads as a moment before 1 June 2025."""
    df = sales(spark, folder).select("entry_id", "issue_date")
    return filter_rows(df, [Rule("issue_date", "before", "2025-06-01")])


@job
def filter_all(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows issued in 2026, in pesos, above five thousand (every rule must hold)."""
    df = sales(spark, folder).select("entry_id", "issue_date", "currency", "amount")
    rules = [
        Rule("issue_date", "after", "2025-12-31"),
        Rule("currency", "equals", "ARS"),
        Rule("amount", "greater", 5000),
    ]
    return filter_rows(df, rules, "AND", types={"amount": "float"})


@job
def filter_starts_with(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows whose seller code starts with the letter K."""
    df = sales(spark, folder, spread=False).select("entry_id", "seller_code")
    return filter_rows(df, [Rule("seller_code", "starts_with", "K")])


@job
def filter_is_null(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows without a customer tax ID (an empty text is a value)."""
    df = sales(spark, folder, spread=False).select("entry_id", "loaded_at", "customer_tax_id")
    return filter_rows(df, [Rule("customer_tax_id", "is_null")]).select("entry_id", "loaded_at")


EXPORT_UPDATES = [Update(Rule("currency", "equals", "USD"), "amount_value", "multiply", USD_RATE)]
EXPORT_RULES = [Rule("customer_tax_id", "not_null"), Rule("amount_value", "greater", 100000)]


def _export_input(spark: SparkSession, folder: str) -> DataFrame:
    df = sales_with_codes(spark, folder).select(
        "entry_id", "voucher_code", "customer_tax_id", "currency", "amount")
    df = add_number(df, "amount_value", "amount")
    return apply_updates(df, EXPORT_UPDATES)


@job
def filter_export_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Build voucher codes, rescale dollar amounts, keep rows passing every rule, write them.

    Logs the rows read and the rows kept, both counted while they are written.
    """
    path, read, kept = output_dir(spark, "filter_export_sales"), Observation(), Observation()
    rows = _export_input(spark, folder).observe(read, F.count(F.lit(1)).alias("rows"))
    rows = filter_rows(rows, EXPORT_RULES, "AND").observe(kept, F.count(F.lit(1)).alias("rows"))
    written = write_dataset(rows, path)
    log.info("filter_export_sales read %d rows, kept %d, written to %s", read.get["rows"], kept.get["rows"], path)
    return written


@job
def filter_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns loaded, rows kept and updates configured by the filter job."""
    raw = sales(spark, folder)
    flagged, flags = rule_flags(_export_input(spark, folder), EXPORT_RULES)
    kept = reduce(lambda x, y: x & y, [F.col(f) for f in flags])
    return flagged.agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.lit(len(raw.columns)).cast("int").alias("columns_loaded"),
        F.count_if(kept).alias("rows_kept"),
        F.lit(len(EXPORT_UPDATES)).cast("int").alias("updates"),
    )


@job
def filter_sales_by_name_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows whose customer name matches 'ález' (any case) with amount above 10000; written."""
    df = sales(spark, folder).select("entry_id", "customer_name", "amount")
    df = add_number(df, "amount_value", "amount")
    rules = [Rule("customer_name", "contains", "ález"), Rule("amount_value", "greater", 10000)]
    kept = filter_rows(df, rules, "AND")
    return write_dataset(kept, output_dir(spark, "filter_sales_by_name_amount"))


# Reference SQL (DuckDB) stating what some of these jobs return.

SALES_AMOUNT_NUMBERS_SQL = (
    "SELECT entry_id, amount, a_num AS amount_value FROM ("
    + standardized("SELECT entry_id, amount FROM sales_register", "amount", "a") + ")")
SALES_ISSUE_DAYS_SQL = (
    "SELECT entry_id, issue_date, d_day AS issue_day FROM ("
    + standardized("SELECT entry_id, issue_date FROM sales_register", "issue_date", "d") + ")")
SALES_VOUCHER_LETTERS_SQL = (
    "SELECT entry_id, voucher_type, letter FROM ("
    + sql_voucher_code("SELECT entry_id, voucher_type, point_of_sale, voucher_number FROM sales_register")
    + ")")
SALES_VOUCHER_CODES_SQL = (
    "SELECT entry_id, voucher_code FROM ("
    + sql_voucher_code("SELECT entry_id, voucher_type, point_of_sale, voucher_number FROM sales_register")
    + ")")
SALES_ISSUED_BEFORE_JUNE_2025_SQL = (
    "SELECT entry_id, issue_date FROM ("
    + standardized("SELECT entry_id, issue_date FROM sales_register", "issue_date", "d")
    + ") WHERE d_mom < TIMESTAMP '2025-06-01 00:00:00'")
SALES_2026_PESOS_ABOVE_5000_SQL = (
    "SELECT entry_id, issue_date, currency, amount FROM ("
    + standardized(standardized("SELECT entry_id, issue_date, currency, amount FROM sales_register",
                                "issue_date", "d"), "amount", "a")
    + ") WHERE d_mom > TIMESTAMP '2025-12-31 00:00:00' AND currency = 'ARS' AND a_num > 5000")
SALES_SELLER_K_SQL = (
    "SELECT entry_id, seller_code FROM sales_register WHERE starts_with(seller_code, 'K')")
SALES_WITHOUT_TAX_ID_SQL = (
    "SELECT entry_id, loaded_at FROM sales_register WHERE customer_tax_id IS NULL")
SALES_EXPORT_ROWS_SQL = (
    "SELECT entry_id, voucher_code, customer_tax_id, currency, amount, amount_value FROM ("
    "SELECT *, CASE WHEN currency = 'USD' THEN a_num * 1050 + 0.0 ELSE a_num END AS amount_value FROM ("
    + standardized(sql_voucher_code("SELECT * FROM sales_register"), "amount", "a")
    + ")) WHERE customer_tax_id IS NOT NULL AND amount_value > 100000")
SALES_NAMES_LIKE_ALEZ_SQL = (
    "SELECT entry_id, customer_name, amount, a_num FROM ("
    + standardized("SELECT entry_id, customer_name, amount FROM sales_register", "amount", "a")
    + ") WHERE regexp_matches(customer_name, '(?i)ález') AND a_num > 10000")
SALES_EXPORT_COUNTS_SQL = (
    "SELECT (SELECT count(*) FROM sales_register), (SELECT count(*) FROM (DESCRIBE sales_register)), "
    f"(SELECT count(*) FROM ({SALES_EXPORT_ROWS_SQL})), 1")


def _voucher_problems_sql() -> str:
    def unread(column: str) -> str:
        text = f"replace({strip(column)}, ',', '.')"
        return f"NOT coalesce(regexp_full_match({text}, '{NUMBER}') AND isfinite(TRY_CAST({text} AS DOUBLE)), false)"

    return (
        "SELECT * FROM (SELECT entry_id, voucher_code, concat_ws(', ', CASE WHEN letter = '' THEN 'letter' END, "
        f"CASE WHEN {unread('point_of_sale')} THEN 'point_of_sale' END, CASE WHEN {unread('voucher_number')} THEN 'number' END) "
        f"AS problems FROM ({sql_voucher_code('SELECT * FROM sales_register')})) WHERE problems <> ''")


SALES_VOUCHER_PROBLEMS_SQL = _voucher_problems_sql()
