"""Each job with reference SQL returns exactly what the SQL states (DuckDB over the tables)."""

import datetime
import decimal
import glob
import os
from collections import Counter

import duckdb
import pytest

from tallyspark.plans import authority, bank_ledger, date_orders, invoices_payments, registry
from tallyspark.plans import sales_authority, sales_register, uploads
from tallyspark.session import configure

CASES = {
    "filter_equals": (bank_ledger.filter_equals, bank_ledger.BANK_DEBIT_LINES_SQL),
    "filter_less": (bank_ledger.filter_less, bank_ledger.BANK_SMALL_AMOUNTS_SQL),
    "filter_contains": (bank_ledger.filter_contains, bank_ledger.BANK_TRANSFER_RECEIVED_SQL),
    "filter_any": (bank_ledger.filter_any, bank_ledger.BANK_ANY_RULE_SQL),
    "filter_between": (bank_ledger.filter_between, bank_ledger.LEDGER_SMALL_AMOUNTS_SQL),
    "filter_not_null": (bank_ledger.filter_not_null, bank_ledger.LEDGER_WITH_COUNTERPARTY_SQL),
    "conditional_update": (bank_ledger.conditional_update, bank_ledger.BANK_AMOUNTS_UPDATED_SQL),
    "filter_and_transform": (bank_ledger.filter_and_transform,
                             bank_ledger.LEDGER_FILTERED_TRANSFORMED_SQL),
    "matched_rows": (bank_ledger.matched_rows, bank_ledger.REFERENCE_PAIRS_SQL),
    "unmatched_rows": (bank_ledger.unmatched_rows, bank_ledger.REFERENCES_WITHOUT_PARTNER_SQL),
    "containment_join": (bank_ledger.containment_join, bank_ledger.CONTAINED_REFERENCES_SQL),
    "standardize_numbers": (sales_register.standardize_numbers,
                            sales_register.SALES_AMOUNT_NUMBERS_SQL),
    "standardize_dates": (sales_register.standardize_dates, sales_register.SALES_ISSUE_DAYS_SQL),
    "voucher_type_lookup": (sales_register.voucher_type_lookup,
                            sales_register.SALES_VOUCHER_LETTERS_SQL),
    "voucher_code": (sales_register.voucher_code, sales_register.SALES_VOUCHER_CODES_SQL),
    "filter_before": (sales_register.filter_before,
                      sales_register.SALES_ISSUED_BEFORE_JUNE_2025_SQL),
    "filter_all": (sales_register.filter_all, sales_register.SALES_2026_PESOS_ABOVE_5000_SQL),
    "filter_starts_with": (sales_register.filter_starts_with, sales_register.SALES_SELLER_K_SQL),
    "filter_is_null": (sales_register.filter_is_null, sales_register.SALES_WITHOUT_TAX_ID_SQL),
    "filter_export_sales": (sales_register.filter_export_sales,
                            sales_register.SALES_EXPORT_ROWS_SQL),
    "standardize_keys": (invoices_payments.standardize_keys,
                         invoices_payments.PAYMENT_REFERENCE_KEYS_SQL),
    "filter_after": (invoices_payments.filter_after,
                     invoices_payments.INVOICES_DUE_AFTER_JUNE_2026_SQL),
    "filter_not_equals": (invoices_payments.filter_not_equals,
                          invoices_payments.INVOICES_NOT_OPEN_SQL),
    "filter_relative_date": (invoices_payments.filter_relative_date,
                             invoices_payments.PAYMENTS_AFTER_LAST_MONTH_SQL),
    "reconcile_exact": (invoices_payments.reconcile_exact,
                        invoices_payments.INVOICE_CODE_OUTER_MATCH_SQL),
    "standardize_ids": (registry.standardize_ids, registry.REGISTRY_ID_FORMS_SQL),
    "filter_ends_with": (registry.filter_ends_with, registry.REGISTRY_NAMES_ENDING_SA_SQL),
    "filter_greater": (authority.filter_greater, authority.REGISTER_TOTALS_ABOVE_100000_SQL),
    "calculated_chain": (authority.calculated_chain, authority.REGISTER_CHECK_AND_SHARE_SQL),
    "reconcile_sales_authority": (sales_authority.reconcile_sales_authority,
                                  sales_authority.SALES_REGISTER_MATCH_SQL),
    "reconcile_summary": (sales_authority.reconcile_summary,
                          sales_authority.SALES_REGISTER_COUNTS_SQL),
    "diff_values": (sales_authority.diff_values, sales_authority.SALES_REGISTER_AMOUNT_TEST_SQL),
    "blank_key_rows": (sales_authority.blank_key_rows, sales_authority.BLANK_KEY_ROWS_SQL),
    "unmatched_with_registry_names": (sales_authority.unmatched_with_registry_names,
                                      sales_authority.UNMATCHED_WITH_REGISTRY_NAMES_SQL),
    "reconcile_invoices_payments": (invoices_payments.reconcile_invoices_payments,
                                    invoices_payments.INVOICE_PAYMENT_MATCH_SQL),
    "keep_b_keys": (invoices_payments.keep_b_keys, invoices_payments.INVOICE_PAYMENT_RAW_KEYS_SQL),
    "select_report_columns": (invoices_payments.select_report_columns,
                              invoices_payments.INVOICE_PAYMENT_REPORT_COLUMNS_SQL),
    "calculated_column": (invoices_payments.calculated_column,
                          invoices_payments.INVOICE_PAYMENT_RATIO_SQL),
    "reconcile_prepared_sides": (sales_authority.reconcile_prepared_sides,
                                 sales_authority.PREPARED_SIDES_MATCH_SQL),
    "date_order_profile": (date_orders.date_order_profile, date_orders.DATE_ORDER_COUNTS_SQL),
    "reconcile_default_key": (invoices_payments.reconcile_default_key,
                              invoices_payments.SHARED_AMOUNT_MATCH_SQL),
    "reconcile_payment_totals": (invoices_payments.reconcile_payment_totals,
                                 invoices_payments.PAYMENT_TOTALS_SQL),
    "key_collisions": (invoices_payments.key_collisions, invoices_payments.KEY_COLLISIONS_SQL),
    "reconcile_in_two_passes": (bank_ledger.reconcile_in_two_passes, bank_ledger.TWO_PASSES_SQL),
    "filter_sales_by_name_amount": (sales_register.filter_sales_by_name_amount,
                                    sales_register.SALES_NAMES_LIKE_ALEZ_SQL),
    "filter_summary": (sales_register.filter_summary, sales_register.SALES_EXPORT_COUNTS_SQL),
    "preview": (sales_authority.preview, sales_authority.SECTION_PREVIEW_SQL),
    "write_report": (sales_authority.write_report, sales_authority.REPORT_SECTION_ROWS_SQL),
    "key_overlap": (sales_authority.key_overlap_estimate, sales_authority.DISTINCT_VOUCHER_CODES_SQL),
    "reconcile_summary_by_month": (sales_authority.reconcile_summary_by_month,
                                   sales_authority.COUNTS_BY_MONTH_SQL),
    "voucher_code_problems": (sales_register.voucher_code_problems, sales_register.SALES_VOUCHER_PROBLEMS_SQL),
    "suggest_key_columns": (invoices_payments.suggest_key_columns, invoices_payments.SHARED_KEY_VALUES_SQL),
    "diff_column_counts": (sales_authority.diff_column_counts, sales_authority.DIFFERING_COLUMNS_SQL),
}


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if v != v:
            return "nan"
        return float(f"{v:.14g}") + 0.0
    if isinstance(v, datetime.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def _bag(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def _duck(folder):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, data_dir, name):
    configure(spark)
    job, sql = CASES[name]
    for sub in ("sf0.01", "odd"):
        folder = os.path.join(data_dir, sub)
        if not os.path.isdir(folder):
            continue
        got = job(spark, folder)
        want = _duck(folder).execute(sql).fetchall()
        assert _bag(got.collect()) == _bag(want), f"{name} differs on {sub}"


def _duck_with_records(spark, folder):
    """The tables, and the records of all branch files as the readers give them."""
    con = _duck(folder)
    files = spark.read.parquet(f"{folder}/branch_uploads.parquet")
    columns = ["path", "Type AS voucher_type", "POS AS point_of_sale", "Number AS voucher_number",
               "TaxID AS customer_tax_id", "Amount AS amount"]
    records = uploads.uploads.scan_csv(files).selectExpr(*columns).union(
        uploads.uploads.scan_workbooks(files).selectExpr(*columns)).toArrow()
    con.register("records", records)
    return con


def test_vouchers_across_sources_equal_reference_sql(spark, data_dir):
    configure(spark)
    folder = os.path.join(data_dir, "sf0.01")
    want = _duck_with_records(spark, folder).execute(uploads.VOUCHERS_ACROSS_SOURCES_SQL).fetchall()
    assert _bag(uploads.trace_vouchers_across_sources(spark, folder).collect()) == _bag(want)


def test_intake_report_equals_reference_sql(spark, data_dir):
    """The counts of each branch file, stated over the records that the readers give."""
    configure(spark)
    folder = os.path.join(data_dir, "sf0.01")
    con = _duck_with_records(spark, folder)
    got = uploads.upload_intake_report(spark, folder).collect()
    assert _bag([r[:1] + r[2:] for r in got]) == _bag(con.execute(uploads.UPLOAD_INTAKE_COUNTS_SQL).fetchall())
    assert {r["state"] for r in got} == {"read", "partial", "unreadable"}
