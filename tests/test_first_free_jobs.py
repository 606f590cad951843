"""The one-to-one jobs against a sequential walk in plain Python over the same tables."""

import os

import pandas as pd
import pytest

from tallyspark.plans import bank_ledger, invoices_payments, registry
from tallyspark.session import configure


def _strip(v):
    return "" if v is None or (isinstance(v, float) and pd.isna(v)) else str(v).strip()


def _contains(a, b):
    if len(a) < 3 or len(b) < 3:
        return a == b
    return a in b or b in a


def _walk(a_keys, b_keys, match):
    """Each A in order takes the first B, in order, that matches and is still free."""
    used, pairs = set(), {}
    for i, ka in a_keys:
        for j, kb in b_keys:
            if j not in used and match(ka, kb):
                used.add(j)
                pairs[i] = j
                break
    return pairs


def _id_form(v):
    s = _strip(v)
    packed = s.replace("-", "").replace(" ", "")
    return packed if packed.isdigit() and packed.isascii() else s


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _read(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def test_reconcile_approximate(spark, folder):
    configure(spark)
    inv = _read(folder, "purchase_invoices").sort_values("invoice_id")
    pay = _read(folder, "supplier_payments").sort_values("payment_id")
    want = _walk([(r.invoice_id, _strip(r.invoice_code)) for r in inv.itertuples()],
                 [(r.payment_id, _strip(r.payment_ref)) for r in pay.itertuples()], _contains)
    got = invoices_payments.reconcile_approximate(spark, folder).filter("match_status = 'both'")
    assert {r["invoice_id"]: r["payment_id"] for r in got.collect()} == want


def test_reconcile_mixed_keys(spark, folder):
    configure(spark)
    inv = _read(folder, "purchase_invoices").sort_values("invoice_id")
    pay = _read(folder, "supplier_payments").sort_values("payment_id")
    # Tax IDs here are digit IDs or blank, so the simple ID form suffices for the model.
    want = _walk([(r.invoice_id, (_id_form(r.supplier_tax_id), _strip(r.invoice_code))) for r in inv.itertuples()],
                 [(r.payment_id, (_id_form(r.payee_tax_id), _strip(r.payment_ref))) for r in pay.itertuples()],
                 lambda a, b: a[0] == b[0] and _contains(a[1], b[1]))
    got = invoices_payments.reconcile_mixed_keys(spark, folder).filter("match_status = 'both'")
    assert {r["invoice_id"]: r["payment_id"] for r in got.collect()} == want


def test_reconcile_bank_ledger(spark, folder):
    configure(spark)
    bank = _read(folder, "bank_statement").sort_values("line_id")
    ledger = _read(folder, "ledger_entries").sort_values("entry_id", kind="stable").reset_index(drop=True)
    want = _walk([(r.line_id, _strip(r.reference)) for r in bank.itertuples()],
                 [(i, _strip(r.reference)) for i, r in enumerate(ledger.itertuples())], _contains)
    want = sorted((line, int(ledger.entry_id[j])) for line, j in want.items())
    got = bank_ledger.reconcile_bank_ledger(spark, folder).filter("match_status = 'both'")
    assert sorted((r["line_id"], r["entry_id"]) for r in got.collect()) == want
    counts = bank_ledger.reconcile_bank_ledger(spark, folder).groupBy("match_status").count()
    by = {r["match_status"]: r["count"] for r in counts.collect()}
    assert by["both"] + by.get("left_only", 0) == len(bank)
    assert by["both"] + by.get("right_only", 0) == len(ledger)


def test_reconcile_sellers_registry(spark, folder):
    configure(spark)
    sales = _read(folder, "sales_register")
    sellers = (sales[sales.seller_code.notna()].groupby("seller_code", as_index=False)["entry_id"].min()
               .sort_values("entry_id"))
    reg = _read(folder, "taxpayer_registry").sort_values("registry_id")
    want = _walk([(r.seller_code, _id_form(r.seller_code)) for r in sellers.itertuples()],
                 [(r.registry_id, _id_form(r.tax_id)) for r in reg.itertuples()], _contains)
    got = registry.reconcile_sellers_registry(spark, folder).collect()
    assert {r["seller_code"]: r["registry_id"] for r in got if r["matched"]} == want
    assert len(got) == len(sellers)


def test_diff_on_key_and_month_ends(spark, folder):
    """Both jobs against the pairs of the reconciliation, in plain Python."""
    configure(spark)
    bank = _read(folder, "bank_statement").set_index("line_id")
    ledger = _read(folder, "ledger_entries").drop_duplicates("entry_id").set_index("entry_id")
    rows = bank_ledger.reconcile_bank_ledger(spark, folder).toPandas()
    pairs = rows[rows.match_status == "both"]
    want = sorted((line, entry, _strip(bank.reference[line]), _strip(ledger.reference[entry]))
                  for line, entry in zip(pairs.line_id, pairs.entry_id))
    got = bank_ledger.diff_on_key(spark, folder).collect()
    assert sorted((r["line_id"], r["entry_id"], _strip(r["reference_A"]), _strip(r["reference_B"])) for r in got) == want
    for r in got:
        a, b = _strip(r["reference_A"]), _strip(r["reference_B"])
        same = a == b or a.isdigit() and b.isdigit() and int(a) == int(b)
        assert r["differs"] == (not same)

    bank["signed"] = bank.amount.where(bank.kind != "DEBITO", -bank.amount).fillna(0)
    ends = bank_ledger.month_end_bank_reconciliation(spark, folder).orderBy("month").collect()
    months = pd.period_range(min(bank.value_date.min(), ledger.posted_at.min()), max(bank.value_date.max(), ledger.posted_at.max()), freq="M")
    assert [r["month"] for r in ends] == [str(m) for m in months]
    sides = [(None if pd.isna(r.line_id) else (bank.value_date[r.line_id].to_period("M"), float(bank.signed[r.line_id])),
              None if pd.isna(r.entry_id) else (ledger.posted_at[r.entry_id].to_period("M"), float(ledger.amount[r.entry_id])))
             for r in rows.itertuples()]
    for month, row in list(zip(months, ends))[::5]:
        here = [(a if a and a[0] <= month else None, b if b and b[0] <= month else None) for a, b in sides]
        open_a, open_b = [a[1] for a, b in here if a and not b], [b[1] for a, b in here if b and not a]
        want = [sum(a[1] for a, _ in here if a), sum(b[1] for _, b in here if b), len(open_a), sum(open_a), len(open_b), sum(open_b),
                sum(a[1] - b[1] for a, b in here if a and b)]
        assert list(row)[1:] == pytest.approx(want, abs=0.011)
