"""The streaming match over files that arrive one by one, stopped and restarted."""

import datetime
import os
import tempfile

from tallyspark.plans.sales_authority import reconcile_sales_authority  # noqa: F401
from tallyspark.session import configure
from tallyspark.streaming.sales_matcher import start

SALES = ("entry_id long, source_file string, row_no long, voucher_type string, point_of_sale string, "
         "voucher_number string, issue_date string, customer_tax_id string, customer_name string, "
         "seller_code string, currency string, amount string, notes string, loaded_at timestamp")


def _sale(i, number, tax, amount, loaded):
    """A made-up sales row for the test."""
    return (i, "f.xlsx", i + 1, "1", "1", str(number), "01/02/2026", tax, "X", "K1", "ARS", amount,
            None, loaded)


def test_restart_neither_loses_nor_repeats(spark):
    configure(spark)
    root = tempfile.mkdtemp(prefix="stream-")
    incoming = os.path.join(root, "sales")
    types = spark.createDataFrame([("001", "A", "invoice A")], "type_code string, letter string, description string")
    register = spark.createDataFrame(
        [(1, "000100000010A", "001", "2026-02-01", "20123456789", "X", "PES", 1.0, 0.0, "100,5")],
        "record_id long, voucher_code string, type_code string, issued_on string, counterpart_tax_id string, "
        "counterpart_name string, currency string, net_amount double, vat_amount double, total string")
    t0 = datetime.datetime(2026, 2, 1)
    first = [_sale(1, 10, "20-12345678-9", "100.50", t0), _sale(2, 11, None, "5", t0)]
    # A late row, loaded months after issue, and a repeated copy of the first row.
    second = [_sale(3, 10, "20123456789", "99", t0.replace(month=9)), first[0]]
    spark.createDataFrame(first, SALES).coalesce(1).write.parquet(incoming)
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    start(spark, incoming, types, register, out, ckpt).awaitTermination()
    assert spark.read.parquet(out).count() == 2
    # Started again with nothing new: no row is repeated.
    start(spark, incoming, types, register, out, ckpt).awaitTermination()
    assert spark.read.parquet(out).count() == 2
    # New rows arrive; the restarted query emits only those.
    spark.createDataFrame(second, SALES).coalesce(1).write.mode("append").parquet(incoming)
    start(spark, incoming, types, register, out, ckpt).awaitTermination()
    rows = sorted((r["entry_id"], r["match_status"], r["record_id"], r["diff_columns"])
                  for r in spark.read.parquet(out).collect())
    assert rows == [(1, "both", 1, ""), (1, "both", 1, ""), (2, "left_only", None, None),
                    (3, "both", 1, "amount")]
