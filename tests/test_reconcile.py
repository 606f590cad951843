"""Whole reconciliations on small tables built here, including duplicate and blank keys.

All rows, tax IDs included, are made up for the tests.
"""

import pytest

from pyspark.sql import functions as F

from tallyspark.operators.reconcile import ComparePair, KeyPair, reconcile
from tests.conftest import counts


def test_basic(spark):
    a = spark.createDataFrame([(1, 10), (2, 20), (3, 30), (4, 40)], "id long, valor_a long")
    b = spark.createDataFrame([(1, 10), (2, 20), (3, 99), (5, 50)], "id long, valor_b long")
    r = reconcile(a, b, [KeyPair("id", "id")], [ComparePair("valor_a", "valor_b")])
    assert counts(r) == (3, 1, 1, 1)
    d = r.differences().collect()
    assert d[0]["id"] == "3" and d[0]["diff_columns"] == "valor_a"
    assert d[0]["valor_a_A"] == 30 and d[0]["valor_a_B"] == 99


def test_identical(spark):
    a = spark.createDataFrame([(1, 100.0), (2, 200.0)], "id long, precio double")
    r = reconcile(a, a, [KeyPair("id", "id")], [ComparePair("precio", "precio")])
    assert counts(r) == (2, 0, 0, 0)


def test_decimal_key(spark):
    a = spark.createDataFrame([("123,45", 1), ("200.0", 2)], "codigo string, v long")
    b = spark.createDataFrame([("123.45", 1), ("200", 2)], "codigo string, v long")
    assert counts(reconcile(a, b, [KeyPair("codigo", "codigo")])) == (2, 0, 0, 0)


def test_decimal_value(spark):
    a = spark.createDataFrame([(1, "308743.8")], "id long, precio string")
    b = spark.createDataFrame([(1, "308743,8")], "id long, precio string")
    r = reconcile(a, b, [KeyPair("id", "id")], [ComparePair("precio", "precio")])
    assert counts(r) == (1, 0, 0, 0)


def test_renamed_key(spark):
    a = spark.createDataFrame([(1,), (2,), (3,)], "dni long")
    b = spark.createDataFrame([(1,), (2,), (4,)], "documento long")
    assert counts(reconcile(a, b, [KeyPair("dni", "documento")])) == (2, 1, 1, 0)


def test_repeated_header(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "Pepito long, otro string")
    b = spark.createDataFrame([(10, 99, 1), (20, 99, 2), (30, 99, 4)],
                              "extra long, Pepito long, `Pepito.1` long")
    r = reconcile(a, b, [KeyPair("Pepito", "Pepito.1")])
    assert counts(r) == (2, 1, 1, 0)


def test_approximate(spark):
    a = spark.createDataFrame([(1, "46348199"), (2, "K68225187AB"), (3, "NOMATCHA")],
                              "row_no long, cod string")
    b = spark.createDataFrame([(1, "K46348199"), (2, "68225187AB"), (3, "NOMATCHB")],
                              "row_no long, cod string")
    r = reconcile(a, b, [KeyPair("cod", "cod", approximate=True)],
                  a_order=["row_no"], b_order=["row_no"], a_id="row_no", b_id="row_no")
    assert counts(r) == (2, 1, 1, 0)


def test_no_comparison(spark):
    a = spark.createDataFrame([(1,), (2,)], "id long")
    assert counts(reconcile(a, a, [KeyPair("id", "id")])) == (2, 0, 0, 0)


def test_date_key_and_value(spark):
    a = spark.createDataFrame([("26/01/2026",), ("15/03/2025",)], "fecha string")
    b = spark.createDataFrame([("26/1/2026 00:00:00",), ("15/3/2025 00:00:00",)], "fecha string")
    assert counts(reconcile(a, b, [KeyPair("fecha", "fecha")])) == (2, 0, 0, 0)
    a = spark.createDataFrame([(1, "26/01/2026")], "id long, fecha string")
    b = spark.createDataFrame([(1, "26/1/2026 00:00:00")], "id long, fecha string")
    r = reconcile(a, b, [KeyPair("id", "id")], [ComparePair("fecha", "fecha")])
    assert counts(r) == (1, 0, 0, 0)


def test_key_compared(spark):
    a = spark.createDataFrame([(1, "46348199", 100)], "n long, cod string, val long")
    b = spark.createDataFrame([(1, "K46348199", 100)], "n long, cod string, val long")
    keys = [KeyPair("cod", "cod", approximate=True)]
    kw = dict(a_order=["n"], b_order=["n"], a_id="n", b_id="n")
    r = reconcile(a, b, keys, [ComparePair("cod", "cod")], **kw)
    assert counts(r) == (1, 0, 0, 1)
    r = reconcile(a, b, keys, [ComparePair("cod", "cod", approximate=True)], **kw)
    assert counts(r) == (1, 0, 0, 0)


def test_tax_id_key_and_value(spark):
    a = spark.createDataFrame([("20123456789", 1)], "cuit string, val long")
    b = spark.createDataFrame([("20-12345678-9", 1)], "cuit string, val long")
    r = reconcile(a, b, [KeyPair("cuit", "cuit", id_mode=True)], [ComparePair("val", "val")])
    assert counts(r) == (1, 0, 0, 0)
    a = spark.createDataFrame([("1", "20123456789")], "id string, cuit string")
    b = spark.createDataFrame([("1", "20-12345678-9")], "id string, cuit string")
    r = reconcile(a, b, [KeyPair("id", "id")], [ComparePair("cuit", "cuit")])
    assert counts(r) == (1, 0, 0, 1)
    r = reconcile(a, b, [KeyPair("id", "id")], [ComparePair("cuit", "cuit", id_mode=True)])
    assert counts(r) == (1, 0, 0, 0)


def test_duplicate_keys_multiply_or_pair_once(spark):
    a = spark.createDataFrame([(1, "ABC"), (2, "ABC")], "n long, k string")
    b = spark.createDataFrame([(1, "ABC"), (2, "ABC"), (3, "ABC")], "n long, k string")
    assert counts(reconcile(a, b, [KeyPair("k", "k")])) == (6, 0, 0, 0)
    r = reconcile(a, b, [KeyPair("k", "k", approximate=True)], a_order=["n"], b_order=["n"],
                  a_id="n", b_id="n")
    assert counts(r) == (2, 0, 1, 0)


def _pairs(r):
    return sorted((row["n_A"], row["n_B"]) for row in r.matches().collect())


def test_first_beats_best(spark):
    a = spark.createDataFrame([(1, "123"), (2, "K123")], "n long, k string")
    b = spark.createDataFrame([(1, "K123"), (2, "X123")], "n long, k string")
    r = reconcile(a, b, [KeyPair("k", "k", approximate=True)], a_order=["n"], b_order=["n"],
                  a_id="n", b_id="n")
    assert _pairs(r) == [(1, 1)]
    assert counts(r)[:3] == (1, 1, 1)


def test_second_choice(spark):
    a = spark.createDataFrame([(1, "123"), (2, "234")], "n long, k string")
    b = spark.createDataFrame([(1, "1234"), (2, "X234")], "n long, k string")
    r = reconcile(a, b, [KeyPair("k", "k", approximate=True)], a_order=["n"], b_order=["n"],
                  a_id="n", b_id="n")
    assert _pairs(r) == [(1, 1), (2, 2)]


def test_blank_keys(spark):
    a = spark.createDataFrame([(None,), (" ",)], "k string")
    b = spark.createDataFrame([("",)], "k string")
    assert counts(reconcile(a, b, [KeyPair("k", "k")])) == (2, 0, 0, 0)
    r = reconcile(a, b, [KeyPair("k", "k")], match_blank_keys=False)
    assert counts(r) == (0, 2, 1, 0)


def test_leading_zeros(spark):
    a = spark.createDataFrame([("007",)], "k string")
    b = spark.createDataFrame([("7",)], "k string")
    assert counts(reconcile(a, b, [KeyPair("k", "k")])) == (1, 0, 0, 0)
    assert counts(reconcile(a, b, [KeyPair("k", "k", id_mode=True)])) == (0, 1, 1, 0)


def test_both_key_flags(spark):
    a = spark.createDataFrame([(1, "46348199")], "n long, k string")
    b = spark.createDataFrame([(1, "20-4634 8199-9")], "n long, k string")
    kw = dict(a_order=["n"], b_order=["n"], a_id="n", b_id="n")
    r = reconcile(a, b, [KeyPair("k", "k", approximate=True, id_mode=True)], **kw)
    assert counts(r)[:3] == (1, 0, 0)
    r = reconcile(a, b, [KeyPair("k", "k", approximate=True)], **kw)
    assert counts(r)[:3] == (0, 1, 1)


def test_missing_column_fails_before_work(spark):
    a = spark.createDataFrame([(1,)], "id long")
    with pytest.raises(ValueError):
        reconcile(a, a, [KeyPair("id", "nope")])


def test_keep_b_keys(spark):
    a = spark.createDataFrame([("0007", 1)], "code string, v long")
    b = spark.createDataFrame([("7.0", 1)], "ref string, v long")
    r = reconcile(a, b, [KeyPair("code", "ref")], keep_b_keys=True)
    row = r.matches().collect()[0]
    assert row["code"] == "7" and row["ref"] == "7.0"
    assert r.matches().columns[:3] == ["match_status", "code", "ref"]


def test_hot_key_with_a_dotted_name_over_many_partitions(spark):
    # One key holds most rows on both sides; others are spread out.
    a_rows = [(i, "HOT" if i % 3 else f"k{i}", i) for i in range(300)]
    b_rows = [(j, "HOT" if j % 2 else f"k{j}", j) for j in range(40)] + [(999, "ONLY_B", 1)]
    a = spark.createDataFrame(a_rows, "n long, `k.1` string, v long").repartition(20)
    b = spark.createDataFrame(b_rows, "m long, `k.1` string, v long").repartition(20)
    result = reconcile(a, b, [KeyPair("k.1", "k.1")], [ComparePair("v", "v")])
    both = [(x, y) for x in a_rows for y in b_rows if x[1] == y[1]]
    only_a = [x for x in a_rows if x[1] not in {y[1] for y in b_rows}]
    only_b = [y for y in b_rows if y[1] not in {x[1] for x in a_rows}]
    assert counts(result) == (len(both), len(only_a), len(only_b), sum(x[2] != y[2] for x, y in both))


def test_unmatchable_blank_parts_leave_keys_as_they_are(spark):
    a = spark.createDataFrame([("x", "", 1), ("y", "z", 2)], "k string, l string, v long")
    b = spark.createDataFrame([("x", "", 3), ("y", "z", 4)], "k string, l string, v long")
    rows = reconcile(a, b, [KeyPair("k", "k"), KeyPair("l", "l")], match_blank_keys=False).rows
    assert sorted((r["match_status"], r["k"], r["l"]) for r in rows.collect()) == [
        ("both", "y", "z"), ("left_only", "x", ""), ("right_only", "x", "")]


def test_long_whole_numbers_keep_their_digits(spark):
    from tallyspark.functions.staged import add_id_text, add_key_text
    from tallyspark.functions.vouchers import padded_integer
    from tallyspark.operators.profile import convert_types

    texts = ["9007199254740993.0", "-9007199254740993.0", "+9007199254740993", "12,0", "9007199254740993"]
    df = spark.createDataFrame([(t, 9007199254740993) for t in texts], "t string, n long")
    whole = ["9007199254740993", "-9007199254740993", "9007199254740993", "12", "9007199254740993"]
    assert [r["o"] for r in add_key_text(df, "o", "t").collect()] == whole
    assert [r["o"] for r in add_id_text(df, "o", "t").collect()][:1] == whole[:1]
    assert {r["n"] for r in convert_types(df, {"n": "int"}).collect()} == {9007199254740993}
    codes = spark.createDataFrame([("12345678901234567891",), ("9007199254740993,9",), ("-5.7",)], "t string")
    assert [r[0] for r in codes.select(padded_integer(F.col("t"), 4)).collect()] == [
        "12345678901234567891", "9007199254740993", "-005"]


def test_default_key_digits_and_date_order(spark):
    a = spark.createDataFrame([(1, "123456789,12", "03/04/2026"), (2, "#VALUE!", "26/01/2026"), (3, None, "x")],
                              "i long, total string, day string")
    b = spark.createDataFrame([("123456789.14", 7, "2026-03-04"), ("5", 8, "26/01/2026"), (" ", 9, "x")],
                              "total string, j long, day string")
    found = reconcile(a, b, compares=[ComparePair("day", "day")], key_digits=10, day_first=False)
    assert sorted((r["i"], r["j"], r["diff_columns"]) for r in found.matches().collect()) == [(1, 7, ""), (3, 9, "")]
    assert counts(reconcile(a, b, compares=[ComparePair("day", "day")])) == (1, 2, 2, 0)
    # Without a shared name, each side's first column is the key.
    assert counts(reconcile(a.select("i"), b.select("j"))) == (0, 3, 3, 0)
