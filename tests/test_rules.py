"""Rules, literal casts, conditional updates and formulas on small tables built here."""

import datetime

import pytest

from tallyspark.operators.formulas import Formula, Step, add_formulas
from tallyspark.operators.rules import Rule, Transform, filter_rows, relative_day
from tallyspark.operators.types import cast_literal
from tallyspark.operators.updates import Update, apply_updates


def _kept(df, rules, logic="AND", col="v", types=None):
    return [r[col] for r in filter_rows(df, rules, logic, types).orderBy("i").collect()]


@pytest.fixture()
def numbers(spark):
    return spark.createDataFrame([(i, v) for i, v in enumerate([1, 5, 10, 20, 50])], "i long, v long")


def test_numeric_conditions(numbers):
    assert _kept(numbers, [Rule("v", "equals", 10)]) == [10]
    assert _kept(numbers, [Rule("v", "not_equals", 10)]) == [1, 5, 20, 50]
    assert _kept(numbers, [Rule("v", "greater", 9)]) == [10, 20, 50]
    assert _kept(numbers, [Rule("v", "less", 10)]) == [1, 5]
    assert _kept(numbers, [Rule("v", "between", 5, 20)]) == [5, 10, 20]


def test_unusable_rules_raise_or_are_skipped(numbers):
    with pytest.raises(ValueError):
        filter_rows(numbers, [Rule("v", "between", 5)])
    with pytest.raises(ValueError):
        filter_rows(numbers, [Rule("v", "unknown", 5)])
    with pytest.raises(ValueError):
        filter_rows(numbers, [Rule("nope", "equals", 5)])
    assert filter_rows(numbers, [Rule("v", "between", 5)], strict=False).count() == 5


def test_text_conditions(spark):
    names = ["Juan García", "Pedro López", "Ana Martínez", "Juan Pérez", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(names)], "i long, v string")
    assert _kept(df, [Rule("v", "contains", "juan")]) == ["Juan García", "Juan Pérez"]
    assert _kept(df, [Rule("v", "starts_with", "Juan")]) == ["Juan García", "Juan Pérez"]
    assert _kept(df, [Rule("v", "ends_with", "ópez")]) == ["Pedro López"]
    assert _kept(df, [Rule("v", "contains", "LÓPEZ")]) == ["Pedro López"]
    assert _kept(df, [Rule("v", "not_equals", "Juan Pérez")]) == [
        "Juan García", "Pedro López", "Ana Martínez", None]


def test_null_conditions(spark):
    df = spark.createDataFrame([(0, 1.0), (1, None), (2, 3.0), (3, float("nan"))], "i long, v double")
    assert [r["i"] for r in filter_rows(df, [Rule("v", "is_null")]).orderBy("i").collect()] == [1, 3]
    assert [r["i"] for r in filter_rows(df, [Rule("v", "not_null")]).orderBy("i").collect()] == [0, 2]
    texts = spark.createDataFrame([(0, None), (1, "")], "i long, v string")
    assert [r["i"] for r in filter_rows(texts, [Rule("v", "is_null")]).collect()] == [0]


def test_date_conditions(spark):
    df = spark.createDataFrame([(0, "2023-01-01"), (1, "2023-06-15"), (2, "2024-01-01"), (3, "x")],
                               "i long, v string")
    assert _kept(df, [Rule("v", "before", "2023-06-01")]) == ["2023-01-01"]
    assert _kept(df, [Rule("v", "after", "2023-06-01")]) == ["2023-06-15", "2024-01-01"]
    day = spark.createDataFrame([(0, "30/06/2026"), (1, "30/06/2026 10:00"), (2, "1/7/2026")],
                                "i long, v string")
    assert _kept(day, [Rule("v", "after", "2026-06-30")]) == ["30/06/2026 10:00", "1/7/2026"]


def test_text_column_typed_as_number(spark):
    df = spark.createDataFrame([(0, "1.234,56"), (1, "99"), (2, "junk")], "i long, v string")
    assert _kept(df, [Rule("v", "greater", 100)], types={"v": "float"}) == ["1.234,56"]


def test_all_and_any(numbers):
    rules = [Rule("v", "greater", 4), Rule("v", "less", 20)]
    assert _kept(numbers, rules, "AND") == [5, 10]
    assert _kept(numbers, rules, "OR") == [1, 5, 10, 20, 50]
    assert _kept(numbers, [], "AND") == [1, 5, 10, 20, 50]


def test_literal_casts():
    assert cast_literal("42", "int") == 42
    assert cast_literal(10.9, "int") == 10
    assert cast_literal("3.14", "float") == 3.14
    assert cast_literal("2023-06-01", "date") == datetime.datetime(2023, 6, 1)
    with pytest.raises(ValueError):
        cast_literal("abc", "int")
    assert cast_literal("abc", "int", strict=False) == "abc"


def test_relative_days():
    as_of = datetime.date(2026, 3, 15)
    assert relative_day("today", as_of) == as_of
    assert relative_day("yesterday", as_of) == datetime.date(2026, 3, 14)
    assert relative_day("this_month", as_of) == datetime.date(2026, 3, 1)
    assert relative_day("last_month", as_of) == datetime.date(2026, 2, 1)
    assert relative_day("last_month", datetime.date(2026, 1, 31)) == datetime.date(2025, 12, 1)


def test_updates_see_earlier_updates(spark):
    df = spark.createDataFrame([(5.0,), (-3.0,)], "x double")
    updates = [Update(Rule("x", "greater", 0), "x", "negate"),
               Update(Rule("x", "less", 0), "x", "add", 1)]
    assert [r["x"] for r in apply_updates(df, updates).collect()] == [-4.0, -2.0]


def test_division_by_zero_leaves_value(spark):
    df = spark.createDataFrame([(5.0,)], "x double")
    u = [Update(Rule("x", "greater", 0), "x", "divide", 0)]
    assert apply_updates(df, u).collect()[0]["x"] == 5.0


def test_text_target_stays_text(spark):
    df = spark.createDataFrame([("USD", "1,5"), ("ARS", "2,5")], "c string, x string")
    out = apply_updates(df, [Update(Rule("c", "equals", "USD"), "x", "multiply", 2)]).collect()
    assert [r["x"] for r in out] == ["3.0", "2,5"]


def test_one_mask_per_rule(spark):
    df = spark.createDataFrame([(5.0,)], "x double")
    rule = Rule("x", "greater", 0, transforms=(Transform("x", "negate"), Transform("x", "add", 1)))
    assert filter_rows(df, [rule]).collect()[0]["x"] == -4.0


def test_transforms_follow_rule_order(spark):
    df = spark.createDataFrame([(-5000.0,), (2000.0,), (-20.0,), (500.0,)], "x double")
    rules = [Rule("x", "less", 0, transforms=(Transform("x", "negate"),)),
             Rule("x", "greater", 1000, transforms=(Transform("x", "divide", 1000),))]
    assert sorted(r["x"] for r in filter_rows(df, rules, "OR").collect()) == [2.0, 5.0, 20.0]


def test_formulas_left_to_right(spark):
    df = spark.createDataFrame([(2.0, "3", 4.0, 0.0)], "a double, b string, c double, z double")
    out = add_formulas(df, [
        Formula("f", "a", (Step("+", "b"), Step("*", "c"))),
        Formula("g", "f", (Step("/", "z"),)),
        Formula("h", "f", (Step("/", 4),)),
    ]).collect()[0]
    assert out["f"] == 20.0 and out["g"] is None and out["h"] == 5.0
