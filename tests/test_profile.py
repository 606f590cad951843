"""Type profiles and numeric-column detection on small tables built here."""

from tallyspark.operators.profile import convert_types, detect_types, numeric_columns


def test_types(spark):
    rows = [
        (1, 1.5, "100", "10.5", "123,45", "2023-01-15", "15/01/2023", "Juan", "K46348199",
         "20123254", None, None, None),
        (2, 2.5, "200", "200.0", "1000,0", "2023-02-01", "01/02/2023", "Ana", "ABC-001",
         "46789012", "7", "2023-01-15", "x"),
        (3, None, "1500", None, None, None, None, "Eva", None, None, None, None, ""),
    ]
    schema = ("n long, d double, i string, f1 string, f2 string, iso string, dmy string, "
              "name string, code string, ids string, few string, dates string, empty string")
    df = spark.createDataFrame(rows, schema)
    assert detect_types(df) == {
        "n": "int", "d": "float", "i": "int", "f1": "float", "f2": "float", "iso": "date",
        "dmy": "date", "name": "str", "code": "str", "ids": "int", "few": "int", "dates": "date",
        "empty": "str",
    }
    blank = spark.createDataFrame([(None,), (None,)], "v string")
    assert detect_types(blank) == {"v": "str"}


def test_convert_types(spark):
    df = spark.createDataFrame([("007", "4368,97", "26/01/2026", "1.5")], "a string, b string, c string, d string")
    out = convert_types(df, {"a": "str", "b": "float", "c": "date", "d": "int"}).collect()[0]
    assert out["a"] == "007" and out["b"] == 4368.97 and str(out["c"]) == "2026-01-26"
    assert out["d"] is None


def test_numeric_columns(spark):
    df = spark.createDataFrame([(1, "1.079,12", "26/01/2026", "S/N", "nan", "x", 2.0)],
                               "n long, a string, b string, c string, d string, match_status string, e double")
    assert [r["column_name"] for r in numeric_columns(df).collect()] == ["n", "a", "e"]
