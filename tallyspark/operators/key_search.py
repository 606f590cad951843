"""Finding the columns of two tables that hold the same values, as candidates for keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyspark.functions.staged import add_canonicals
from tallyspark.session import written

MODES = {"plain": False, "id": True}


def _forms(df: DataFrame, name: str) -> DataFrame:
    """(column, mode, form): the distinct standardised values of every column."""
    value = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.lit(isinstance(f.dataType, StringType)).alias("is_text"),
                 F.col(f"`{f.name}`").cast("string").alias("value")) for f in df.schema]))
    values = df.select(value.alias("x")).select("x.*").where("value IS NOT NULL AND (is_text OR value <> 'NaN')").distinct()
    # Numbers, days and truth values are written as canonical keys first, in both modes.
    values = add_canonicals(values, [("plain", "value", False)])
    values = values.withColumn("value", F.when(F.col("is_text"), F.col("value")).otherwise(F.col("plain")))
    values = add_canonicals(values, [("id", "value", True)])
    forms = F.explode(F.array(*[F.struct(F.lit(mode).alias("mode"), F.col(mode).alias("form")) for mode in MODES]))
    return written(values.select("column", forms.alias("x")).select("column", "x.*").where("form <> ''").distinct(), name)


def shared_values(a: DataFrame, b: DataFrame) -> DataFrame:
    """For every column of A with every column of B: how many distinct values each has and both share.

    Values are compared as canonical keys (``plain``) and as identity numbers (``id``), and
    counted exactly.  Returns column_a, column_b, mode, distinct_a, distinct_b and shared.
    """
    spark = a.sparkSession
    pairs = spark.createDataFrame([(x, y, mode) for x in a.columns for y in b.columns for mode in MODES],
                                  "column_a string, column_b string, mode string")
    forms_a, forms_b = (_forms(df, "key-search").withColumnRenamed("column", c) for df, c in ((a, "column_a"), (b, "column_b")))
    shared = forms_a.join(forms_b, ["mode", "form"]).groupBy("column_a", "column_b", "mode").agg(F.count("*").alias("shared"))
    counts = [forms.groupBy(c, "mode").agg(F.count("*").alias(out))
              for forms, c, out in ((forms_a, "column_a", "distinct_a"), (forms_b, "column_b", "distinct_b"))]
    found = pairs.join(counts[0], ["column_a", "mode"], "left").join(counts[1], ["column_b", "mode"], "left")
    found = found.join(shared, ["column_a", "column_b", "mode"], "left")
    return found.select("column_a", "column_b", "mode", *[
        F.coalesce(c, F.lit(0)).alias(c) for c in ("distinct_a", "distinct_b", "shared")])
