"""Writing result sections as datasets and reading them back."""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SECTION = "section"


def write_sections(tagged: DataFrame, path: str) -> StructType:
    """Write rows tagged with a ``section`` column, one dataset folder per section.

    One job computes every section, so work shared by the sections (the join of a
    reconciliation) runs once.  The folder must be new.  Returns the schema of the
    section datasets, for reading back sections that received no rows.
    """
    tagged.write.partitionBy(SECTION).parquet(path)
    return tagged.drop(SECTION).schema


def read_section(spark: SparkSession, path: str, name: str, schema: StructType) -> DataFrame:
    """Rows of one written section; empty, with ``schema``, when it received no rows."""
    folder = f"{path.rstrip('/')}/{SECTION}={name}"
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def section_counts(spark: SparkSession, path: str, names: Iterable[str]) -> DataFrame:
    """(section, rows) for each name, counted from the written data; 0 when absent."""
    names = list(names)
    written = spark.read.schema(f"{SECTION} string").parquet(path).groupBy(SECTION).agg(
        F.count(F.lit(1)).alias("rows"))
    wanted = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "section string, __i int")
    return (
        wanted.join(written, SECTION, "left")
        .select(SECTION, F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "__i")
        .orderBy("__i")
        .drop("__i")
    )


def write_dataset(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet at ``path`` (a new folder) and return the data read back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
