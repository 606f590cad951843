"""Reading the business tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = True) -> DataFrame:
    """The parquet table ``name`` of ``folder`` (``<folder>/<name>.parquet``).

    Standardising spreadsheet values is CPU-bound, so a table whose scan yields
    fewer splits than the session's default parallelism (one small file, one row
    group) is spread round-robin over that many partitions.  A large table already
    has more splits than cores and is read as it is.  Filters on stored values are
    bound by reading: they pass ``spread=False`` and need no shuffle.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df
