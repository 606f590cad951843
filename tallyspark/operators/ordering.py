"""Positions of rows within groups, computed without putting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyspark.session import ensure_checkpoint_dir


def _partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


# Inputs with at most this many rows are numbered with a plain window: even if one
# group held every row, one task would handle it comfortably.
SMALL_INPUT_ROWS = 1_000_000


def ordinal_within_group(
    df: DataFrame, group_col: str, order_col: str, out: str = "pos", partitions: int | None = None
) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its group by ``order_col``.

    ``order_col`` must be unique within a group.  Rows are range-partitioned on
    (group, order), so a group holding a large share of the rows is spread over
    several partitions instead of landing in one task.  Each partition numbers its
    rows per group; a group that continues from earlier partitions adds the row
    counts it has there.  At most one group crosses each partition boundary, so
    that offset table has fewer rows than there are partitions and is broadcast.
    The ranged frame is checkpointed first so partition numbers stay fixed.
    Inputs of at most ``SMALL_INPUT_ROWS`` rows take a plain window instead.
    """
    spark = df.sparkSession
    if df.limit(SMALL_INPUT_ROWS + 1).count() <= SMALL_INPUT_ROWS:
        w = Window.partitionBy(group_col).orderBy(order_col)
        return df.withColumn(out, F.row_number().over(w).cast("long"))
    ensure_checkpoint_dir(spark)
    n = partitions or _partitions(spark)
    ranged = (
        df.repartitionByRange(n, F.col(group_col), F.col(order_col))
        .withColumn("__pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local_w = Window.partitionBy("__pid", group_col).orderBy(order_col)
    numbered = ranged.withColumn("__local", F.row_number().over(local_w))
    counts = ranged.groupBy("__pid", group_col).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(group_col).orderBy("__pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        counts.withColumn("__off", F.sum("__n").over(before))
        .filter(F.col("__off") > 0)
        .select("__pid", group_col, "__off")
    )
    # Bounded by the number of partitions: at most one group spans each boundary.
    joined = numbered.join(F.broadcast(offsets), ["__pid", group_col], "left")
    return joined.withColumn(
        out, (F.col("__local") + F.coalesce(F.col("__off"), F.lit(0))).cast("long")
    ).drop("__pid", "__local", "__off")
