"""Session helpers: shared working folder and job output locations."""

from __future__ import annotations

import functools
import hashlib
import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NullType

_OUTPUT_ROOT = "tallyspark-output"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints and intermediate tables must live where every executor can read
    them, so the folder comes from the session.  Only when the setting is absent
    and Spark runs in local mode is a private folder created and registered; on a
    cluster an absent setting is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyspark-"))
    return sc.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    return shared_dir(spark)


def output_dir(spark: SparkSession, job: str) -> str:
    """A new folder for the datasets that one run of a job writes; earlier runs keep theirs."""
    return f"{shared_dir(spark)}/{_OUTPUT_ROOT}/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a table in the shared folder.

    This cuts the lineage like a checkpoint; the new plan also knows how large the table
    is, so later joins can broadcast it if it is small.
    """
    path = output_dir(df.sparkSession, job)
    stored = df.select(*[F.col(f"`{f.name}`") for f in df.schema if f.dataType != NullType()])
    stored.write.parquet(path)
    table = df.sparkSession.read.schema(stored.schema).parquet(path)
    if len(stored.columns) == len(df.columns):
        return table
    # Columns without a type hold nothing but null and cannot be stored.
    return table.select(*[F.lit(None).alias(f.name) if f.dataType == NullType() else F.col(f"`{f.name}`") for f in df.schema])


def progress_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """The folder where a job that resumes keeps its progress, the same for the same inputs."""
    digest = hashlib.sha1("\x00".join(inputs).encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/{_OUTPUT_ROOT}/{job}/{digest}"


# Settings the jobs rely on.  Constraint propagation derives, for every projection,
# constraints over all its aliases; the standardisation helpers alias many derived
# columns of one input, and the derived set then grows combinatorially in the
# optimizer.  The only rule it feeds, inferring extra IS NOT NULL filters, brings
# little here.  Adaptive execution re-plans joins from runtime sizes and splits
# skewed join partitions.  Batches for Python are bounded by bytes, as texts may be long.
# Rows take about ten times their parquet file's size in memory, so without the factor,
# tables of a million rows would count as small and be broadcast through the driver.
# The JVM never compiles methods above 8,000 bytes of bytecode but interprets them, which
# is many times slower; above the limit, Spark generates smaller methods for each operator.
SESSION_SETTINGS = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.sql.sources.fileCompressionFactor": "10",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    Jobs that run Python inside tasks need it there.  It is zipped once per Spark
    context into a temporary file of the driver, which ``addPyFile`` then serves to
    the executors, so the shared folder may be in any store Spark can reach.
    """
    sc = spark.sparkContext
    if getattr(sc, "_tallyspark_shipped", False):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="tallyspark-code-"), "tallyspark.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for root, _, names in os.walk(package):
            for name in sorted(names):
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(target)
    sc._tallyspark_shipped = True


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``SESSION_SETTINGS``, make sure checkpoints can be written and ship the code."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    shared_dir(spark)
    ship_package(spark)
    return spark


def job(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorator for jobs ``(spark, folder) -> DataFrame``: prepares the session first."""

    @functools.wraps(fn)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        configure(spark)
        return fn(spark, *args, **kwargs)

    return run
