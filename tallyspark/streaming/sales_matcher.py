"""Match sales rows against the tax register as they are loaded.

The sales export is read as a file stream; each micro-batch is keyed exactly as
side A of the batch reconciliation (voucher code built from the type, point of
sale and number; canonical voucher code and ID-form tax ID) and joined with the
register, a static table, by a stream-static left outer join.  Every sales row
yields its pairs ('both') or one 'left_only' row, so no watermark is needed and
no row is dropped as late, however long after its issue date it is loaded.
The register is keyed once, when the query starts; each batch takes many files,
oldest first.

The file sink and the query checkpoint give exactly-once output: a job stopped
and started again resumes from the checkpoint, neither losing nor repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.functions.staged import add_canonical, add_values_differ
from tallyspark.operators.vouchers import add_voucher_code
from tallyspark.session import job, progress_dir


def keyed_sales(sales: DataFrame, voucher_types: DataFrame) -> DataFrame:
    """Sales rows with canonical voucher code and ID-form tax ID, as side A."""
    df = add_voucher_code(sales, voucher_types, "voucher_type", "point_of_sale",
                          "voucher_number", "voucher_code")
    df = add_canonical(df, "voucher_code", "voucher_code", id_mode=False)
    df = add_canonical(df, "tax_id", "customer_tax_id", id_mode=True)
    return df.select("entry_id", "voucher_code", "tax_id", "amount")


def keyed_register(register: DataFrame) -> DataFrame:
    df = add_canonical(register, "voucher_code", "voucher_code", id_mode=False)
    df = add_canonical(df, "tax_id", "counterpart_tax_id", id_mode=True)
    return df.select("record_id", "voucher_code", "tax_id", "total",
                     F.lit(True).alias("__in_register"))


def match_stream(sales: DataFrame, voucher_types: DataFrame, keyed: DataFrame) -> DataFrame:
    """Per sales row: its pairs in the ``keyed_register`` with amount differences, or a
    'left_only' row."""
    joined = keyed_sales(sales, voucher_types).join(keyed, ["voucher_code", "tax_id"], "left")
    joined = add_values_differ(joined, "__differs", "amount", "total")
    found = F.col("__in_register").isNotNull()
    return joined.select(
        F.when(found, F.lit("both")).otherwise(F.lit("left_only")).alias("match_status"),
        "voucher_code", "tax_id", "entry_id", "record_id",
        F.when(found, F.when(F.col("__differs"), F.lit("amount")).otherwise(F.lit(""))).alias(
            "diff_columns"),
    )


def _stream_source(spark: SparkSession, table_path: str, files_per_batch: int) -> DataFrame:
    """A file stream over a parquet table given as a folder or a single file."""
    schema = spark.read.parquet(table_path).schema
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(table_path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(table_path)
    parent = str(jvm_path.getParent().toString())
    return reader.option("pathGlobFilter", jvm_path.getName()).parquet(parent)


def start(spark: SparkSession, sales_path: str, voucher_types: DataFrame, register: DataFrame,
          out_path: str, checkpoint: str, available_now: bool = True,
          files_per_batch: int = 1000) -> StreamingQuery:
    """Start the matching query, appending to parquet files at ``out_path``."""
    stream = _stream_source(spark, sales_path, files_per_batch)
    keyed = keyed_register(register).checkpoint()
    writer = (
        match_stream(stream, voucher_types, keyed)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(out_path)


@job
def stream_sales_authority_match(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stream over everything loaded so far and return all rows it has appended."""
    base = progress_dir(spark, "stream_sales_authority_match", folder)
    folder = folder.rstrip("/")
    voucher_types = spark.read.parquet(f"{folder}/voucher_types.parquet")
    register = spark.read.parquet(f"{folder}/tax_authority_records.parquet")
    query = start(spark, f"{folder}/sales_register.parquet", voucher_types, register,
                  f"{base}/data", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{base}/data")
