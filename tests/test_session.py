"""The shared folder: any store that Spark reaches, or a private folder in local mode."""

import os
import subprocess
import sys
import tempfile

from pyspark.sql import functions as F

from tallyspark.session import configure, written

# A session of its own, as the checkpoint folder is fixed when a session starts.  viewfs is
# a file system that only Hadoop sees, mounted on a folder made for the test.
SCRIPT = """
import sys
from pyspark.sql import SparkSession
from tallyspark.session import output_dir
from tallyspark.plans.uploads import list_sheets
builder = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
for setting in sys.argv[2:]:
    builder = builder.config(*setting.split("=", 1))
spark = builder.getOrCreate()
files = spark.createDataFrame([("u/a.xlsx", bytearray(b"no workbook"))], "path string, content binary")
files.write.parquet(sys.argv[1] + "/uploaded_files.parquet")
assert list_sheets(spark, sys.argv[1]).count() == 0
print("FOLDER", output_dir(spark, "example"))
"""


def _folder_used(*settings):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", SCRIPT, tempfile.mkdtemp(prefix="tables-"), *settings],
                          env={**os.environ, "PYTHONPATH": root,
                               "SPARK_CONF_DIR": tempfile.mkdtemp(prefix="no-defaults-")}, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-3000:]
    return done.stdout.split("FOLDER ")[1].strip()


def test_shared_folder_that_is_not_mounted():
    pool = tempfile.mkdtemp(prefix="pool-")
    used = _folder_used("spark.checkpoint.dir=viewfs://pool/work",
                        f"spark.hadoop.fs.viewfs.mounttable.pool.link./work=file://{pool}")
    assert used.startswith("viewfs://pool/work/")
    assert os.listdir(pool)


def test_private_folder_in_local_mode():
    assert _folder_used().startswith("file:")


def test_readers_find_the_last_complete_report(spark, tmp_path):
    from tallyspark.sources.publication import Publication

    configure(spark)
    place = Publication(spark, f"{tmp_path}/reports of the month")
    assert place.current() is None
    first, second, third = (place.new_folder() for _ in range(3))
    spark.range(3).write.parquet(first)
    place.publish(first, "january")
    spark.range(5).write.parquet(second)
    assert (place.current().label, spark.read.parquet(place.current().path).count()) == ("january", 3)
    place.publish(second, "february")
    spark.range(7).write.parquet(third)  # a run that stops before it publishes
    again = Publication(spark, place.place)
    assert (again.current().number, again.current().label, spark.read.parquet(again.current().path).count()) == (2, "february", 5)
    again.publish(first, "january")
    assert place.current().path == first


def test_published_sections_are_those_of_the_last_complete_run(spark, data_dir):
    from tallyspark.plans import sales_authority

    configure(spark)
    found = {(r["run"], r["section"]): (r["shown_run"], r["rows"]) for r in sales_authority.publish_report(
        spark, f"{data_dir}/sf0.001").collect()}
    whole = {r["section"]: r["rows"] for r in sales_authority.write_report(spark, f"{data_dir}/sf0.001").collect()}
    assert len(found) == 18 and {found[1, name][0] for name in whole} == {1}
    assert all(found[run, name] == (2, rows) for run in (2, 3) for name, rows in whole.items())


def test_publishing_standardises_each_side_once(spark, tmp_path, monkeypatch):
    from tallyspark.operators import reconcile
    from tallyspark.plans import sales_authority

    # Vouchers made up for this test: the second one was loaded after the cutoff.
    tables = {
        "voucher_types": "SELECT '001' AS type_code, 'A' AS letter, 'invoice' AS description",
        "sales_register": """SELECT id AS entry_id, '1 - invoice' AS voucher_type, '2,0' AS point_of_sale,
            string(id) AS voucher_number, '20-1' AS customer_tax_id, '1,5' AS amount,
            timestamp_ntz'2025-12-30' + make_dt_interval(int(id) * 2) AS loaded_at FROM range(2)""",
        "tax_authority_records": """SELECT id AS record_id, concat('00020000000', id, 'A') AS voucher_code,
            '201' AS counterpart_tax_id, string(id + 1.5) AS total FROM range(3)""",
    }
    for name, query in tables.items():
        spark.sql(query).write.parquet(f"{tmp_path}/{name}.parquet")
    sides, write = [], reconcile.written
    monkeypatch.setattr(reconcile, "written", lambda df, job: sides.append(job) or write(df, job))
    found = {(r["run"], r["section"]): r["rows"] for r in sales_authority.publish_report(spark, str(tmp_path)).collect()}
    assert sides == ["keyed", "keyed"]
    names = ["matches", "differences", "only_a", "only_b", "prepared_a", "prepared_b"]
    assert [[found[run, name] for name in names] for run in (1, 2, 3)] == [
        [1, 0, 0, 2, 1, 3], [2, 1, 0, 1, 2, 3], [2, 1, 0, 1, 2, 3]]


def test_written_table_of_many_rows_is_not_broadcast(spark):
    configure(spark)
    hashes = written(spark.range(400_000).select(F.xxhash64("id").alias("k")), "test")
    plan = hashes.join(hashes.withColumn("v", F.lit(1)), "k")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
