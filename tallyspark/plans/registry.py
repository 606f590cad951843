"""Jobs on the taxpayer registry: ID forms, name filters, sellers matched to taxpayers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.staged import add_id_text
from tallyspark.operators.reconcile import BOTH, LEFT, RIGHT, STATUS, KeyPair, reconcile
from tallyspark.operators.rules import Rule, filter_rows
from tallyspark.session import job, output_dir
from tallyspark.sources.sections import SECTION, read_section, write_sections
from tallyspark.sources.tables import read_table
from tallyspark.plans.reference_sql import standardized


def registry(spark: SparkSession, folder: str, spread: bool = True) -> DataFrame:
    return read_table(spark, folder, "taxpayer_registry", spread)


@job
def standardize_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each registry tax ID and its ID form."""
    df = registry(spark, folder).select("registry_id", "tax_id")
    return add_id_text(df, "id_text", "tax_id")


@job
def filter_ends_with(spark: SparkSession, folder: str) -> DataFrame:
    """Registry rows whose legal name ends with the literal text 'S.A.'."""
    df = registry(spark, folder, spread=False).select("registry_id", "legal_name")
    return filter_rows(df, [Rule("legal_name", "ends_with", "S.A.")])


@job
def reconcile_sellers_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct seller code paired with at most one taxpayer whose tax ID contains it.

    Sellers are taken in order of the first sales row holding them; each takes the
    first registry row, in registry order, whose ID form contains the seller's ID
    form (or is contained in it) and that no earlier seller took.  The matches,
    only_a and only_b sections are written; the result has one row per seller.
    """
    sellers = (
        read_table(spark, folder, "sales_register")
        .filter(F.col("seller_code").isNotNull())
        .groupBy("seller_code")
        .agg(F.min("entry_id").alias("entry_id"))
    )
    reg = registry(spark, folder).select("registry_id", F.col("tax_id"), "legal_name",
                                         F.col("tax_id").alias("tax_key"))
    r = reconcile(sellers.withColumn("seller_key", F.col("seller_code")), reg,
                  [KeyPair("seller_key", "tax_key", approximate=True, id_mode=True)],
                  a_order=["entry_id"], b_order=["registry_id"], a_id="seller_code",
                  b_id="registry_id")
    rows = r.rows
    sections = (F.when(F.col(STATUS) == BOTH, F.lit("matches"))
                .when(F.col(STATUS) == LEFT, F.lit("only_a")).otherwise(F.lit("only_b")))
    path = output_dir(spark, "reconcile_sellers_registry")
    schema = write_sections(rows.select("seller_code", "entry_id", "registry_id", "tax_id", "legal_name",
                               STATUS, sections.alias(SECTION)), path)
    matched = read_section(spark, path, "matches", schema).withColumn("matched", F.lit(True))
    alone = read_section(spark, path, "only_a", schema).select(
        "seller_code", "entry_id",
        F.lit(None).cast("long").alias("registry_id"), F.lit(None).cast("string").alias("tax_id"),
        F.lit(None).cast("string").alias("legal_name"), F.lit(False).alias("matched"))
    cols = ["seller_code", "entry_id", "registry_id", "tax_id", "legal_name", "matched"]
    return matched.select(*cols).unionByName(alone.select(*cols))


# Reference SQL (DuckDB) stating what some of these jobs return.

REGISTRY_ID_FORMS_SQL = (
    "SELECT registry_id, tax_id, t_id AS id_text FROM ("
    + standardized("SELECT registry_id, tax_id FROM taxpayer_registry", "tax_id", "t") + ")")
REGISTRY_NAMES_ENDING_SA_SQL = (
    "SELECT registry_id, legal_name FROM taxpayer_registry WHERE ends_with(legal_name, 'S.A.')")
