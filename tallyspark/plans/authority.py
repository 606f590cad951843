"""Jobs on the tax authority's register alone: type profile, conversions, formulas, filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.staged import add_number
from tallyspark.operators.formulas import Formula, Step, add_formulas
from tallyspark.operators.profile import convert_types, detect_types, type_profile
from tallyspark.operators.rules import Rule, filter_rows
from tallyspark.session import job
from tallyspark.sources.tables import read_table
from tallyspark.plans.reference_sql import standardized

# User overrides applied on top of the detected types.
TYPE_OVERRIDES = {"type_code": "str", "counterpart_tax_id": "str"}


def register(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tax_authority_records")


@job
def infer_types(spark: SparkSession, folder: str) -> DataFrame:
    """Each register column's logical type from all its values."""
    return type_profile(register(spark, folder))


@job
def override_types(spark: SparkSession, folder: str) -> DataFrame:
    """The register converted to its detected types, with two columns forced to text.

    The profile is one aggregation whose single row of types comes to the driver
    to choose the conversions; the conversion itself is one projection.
    """
    df = register(spark, folder)
    types = {**detect_types(df), **TYPE_OVERRIDES}
    return convert_types(df, types)


@job
def calculated_chain(spark: SparkSession, folder: str) -> DataFrame:
    """check = total − net − vat × 100 left to right; share = check ÷ total."""
    df = register(spark, folder).select("record_id", "total", "net_amount", "vat_amount")
    df = add_number(df, "t", "total")
    formulas = [
        Formula("check", "t", (Step("-", "net_amount"), Step("-", "vat_amount"), Step("*", 100))),
        Formula("share", "check", (Step("/", "t"),)),
    ]
    return add_formulas(df, formulas).select("record_id", "check", "share")


@job
def filter_greater(spark: SparkSession, folder: str) -> DataFrame:
    """Register rows whose total, read as a number, exceeds 100000."""
    df = register(spark, folder).select("record_id", "total")
    kept = filter_rows(df, [Rule("total", "greater", 100000)], types={"total": "float"})
    return add_number(kept, "total_value", "total")


# Reference SQL (DuckDB) stating what some of these jobs return.

REGISTER_TOTALS_ABOVE_100000_SQL = (
    "SELECT record_id, total, t_num AS total_value FROM ("
    + standardized("SELECT record_id, total FROM tax_authority_records", "total", "t")
    + ") WHERE t_num > 100000")
REGISTER_CHECK_AND_SHARE_SQL = (
    "SELECT record_id, chk + 0.0 AS \"check\", CASE WHEN t_num <> 0 THEN chk / t_num + 0.0 END AS share "
    "FROM (SELECT *, ((t_num - net_amount) - vat_amount) * 100 AS chk FROM ("
    + standardized("SELECT record_id, total, net_amount, vat_amount FROM tax_authority_records",
                   "total", "t") + "))")
