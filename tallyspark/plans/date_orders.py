"""Which order of day and month the tables' date texts use, before one is chosen for all."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import profile
from tallyspark.plans.reference_sql import standardized
from tallyspark.session import job
from tallyspark.sources.tables import read_table

DATE_COLUMNS = {
    "sales_register": ["issue_date"],
    "bank_statement": ["posted_on"],
    "purchase_invoices": ["invoice_date", "due_date"],
}


@job
def date_order_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per date text column: readable values, those that show their order, and those at stake."""
    return reduce(DataFrame.union, [
        profile.date_order_profile(read_table(spark, folder, table), columns)
        .select(F.lit(table).alias("table_name"), "*")
        for table, columns in DATE_COLUMNS.items()])


# Reference SQL (DuckDB) stating what the profile counts.
DATE_ORDER_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}', '{column}', count(d_day), count_if(d_day IS NOT NULL AND d_yf = 0 AND d_f1 > 12), "
    f"count_if(d_day IS NOT NULL AND d_yf = 0 AND d_f2 > 12), "
    f"count_if(d_day IS NOT NULL AND d_yf = 0 AND d_f1 <= 12 AND d_f2 <= 12 AND d_f1 <> d_f2) "
    f"FROM ({standardized(f'SELECT {column} FROM {table}', column, 'd')})"
    for table, columns in DATE_COLUMNS.items() for column in columns)
