"""tallyspark: distributed reconciliation of spreadsheet-style tables on Apache Spark.

The package matches two tables whose keys are written in different formats (a sales
export against a tax register, a bank statement against a ledger, invoices against
payments), reports the matched pairs, the rows found on one side only and the values
that differ, and prepares single tables with rule-based filters, conditional updates
and formula columns.  Every step is a DataFrame transformation, so the work is
partitioned and shuffled by Spark rather than run on one machine.

Layout:
    functions/  column expressions (number, date, key and ID standardisation,
                voucher codes, value comparison)
    operators/  DataFrame operators (rules, updates, formulas, column alignment,
                exact and approximate reconciliation, differences, profiling)
    sources/    readers and writers (tables, CSV uploads, workbooks, report sections)
    plans/      ready-made jobs over the business tables, one function per job
    streaming/  continuous matching of newly loaded rows
"""

__version__ = "0.1.0"
