"""Ready-made jobs over the business tables of a folder.

Each job is a function ``(spark, folder) -> DataFrame`` that reads the parquet
tables it needs from ``folder`` and returns its result lazily (jobs that must
write datasets do so when called and return the data read back).
"""
