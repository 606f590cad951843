"""Readers and writers: parquet tables, uploaded CSV files and workbooks, report sections."""
