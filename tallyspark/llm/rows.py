"""Telling rows of a document table apart, also where ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_key(doc_id: str, text: str) -> Column:
    """A 64-bit key that only rows of equal id and text share."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def attach(docs: DataFrame, key: Column, found: DataFrame) -> DataFrame:
    """Join ``found`` (``key`` and results, a row per document) to whole documents.

    Rows of one key are numbered on both sides, so a repeated row gets one result and
    not each of them.  Returns the document as struct ``doc`` beside the results.
    """
    copies = Window.partitionBy("key").orderBy("key")
    left = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), key.alias("key"))
    left = left.withColumn("copy", F.row_number().over(copies))
    right = found.withColumn("copy", F.row_number().over(copies))
    return left.join(right, ["key", "copy"]).drop("key", "copy")
