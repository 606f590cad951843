"""Removing boilerplate: lines that many sites share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SKETCH_BITS = 12  # 4,096 registers: a standard error of about 1.6%
_MARGIN = 0.08  # five standard errors


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of the lines that at least ``min_sites`` sites have; ``lines``: (line, site).

    Each line's sites are gathered in a HyperLogLog sketch, which merges before the
    shuffle, so a line of a third of all documents costs no more than another.  Lines
    whose estimate is within five standard errors of the threshold are counted exactly.
    """
    spread = lines.where("site is not null").groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(_SKETCH_BITS))).alias("sites"))
    spread = spread.where(F.col("sites") >= min_sites * (1 - _MARGIN) - 1)
    clear = F.col("sites") > min_sites * (1 + _MARGIN) + 1
    near = lines.join(spread.where(~clear), "line", "left_semi").where("site is not null")
    exact = near.distinct().groupBy("line").agg(F.count("*").alias("sites")).where(F.col("sites") >= min_sites)
    return spread.where(clear).select("line").union(exact.select("line"))


def remove_shared_lines(docs: DataFrame, min_sites: int = 5, doc_id: str = "doc_id", text: str = "text",
                        site: str = "source") -> DataFrame:
    """Every document without the lines that stand on at least ``min_sites`` sites.

    Lines are compared without white space at their ends; blank lines always stay.
    Returns doc_id, text, n_lines and n_removed.  A null text stays null with no lines;
    a null site counts for no line, but its documents are cleaned like others.  Repeated
    rows are all returned.
    """
    lines_of = F.split(F.col(text).cast("string"), "\n")
    body = docs.select(F.col(doc_id).alias("doc_id"), lines_of.alias("lines"), F.xxhash64(text).alias("body"),
                       F.when(F.col(site).isNotNull(), F.xxhash64(site)).alias("site"))
    trimmed = F.transform("lines", lambda line: F.btrim(line, F.lit(" \t\r\f\v ")))
    keys = F.transform(trimmed, lambda line: F.when(line != "", F.xxhash64(line)))
    lines = body.select("body", "site", F.posexplode(keys).alias("place", "line")).where("line is not null")
    boilerplate = shared_lines(lines.select("line", "site"), min_sites)
    removed = lines.select("body", "place", "line").distinct().join(boilerplate, "line").groupBy("body").agg(
        F.sort_array(F.collect_list("place")).alias("removed"))

    # What is left are the stretches between removed lines, so a text is cut once for each.
    found = body.join(removed, "body", "left").withColumn("ends", F.concat(F.array(F.lit(-1)), "removed", F.array(F.size("lines"))))
    stretches = F.transform(F.sequence(F.lit(0), F.size("removed")), lambda i: F.slice(
        "lines", F.get("ends", i) + 2, F.get("ends", i + 1) - F.get("ends", i) - 1))
    kept = F.when(F.col("removed").isNotNull(), F.flatten(stretches)).otherwise(F.col("lines"))
    return found.select(
        "doc_id", F.array_join(kept, "\n").alias("text"), F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).alias("n_lines"),
        F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).alias("n_removed"))
