"""Mixing sources to target weights, to the exact word."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.rows import attach, row_key
from tallyspark.session import ensure_checkpoint_dir

_SPACE = r"\x20\x09-\x0D"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source; ``sizes`` has a row (source, source_size) for each.

    Sources weigh ``weights`` in turn, by code point order with null last, and divide
    ``share`` of all words.  None gives more than ``most`` times its words; what that
    leaves over goes to the others by weight.  Sources are ordered by how soon they
    reach their limit, so that one pass of running sums finds those that do.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*map(F.lit, map(float, weights)))[F.pmod(turn, F.lit(len(weights)))]
    limit = F.col("source_size") * float(most)
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("limit") / F.col("weight"), "turn")
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ranked = sizes.select("source", "source_size", turn.alias("turn"), weight.alias("weight"), limit.alias("limit"))
    ranked = ranked.withColumn("level", (F.sum("source_size").over(everything) * float(share) - earlier)
                               / F.sum("weight").over(rest)).withColumn("place", F.row_number().over(order))
    free = F.when(F.col("limit") > F.col("level") * F.col("weight"), F.struct("place", "level"))
    level = F.min(free).over(everything)["level"]
    return ranked.withColumn("level", level).select(
        "source", "source_size",
        F.coalesce(F.least("limit", F.col("level") * F.col("weight")), F.col("limit")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                slice_rows: int = 100_000, doc_id: str = "doc_id", text: str = "text",
                source: str = "source") -> DataFrame:
    """How many words of every document a weighted mixture takes.

    Each document gets a hash-random key.  Inside a source the keys' range is divided
    into slices of about ``slice_rows`` documents; running sums of words over slices and
    inside each give the words before every document, however large the source.  The mix
    takes whole epochs while the source's target lasts, then the documents in key order
    up to the exact word: the document on the cut gives only its first words.

    Returns doc_id, size (words divided by white space; null has none), source_size,
    target, taken and the row's key.  A null source is a source of its own; a source
    without words gives none; equal input gives equal output.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(f"[^{_SPACE}]+")), F.lit(0))
    sized = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"),
        words.cast("long").alias("size"), row_key(doc_id, text).alias("key"),
    ).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    counted = sources.select(F.col("source").alias("name"), F.ceil(F.col("rows") / slice_rows).alias("slices"))
    targets = source_targets(sources, weights, share, most).join(counted, F.col("source").eqNullSafe(F.col("name")))
    targets = targets.withColumn("number", F.xxhash64("source", F.col("source").isNull())).drop("name").checkpoint()

    random = F.xxhash64("key", F.lit("mixture"))
    rows = sized.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    rows = rows.withColumn("random", random).withColumn(
        "slice", F.floor((F.col("random") / float(1 << 64) + 0.5) * F.col("slices")))
    order = Window.partitionBy("number", "slice").orderBy("random", "key")
    starts = rows.groupBy("number", "slice").agg(F.sum("size").alias("words"))
    starts = starts.select("number", "slice", F.coalesce(F.sum("words").over(
        Window.partitionBy("number").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("words"))
    inside = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    budget = F.round("target").cast("long")
    epochs = F.coalesce(F.floor(F.try_divide(budget, F.col("source_size"))), F.lit(0))
    left = budget - epochs * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), left - F.col("words") - F.col("before")))
    return rows.withColumn("before", inside).join(starts, ["number", "slice"]).select(
        "doc_id", "size", "source_size", "target", (epochs * F.col("size") + part).cast("long").alias("taken"), "key")


def _first_words(text: Column, count: Column) -> Column:
    words = F.regexp_extract_all(text, F.lit(f"[{_SPACE}]*[^{_SPACE}]+"), F.lit(0))
    return F.array_join(F.slice(words, F.lit(1), count), "")


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                    **settings) -> DataFrame:
    """The mixture itself, with the columns of ``docs``: a row for each time a document is taken.

    The document on a source's cut appears with its first words only, and an ``n_chars``
    column then follows the text.
    """
    found = mix_sources(docs, doc_id=doc_id, text=text, source=source, **settings).where("taken > 0")
    rows = attach(docs, row_key(doc_id, text), found.select("key", "size", "taken"))
    rows = rows.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    words = F.least(F.col("size"), F.col("taken") - (F.col("epoch") - 1) * F.col("size")).cast("int")
    cut = words < F.col("size")
    body = F.when(cut, _first_words(F.col(f"doc.`{text}`"), words)).otherwise(F.col(f"doc.`{text}`"))
    changed = {text: body}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(cut, F.length(body)).otherwise(F.col("doc.n_chars")).cast(docs.schema["n_chars"].dataType)
    return rows.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
