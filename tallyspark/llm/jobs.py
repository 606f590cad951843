"""The corpus jobs: each applies one operator to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import contamination, fingerprints, language, lines, mixture, near_duplicates, ngram_scores
from tallyspark.llm import page_text, quality, ranked_search, repeated_passages, shards
from tallyspark.session import job
from tallyspark.sources.tables import read_table


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name, spread=False)


def _held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, by a checksum of their id, from which models don't learn."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


@job
def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents")).select("doc_id", "class_id")


@job
def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that at least five sources share."""
    return lines.remove_shared_lines(_table(spark, folder, "documents"))


@job
def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    placed = shards.assign_shards(_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


@job
def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.learn_languages(docs.where(~_held_out()))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc.doc_id", "lang_pred", "score").select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


@job
def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mixture of the sources takes."""
    return mixture.mix_sources(_table(spark, folder, "documents")).drop("key")


@job
def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return page_text.extract_pages(_table(spark, folder, "pages"))


@job
def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels of two thirds of them."""
    measured = quality.measure_texts(_table(spark, folder, "documents")).checkpoint()
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_rules(measured.where(~_held_out()).join(labels, "doc_id"))
    return quality.score_quality(measured, model).select("doc_id", _held_out().alias("held_out"), "score", "predicted")


@job
def document_ngram_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's trigram score against all other documents."""
    return ngram_scores.backoff_scores(_table(spark, folder, "documents"))


@job
def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited text, and how alike they are."""
    return fingerprints.compare_with_next(_table(spark, folder, "documents"))


@job
def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark passages that each document holds."""
    return contamination.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


@job
def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return ranked_search.best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


@job
def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document are left without passages of earlier documents."""
    return repeated_passages.remove_repeated_passages(_table(spark, folder, "documents"))
