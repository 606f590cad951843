"""From raw documents to training shards, in five stages that each write a table.

Each stage takes (spark, docs, folder of the tables) and returns the documents it keeps
with their columns; the last adds the shard and the place in it.  ``run`` writes every
stage as Parquet into the shared folder, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.contamination import without_contaminated
from tallyspark.llm.language import UNDETERMINED, identify_languages, learn_languages
from tallyspark.llm.mixture import mixed_documents
from tallyspark.llm.near_duplicates import keep_one_of_each
from tallyspark.llm.shards import shard_documents
from tallyspark.session import configure, shared_dir
from tallyspark.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.5  # share of a text's letter groups that its language must know


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and texts that are in none of the labelled languages.

    A text too short to tell its language stays.  Where no language can be learned, as
    without any label, every text with letters stays.
    """
    configure(spark)
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model)
    known = (found["score"] >= LEAST_LANGUAGE_SCORE) | (found["n_grams"] == 0)
    kept = found.where((found["lang_pred"] != UNDETERMINED) & known)
    return kept.select(*[kept[f"doc.`{c}`"] for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every near-duplicate class."""
    configure(spark)
    return keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    configure(spark)
    return without_contaminated(docs, read_table(spark, folder, "benchmark", spread=False))


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take every source up to its share of the mixture, repeating documents if needed."""
    configure(spark)
    return mixed_documents(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the mixture into eight shards of nearly equal bytes."""
    configure(spark)
    return shard_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixture", mix_by_source),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``; returns the last one's table."""
    configure(spark)
    docs = read_table(spark, folder, "documents", spread=False)
    target = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
