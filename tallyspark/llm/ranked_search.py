"""Ranked search: the documents that fit each query text best, by the words they share."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.words import find_words, text_slices
from tallyspark.session import output_dir

_QUERY_BYTES = 4 << 20  # of query texts that are searched together


class Queries(NamedTuple):
    """The distinct words of some queries, as indexes into a sorted vocabulary of word hashes."""

    names: np.ndarray
    vocabulary: np.ndarray
    terms: np.ndarray  # of the queries, one after the other
    first: np.ndarray  # where each query's terms begin, and the end


def read_queries(names: list[str], texts: pa.Array) -> Queries:
    """The words of every query; rows of one name are one query."""
    names, query = np.unique(np.array(names, object), return_inverse=True)
    owner, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for part in text_slices(texts):
        words = find_words(part)
        owner.append(query[words.text + part.first])
        hashes.append(words.hash)
    vocabulary, number = np.unique(np.concatenate(hashes), return_inverse=True)
    pairs = np.unique(np.stack([np.concatenate(owner), number.ravel()]), axis=1)
    return Queries(names, vocabulary, pairs[1], np.searchsorted(pairs[0], np.arange(len(names) + 1)))


def _postings(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray):
    """Each document's number of words, and how often it has the words of the vocabulary."""
    for batch in batches:
        for part in text_slices(batch["text"]):
            words, texts = find_words(part), len(part.offsets) - 1
            at = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
            known = vocabulary[at] == words.hash
            pairs, times = np.unique(words.text[known] * len(vocabulary) + at[known], return_counts=True)
            ends = pa.array(np.searchsorted(pairs, np.arange(texts + 1) * len(vocabulary)), pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].slice(part.first, texts), pa.array(np.bincount(words.text, minlength=texts)),
                pa.ListArray.from_arrays(ends, pa.array(pairs % len(vocabulary), pa.int32())),
                pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))], ["doc_id", "n_terms", "terms", "times"])


class _Ranking(NamedTuple):
    """What a search needs beside the postings: weights by term, and each query's terms, rarest first."""

    queries: Queries
    weight: np.ndarray
    documents: int
    length: int  # of all documents, in words
    top: int


def _accumulated(terms: np.ndarray, begin: np.ndarray, docs: np.ndarray, gain: np.ndarray, most: np.ndarray,
                 scores: np.ndarray, top: int, floor: int) -> None:
    """Add up one query's ``scores`` term by term.

    ``floor`` is the score that ``top`` earlier documents reach.  Once the terms left
    cannot lift a new document to the ``top``-th partial score, only documents that have
    a score go on, so those that can still rank get their exact score.
    """
    left = np.cumsum(most[terms][::-1])[::-1]
    for i, term in enumerate(terms):
        if floor <= left[i] and len(scores) > top:
            floor = max(floor, int(np.partition(scores, -top)[-top]))
        here = slice(begin[term], begin[term + 1])
        rows, more = docs[here], gain[here]
        if floor > left[i]:
            held = scores[rows] > 0
            rows, more = rows[held], more[held]
        scores[rows] += more


def _best(batches: Iterator[pa.RecordBatch], ranking: _Ranking):
    """The best documents of each batch for every query, if they can be among the best of the task."""
    queries, top = ranking.queries, ranking.top
    reached = np.zeros((len(queries.names), top), np.int64)
    for batch in batches:
        size = np.diff(batch["terms"].offsets.to_numpy())
        term, times = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
        share = 10 + 90 * batch["n_terms"].to_numpy() * ranking.documents // max(ranking.length, 1)
        order = np.argsort(term, kind="stable")
        docs, term, times = np.repeat(np.arange(batch.num_rows), size)[order], term[order], times[order]
        gain = ranking.weight[term] * (1_000_000_000 * times // (1000 * times + 8 * share[docs]))
        begin = np.searchsorted(term, np.arange(len(ranking.weight) + 1))
        most = np.zeros(len(ranking.weight), np.int64)
        np.maximum.at(most, term, gain)
        place = np.empty(batch.num_rows, np.int64)
        place[pc.sort_indices(batch["doc_id"]).to_numpy()] = np.arange(batch.num_rows)
        query, found, score = [], [], []
        for q in range(len(queries.names)):
            scores = np.zeros(batch.num_rows, np.int64)
            _accumulated(queries.terms[queries.first[q]:queries.first[q + 1]], begin, docs, gain, most, scores, top,
                         reached[q, 0])
            least = max(1, reached[q, 0], np.partition(scores, -top)[-top] if len(scores) > top else 0)
            rows = np.flatnonzero(scores >= least)
            rows = rows[np.lexsort((place[rows], -scores[rows]))][:top]
            reached[q] = np.sort(np.r_[reached[q], scores[rows]])[-top:]
            query.append(np.full(len(rows), q))
            found.append(rows)
            score.append(scores[rows])
        yield pa.RecordBatch.from_arrays([
            pa.array(queries.names[np.concatenate(query)], pa.string()),
            batch["doc_id"].take(pa.array(np.concatenate(found))), pa.array(np.concatenate(score))],
            ["item_id", "doc_id", "score"])


def _search(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    """The best documents of every task for each query."""
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    vocabulary = spark.sparkContext.broadcast(queries.vocabulary)
    folder = output_dir(spark, "ranked-search")
    docs.mapInArrow(lambda batches: _postings(batches, vocabulary.value),
                    f"doc_id {kind}, n_terms long, terms array<int>, times array<int>").write.parquet(folder)
    postings = spark.read.parquet(folder)
    total = postings.agg(F.count_if(F.col("n_terms") > 0).alias("documents"), F.sum("n_terms").alias("length")).first()
    holding = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    frequency = np.zeros(len(queries.vocabulary), np.int64)
    frequency[holding["term"].to_numpy()] = holding["count"].to_numpy()
    weight = [math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * int(n) + 1))) for n in frequency]
    owner = np.repeat(np.arange(len(queries.names)), np.diff(queries.first))
    rarest_first = queries.terms[np.lexsort((frequency[queries.terms], owner))]
    ranking = spark.sparkContext.broadcast(_Ranking(
        queries._replace(terms=rarest_first), np.array(weight, np.int64), total["documents"], total["length"] or 0, top))
    return postings.mapInArrow(lambda batches: _best(batches, ranking.value), f"item_id string, doc_id {kind}, score long")


def best_documents(docs: DataFrame, queries: DataFrame, top: int = 10, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` documents of highest score for every query.

    Words are runs of digits, letters (A-Z lower-cased) and non-ASCII characters.  A word
    counts more the fewer documents have it, and the more often a document has it for its
    length (BM25, in whole numbers so that every run gives the same scores).

    One pass over the documents counts the queries' words in each; a second adds up the
    scores, the rarest word of a query first.  As soon as the remaining words cannot lift
    a further document among the best, no new documents are taken up, while those at hand
    are scored to the end.  Each task hands on its best documents only.  The queries are
    searched in blocks of a few megabytes, each against all documents.

    Returns item_id, rank (from 1), doc_id and score; equal scores rank by ascending
    doc_id, null last.  Null and empty texts match nothing, queries without id are left out,
    rows of one item_id are one query, and repeated documents take a rank each.  Without
    documents or queries the result is empty.
    """
    query = queries.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).cast("string").alias("text"))
    query = query.where("item is not null and text is not null")
    size = query.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // _QUERY_BYTES + 1
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = rows.select(F.lit("").alias("item_id"), "doc_id", F.lit(0).cast("long").alias("score")).limit(0)
    for block in range(blocks):
        part = query.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow()
        if part.num_rows:
            read = read_queries(part["item"].to_pylist(), part["text"].combine_chunks())
            if len(read.vocabulary):
                found = found.union(_search(rows, read, top))
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")
