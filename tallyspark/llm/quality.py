"""Quality scores from a sparse ensemble of rules over text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.rows import row_key
from tallyspark.llm.words import Texts, find_words, mix, text_slices

_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".!?",
    "commas": b",;:",
    "symbols": b"#$%&*+/<=>@\\^_`|~{}[]",
    "spaces": b" \t\r",
    "lines": b"\n",
}
STATISTICS = [*_CLASSES, "words", "word_length", "distinct", "repeated", "top_word", "digit_words"]


def text_statistics(texts: Texts) -> np.ndarray:
    """A row for each text: shares of characters by class, and statistics of its words."""
    count = len(texts.offsets) - 1
    size = np.maximum(np.diff(texts.offsets), 1)
    owner = np.repeat(np.arange(count), np.diff(texts.offsets))
    kinds = np.zeros(256, np.int64)
    for number, letters in enumerate(_CLASSES.values(), 1):
        kinds[list(letters)] = number
    by_class = np.bincount(owner * 8 + kinds[texts.data], minlength=count * 8).reshape(count, 8)[:, 1:]
    words = find_words(texts)
    total = np.bincount(words.text, minlength=count)
    some = np.maximum(total, 1)
    length = np.bincount(words.text, words.end - words.start, minlength=count)
    again = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
    repeated = np.bincount(words.text[1:][again], minlength=count)
    key = np.sort(mix(words.hash) >> np.uint64(24) | words.text.astype(np.uint64) << np.uint64(40))
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][:len(key)])
    text = (key[first] >> np.uint64(40)).astype(np.int64)
    distinct = np.bincount(text, minlength=count)
    top = np.zeros(count, np.int64)
    np.maximum.at(top, text, np.diff(np.r_[first, len(key)]))
    digits = np.isin(texts.data[words.start], np.arange(0x30, 0x3A)) if len(words.start) else words.start
    digit_words = np.bincount(words.text, digits, minlength=count)
    return np.column_stack([by_class / size[:, None], np.log1p(total), length / some, distinct / some,
                            repeated / some, top / some, digit_words / some])


def _measured(batches: Iterator[pa.RecordBatch]):
    names = ["doc_id", "key", *STATISTICS]
    for batch in batches:
        for texts in text_slices(batch["text"]):
            table = text_statistics(texts)
            own = [batch[c].slice(texts.first, len(table)) for c in names[:2]]
            yield pa.RecordBatch.from_arrays([*own, *map(pa.array, table.T.copy())], names)


def measure_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, the row's key and the statistics of every whole text; null counts as empty."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"), row_key(doc_id, text).alias("key"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_measured, f"doc_id {kind}, key long, " + ", ".join(f"{x} double" for x in STATISTICS))


class Rule(NamedTuple):
    """Bounds that must all hold: (statistic, over, bound), over meaning greater than the bound."""

    bounds: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        held = F.lit(True)
        for name, over, bound in self.bounds:
            held = held & (F.col(name) > bound if over else F.col(name) <= bound)
        return held.cast("double")


class RuleEnsemble(NamedTuple):
    rules: list[Rule]
    weights: list[float]
    intercept: float

    def score(self) -> Column:
        """Probability of the label 1, as an expression over the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in zip(self.rules, self.weights):
            total = total + rule.column() * weight
        return 1 / (1 + F.exp(-total))


def _paths(node, held: dict[tuple[str, bool], float]) -> Iterator[Rule]:
    """The conjunction on the way to every node of a tree but the root."""
    if held:
        yield Rule(tuple(sorted((name, over, bound) for (name, over), bound in held.items())))
    if node.subtreeDepth():
        name, bound = STATISTICS[node.split().featureIndex()], node.split().threshold()
        yield from _paths(node.leftChild(), held | {(name, False): bound})
        yield from _paths(node.rightChild(), held | {(name, True): bound})


def fit_rules(labelled: DataFrame, label: str = "label", trees: int = 12, depth: int = 3, penalty: float = 5e-4,
              seed: int = 7) -> RuleEnsemble:
    """Learn a rule ensemble from statistics with a 0/1 ``label``; other labels are ignored.

    Shallow random trees propose rules, one for the way to each of their nodes.  A
    logistic regression with a lasso penalty weighs them and drops most.  Without rows of
    both labels the score is constant.
    """
    rows = labelled.select(F.col(label).cast("double").alias("label"), *STATISTICS).where("label in (0, 1)").cache()
    try:
        counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
        if len(counts) < 2:
            return RuleEnsemble([], [], 4.0 if 1.0 in counts else -4.0 if counts else 0.0)
        vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(rows)
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, subsamplingRate=0.5,
                                        featureSubsetStrategy="onethird").fit(vectors)
        rules = sorted({rule for tree in forest.trees for rule in _paths(tree._call_java("rootNode"), {})})
        held = rows.select("label", array_to_vector(F.array(*[r.column() for r in rules])).alias("features"))
        fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(held)
        kept = [(r, float(w)) for r, w in zip(rules, fitted.coefficients) if w]
        return RuleEnsemble([r for r, _ in kept], [w for _, w in kept], max(-50.0, min(50.0, fitted.intercept)))
    finally:
        rows.unpersist()


def score_quality(statistics: DataFrame, model: RuleEnsemble) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.5) of every measured text."""
    return statistics.select("doc_id", model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
