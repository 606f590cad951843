"""Ranked search against a plain score of every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from tallyspark.llm.ranked_search import best_documents
from tallyspark.session import configure

SCHEMA = "doc_id long, text string, score string, item_id long, `a.b` int"


@pytest.fixture(scope="module")
def session(spark):
    return configure(spark)


def words_of(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low)


def plain_ranking(docs, queries, top):
    """``docs``: (id, text); scores every document for every query."""
    bags = [(i, Counter(words_of(text))) for i, text in docs]
    count = sum(1 for _, b in bags if b)
    total = sum(sum(b.values()) for _, b in bags)
    rows = []
    for name in sorted({q for q, t in queries if q is not None and t is not None}):
        terms = {w for q, t in queries if q == name for w in words_of(t)}
        scored = []
        for i, found in bags:
            score = 0
            for w in terms & set(found):
                df = sum(1 for _, b in bags if w in b)
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1)))
                share = 100 - 90 + 90 * sum(found.values()) * count // total
                score += weight * (1_000_000_000 * found[w] // (1000 * found[w] + 8 * share))
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        rows += [(name, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scored, key=lambda x: x[:3])[:top], 1)]
    return rows


def prose(rng, words, vocabulary):
    return " ".join(f"w{int(rng.paretovariate(0.7)) % vocabulary}" for _ in range(words))


def documents(session, rows):
    return session.createDataFrame([(i, text, "x", 1, 2) for i, text in rows], SCHEMA)


@pytest.mark.parametrize("rows_a_batch", [7, 10_000])
def test_best_documents_match_plain_scores(session, rows_a_batch):
    rng = random.Random(1)
    docs = [(i, prose(rng, rng.choice((1, 5, 30, 200)), 300)) for i in range(300)]
    docs += [(400 + i, docs[i % 3][1]) for i in range(40)]  # ties
    docs += [(500, None), (501, ""), (502, "!?"), (503, "Ünï W1 w1"), (7, docs[7][1]), (None, docs[0][1]), (504, "w1 " * 100_000)]
    rng.shuffle(docs)
    queries = [(f"q{i}", prose(rng, rng.choice((1, 3, 40)), 300)) for i in range(30)]
    queries += [("q1", "w5 ünï ÜNÏ"), ("none", "zzz"), ("blank", "!"), ("null", None), (None, "w1"), ("copy", docs[0][1])]
    items = session.createDataFrame(queries, "item_id string, text string")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_a_batch)
    try:
        found = best_documents(documents(session, docs).repartition(3), items, top=10).collect()
    finally:
        session.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(tuple(r) for r in found if r["doc_id"] is not None) == [x for x in plain_ranking(docs, queries, 10) if x[2] is not None]
    assert len(found) == len(plain_ranking(docs, queries, 10))


def test_queries_in_blocks_and_text_ids(session, monkeypatch):
    rng = random.Random(2)
    docs = session.createDataFrame([(f"d{i:03}", prose(rng, 30, 200)) for i in range(80)], "name string, body string")
    items = session.createDataFrame([(str(i), prose(rng, 8, 200)) for i in range(12)], "item_id string, text string")
    once = sorted(best_documents(docs, items, 3, doc_id="name", text="body").collect())
    assert len(once) == 36
    monkeypatch.setattr("tallyspark.llm.ranked_search._QUERY_BYTES", 150)
    assert sorted(best_documents(docs, items, 3, doc_id="name", text="body").collect()) == once


def test_nothing_to_search(session):
    docs = documents(session, [(1, "a b"), (2, None)])
    items = session.createDataFrame([("q", "a")], "item_id string, text string")
    assert best_documents(docs.limit(0), items).count() == 0
    assert best_documents(docs.where("doc_id = 2"), items).count() == 0
    assert best_documents(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in best_documents(docs, items).collect()] == [("q", 1, 1)]
