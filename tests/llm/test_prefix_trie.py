"""The prefix trie of conversations against a plain count of all beginnings."""

import hashlib
import random
from collections import defaultdict

import pytest

from tallyspark.llm import prefix_trie as module
from tallyspark.llm.prefix_trie import prefix_trie
from tallyspark.session import configure

SCHEMA = "conv_id long, turn long, role string, text string, depth string, `a.b` int"


@pytest.fixture(scope="module")
def session(spark):
    return configure(spark)


def plain_trie(paths):
    """``paths``: conversation -> list of (role, text)."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, path in paths.items():
        ends[tuple(path)].append(conv)
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        inner = [below(child) for child in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(x[0] for x in inner) or 1, saved + sum(x[1] for x in inner)

    return sorted(
        (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), *below(node),
         hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, convs in members.items())


def turns_of(session, paths):
    rows = [(conv, i, role, text, "x", 1) for conv, path in paths.items() for i, (role, text) in enumerate(path)]
    random.Random(1).shuffle(rows)
    return session.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("partitions, at_once", [(1, 64), (8, 64), (13, 2)])
def test_trie_matches_plain_count(session, monkeypatch, partitions, at_once):
    rng = random.Random(partitions)
    paths = {}
    for conv in rng.sample(range(10_000), 300):  # turns made up for the test
        start = paths[rng.choice(list(paths))] if paths and rng.random() < 0.7 else []
        paths[conv] = start[:rng.randrange(len(start) + 1)] + [(rng.choice("ua"), "t" * rng.randrange(4)) for _ in range(rng.randrange(1, 6))]
    paths |= {20_000 + i: [("u", "the same"), ("a", "answer ü")] for i in range(200)}
    paths[30_000] = [("u", "the same")] + [("a", str(i)) for i in range(150)]
    monkeypatch.setattr(module, "_MERGED_AT_ONCE", at_once)
    before = session.conf.get("spark.sql.shuffle.partitions")
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = sorted(tuple(r) for r in prefix_trie(turns_of(session, paths)).collect())
    finally:
        session.conf.set("spark.sql.shuffle.partitions", before)
    assert found == plain_trie(paths)


def test_missing_values_ties_and_conversations_without_turns(session):
    rows = [(1, None, None, None), (1, 2, "u", "b"), (2, 0, "", ""), (2, 5, "u", "b"), (3, 1, "u", "x"), (3, 1, "u", "x"), (None, 1, "u", "x")]
    turns = session.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    named = session.createDataFrame([(1,), (4,), (None,)], "conv_id long")
    found = sorted(tuple(r) for r in prefix_trie(turns, named).collect())
    assert found == plain_trie({1: [("", ""), ("u", "b")], 2: [("", ""), ("u", "b")], 3: [("u", "x")] * 2, 4: []})
    assert prefix_trie(turns.limit(0)).count() == 0
