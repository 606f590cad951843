"""Removal of repeated passages against a plain search of every window."""

import hashlib
import random
import re

import pytest

from tallyspark.llm.repeated_passages import remove_repeated_passages
from tallyspark.session import configure

SCHEMA = "doc_id long, text string, key string, runs long, `a.b` int"


@pytest.fixture(scope="module")
def session(spark):
    return configure(spark)


def order(doc_id):
    return doc_id is None, doc_id or 0


def plain(docs, width):
    """``docs``: (id, text); null ids come last."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in docs]
    first = {}
    for (i, _), found in zip(docs, words):
        for at in range(len(found) - width + 1):
            window = tuple(found[at:at + width])
            first[window] = min(first.get(window, order(i)), order(i))
    rows = []
    for (i, _), found in zip(docs, words):
        late = [first.get(tuple(found[at:at + width]), order(i)) < order(i) for at in range(len(found))]
        kept = [w for at, w in enumerate(found) if not any(late[max(0, at - width + 1):at + 1])]
        rows.append((i, len(found), len(found) - len(kept), hashlib.sha256(" ".join(kept).encode()).hexdigest()))
    return sorted(rows, key=lambda r: (order(r[0]), r[1:]))


def result(session, docs, width):
    found = remove_repeated_passages(session.createDataFrame([(i, t, "x", 1, 2) for i, t in docs], SCHEMA).repartition(3), width)
    return sorted((tuple(r) for r in found.collect()), key=lambda r: (order(r[0]), r[1:]))


@pytest.mark.parametrize("width", [7, 50])
def test_repeated_passages_match_plain_search(session, width):
    rng = random.Random(width)

    def prose(count):
        return [f"w{rng.randrange(3000)}" for _ in range(count)]

    passages = [prose(n) for n in (width - 1, width, width + 1, 3 * width, 9 * width)]
    docs = []
    for i in range(120):
        parts = prose(rng.randrange(2 * width))
        for _ in range(rng.randrange(4)):
            passage = rng.choice(passages)
            parts += passage[rng.randrange(3):] + prose(rng.randrange(6))
        docs.append((i, rng.choice((" ", "\n", " \t")).join(parts)))
    docs += [(200 + i, docs[i % 5][1].replace("\n", " ")) for i in range(20)]  # the same words, other white space
    docs += [(300, None), (301, ""), (302, " \t\n"), (303, "a " * 30 * width), (304, "a " * 20 * width), (305, "Ä \u0000 ß" * width)]
    docs += [(3, docs[3][1]), (3, docs[4][1]), (None, docs[5][1]), (None, docs[5][1])]
    rng.shuffle(docs)
    found = result(session, docs, width)
    assert [r[:4] for r in found] == plain(docs, width)


def test_longest_window_and_very_long_copies(session):
    rng = random.Random(3)
    long = " ".join(f"w{rng.randrange(10_000)}" for _ in range(60_000))
    docs = [(1, long), (2, "new " + long), (3, "one two three"), (4, long[:5000] + " end")]
    found = {r[0]: r for r in result(session, docs, 50)}
    assert [found[i][4] for i in (1, 2, 3, 4)] == [0, 51_200, 0, 800]
    assert found[2][2] == 60_000 and found[1][2] == 0


def test_nothing_repeats(session):
    docs = [(1, "a b c"), (2, "d e f")]
    assert result(session, docs, 2) == [(*row, 0) for row in plain(docs, 2)]
    empty = session.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(empty).count() == 0
