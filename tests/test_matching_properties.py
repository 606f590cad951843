"""Containment join and first-free assignment against brute-force models on random data."""

import random

from pyspark.sql import functions as F

from tallyspark.operators.containment import containment_pairs
from tallyspark.operators.reconcile import KeyPair, reconcile


def _contains(a, b):
    a, b = a.strip(), b.strip()
    if len(a) < 3 or len(b) < 3:
        return a == b
    return a in b or b in a


def _random_keys(rng, n):
    alphabet = "01K"
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(n)]


def test_containment_equals_theta_join(spark):
    rng = random.Random(7)
    a_keys, b_keys = _random_keys(rng, 60), _random_keys(rng, 60)
    a = spark.createDataFrame([(k,) for k in a_keys], "a string")
    b = spark.createDataFrame([(k,) for k in b_keys], "b string")
    got = {(r["a"], r["b"]) for r in containment_pairs(a, b, "a", "b").collect()}
    want = {(x, y) for x in set(a_keys) for y in set(b_keys) if _contains(x, y)}
    assert got == want


def test_substrings_are_not_broadcast(spark):
    texts = spark.range(100).selectExpr("concat('invoice ', id) AS t")
    pairs = containment_pairs(texts, texts.withColumnRenamed("t", "u"), "t", "u")
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [__sub" in plan
    assert "BroadcastHashJoin [__sub" not in plan


def _sequential(a_keys, b_keys):
    used, pairs = set(), []
    for i, ka in enumerate(a_keys):
        for j, kb in enumerate(b_keys):
            if j not in used and _contains(ka, kb):
                used.add(j)
                pairs.append((i, j))
                break
    return pairs


def test_assignment_equals_sequential_walk(spark):
    rng = random.Random(11)
    for _ in range(3):
        a_keys, b_keys = _random_keys(rng, 40), _random_keys(rng, 40)
        a = spark.createDataFrame([(i, k) for i, k in enumerate(a_keys)], "i long, k string")
        b = spark.createDataFrame([(j, k) for j, k in enumerate(b_keys)], "j long, k string")
        r = reconcile(a, b, [KeyPair("k", "k", approximate=True)], a_order=["i"], b_order=["j"],
                      a_id="i", b_id="j")
        got = sorted((row["i"], row["j"]) for row in r.matches().collect())
        assert got == _sequential(a_keys, b_keys)
        # One-to-one: matches plus leftovers cover each side exactly once.
        assert r.matches().count() + r.only_a().count() == len(a_keys)
        assert r.matches().count() + r.only_b().count() == len(b_keys)


def test_repartitioning_changes_nothing(spark):
    rng = random.Random(5)
    a_keys, b_keys = _random_keys(rng, 30), _random_keys(rng, 30)
    a = spark.createDataFrame([(i, k) for i, k in enumerate(a_keys)], "i long, k string")
    b = spark.createDataFrame([(j, k) for j, k in enumerate(b_keys)], "j long, k string")
    kw = dict(a_order=["i"], b_order=["j"], a_id="i", b_id="j")
    one = reconcile(a.repartition(1), b.repartition(1), [KeyPair("k", "k", approximate=True)], **kw)
    many = reconcile(a.repartition(7, F.rand()), b.repartition(5), [KeyPair("k", "k", approximate=True)], **kw)
    pick = lambda r: sorted((x["i"], x["j"]) for x in r.matches().collect())
    assert pick(one) == pick(many)


def test_positions_within_groups_both_ways(spark, monkeypatch):
    from pyspark.sql import functions as F

    from tallyspark.operators import ordering

    rows = [("hot" if i % 4 else f"g{i % 7}", i) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, o long")
    want = {}
    for g, o in sorted(rows, key=lambda r: (r[0], r[1])):
        want[(g, o)] = want.get(("__n", g), 0) + 1
        want[("__n", g)] = want[(g, o)]
    want = {k: v for k, v in want.items() if k[0] != "__n"}
    for small in (ordering.SMALL_INPUT_ROWS, 10):
        monkeypatch.setattr(ordering, "SMALL_INPUT_ROWS", small)
        got = ordering.ordinal_within_group(df.repartition(6, F.rand(3)), "g", "o", partitions=5)
        assert {(r["g"], r["o"]): r["pos"] for r in got.collect()} == want


def test_interleaved_rivals_settle_in_few_rounds(spark, caplog, monkeypatch):
    """Two keys with 1,000 rows each take turns at the rows of two equally wanted keys."""
    from tallyspark.operators import assignment

    monkeypatch.setattr(assignment, "WALKED_ROWS", 1000)  # too few to walk them in one task
    a = spark.range(2000).selectExpr("id AS i", "if(id % 2 = 0, 'X-12345', '12345-Y') AS k")
    b = spark.range(1500).selectExpr("id AS j", "if(id % 3 = 0, '1234', '2345') AS k")
    with caplog.at_level("INFO", logger="tallyspark.operators.assignment"):
        r = reconcile(a, b, [KeyPair("k", "k", approximate=True)], a_order=["i"], b_order=["j"],
                      a_id="i", b_id="j")
        assert sorted((x["i"], x["j"]) for x in r.matches().collect()) == [(n, n) for n in range(1500)]
    assert "finished after 3 steps" in caplog.text


def test_keys_that_share_some_candidates_settle_in_few_rounds(spark, caplog):
    """1,000 rows each of two keys take turns; one partner key suits both, two suit one of them."""
    a_keys, b_keys = ["AA1-Q7-", "-Q7-BB2"] * 1000, ["AA1", "-Q7-", "BB2"] * 500
    a = spark.createDataFrame(list(enumerate(a_keys)), "i long, k string")
    b = spark.createDataFrame(list(enumerate(b_keys)), "j long, k string")
    with caplog.at_level("INFO", logger="tallyspark.operators.assignment"):
        r = reconcile(a, b, [KeyPair("k", "k", approximate=True)], a_order=["i"], b_order=["j"], a_id="i", b_id="j")
        got = sorted((x["i"], x["j"]) for x in r.matches().collect())
    assert got == _sequential(a_keys, b_keys)
    assert "finished after 1 steps" in caplog.text


def test_large_components_go_on_in_rounds(spark, monkeypatch):
    from tallyspark.operators import assignment

    monkeypatch.setattr(assignment, "WALKED_ROWS", 12)
    rng = random.Random(3)
    a_keys, b_keys = _random_keys(rng, 40), _random_keys(rng, 40)
    a = spark.createDataFrame(list(enumerate(a_keys)), "i long, k string")
    b = spark.createDataFrame(list(enumerate(b_keys)), "j long, k string")
    r = reconcile(a, b, [KeyPair("k", "k", approximate=True)], a_order=["i"], b_order=["j"], a_id="i", b_id="j")
    assert sorted((row["i"], row["j"]) for row in r.matches().collect()) == _sequential(a_keys, b_keys)


def test_components_of_a_long_path(spark):
    from tallyspark.operators.components import connected_components

    edges = [(i, i + 1) for i in range(100)] + [(200 + i, 300 - i) for i in range(5)] + [(400, 400)]
    found = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert found == {i: 0 for i in range(101)} | {n: 200 + i for i in range(5) for n in (200 + i, 300 - i)} | {400: 400}
