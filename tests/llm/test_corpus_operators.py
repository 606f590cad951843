"""Each corpus operator against a plain version of itself, on small invented tables."""

import hashlib
import math
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyspark.llm import contamination, fingerprints, language, lines, mixture, near_duplicates, ngram_scores
from tallyspark.llm import page_text, quality, shards
from tallyspark.session import configure

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bag string, size string, key string"
ODD = [None, "", " \t\n", "!!! ???", "a", "Ünïcode ß", "one two three", "x\n\n\nx", "12 34", "😀😀 ——— ٣٤٥"]


@pytest.fixture(scope="module")
def session(spark):
    return configure(spark)


def table(spark, texts, sources=None, langs=None, ids=None):
    """Documents with further columns whose names the operators use themselves."""
    n = len(texts)
    rows = zip(ids or range(n), texts, langs or [None] * n, sources or [f"s{i % 3}" for i in range(n)],
               [len(t or "") for t in texts], ["x"] * n, ["y"] * n, [None] * n)
    return spark.createDataFrame(list(rows), SCHEMA)


def prose(rng, words, vocabulary=400):
    return " ".join(f"w{int(rng.paretovariate(0.6)) % vocabulary}" for _ in range(words))


def words_of(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def bag(text, width=5):
    words = words_of(text)
    return Counter(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else Counter()


def test_near_duplicates_match_all_pairs(session):
    rng = random.Random(1)
    texts = []
    for size in (3, 6, 40, 200, 900):
        for _ in range(4):
            base = prose(rng, size, 5000).split()
            for edits in (0, 0, 1, 1, 2, size // 8):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(len(copy))] = f"edit{rng.random()}"
                texts.append(" ".join(copy))
    texts += ["the the the the the the the the the"] * 2 + ODD
    texts += [x + "!" * 5000 for x in ("?", ".", ".", "?" + "." * 61, "." * 61 + "?")]  # no words, and one end
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    bags = [bag(t) for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            both = sum((bags[i] & bags[j]).values())
            same = (texts[i] or "") == (texts[j] or "")
            if same or both and both >= 0.8 * (sum(bags[i].values()) + sum(bags[j].values()) - both):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    docs = table(session, texts)
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {i: root(i) for i in range(len(texts))}
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({root(i) for i in range(len(texts))})


def test_near_duplicates_keep_one_of_repeated_rows_and_missing_ids(session):
    text = prose(random.Random(2), 50)
    docs = table(session, [text, text, text + " more", "another text", "another text"], ids=[7, 7, None, None, None])
    assert sorted((r["doc_id"] or 0) for r in near_duplicates.keep_one_of_each(docs).collect()) == [0, 7]
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_signatures_estimate_weighted_overlap():
    rng = np.random.default_rng(3)
    grams = np.tile(rng.integers(1, 1 << 62, 200).astype(np.uint64), 2)
    weight = np.concatenate([rng.integers(1, 9, 200), rng.integers(1, 9, 200)])
    marks = near_duplicates.bag_signatures(np.repeat([0, 1], 200), grams, weight, 2, 4000)
    exact = np.minimum(weight[:200], weight[200:]).sum() / np.maximum(weight[:200], weight[200:]).sum()
    assert abs((marks[0] == marks[1]).mean() - exact) < 0.03


def test_shared_lines_are_removed(session):
    rng = random.Random(4)
    pool = [f"line {i}" for i in range(60)]
    texts = ["\n".join(rng.choice(pool[:rng.choice((5, 60))]) + rng.choice(("", " ", "\t")) for _ in range(6)) for _ in range(80)] + ODD
    sources = [rng.choice([None, *"abcdefghijkl"]) for _ in texts]
    sites = defaultdict(set)
    for text, source in zip(texts, sources):
        for line in (text or "").split("\n"):
            if source is not None and line.strip():
                sites[line.strip()].add(source)
    found = {r["doc_id"]: r for r in lines.remove_shared_lines(table(session, texts, sources), min_sites=6).collect()}
    for i, text in enumerate(texts):
        every = [] if text is None else text.split("\n")
        kept = [x for x in every if len(sites[x.strip()]) < 6]
        assert found[i]["text"] == (None if text is None else "\n".join(kept))
        assert (found[i]["n_lines"], found[i]["n_removed"]) == (len(every), len(every) - len(kept))


def test_long_texts_of_shared_lines(session):
    text = "\n".join(f"line {i % 40_000}" if i % 5 else f"own {i}" for i in range(100_000))
    docs = table(session, [text] * 5, sources=list("abcde"), ids=range(5)).union(table(session, [text + "\nend", "one"], ids=[5, 6]))
    started = time.perf_counter()
    found = {r["doc_id"]: r for r in lines.remove_shared_lines(docs, min_sites=5).collect()}
    assert time.perf_counter() - started < 60
    assert [(found[i]["n_removed"], found[i]["text"]) for i in (0, 5, 6)] == [(100_000, ""), (100_000, "end"), (0, "one")]
    assert lines.remove_shared_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("hot", [False, True])
def test_shards_hold_equal_bytes_and_gapless_slots(session, hot):
    rng = random.Random(5)
    texts = [prose(rng, rng.randrange(5, 60)) for _ in range(900)] + ODD + (["a hot text of many copies"] * 900 if hot else [])
    rows = shards.assign_shards(table(session, texts)).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    size, slots, groups = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert r["size"] == len(text.encode()) + 1
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        groups[text].add(r["shard"])
    assert set(size) == set(range(8))
    assert max(size.values()) - min(size.values()) <= 0.08 * sum(size.values()) / 8 + max(r["size"] for r in rows)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert sum(len(x) > 1 for x in groups.values()) == hot
    assert shards.assign_shards(table(session, texts[:1])).count() == 1
    assert shards.assign_shards(table(session, texts[:1]).limit(0)).count() == 0


def test_shards_keep_equal_texts_together_across_splitters(session):
    rng = random.Random(12)
    copies = [prose(rng, 10) for _ in range(60)]
    rest = [prose(rng, rng.randrange(8, 13)) for _ in range(4300)]
    texts = rest + [x for x in copies for _ in range(25)]
    found = defaultdict(set)
    for r in shards.assign_shards(table(session, texts)).collect():
        found[texts[r["doc_id"]]].add(r["shard"])
    assert all(len(found[x]) == 1 for x in copies)


def test_sharded_documents_keep_their_columns(session):
    docs = table(session, ["a", "b", "b", None], ids=[1, 2, 2, None])
    out = shards.shard_documents(docs)
    assert out.columns == [*docs.columns, "shard", "slot"]
    assert sorted(r["text"] or "" for r in out.collect()) == ["", "a", "b", "b"]


def test_mixture_meets_targets(session):
    rng = random.Random(6)
    names = [None, "a", "b", "c", "é", "Z", "z"]
    sources = [rng.choices(names, (3, 60, 5, 1, 2, 2, 9))[0] for _ in range(600)]
    texts = [prose(rng, rng.randrange(1, 40)) for _ in sources]
    texts[:len(ODD)] = ODD
    size = Counter()
    for text, source in zip(texts, sources):
        size[source] += len((text or "").split())
    weights = dict(zip(sorted(size, key=lambda x: (x is None, x or "")), (5, 2, 1) * 3))
    target, budget, free = {}, 1.5 * sum(size.values()), set(size)
    while over := {s for s in free if 2 * size[s] < budget * weights[s] / sum(weights[x] for x in free)}:
        target |= {s: 2 * size[s] for s in over}
        budget, free = budget - sum(2 * size[s] for s in over), free - over
    target |= {s: budget * weights[s] / sum(weights[x] for x in free) for s in free}
    docs = table(session, texts, sources)
    rows = mixture.mix_sources(docs, slice_rows=50).collect()
    taken = Counter()
    for r in rows:
        source = sources[r["doc_id"]]
        assert r["size"] == len((texts[r["doc_id"]] or "").split()) and 0 <= r["taken"] <= 2 * r["size"]
        assert r["source_size"] == size[source] and r["target"] == pytest.approx(target[source])
        taken[source] += r["taken"]
    assert all(taken[s] == round(target[s]) for s in size)
    mixed, again = mixture.mixed_documents(docs), Counter()
    assert mixed.columns == docs.columns
    for r in mixed.collect():
        again[r["source"]] += len(r["text"].split())
        assert texts[r["doc_id"]].startswith(r["text"])
    assert again == +taken
    assert mixture.mix_sources(docs.limit(0)).count() == 0


def test_languages_of_held_out_texts(session):
    rng = random.Random(7)
    parts = {"xx": ["ka", "lo", "mi", "ñu"], "yy": ["sch", "ung", "ein", "ä"], "zz": ["eau", "é", "que", "ka"]}
    langs = [rng.choice(list(parts)) for _ in range(400)]
    texts = [" ".join("".join(rng.choices(parts[x], k=3)) for _ in range(rng.randrange(4, 30))) for x in langs]
    docs = table(session, texts + ODD, langs=langs + [None] * len(ODD))
    model = language.learn_languages(docs.where("doc_id < 200"), slots=1 << 16)
    rows = {r["doc_id"]: r for r in language.identify_languages(docs, model).select("doc.doc_id", "lang_pred", "score").collect()}
    assert sum(rows[i]["lang_pred"] == langs[i] for i in range(200, 400)) >= 198
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    odd = [rows[400 + i]["lang_pred"] for i in range(len(ODD))]
    assert [x == "und" for x in odd] == [not any(c.isalpha() for c in t or "") for t in ODD]
    unknown = language.learn_languages(docs.limit(0))
    assert {r["lang_pred"] for r in language.identify_languages(docs, unknown).collect()} == {"und"}


def test_backoff_scores_match_plain_counts(session):
    rng = random.Random(8)
    texts = [prose(rng, rng.randrange(1, 60), 30) for _ in range(60)] + ODD
    docs = [words_of(t) for t in texts]
    count = [Counter(tuple(d[i:i + k]) for i in range(len(d) - k + 1)) if k else Counter({(): len(d)}) for d in docs for k in range(4)]
    total = sum(count, Counter())
    rows = {r["doc_id"]: r for r in ngram_scores.backoff_scores(table(session, texts), block_bytes=2000).collect()}
    for i, words in enumerate(docs):
        own = sum(count[4 * i:4 * i + 4], Counter())
        others = lambda gram: total[gram] - own[gram]
        score = 0.0
        for at in range(len(words)):
            for k in (3, 2, 1):
                gram = tuple(words[at - k + 1:at + 1]) if at >= k - 1 else None
                if gram and others(gram):
                    score += math.log(others(gram) / others(gram[:-1])) + (3 - k) * math.log(0.4)
                    break
            else:
                score += 3 * math.log(0.4) - math.log(others(()))
        assert rows[i]["n_words"] == len(words) and rows[i]["log_score"] == pytest.approx(score)
        assert (rows[i]["mean_log_score"] is None) == (not words)
    assert ngram_scores.backoff_scores(table(session, texts).limit(0)).count() == 0


def test_backoff_scores_tell_similar_hashes_apart(session):
    # Invented words; the hashes of the two texts' trigrams agree in their first 26 bits.
    rows = ngram_scores.backoff_scores(table(session, ["vjrq npwr kple", "afzv nafm mqah"])).collect()
    unseen = 3 * math.log(0.4) - math.log(3)
    assert [r["mean_log_score"] for r in rows] == pytest.approx([unseen] * 2)


def test_backoff_scores_need_the_context_of_an_ngram():
    block = pa.table({"block": [0, 0], "doc_id": [1, 2], "text": ["one two three", "four"]})
    grams = ngram_scores._Grams(block["text"], 3)
    counts = grams.counts.copy()
    counts[grams.places[3][2]] += 1  # as if another trigram had the same hash
    every = np.packbits(np.ones(len(counts), bool)).tobytes()  # all n-grams may be in other blocks
    found = pa.table({"part": [0, 0], "totals": [ngram_scores._packed(counts), None], "met": [None, every]})
    scores = ngram_scores._scored(block, found, 3, 0.4, 1)["mean_log_score"].to_pylist()
    assert scores == pytest.approx([3 * math.log(0.4), 3 * math.log(0.4) - math.log(3)])


def test_span_hashes_and_common_extensions():
    rng = random.Random(9)
    a = "".join(rng.choices("ab", k=300))
    b = a[:100] + "X" + a[90:250]
    x, y = (fingerprints.PrefixHashes(fingerprints.code_points(t)) for t in (a, b))
    for _ in range(300):
        i, j = rng.randrange(len(a)), rng.randrange(len(b))
        n = rng.randrange(min(len(a) - i, len(b) - j))
        assert fingerprints.spans_equal(x, i, y, j, n) == (a[i:i + n] == b[j:j + n])
        longest = next((k for k, (p, q) in enumerate(zip(a[i:], b[j:])) if p != q), min(len(a) - i, len(b) - j))
        assert fingerprints.common_extension(x, i, y, j) == longest


def test_likeness_of_texts_with_several_changes():
    rng = random.Random(11)
    like = lambda *texts: fingerprints.likeness(*(fingerprints.fingerprint(fingerprints.code_points(t)) for t in texts))
    for words in (150, 700, 3000):
        for _ in range(10):
            text = " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(words))
            end = len(text) - 20
            copy = text[:20] + "an early change" + text[25:end] + "late" + text[end + 9:]
            assert 0.75 < like(text, copy) < 1 and like(text, copy) == like(copy, text)
            third = len(text) // 3
            moved = text[:third // 2] + text[third:2 * third] + text[third // 2:third] + text[2 * third:]
            assert 0.6 < like(text, moved) < 1
            assert like(text, "".join(rng.sample(text, len(text)))) < 0.05
    assert like("ab" * 500, "ab" * 400) == 0.8
    assert like("", "a") == like("abc", "xyz") == 0


def test_documents_compared_with_the_next(session):
    rng = random.Random(10)
    texts = [prose(rng, rng.randrange(1, 80)) for _ in range(150)] + ODD + ["😀 é" * 50]
    ids = rng.sample(range(10_000), len(texts))
    order = sorted(range(len(texts)), key=lambda i: ids[i])
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_next(table(session, texts, ids=ids), parts=7).collect()}
    assert len(rows) == len(texts)
    for place, i in enumerate(order):
        own, after = texts[i] or "", texts[order[(place + 1) % len(order)]] or ""
        half = len(own) // 2
        edited = own[:len(own) - half] + after[:half]
        row = rows[ids[i]]
        assert row["n_chars"] == len(own) and row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["fingerprint"] == fingerprints.fingerprint(fingerprints.code_points(own))
        assert row["near_edited"] == 1 if edited == own else row["near_edited"] < 1
        if len(edited) == len(own) > 100:
            assert row["near_edited"] >= 0.4
    one = fingerprints.compare_with_next(table(session, ["abcdef"])).collect()
    assert one[0]["edited_sha256"] == hashlib.sha256(b"abcabc").hexdigest()
    assert fingerprints.compare_with_next(table(session, ["a"]).limit(0)).count() == 0


def test_benchmark_passages_match_a_plain_search(session):
    rng = random.Random(11)
    items = {f"q{i}": prose(rng, rng.choice((3, 9, 10, 11, 25)), 50) for i in range(40)} | {"none": "...", "null": None}
    texts = []
    for _ in range(120):
        parts = [prose(rng, rng.randrange(0, 80), 60)]
        for _ in range(rng.randrange(3)):
            passage = (rng.choice(list(items.values())) or "").upper().split()
            at = rng.randrange(len(passage) + 1)
            parts += [" ".join(passage[at // 2:]), prose(rng, 5, 60)]
        texts.append(", ".join(parts))
    texts += [*ODD, "w1 " * 500]
    benchmark = session.createDataFrame(list(items.items()), "item_id string, text string")
    docs = table(session, texts)
    rows = {r["doc_id"]: r for r in contamination.contamination_report(docs, benchmark).collect()}
    for i, text in enumerate(texts):
        words, hit, held = words_of(text), set(), set()
        for name, item in items.items():
            item = words_of(item)
            for at in range(max(1, len(item) - 9) if item else 0):
                window = item[at:at + 10]
                for j in range(len(words) - len(window) + 1):
                    if words[j:j + len(window)] == window:
                        hit |= set(range(j, j + len(window)))
                        held.add(name)
        row = rows[i]
        assert (row["n_words"], row["n_hit"], row["n_items"], row["contaminated"]) == (len(words), len(hit), len(held), bool(hit))
        assert row["items_sha256"] == hashlib.sha256(",".join(sorted(held)).encode()).hexdigest()
    clean = contamination.without_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {i for i in rows if not rows[i]["contaminated"]}
    assert contamination.contamination_report(docs, benchmark.limit(0)).where("contaminated").count() == 0
    assert contamination.contamination_report(docs.limit(0), benchmark).count() == 0


def test_benchmark_passages_in_many_indexes(session, monkeypatch):
    rng = random.Random(14)
    item = prose(rng, 30, 2000)
    docs = table(session, [item if i % 7 == 0 else prose(rng, 30, 50) for i in range(200)]).coalesce(1)
    benchmark = session.createDataFrame([("q", item)], "item_id string, text string")
    monkeypatch.setattr(contamination, "_HELD_BYTES", 100)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 9)
    try:
        found = contamination.contamination_report(docs, benchmark).where("contaminated").collect()
    finally:
        session.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(r["doc_id"] for r in found) == list(range(0, 200, 7))


def test_benchmark_in_several_blocks(session, monkeypatch):
    rng = random.Random(12)
    items = [(str(i), prose(rng, 20, 2000)) for i in range(60)]
    docs = table(session, [" ".join(x for _, x in rng.sample(items, 3)) for _ in range(20)])
    benchmark = session.createDataFrame(items, "item_id string, text string")
    once = contamination.contamination_report(docs, benchmark).collect()
    monkeypatch.setattr(contamination, "_PHRASES", 300)
    assert contamination.contamination_report(docs, benchmark).collect() == once


def test_quality_of_held_out_texts(session):
    rng = random.Random(13)
    good = [prose(rng, rng.randrange(5, 80)).capitalize() + "." for _ in range(300)]
    bad = [rng.choice((str.upper, lambda t: t.replace(" ", " $$$ "), lambda t: " ".join(t.split()[:1] * 30)))(t) for t in good[:150]]
    texts = good + bad + ODD
    measured = quality.measure_texts(table(session, texts)).cache()
    label = session.createDataFrame([(i, int(i < 300)) for i in range(450) if i % 3], "doc_id long, label int")
    model = quality.fit_rules(measured.join(label, "doc_id"))
    rows = {r["doc_id"]: r for r in quality.score_quality(measured, model).collect()}
    assert len(rows) == len(texts) and all(0 <= r["score"] <= 1 for r in rows.values())
    held_out = range(0, 450, 3)
    assert sum(rows[i]["predicted"] == (i < 300) for i in held_out) >= 0.95 * len(held_out)
    one = quality.fit_rules(measured.join(label.where("label = 1"), "doc_id"))
    assert {r["predicted"] for r in quality.score_quality(measured, one).collect()} == {1}


PAGE = """<!DOCTYPE html><html><head><title>no</title><style>p{}</style></head><body>
<h1>Title &amp; more</h1><p>One <b>bold</b>word<br>next<p>Two<script>var x="</p>";</script>
<ul><li>a<li>b<ol start=3><li>c</ol></ul><div hidden>no</div><div style="display: none">no<div>no</div></div>
<table><tr><th>Name<th>n<tr><td>Anna<td>12<tr><td>Bo</table>after<pre>  kept
   so</pre></div><!-- no --></body></html>"""


def test_page_layout():
    assert page_text.page_text(PAGE).split("\n") == [
        "Title & more", "", "One boldword", "next", "", "Two", "", "- a", "- b", "  3. c", "",
        "Name  n", "Anna  12", "Bo", "", "after", "", "  kept", "   so"]


@pytest.mark.parametrize("page, text", [
    ("", ""), ("plain", "plain"), ("<p>a<p", "a<p"), ("</div>a</p>", "a"), ("<td>x</td><li>y", "x\n- y"), ("<ul><li></ul><p>x", "x"),
    ("<script>never closed", ""), ("a < b", "a < b"), ("<div>" * 20_000 + "deep", "deep")])
def test_broken_pages(page, text):
    assert page_text.page_text(page) == text


@pytest.mark.parametrize("page, lines", [
    ("<table><tr><td><h2>Head</h2><p>One.<p>Two.<ul><li>a<li>b</ul></table>", ["Head", "", "One.", "", "Two.", "", "- a", "- b"]),
    ("<table><tr><td>x<td colspan=2>wide cell<td>z<tr><td>1<td>2<td>3<td>4</table>", ["x  wide cell  z", "1  2  3       4"]),
    ("<table><tr><td rowspan=2>both<td>1<tr><td>2</table>", ["both  1", "      2"]),
    ("<table><tr><td><p>a<p>b<td>c</table>", ["a  c", "b"]),
    ("<div style='visibility:hidden'>no<p style='visibility: visible'>yes</p>no<li>no</div>end", ["yes", "", "end"]),
    ("<div style='display:none'>no<p style='visibility:visible'>no</p></div>end", ["end"]),
    ("<p title=\"open>a</p><p>b", ["a", "", "b"])])
def test_cells_spans_and_visibility(page, lines):
    assert page_text.page_text(page).split("\n") == lines


@pytest.mark.parametrize("part", ["<a ", "<a '", '<a "', "<!", "<a b=", "<td colspan=1000 rowspan=1000>", "</a", "<li>"])
def test_long_broken_pages_take_linear_time(part):
    started = time.perf_counter()
    page_text.page_text(part * (1_000_000 // len(part)))
    page_text.page_text(part * (500_000 // len(part)) + '">')
    assert time.perf_counter() - started < 30


def test_pages_keep_null(session):
    pages = session.createDataFrame([(1, None), (None, "<p>x"), (2, "")], "page_id long, html string")
    assert {(r["page_id"], r["text"]) for r in page_text.extract_pages(pages).collect()} == {(1, None), (None, "x"), (2, "")}
