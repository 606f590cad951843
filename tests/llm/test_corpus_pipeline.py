"""The stages from documents to shards, on small invented tables."""

import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, key long"
PARTS = {"xx": ["ka", "lo", "mi", "nu"], "yy": ["sch", "ung", "ein", "ta"]}


def prose(rng, lang, words):
    return " ".join("".join(rng.choices(PARTS[lang], k=4)) for _ in range(words))


def write(spark, folder, texts, items):
    """Both tables of a folder; ``texts``: (text, lang, source)."""
    rows = [(i, text, lang, source, len(text or ""), None, 1) for i, (text, lang, source) in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(1)
    clean = [(prose(rng, lang, 60), lang, source) for lang in PARTS for source in ("a", "b", None) for _ in range(10)]
    question = prose(rng, "xx", 15)
    copies = [(clean[0][0] + " more", "xx", "a"), (clean[1][0], None, "b")]
    leaks = [(f"{prose(rng, 'xx', 30)} {question} {prose(rng, 'xx', 30)}", "xx", "a")]
    foreign = [(" ".join("".join(rng.choices("qwzjvfp", k=9)) for _ in range(40)), None, "b")]
    odd = [(None, "xx", "a"), ("", None, None), ("12 !?", "yy", "b")]
    folder = write(spark, tmp_path, [*clean, *copies, *leaks, *foreign, *odd, ("Mi.", "xx", "a")], [("q", question), (None, None)])

    out = corpus_pipeline.run(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert out.columns == [*docs.columns, "shard", "slot"]
    kept = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert kept.columns == docs.columns
    short = len(clean) + len(copies + leaks + foreign + odd)
    assert {r["doc_id"] for r in kept.collect()} == {*range(len(clean + copies + leaks)), short}
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = out.collect()
    assert {r["doc_id"] for r in rows} <= {*range(len(clean)), short}
    assert all(texts[r["doc_id"]].startswith(r["text"]) for r in rows)
    words = sum(len(texts[i].split()) for i in (*range(len(clean)), short))
    assert sum(len(r["text"].split()) for r in rows) == pytest.approx(1.5 * words, abs=3)


def test_a_wrong_label_does_not_vouch_for_its_text(spark, tmp_path):
    rng = random.Random(2)
    clean = [(prose(rng, lang, 40), lang, "a") for lang in PARTS for _ in range(20)]
    rare = [("oro ute", "zz", "a"), ("Bela rima vota", "zz", "b")]  # a language of two texts
    foreign = (" ".join("".join(rng.choices("qwzjvfp", k=9)) for _ in range(40)), "xx", "b")  # invented gibberish
    folder = write(spark, tmp_path, [*clean, *rare, foreign, foreign], [])
    kept = corpus_pipeline.keep_known_languages(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert {r["doc_id"] for r in kept.collect()} == set(range(len(clean + rare)))


def test_texts_stay_where_no_language_is_labelled(spark, tmp_path):
    folder = write(spark, tmp_path, [("some words", None, "a"), ("Ж", None, "a"), ("12 !?", None, "a"), (None, None, "a")], [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {0, 1}


def test_stages_keep_the_columns_of_an_empty_table(spark, tmp_path):
    folder = write(spark, tmp_path, [], [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        assert out.count() == 0
        assert out.columns[:len(docs.columns)] == docs.columns, name
