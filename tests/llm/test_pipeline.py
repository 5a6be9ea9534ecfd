"""The stages from raw documents to training sequences, on small tables made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
from brokerlake.llm.common import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def text(rnd: random.Random, words: int) -> str:
    return " ".join("".join(rnd.choices("abcdefghij", k=6)) for _ in range(words))


def test_near_duplicates_with_null_and_repeated_ids(spark):
    rnd = random.Random(9)
    a, b, c, d, e = (text(rnd, 60) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (5, c), (5, c), (4, c), (7, d), (7, e), (None, e)]
    docs = spark.createDataFrame([(i, t, "aa", "web", len(t)) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(0, a), (0, b), (4, c), (7, d), (7, e)])


def test_shared_passages_with_null_and_repeated_ids(spark):
    rnd = random.Random(10)
    shared, own = text(rnd, 40), [text(rnd, 10) for _ in range(3)]
    docs = spark.createDataFrame([(i, f"{t} {shared}", "aa", "web", 0) for i, t in zip((None, 3, 3), own)], SCHEMA)
    cut = corpus_pipeline.cut_shared_passages(spark, docs, "").collect()
    assert sorted(r.text for r in cut) == sorted(own)


def test_texts_with_unique_ids_are_not_copied(spark, monkeypatch):
    rnd, written = random.Random(11), []
    shared, own = text(rnd, 40), [text(rnd, 60) for _ in range(3)]
    docs = spark.createDataFrame([(i, f"{t} {shared}", "aa", "web", 0) for i, t in enumerate(own)], SCHEMA)
    monkeypatch.setattr(corpus_pipeline, "materialize", lambda df, label: written.append(label) or materialize(df, label))
    assert corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").count() == 3
    assert sorted(r.text for r in corpus_pipeline.cut_shared_passages(spark, docs, "").collect()) == sorted(own)
    assert not written


def test_all_stages_with_clashing_columns_and_without_rows(spark, tmp_path):
    """Made-up German-like and English-like texts; columns named like those of the operators come back unchanged."""
    rnd = random.Random(4)
    words = {"de": ["der", "und", "nicht", "schön", "zeit"], "en": ["the", "and", "which", "this", "time"]}
    rows = []
    for i in range(80):
        lang = "de" if i % 2 else "en"
        body = " ".join(rnd.choice(words[lang]) + rnd.choice(["", "a", "e", "er"]) for _ in range(60))
        rows.append((i, body + (" password = hunter2hunter2" if i == 5 else ""), lang, "web", len(body), f"k{i}", i / 7, "x", i, "y"))
    rows.append((99, "12345", None, "web", 5, "k", 0.5, "x", 1, "y"))
    schema = f"{SCHEMA}, row_key string, score double, places string, n_words int, lang_pred string"
    docs = spark.createDataFrame(rows, schema)
    given = {r.doc_id: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""), name.replace(" ", "-"))
        assert docs.columns == list(given[0].asDict())
    kept = docs.collect()
    assert {r.doc_id for r in kept} == set(range(80))
    for r in kept:
        assert tuple(r)[5:] == tuple(given[r.doc_id])[5:]
    assert "hunter2" not in next(r.text for r in kept if r.doc_id == 5)
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
