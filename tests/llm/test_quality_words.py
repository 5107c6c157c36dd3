"""The quality classifier's view of words, on made-up texts."""

from __future__ import annotations

import random

from clickweave.llm import quality_classifier


def test_words_alone_tell_good_from_bad_on_documents_without_a_label(spark):
    rng = random.Random(2)
    words = {0: ["casino", "jackpot", "winner", "bonus"], 1: ["harbour", "library", "gardens", "novel"]}
    shared = ["letter", "window", "street", "summer", "people", "number"]
    said = lambda good: " ".join(rng.choice(words[good] if rng.random() < 0.2 else shared).ljust(7, "s") for _ in range(60))
    rows = [(i, said(i % 2), i % 2) for i in range(600)]
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, quality) for i, _, quality in rows[:300]], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_classifier.keep_good(documents, labels).collect()}
    right = sum((i in kept) == bool(quality) for i, _, quality in rows[300:])
    assert right >= 290


def test_terms_are_whole_across_blocks_and_found_in_every_text(monkeypatch):
    text = "Ab cd\n ef  gh ij " * 9
    whole = set().union(*quality_classifier.terms_of(text))
    assert whole == {"ab", "cd", "ef", "gh", "ij", "ab cd", "cd ef", "ef gh", "gh ij", "ij ab"}
    monkeypatch.setattr(quality_classifier, "BLOCK", 3)
    assert set().union(*quality_classifier.terms_of(text)) == whole
    assert not set().union(*quality_classifier.terms_of(None), *quality_classifier.terms_of(" \n "))


def test_missing_and_repeated_values_and_clashing_columns_are_kept(spark):
    rows = [(None, None, None, "x"), (1, None, "en", "x"), (1, "a plain text", "en", None), (1, "a plain text", "en", None), (2, "", None, "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (2, None)], "doc_id long, quality int")
    found = quality_classifier.keep_good(documents, labels)
    assert found.columns == documents.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, documents.collect()))
