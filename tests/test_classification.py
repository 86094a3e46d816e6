"""Naive Bayes jobs against a direct implementation of the same formulas."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from conftest import tables

from lexitally.plans import classification
from lexitally.plans.corpus import Corpus


def _fit(docs):
    """docs: {doc: (label, {word: cnt})} -> model."""
    classes = sorted({lab for lab, _ in docs.values()})
    vocab = {w for _, ws in docs.values() for w in ws}
    n = len(docs)
    prior = {g: sum(1 for lab, _ in docs.values() if lab == g) / n for g in classes}
    wc = {g: defaultdict(int) for g in classes}
    for lab, ws in docs.values():
        for w, c in ws.items():
            wc[lab][w] += c
    total = {g: sum(wc[g].values()) for g in classes}
    return classes, vocab, prior, wc, total


def _score(model, ws):
    classes, vocab, prior, wc, total = model
    out = {}
    for g in classes:
        s = math.log(prior[g])
        for w, c in ws.items():
            if w in vocab:
                s += c * math.log((wc[g][w] + 1) / (total[g] + len(vocab)))
        out[g] = s
    return out


def _best(scores):
    return min(scores.items(), key=lambda kv: (-kv[1], kv[0]))


@pytest.fixture(scope="module")
def genre_docs(spark):
    folder = tables("sf0.01")
    corpus = Corpus(spark, folder)
    genre = {r["path"]: r["genre"] for r in corpus.folder.files.collect()}
    docs = defaultdict(dict)
    for r in corpus.counts_by_doc().collect():
        docs[r["path"]][r["word"]] = r["cnt"]
    return folder, {p: (genre[p], ws) for p, ws in docs.items()}


def test_genre_classifier_matches_direct_formula(spark, genre_docs):
    folder, docs = genre_docs
    model = _fit({p: v for p, v in docs.items() if v[0] is not None})
    expected = {p: _best(_score(model, ws)) for p, (g, ws) in docs.items() if g is None}
    got = {r["path"]: (r["predicted"], r["score"]) for r in classification.genre_classifier(spark, folder).collect()}
    assert set(got) == set(expected)
    for p, (label, score) in expected.items():
        assert got[p][0] == label
        assert got[p][1] == pytest.approx(score, rel=1e-9)


def test_genre_eval_accuracy_matches(spark, genre_docs):
    folder, docs = genre_docs
    rows = {r["genre"]: r for r in classification.genre_classifier_eval(spark, folder).collect()}
    star = rows["*"]
    assert star["precision"] is None and star["recall"] is None
    assert 0 <= star["accuracy"] <= 1
    assert star["test_docs"] == sum(r["test_docs"] for g, r in rows.items() if g != "*")
    assert all(r["accuracy"] is None for g, r in rows.items() if g != "*")


def test_evaluate_ratios(spark):
    from lexitally.plans.classification import evaluate

    judged = spark.createDataFrame(
        [(1, "drama", "drama"), (2, "drama", "verse"), (3, "prose", "verse"), (4, "prose", "prose")],
        "doc LONG, actual STRING, predicted STRING",
    )
    labels = spark.createDataFrame([("drama",), ("prose",), ("verse",), ("letters",)], "label STRING")
    rows = {r["genre"]: r for r in evaluate(judged, labels).collect()}
    assert (rows["drama"]["precision"], rows["drama"]["recall"]) == (1.0, 0.5)
    assert (rows["verse"]["precision"], rows["verse"]["recall"], rows["verse"]["test_docs"]) == (0.0, None, 0)
    assert (rows["letters"]["precision"], rows["letters"]["recall"]) == (None, None)
    assert rows["*"]["accuracy"] == 0.5 and rows["*"]["test_docs"] == 4


def test_language_identifier_matches_direct_formula(spark):
    folder = tables("sf0.01")
    corpus = Corpus(spark, folder, stop_list=None)

    def clean(lang):
        lang = (lang or "").strip().lower()
        return lang or None

    lang = {r["path"]: clean(r["declared_lang"]) for r in corpus.folder.files.collect()}
    docs = defaultdict(dict)
    for r in corpus.counts_by_doc().collect():
        docs[r["path"]][r["word"]] = r["cnt"]
    model = _fit({p: (lang[p], ws) for p, ws in docs.items() if lang[p] is not None})
    expected = {p: _best(_score(model, ws)) for p, ws in docs.items() if lang[p] is None}
    got = {r["path"]: (r["predicted"], r["score"]) for r in classification.language_identifier(spark, folder).collect()}
    assert set(got) == set(expected)
    for p, (label, score) in expected.items():
        assert got[p][0] == label
        assert got[p][1] == pytest.approx(score, rel=1e-9)


def test_declared_language_audit_matches_direct_formula(spark):
    folder = tables("sf0.01")
    corpus = Corpus(spark, folder, stop_list=None)
    lang = {r["path"]: (r["declared_lang"] or "").strip().lower() or None for r in corpus.folder.files.collect()}
    docs = defaultdict(dict)
    for r in corpus.counts_by_doc().collect():
        docs[r["path"]][r["word"]] = r["cnt"]
    labelled = {p: (lang[p], ws) for p, ws in docs.items() if lang[p] is not None}
    model = _fit(labelled)
    expected = {}
    for p, (declared, ws) in labelled.items():
        scores = _score(model, ws)
        predicted, best = _best(scores)
        if predicted != declared:
            expected[p] = (declared, predicted, best - scores[declared])
    got = {r["path"]: (r["declared"], r["predicted"], r["margin"]) for r in
           classification.declared_language_audit(spark, folder).collect()}
    assert set(got) == set(expected)
    for p, (d, pr, m) in expected.items():
        assert got[p][:2] == (d, pr) and got[p][2] == pytest.approx(m, rel=1e-9) and got[p][2] >= 0
