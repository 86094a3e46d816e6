"""Keywords, trending words and misspellings against direct computations on made-up words."""

from __future__ import annotations

import datetime as dt
import random
from math import log

import pytest
from helpers import T, write_corpus

from lexitally.operators.slips import one_slip_apart
from lexitally.plans.contrasts import collection_keywords, misspelling_candidates, trending_words


def _slips(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    return (found | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def test_slips_equal_a_direct_search(spark):
    rng = random.Random(6)
    letters = "abé𝔞"
    words = sorted({"".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(300)})
    table = spark.createDataFrame([(w,) for w in words], "word string")
    got = {tuple(r) for r in one_slip_apart(table, table.toDF("other")).collect()}
    assert got == {(a, b) for a in words for b in _slips(a, letters) & set(words)}


def test_misspellings(spark, scratch):
    lines = ["harbour " * 60, "harbuor harbor harbours harbours harbours harbours", "mast " * 40, "masts most moist", "sail sail sial"]
    corpus = write_corpus(spark, scratch, {"/corpus/a/x.txt": lines}, variants=[("masts", "mast", None)])
    assert sorted(map(tuple, misspelling_candidates(spark, corpus).collect())) == [("harbor", 1, "harbour", 60, 1), ("harbuor", 1, "harbour", 60, 1)]
    found = misspelling_candidates(spark, corpus, times=40, min_length=4).filter("correction = 'mast'")
    assert [tuple(r) for r in found.collect()] == [("most", 1, "mast", 40, 1)]  # "masts" is a form of it


def _evidence(a, b, m, n):
    return 2 * (a * log(a * (m + n) / (m * (a + b))) + (b and b * log(b * (m + n) / (n * (a + b)))))


def test_keywords_of_a_collection(spark, scratch):
    docs = {"/corpus/sea/a.txt": ["keel " * 30 + "oar " * 20], "/corpus/sea/b.txt": ["oar " * 20], "/corpus/land/c.txt": ["oar " * 40 + "plough " * 5 + "keel"]}
    rows = {tuple(r)[:4]: r["g2"] for r in collection_keywords(spark, write_corpus(spark, f"{scratch}/two", docs)).collect()}
    assert rows == {("sea", "keel", 30, 1): pytest.approx(_evidence(30, 1, 70, 46))}
    del docs["/corpus/land/c.txt"]
    assert collection_keywords(spark, write_corpus(spark, f"{scratch}/one", docs)).count() == 0


def test_trending_words_look_back_seven_days(spark, scratch):
    day = lambda n: T + dt.timedelta(days=n)
    texts = {0: "oar " * 50 + "keel " * 20, 7: "oar " * 50 + "keel " * 20, 8: "oar " * 50 + "keel " * 20, 20: "keel " * 90}
    lines = [(1, n, text, day(n), day(n)) for n, text in texts.items()]
    corpus = write_corpus(spark, scratch, {}, files_extra=[(1, "/corpus/a/x.txt", "add", None, None, T, T)], lines_extra=lines)
    assert trending_words(spark, corpus).count() == 0  # the same mix each day, and nothing before the last one
    more = [(1, 99, "mast " * 30, day(8), day(8))]
    corpus = write_corpus(spark, f"{scratch}/more", {}, files_extra=[(1, "/corpus/a/x.txt", "add", None, None, T, T)], lines_extra=lines + more)
    (row,) = trending_words(spark, corpus).collect()
    assert tuple(row)[:4] == (day(8).date(), "mast", 30, 0) and row["g2"] == pytest.approx(_evidence(30, 0, 100, 70))
