"""Approximate jobs stay inside their stated error bounds against exact answers."""

from __future__ import annotations

import pytest
from conftest import tables
from pyspark.sql import functions as F

from lexitally.functions.text import collection_of
from lexitally.plans import sketches
from lexitally.plans.corpus import Corpus


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return tables(request.param)


def test_distinct_words_within_five_percent(spark, folder):
    corpus = Corpus(spark, folder)
    coll = corpus.folder.files.select("file_id", collection_of("path").alias("collection"))
    w = corpus.words().join(coll, "file_id")
    exact = {r[0]: r[1] for r in w.groupBy("collection").agg(F.countDistinct("word")).collect()}
    exact["*"] = w.select(F.countDistinct("word")).first()[0]
    est = {r["collection"]: r["distinct_est"] for r in sketches.approx_distinct_words(spark, folder).collect()}
    assert set(est) == set(exact)
    for c, n in exact.items():
        assert abs(est[c] - n) <= 0.05 * n, c
    again = {r["collection"]: r["distinct_est"] for r in sketches.approx_distinct_words(spark, folder).collect()}
    assert again == est


def test_heavy_hitters_guarantees(spark, folder):
    counts = {r["word"]: r["cnt"] for r in Corpus(spark, folder).counts().collect()}
    n = sum(counts.values())
    got = {r["word"]: r["cnt_est"] for r in sketches.approx_top_terms(spark, folder).collect()}
    assert len(got) <= 100
    assert {w for w, c in counts.items() if c > 0.005 * n} <= set(got)
    assert all(counts[w] >= 0.001 * n for w in got)
    assert all(abs(got[w] - counts[w]) <= 0.0005 * n for w in got)


def test_quantiles_are_population_values_near_their_rank(spark, folder):
    per_line = Corpus(spark, folder).words().groupBy("file_id", "line_no").count()
    values = sorted(r[0] for r in per_line.select("count").collect())
    got = {r["q"]: r["value"] for r in sketches.approx_words_per_line_quantiles(spark, folder).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    size = len(values)
    for q, v in got.items():
        assert v in values
        lo, hi = values.index(v), size - 1 - values[::-1].index(v)
        target = q * size
        assert lo - 0.01 * size <= target <= hi + 1 + 0.01 * size
