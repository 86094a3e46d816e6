"""Benchmark matches, language mixtures, toxic word pairs and the vector grid against direct computations.

All words and texts are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexitally.llm import contamination, language, nearest, toxicity


@pytest.mark.parametrize(("slop", "broadcast_rows"), [(0, 500_000), (0, -1), (2, 500_000)])
def test_benchmark_matches_equal_a_search_of_all_starts(spark, monkeypatch, slop, broadcast_rows):
    """Also when nothing is small enough to be broadcast."""
    monkeypatch.setattr(contamination, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(3)
    draw = lambda n: [rng.choice("abcdefg") for _ in range(n)]
    items = [draw(n) for n in (9, 6, 2, 1, 5, 7)]
    documents = [draw(n) for n in (80, 40, 3, 0, 60)]
    documents += [draw(5) + items[0] + draw(4), draw(3) + items[1][:3] + ["x"] + items[1][3:]]
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(documents)], "doc_id long, text string")
    rows = rows.union(rows.filter("doc_id = 1"))  # delivered twice
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")

    texts = rows.select("doc_id", F.lit(0).cast("long").alias("text_key"), contamination.words(F.col("text")).alias("words"))
    windows = contamination.benchmark_windows(benchmark, 5).cache()
    lookup = contamination.lookups(windows, texts)
    index = contamination.positional_index(texts, lookup)
    found = contamination.matches(texts, index, lookup, windows, slop=slop).join(windows.select("window", "words"), "window").collect()

    cut = {tuple(w[i : i + 5]) for w in items for i in range(max(1, len(w) - 4))}
    expected = []
    for doc_id, words in enumerate(documents):
        for start in range(len(words) + slop):
            for phrase in cut:
                near = lambda i: words[max(0, start + i - slop) : start + i + slop + 1]
                if all(word in near(i) for i, word in enumerate(phrase)):
                    expected.append((doc_id, start, phrase, tuple(words[start : start + len(phrase)]) == phrase))
    assert sorted((r.doc_id, r.start, tuple(r.words), r.exact) for r in found) == sorted(expected)
    assert len(expected) > 20


def test_counted_trigrams_give_the_mixture_of_all_trigrams(monkeypatch):
    rng = np.random.default_rng(4)
    text = "".join(rng.choice(list("abcdeß漢 ,.\n"), 5000))
    cells, counts = language.trigrams(text)
    monkeypatch.setattr(language, "STRETCH", 7)
    again = language.trigrams(text)
    assert np.array_equal(cells, again[0]) and np.array_equal(counts, again[1])

    likelihoods = rng.random((language.CELLS, 3)).astype(np.float32)
    share, fit = language.mixture(likelihoods[cells], counts)
    each = likelihoods[np.repeat(cells, counts)].astype(float)
    direct = np.full(3, 1 / 3)
    for _ in range(12):
        direct = (direct * each / (each @ direct)[:, None]).mean(axis=0)
    assert np.allclose(share, direct, atol=1e-4) and np.isclose(fit, np.log(each @ direct).sum(), rtol=1e-4)


@pytest.mark.parametrize("insults", [True, False])
def test_words_that_are_toxic_only_together(spark, insults):
    rng = random.Random(6)
    ordinary = ["".join(rng.choices("abdeghilmnoprstu", k=7)) for _ in range(400)]
    text = lambda *more: " ".join(rng.sample([*rng.choices(ordinary, k=20), *more], 20 + len(more)))
    kinds = [("lantern", "gravel"), ("lantern",), ("gravel",), ()] + [("grobnik",)] * insults
    rows = [(i, text(*kinds[i % len(kinds)]), int(i % len(kinds) in (0, 4))) for i in range(600)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    asked = [(i, text(*kinds[i % len(kinds)])) for i in range(100)] + [(-1, None), (-2, "Lantern. Gravel")]
    found = toxicity.score_toxicity(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()
    assert {r.doc_id for r in found if r.predicted} == {i for i in range(100) if i % len(kinds) in (0, 4)}


def test_the_word_kernel_equals_a_sum_over_all_letter_triples():
    def direct(word):
        marked, sums = f"\x02{word}\x03", {}
        for i in range(len(marked)):
            for k in range(i + 2, min(len(marked), i + toxicity.SPAN)):
                for j in range(i + 1, k):
                    triple = marked[i] + marked[j] + marked[k]
                    sums[triple] = sums.get(triple, 0) + toxicity.DECAY ** (k - i - 2)
        return sums

    words = ["stumble", "stuumble", "st.umble", "a", "tumbler"]
    at, cells, values = toxicity.features(words)
    for a, one in enumerate(words):
        for b, other in enumerate(words):
            x, y = direct(one), direct(other)
            expected = sum(v * y.get(t, 0) for t, v in x.items()) / np.sqrt(sum(v * v for v in x.values()) * sum(v * v for v in y.values()))
            mine, theirs = dict(zip(cells[at == a], values[at == a])), dict(zip(cells[at == b], values[at == b]))
            assert np.isclose(sum(v * theirs.get(c, 0) for c, v in mine.items()), expected, atol=1e-6)


def test_both_sides_of_the_grid_are_copied_little():
    for queries, candidates, tasks in [(10, 1000, 8), (10**6, 10**8, 10_000), (5, 5, 64), (0, 0, 4), (100, 1, 6)]:
        rows, columns = nearest.grid(queries, candidates, tasks)
        assert tasks <= rows * columns < tasks + rows
    assert nearest.grid(10**6, 10**8, 10_000) == (10, 1000)
