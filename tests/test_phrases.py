"""Candidates for the variant table against a direct search over all pairs of words."""

from __future__ import annotations

from collections import Counter

import pytest
from conftest import tables

from lexitally.plans import phrases
from lexitally.plans.corpus import Corpus
from lexitally.sources.lists import variant_pairs


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_variant_candidates_equal_a_direct_search(spark, dataset):
    corpus = Corpus(spark, tables(dataset))
    counts = {r.word: r.cnt for r in corpus.counts().collect()}
    known = [tuple(r) for r in variant_pairs(corpus.tables.word_variants).collect()]
    support = Counter(v[len(c):] for v, c in known if v.startswith(c) and v != c)
    variants = {v for v, _ in known}
    expected = {
        (w, w[:i], w[i:], support[w[i:]], counts[w], counts[w[:i]])
        for w in counts if w not in variants
        for i in range(1, len(w)) if w[:i] in counts and w[i:] in support
    }
    found = phrases.variant_candidates(spark, tables(dataset)).collect()
    assert {tuple(r) for r in found} == expected
    assert len(found) == len(expected)
