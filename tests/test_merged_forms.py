"""The report over base words against direct counting."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from conftest import tables

from lexitally.plans import counting, lists, merged, report


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_merged_forms_report_equals_direct_counting(spark, scratch, dataset):
    folder = tables(dataset)
    base = {r.variant: r.canonical for r in lists.resolve_variant_chains(spark, folder).collect()}
    labels = {r.path: r.label for r in report.label_documents(spark, folder).collect()}
    uses = Counter(labels.values())
    cnt, forms = defaultdict(Counter), defaultdict(lambda: defaultdict(set))
    for r in counting.count_terms_by_doc(spark, folder).collect():
        word = base.get(r.word, r.word)
        for group in [None] + [labels[r.path]] * (uses[labels[r.path]] == 1):
            cnt[group][word] += r.cnt
            forms[group][word].add(r.word)
    expected = {
        ("corpus" if label is None else "document", label, i, w, n, len(forms[label][w]), f"{i}: {w}, {n}")
        for label, words in cnt.items()
        for i, (w, n) in enumerate(sorted(words.items(), key=lambda x: (-x[1], x[0]))[:100], 1)
    }
    found = merged.merged_forms_report(spark, folder, f"{scratch}/out").collect()
    assert {tuple(r) for r in found} == expected
    assert len(found) == len(expected)
    assert any(r.forms > 1 for r in found)
    with pytest.raises(FileExistsError):
        merged.merged_forms_report(spark, folder, f"{scratch}/out")
