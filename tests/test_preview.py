"""The preview of a list change on a small made-up corpus."""

from __future__ import annotations

import pytest
from helpers import write_corpus

from lexitally.plans.preview import preview_list_change
from lexitally.plans.report import frequency_report
from lexitally.sources.lists import ListError


def _corpus(spark, folder, stop, patterns):
    docs = {"/corpus/a/log.txt": ["The ship’s keel, the keel", "ship mit keel"], "/corpus/b/no-te.txt": ["mit oar"], "/corpus/c/note.txt": ["ship"]}
    write_corpus(spark, folder, docs, stop_words=["the"], patterns=[","])
    spark.createDataFrame([(n, 1, e) for n, e in stop], "list_name string, line_no long, entry string").write.mode("append").parquet(f"{folder}/stop_lists.parquet")
    spark.createDataFrame([(n, i, p) for i, (n, p) in enumerate(patterns)], "list_name string, line_no long, pattern string").write.mode("append").parquet(
        f"{folder}/skip_patterns.parquet"
    )
    return folder


def test_words_that_gain_lose_and_keep_their_place(spark, scratch):
    corpus = _corpus(spark, f"{scratch}/a", [("de", "mit")], [("extended", ","), ("extended", "’")])
    found = preview_list_change(spark, corpus, stop_lists=["default", "de"])
    rows = {(r.label, r.word): tuple(r)[3:] for r in found.collect()}
    assert rows == {
        (None, "keel"): (1, 1, 3, 3), (None, "ship"): (3, 2, 2, 3), (None, "mit"): (2, None, 2, None),
        (None, "oar"): (4, 3, 1, 1), (None, "ship’s"): (5, None, 1, None),
        ("log", "keel"): (1, 1, 3, 3), ("log", "mit"): (2, None, 1, None), ("log", "ship"): (3, 2, 1, 2),
        ("log", "ship’s"): (4, None, 1, None),
    }  # "no-te" and "note" give the same label, so neither has a report
    now = {(r.label, r.word, r["rank"], r.cnt) for r in frequency_report(spark, corpus).collect()}
    assert now == {(*key, row[0], row[2]) for key, row in rows.items() if row[0]}


def test_lists_that_cannot_be_used(spark, scratch):
    corpus = _corpus(spark, f"{scratch}/b", [("de", " ")], [("extended", "("), ("fine", "x")])
    for patterns, lists in [("extended", ["default"]), ("none", ["default"]), ("fine", ["default", "de"]), ("fine", ["fr"])]:
        with pytest.raises(ListError):
            preview_list_change(spark, corpus, patterns, lists)


def test_each_word_of_a_document_is_counted_in_one_row(spark, scratch, monkeypatch):
    from lexitally.plans import preview

    kept, write = [], preview.write_counts
    monkeypatch.setattr(preview, "write_counts", lambda counts, path: (kept.append(path), write(counts, path)))
    preview_list_change(spark, _corpus(spark, f"{scratch}/c", [("de", "mit")], [("extended", ","), ("extended", "’")]), stop_lists=["default", "de"])
    rows = [tuple(r) for r in spark.read.parquet(*kept).filter("path like '%log.txt'").collect()]
    assert sorted(r[1:] for r in rows) == [("keel", 3, 3), ("mit", 1, 1), ("ship", 1, 2), ("ship’s", 1, 0), ("the", 2, 2)]
