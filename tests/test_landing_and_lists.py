"""Ingestion, quarantine and list loading, including failure modes."""

from __future__ import annotations

import pytest
from conftest import tables
from helpers import write_corpus

from lexitally.plans import landing, lists
from lexitally.plans.landing import LineIngest
from lexitally.sources.lists import ListError


def test_ingest_rerun_changes_nothing_and_quarantines(spark, tmp_path):
    folder = tables("odd")
    out = str(tmp_path / "ingest")
    first = LineIngest(spark, folder, out)
    clean = first.run()
    files_before = sorted(p.name for p in (tmp_path / "ingest" / "lines").iterdir())
    n_clean = clean.count()
    again = LineIngest(spark, folder, out).run()
    assert again.count() == n_clean
    assert sorted(p.name for p in (tmp_path / "ingest" / "lines").iterdir()) == files_before
    reasons = {r["reason"] for r in first.quarantine().select("reason").distinct().collect()}
    assert reasons <= {"unknown file", "deleted file"}
    assert clean.select("file_id", "line_no").distinct().count() == n_clean


def test_orphans_written_to_side_table(spark, tmp_path):
    out = str(tmp_path / "orphans")
    summary = landing.orphan_lines(spark, tables("sf0.01"), out).collect()
    side = spark.read.parquet(out)
    assert side.count() == sum(r["deliveries"] for r in summary)


def test_stop_list_failures_and_warnings(spark, tmp_path):
    folder = tables("sf0.01")
    warn = str(tmp_path / "warn")
    terms = lists.load_stop_list(spark, folder, "default", warn)
    suspect = {r["term"] for r in spark.read.parquet(warn).collect()}
    assert suspect == {r["term"] for r in terms.filter("suspect").collect()}
    assert {"THE", " and", "for\r", 'myse"'} <= suspect
    with pytest.raises(ListError):
        lists.load_stop_list(spark, folder, "no-such-list")
    empty = write_corpus(spark, str(tmp_path / "t"), {"/corpus/a/x.txt": ["alpha"]}, stop_words=["", "  "])
    with pytest.raises(ListError):
        lists.load_stop_list(spark, empty)


def test_broken_pattern_list_names_first_bad_pattern(spark):
    with pytest.raises(ListError, match=r"\[a-"):
        lists.load_skip_patterns(spark, tables("sf0.01"), "broken")
    rows = lists.load_skip_patterns(spark, tables("sf0.01"), "extended").orderBy("seq").collect()
    assert [r["seq"] for r in rows] == list(range(1, len(rows) + 1))


def test_pattern_match_counts_equal_sequential_walk(spark):
    import regex

    from lexitally.functions.text import lower_text
    from lexitally.plans.corpus import Corpus

    folder = tables("sf0.01")
    corpus = Corpus(spark, folder, patterns="extended")
    texts = [r[0] for r in corpus.folder.lines().select(lower_text("text")).collect() if r[0] is not None]
    expected = []
    for seq, p in enumerate(corpus.patterns, start=1):
        rx = regex.compile(p)
        found = [len(rx.findall(t)) for t in texts]
        expected.append((p, seq, sum(found), sum(1 for n in found if n)))
        texts = [rx.sub(" ", t) for t in texts]
    got = sorted(tuple(r) for r in lists.pattern_match_counts(spark, folder).collect())
    assert got == sorted(expected)


def test_word_postings_equal_grouped_counts(spark):
    from lexitally.plans import counting

    folder = tables("odd")
    by_word = {}
    for r in counting.count_terms_by_doc(spark, folder).collect():
        by_word.setdefault(r["word"], []).append((r["path"], r["cnt"]))
    got = {r["word"]: (r["docs"], [(p["path"], p["cnt"]) for p in r["postings"]])
           for r in counting.word_postings(spark, folder).collect()}
    assert got == {w: (len(ps), sorted(ps, key=lambda x: (-x[1], x[0]))) for w, ps in by_word.items()}
