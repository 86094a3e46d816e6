"""The report job end to end on small corpora written by the test."""

from __future__ import annotations

import os

import pytest
from helpers import write_corpus

from lexitally.plans.report import FrequencyReport, UsageError, run_from_args
from lexitally.sources.lists import ListError

DOCS = {
    "/corpus/logs/log-a-1.txt": ["The ship, the SHIP's mast.", "Keel and mast-ship 1805"],
    "/corpus/logs/log-b-2.txt": ["Sail sail SAIL; mast mast", "an oar"],
    "/corpus/logs/log-c-3.txt": ["to be 404 and the"],
}


def _files(folder):
    out = {}
    for root, _, names in os.walk(folder):
        for n in names:
            if n.startswith("part-") and n.endswith(".txt"):
                with open(os.path.join(root, n), encoding="utf-8") as f:
                    out.setdefault(os.path.relpath(root, folder), []).extend(f.read().splitlines())
    return out


@pytest.fixture
def small(spark, tmp_path):
    return write_corpus(spark, str(tmp_path / "tables"), DOCS)


def test_reports(spark, small, tmp_path):
    out = str(tmp_path / "out")
    rows = FrequencyReport(spark, small, out).run().collect()
    corpus = sorted((r["rank"], r["word"], r["cnt"]) for r in rows if r["scope"] == "corpus")
    assert corpus == [(1, "mast", 4), (2, "sail", 3), (3, "ship", 3), (4, "keel", 1), (5, "oar", 1)]
    docs = sorted((r["label"], r["rank"], r["line"]) for r in rows if r["scope"] == "document")
    assert docs == [
        ("loga1", 1, "1: ship, 3"), ("loga1", 2, "2: mast, 2"), ("loga1", 3, "3: keel, 1"),
        ("logb2", 1, "1: sail, 3"), ("logb2", 2, "2: mast, 2"), ("logb2", 3, "3: oar, 1"),
    ]
    files = _files(out)
    assert files["corpus"] == ["1: mast, 4", "2: sail, 3", "3: ship, 3", "4: keel, 1", "5: oar, 1"]
    assert files["by_doc/label=loga1"] == ["1: ship, 3", "2: mast, 2", "3: keel, 1"]
    assert files["by_doc/label=logb2"] == ["1: sail, 3", "2: mast, 2", "3: oar, 1"]
    assert not any(k.startswith("by_doc/label=logc3") for k in files)


def test_k_cuts_a_tie_and_totals_use_full_counts(spark, small, tmp_path):
    rows = FrequencyReport(spark, small, str(tmp_path / "k2"), k=2).run().collect()
    assert sorted((r["rank"], r["word"]) for r in rows if r["scope"] == "corpus") == [(1, "mast"), (2, "sail")]
    rows = FrequencyReport(spark, small, str(tmp_path / "k1"), k=1).run().collect()
    assert [r["word"] for r in rows if r["scope"] == "corpus"] == ["mast"]
    assert sorted(r["word"] for r in rows if r["scope"] == "document") == ["sail", "ship"]


def test_many_documents_cut_at_k(spark, tmp_path):
    docs = {f"/corpus/c/doc-{d}.txt": [" ".join(f"w{i:03d}" for i in range(101))] for d in range(41)}
    folder = write_corpus(spark, str(tmp_path / "tables"), docs)
    rows = FrequencyReport(spark, folder, str(tmp_path / "out")).run().collect()
    doc_rows = [r for r in rows if r["scope"] == "document"]
    assert len(doc_rows) == 4100
    assert {r["rank"] for r in doc_rows} == set(range(1, 101))
    assert all(r["word"] != "w100" for r in doc_rows)


def test_label_collision_skips_both(spark, tmp_path):
    docs = {"/corpus/a/a-b.txt": ["alpha beta gamma"], "/corpus/a/ab.txt": ["delta"], "/corpus/a/c.txt": ["omega"]}
    folder = write_corpus(spark, str(tmp_path / "tables"), docs)
    rows = FrequencyReport(spark, folder, str(tmp_path / "out")).run().collect()
    assert {r["label"] for r in rows if r["scope"] == "document"} == {"c"}
    skipped = spark.read.parquet(str(tmp_path / "out" / "skipped")).collect()
    assert sorted(r["path"] for r in skipped) == ["/corpus/a/a-b.txt", "/corpus/a/ab.txt"]
    # Their words still count toward the corpus ranking.
    assert "alpha" in {r["word"] for r in rows if r["scope"] == "corpus"}


def test_refuses_existing_output_and_bad_arguments(spark, small, tmp_path):
    out = str(tmp_path / "out")
    FrequencyReport(spark, small, out).run()
    with pytest.raises(FileExistsError):
        FrequencyReport(spark, small, out).run()
    with pytest.raises(UsageError):
        run_from_args(spark, [small, str(tmp_path / "o2"), "default"])
    with pytest.raises(ListError):
        FrequencyReport(spark, small, str(tmp_path / "o3"), "missing", "default").run()


def test_plain_variant_keeps_punctuation_and_stop_words(spark, small, tmp_path):
    rows = run_from_args(spark, [small, str(tmp_path / "plain")]).collect()
    words = {r["word"] for r in rows if r["scope"] == "corpus"}
    assert {"the", "ship,", "mast.", "sail;"} <= words


def test_broken_pattern_list_fails_naming_the_pattern(spark, tmp_path):
    folder = write_corpus(spark, str(tmp_path / "tables"), DOCS, patterns=["\\,", "[a-", "(?<x"])
    with pytest.raises(ListError, match=r"\[a-"):
        FrequencyReport(spark, folder, str(tmp_path / "out")).run()


def test_restart_after_each_stage_equals_clean_run(spark, small, tmp_path):
    clean_out = str(tmp_path / "clean")
    FrequencyReport(spark, small, clean_out, resume=True).run()
    clean = _files(clean_out)
    for stage in ("counts", "ranked", "corpus", "by_doc"):
        out = str(tmp_path / f"restart-{stage}")
        FrequencyReport(spark, small, out, resume=True).run(stop_after=stage)
        counts_before = sorted(os.listdir(os.path.join(out, "counts")))
        rows = FrequencyReport(spark, small, out, resume=True).run().collect()
        assert sorted(os.listdir(os.path.join(out, "counts"))) == counts_before
        assert _files(out) == clean
        assert len(rows) == 11


def test_empty_label_round_trip(spark, tmp_path):
    from lexitally.sinks.text import read_reports_by

    docs = {"/corpus/a/-.txt": ["alpha beta gamma"], "/corpus/a/x-y.txt": ["delta delta"]}
    folder = write_corpus(spark, str(tmp_path / "tables"), docs)
    out = str(tmp_path / "out")
    rows = FrequencyReport(spark, folder, out).run().collect()
    expected = sorted((r["label"], r["line"]) for r in rows if r["scope"] == "document")
    assert {label for label, _ in expected} == {"", "xy"}
    assert sorted((r["label"], r["line"]) for r in read_reports_by(spark, f"{out}/by_doc").collect()) == expected


def test_materialized_counts_refuse_existing_target(spark, small, tmp_path):
    from pyspark.errors import AnalysisException

    from lexitally.plans.report import materialize_counts

    target = str(tmp_path / "counts")
    first = sorted(tuple(r) for r in materialize_counts(spark, small, target).collect())
    assert first == sorted(tuple(r) for r in spark.read.parquet(target).collect())
    with pytest.raises(AnalysisException):
        materialize_counts(spark, small, target)
    assert sorted(tuple(r) for r in spark.read.parquet(target).collect()) == first
