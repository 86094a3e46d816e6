"""The report job's files read back equal the rows it returns, for real tables."""

from __future__ import annotations

import pytest
from conftest import tables

from lexitally.plans.report import FrequencyReport
from lexitally.sinks.text import read_reports_by


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_files_round_trip(spark, dataset, tmp_path):
    out = str(tmp_path / "report")
    rows = FrequencyReport(spark, tables(dataset), out).run().collect()
    docs = sorted((r["label"], r["line"]) for r in rows if r["scope"] == "document")
    files = sorted((r["label"], r["line"]) for r in read_reports_by(spark, f"{out}/by_doc").collect())
    assert files == docs
    assert any(ch in label for label, _ in docs for ch in "+% #")
    corpus = [r for r in rows if r["scope"] == "corpus"]
    lines = [r["value"] for r in spark.read.text(f"{out}/corpus").collect()]
    assert lines == [r["line"] for r in sorted(corpus, key=lambda r: r["rank"])]
    assert len(lines) == 100


def test_a_file_for_each_report_starts_no_processes(spark, tmp_path):
    """Hadoop's local file system starts processes for every file that it creates."""
    from lexitally.sinks.text import write_reports_by

    odd = [chr(c) for c in range(1, 256) if chr(c) != "\n"] + ["", "a/b=c", "x" * 100]  # made-up labels
    rows = spark.createDataFrame([(f"{label}", r, f"{r}: keel") for label in odd for r in (2, 1)], "label string, rank int, line string")
    out = str(tmp_path / "reports")
    write_reports_by(rows, out)
    rows.select("label", "line").write.partitionBy("label").text(str(tmp_path / "spark"))
    names = lambda folder: {p.name for p in (tmp_path / folder).iterdir() if p.is_dir()}
    assert names("reports") == names("spark")
    files = list((tmp_path / "reports").glob("*/*"))
    assert len(files) == len(odd) and {f.read_text() for f in files} == {"1: keel\n2: keel\n"}
    # A checksum file beside a report would tell that Hadoop's file system created it.
    assert not list((tmp_path / "reports").glob("label=*/.*"))
    write_reports_by(rows.filter("label = 'a'"), out, mode="overwrite")
    assert names("reports") == {"label=a"}


def test_the_document_ranking_is_computed_once(spark, tmp_path):
    from lexitally.plans.report import document_reports

    ranked = document_reports(spark, tables("sf0.001"), str(tmp_path / "out"))
    assert "Window" not in ranked._jdf.queryExecution().toString() and ranked.count()


def test_documents_are_told_apart_by_a_number_before_their_paths(spark):
    from lexitally.plans.report import document_ranking

    counts = spark.createDataFrame([(f"/corpus/logs/{d}.txt", w, c) for d in "ab" for w, c in (("keel", 1), ("mast", 3), ("oar", 3))], "path string, word string, cnt long")
    labels = spark.createDataFrame([(f"/corpus/logs/{d}.txt", d) for d in "ab"], "path string, label string")
    ranked = document_ranking(counts, labels, 2)
    assert sorted(r.line for r in ranked.collect()) == ["1: mast, 3"] * 2 + ["2: oar, 3"] * 2
    assert ranked.columns == ["label", "rank", "word", "cnt", "line"]
    assert "Sort [path_hash" in ranked._jdf.queryExecution().executedPlan().toString()
