"""The incrementally refreshed count table equals a full recount, and reruns change nothing."""

from __future__ import annotations

import pytest
from conftest import tables
from helpers import rows_of

from lexitally.plans.corpus import Corpus
from lexitally.plans.refresh import T0, DocumentCountsTable


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_refresh_equals_recount(spark, dataset, tmp_path):
    folder = tables(dataset)
    table = DocumentCountsTable(spark, folder, str(tmp_path / "counts"))
    built = table.build(T0)
    assert rows_of(built.select("path", "word", "cnt")) == rows_of(Corpus(spark, folder, as_of=T0).counts_by_doc())
    refreshed = table.refresh(None)
    corpus = Corpus(spark, folder)
    full = corpus.folder.attach(corpus.counts_by_file(), "path").select("path", "word", "cnt", "file_id")
    assert rows_of(refreshed) == rows_of(full)
    assert rows_of(table.refresh(None)) == rows_of(full)
    with pytest.raises(FileExistsError):
        table.build(T0)


def test_refresh_follows_late_lines_and_deletions_and_rewrites_their_buckets_only(spark, tmp_path):
    import datetime as dt

    from helpers import T, write_corpus

    docs = {f"/c/{i}.txt": [f"oar mast{i}"] for i in range(30)}
    at = lambda minutes: T + dt.timedelta(minutes=minutes)
    versions = {
        "first": ([], []),
        # A line comes late to the file of id 3.
        "late": ([], [(3, 2, "keel", at(200), at(200))]),
        # Then the document of id 4 is deleted.
        "deleted": ([(99, "/c/3.txt", "delete", None, None, at(300), at(300))], [(3, 2, "keel", at(200), at(200))]),
    }
    folders = {n: write_corpus(spark, str(tmp_path / n), docs, files_extra=f, lines_extra=ln) for n, (f, ln) in versions.items()}
    path = tmp_path / "counts"
    table = DocumentCountsTable(spark, folders["first"], str(path), buckets=8)
    table.build(None)
    written = lambda: {p.name for p in (path / "data").iterdir() if p.is_dir()}
    for name in ("late", "deleted"):
        before = written()
        table.tables_dir = folders[name]
        assert rows_of(table.refresh().select("path", "word", "cnt")) == rows_of(Corpus(spark, folders[name]).counts_by_doc())
        (new,) = written() - before
        assert len(list((path / "data" / new).glob("bucket=*"))) <= 1
    assert table.refresh().filter("path = '/c/3.txt'").count() == 0 and len(written()) == 3
