"""A folder of plain text files, landed as tables, runs through the report job."""

from __future__ import annotations

from helpers import ASCII_PUNCTUATION, STANDARD_STOP_WORDS

from lexitally.plans.report import FrequencyReport
from lexitally.sources.textfiles import land_text_folder, read_list_file
from lexitally.sources.tables import CorpusTables


def _write(path, data: bytes):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(data)


def test_text_folder_report(spark, tmp_path):
    docs = tmp_path / "docs"
    _write(docs / "log-a-1.txt", "﻿The ship, the SHIP's mast.\r\nKeel and mast-ship 1805\r\n".encode())
    _write(docs / "log b#2.txt", b"Sail sail SAIL; mast mast\nan oar\n")
    _write(docs / "c+d%3.txt", b"to be 404 and the")
    _write(docs / "_skipped.txt", b"hidden hidden hidden")
    _write(docs / ".also-skipped", b"hidden hidden hidden")
    stop = tmp_path / "stop.txt"
    _write(stop, ("\r\n".join(STANDARD_STOP_WORDS) + "\r\n").encode())
    punct = tmp_path / "punct.txt"
    _write(punct, "\n".join("\\" + c for c in ASCII_PUNCTUATION).encode())

    tables = land_text_folder(spark, str(docs), str(tmp_path / "tables"), str(stop), str(punct))
    names = {r["path"].rsplit("/", 1)[1] for r in CorpusTables(spark, tables).files.collect()}
    assert names == {"log-a-1.txt", "log b#2.txt", "c+d%3.txt"}

    rows = FrequencyReport(spark, tables, str(tmp_path / "out")).run().collect()
    corpus = sorted((r["rank"], r["word"], r["cnt"]) for r in rows if r["scope"] == "corpus")
    assert corpus == [(1, "mast", 4), (2, "sail", 3), (3, "ship", 3), (4, "keel", 1), (5, "oar", 1)]
    labels = {r["label"] for r in rows if r["scope"] == "document"}
    assert labels == {"loga1", "log b#2"}


def test_list_file_line_numbers(spark, tmp_path):
    f = tmp_path / "list.txt"
    # Made-up list: CRLF endings, a blank line, a repeat and an entry with a stray quote.
    f.write_bytes(b'the\r\nand\r\n\r\nthe\r\nodd"')
    rows = [(r["line_no"], r["entry"]) for r in read_list_file(spark, str(f), "default", "entry").collect()]
    assert rows == [(1, "the"), (2, "and"), (3, ""), (4, "the"), (5, 'odd"')]


def test_reader_file_cases(spark, tmp_path):
    import gzip

    from lexitally.sources.textfiles import read_text_lines

    docs = tmp_path / "docs"
    _write(docs / "a.txt", b"\xef\xbb\xbfone\r\ntwo\rthree\n")
    # Made-up bytes that are not valid UTF-8.
    _write(docs / "b.txt", b"bad\xffbyte")
    _write(docs / "empty.txt", b"")
    _write(docs / "sub" / "c.txt", b"nested")
    with gzip.open(docs / "z.txt.gz", "wb") as g:
        g.write(b"zipped line\n")
    rows = sorted((r["file_name"], r["text"]) for r in read_text_lines(spark, str(docs)).collect())
    assert rows == [
        ("a.txt", "one"), ("a.txt", "three"), ("a.txt", "two"),
        ("b.txt", "bad\ufffdbyte"), ("z.txt.gz", "zipped line"),
    ]
    nested = {r["file_name"] for r in read_text_lines(spark, str(docs), recursive=True).collect()}
    assert "c.txt" in nested


def test_a_corpus_written_as_files_reads_back_the_same(spark, tmp_path):
    from lexitally.sinks.folder import write_text_folder
    from lexitally.sources.textfiles import read_text_lines

    # Made-up names with characters that paths escape.
    names = ["/a b/c#d+e%20f.txt", "/a b/é.TXT", "/x/empty", "/x/none.log", "/x/_hidden"]
    files = spark.createDataFrame(list(enumerate(names)), "file_id long, path string")
    texts = {0: ["first", None, "  third "], 1: [str(i) for i in range(300)], 2: [""], 4: ["unseen"], 9: ["of no file"]}
    rows = [(f, n, t) for f, lines in texts.items() for n, t in enumerate(lines)]
    folder = tmp_path / "texts"
    write_text_folder(files, spark.createDataFrame(rows, "file_id long, line_no long, text string").repartition(4), str(folder))
    assert (folder / "a b" / "c#d+e%20f.txt").read_text() == "first\n\n  third \n"
    assert (folder / "a b" / "é.TXT").read_text().split() == texts[1]
    assert (folder / "x" / "none.log").read_bytes() == b"" and (folder / "x" / "_hidden").exists()
    read = {r["file_name"] for r in read_text_lines(spark, str(folder), recursive=True).collect()}
    assert read == {"c#d+e%20f.txt", "é.TXT", "empty"}


def test_report_of_a_text_folder_refuses_bad_arguments(spark, tmp_path):
    import pytest

    from lexitally.plans.report import report_text_folder
    from lexitally.sources.lists import ListError

    _write(tmp_path / "docs" / "a.txt", b"keel keel were")
    _write(tmp_path / "stop.txt", b"were\r\n")
    _write(tmp_path / "marks.txt", b"\\,\n")
    _write(tmp_path / "blank.txt", b"\n \n")
    run = lambda out, stop: report_text_folder(spark, f"{tmp_path}/docs", f"{tmp_path}/{out}", f"{tmp_path}/{stop}", f"{tmp_path}/marks.txt")
    assert [tuple(r) for r in run("out", "stop.txt").filter("scope = 'corpus'").collect()] == [("corpus", None, 1, "keel", 2, "1: keel, 2")]
    for out, stop, error in (("out", "stop.txt", FileExistsError), ("new", "missing.txt", FileNotFoundError), ("new", "blank.txt", ListError)):
        with pytest.raises(error):
            run(out, stop)


def test_listing_finds_what_spark_lists(spark, tmp_path):
    from lexitally.session import hadoop_path, list_files

    for name in ("a b.txt", "é#%.txt", "sub/empty", "sub/_hidden", "sub/deep/x.txt", ".x.txt.crc"):
        _write(tmp_path / name, b"" if name.endswith("empty") else b"keel")
    fs, root = hadoop_path(spark, str(tmp_path))
    for recursive in (True, False):
        found, want = fs.listFiles(root, recursive), set()
        while found.hasNext():
            s = found.next()
            want.add((s.getPath().toString(), s.getLen(), s.getModificationTime()))
        assert set(list_files(spark, str(tmp_path), recursive)) == want and len(want) == (5 if recursive else 2)
    assert [f[1] for f in list_files(spark, f"file://{tmp_path}/a b.txt")] == [4]
