"""Reports by day and published reports of a small made-up folder that changes over some days."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

from conftest import tables
from helpers import write_corpus

from lexitally.plans.counting import full_word_ranking, top_terms
from lexitally.plans.daily import DailyReports, backfill_daily_reports
from lexitally.plans.publish import PublishedReports, reports_at


def day(n: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2026, 5, n, hour, tzinfo=dt.timezone.utc)


def _files():
    rows = [
        (101, "/c/a.txt", "add", day(1)), (102, "/c/b.txt", "add", day(1)), (103, "/c/b.txt", "replace", day(3)), (104, "/c/b.txt", "replace", day(3, 13)),
        (105, "/c/a.txt", "delete", day(4)), (106, "/c/b.txt", "delete", day(5)), (107, "/c/_c.txt", "add", day(1)), (108, "/c/a.txt", "add", day(6)),
    ]
    return [(i, p, a, None, None, t, t) for i, p, a, t in rows]


def _lines():
    rows = [
        (101, 1, "oar oar", day(1)), (101, 2, "keel", day(2)), (102, 1, "mast", day(1)), (102, 1, "mast", day(1)), (103, 1, "never", day(3)),
        (104, 1, "sail", day(3)), (107, 1, "hidden", day(1)), (108, 1, "oar", day(6)),
    ]
    return [(i, n, text, t, t) for i, n, text, t in rows]


def _corpus(spark, folder: str) -> str:
    return write_corpus(spark, folder, {}, files_extra=_files(), lines_extra=_lines())


EXPECTED = {
    1: [("oar", 2), ("mast", 1)],
    2: [("oar", 2), ("keel", 1), ("mast", 1)],
    3: [("oar", 2), ("keel", 1), ("sail", 1)],
    4: [("sail", 1)],
    6: [("oar", 1)],  # nothing is left on the fifth
}


def test_daily_reports(spark, scratch):
    corpus, out = _corpus(spark, f"{scratch}/tables"), f"{scratch}/daily"
    want = sorted((day(d).date(), i + 1, w, n) for d, rows in EXPECTED.items() for i, (w, n) in enumerate(rows))
    assert sorted(map(tuple, backfill_daily_reports(spark, corpus, out).collect())) == want
    written = lambda: {p: os.stat(p).st_mtime_ns for p in Path(out).glob("day=*/*.parquet")}
    before = written()
    assert len(before) == 6
    rerun = backfill_daily_reports(spark, corpus, out, days=[day(2).date()])
    assert sorted(map(tuple, rerun.collect())) == want
    after = written()
    assert {p.parent.name for p in before.keys() ^ after.keys()} == {"day=2026-05-02"}
    # A day that loses its words loses its rows, too.
    days = spark.createDataFrame([(day(6).date(),)], "day date")
    DailyReports(spark, out).write(rerun.limit(0), days)
    assert sorted(map(tuple, DailyReports(spark, out).read().collect())) == want[:-1]


def test_last_day_equals_the_current_report(spark):
    folder = tables("sf0.001")
    rows = backfill_daily_reports(spark, folder).collect()
    last = max(r["day"] for r in rows)
    assert sorted(tuple(r)[1:] for r in rows if r["day"] == last) == sorted(map(tuple, top_terms(spark, folder).collect()))


def test_publishing_touches_changed_reports_only(spark, scratch):
    corpus, out = _corpus(spark, f"{scratch}/tables"), f"{scratch}/published"
    files = lambda: {p.parent.name: (os.stat(p).st_mtime_ns, p.read_text()) for p in Path(out).glob("by_doc/*/*.txt")}
    published = PublishedReports(spark, out)
    publish = lambda by, d: sorted(map(tuple, by.publish(reports_at(spark, corpus, day(d, 23))).collect()))

    assert publish(published, 1) == [("a", "added", 1), ("b", "added", 1)]
    first = files()
    assert publish(published, 2) == [("a", "changed", 2), ("b", "unchanged", 1)]  # a line came late
    second = files()
    assert second["label=b"] == first["label=b"] and second["label=a"][1] == "1: oar, 2\n2: keel, 1\n"
    assert publish(published, 2) == [("a", "unchanged", 2), ("b", "unchanged", 1)] and files() == second
    assert publish(published, 4) == [("a", "removed", 0), ("b", "changed", 1)] and set(files()) == {"label=b"}
    # Another run does not delete what it did not write.
    assert publish(PublishedReports(spark, out), 5) == [("b", "removed", 0)] and set(files()) == {"label=b"}
    assert publish(PublishedReports(spark, out), 6) == [("a", "added", 1)]


def test_full_ranking(spark, scratch):
    corpus = write_corpus(spark, f"{scratch}/tables", {"/c/a.txt": ["oar mast oar"], "/c/b.txt": ["oar keel", "keel mast"], "/c/c.txt": []})
    rows = sorted(map(tuple, full_word_ranking(spark, corpus).collect()))
    assert rows == [(1, "oar", 3, 2, 3, 3 / 7), (2, "keel", 2, 1, 5, 5 / 7), (3, "mast", 2, 2, 7, 1.0)]


def test_published_files_are_replaced_by_their_own_run_and_by_later_ones(spark, scratch):
    corpus, out = _corpus(spark, f"{scratch}/tables"), f"{scratch}/published"
    published = PublishedReports(spark, out)
    for d in (1, 2):
        published.publish(reports_at(spark, corpus, day(d, 23)))
    # A checksum file would tell that Hadoop's file system, which starts processes for each file, wrote it.
    assert sorted(p.name for p in Path(out).glob("by_doc/label=*/*")) == ["part-00000.txt"] * 2
    PublishedReports(spark, out).publish(reports_at(spark, corpus, day(4, 23)))
    assert len(list(Path(out).glob("by_doc/label=b/*.txt"))) == 1
