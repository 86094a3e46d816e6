"""Jobs over one small made-up folder, against rows worked out by hand from its nine lines."""

from __future__ import annotations

import datetime as dt
from math import log

import pytest
from helpers import write_corpus

from lexitally.plans import counting, landing, lists, phrases


def at(day: int, hour: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, 0, second, tzinfo=dt.timezone.utc)


LOG, OLD, PLAN, DRAFT, GONE = "/corpus/sea/log-1.txt", "/corpus/sea/old.txt", "/corpus/land/plan.txt", "/corpus/land/_draft.txt", "/corpus/land/gone.txt"
EMPTY, BLANK, THE = "/corpus/land/empty.txt", "/corpus/land/blank.txt", "/corpus/land/the.txt"

FILES = [
    (1, LOG, "add", " EN ", "logbook", at(10, 8), at(10, 9)),
    (2, OLD, "add", "de", None, at(10, 8), at(11, 0, 1)),
    (3, PLAN, "add", None, "prose", at(12), at(12)),
    (4, OLD, "replace", "de", "verse", at(18), at(18)),
    (5, DRAFT, "add", "en", "prose", at(18), at(18)),
    (6, GONE, "add", "en", "prose", at(12), at(12)),
    (7, GONE, "delete", "en", "prose", at(21), at(21)),
    (8, EMPTY, "add", "en", None, at(22), at(22)),
    (9, BLANK, "add", "en", None, at(22), at(22)),
    (10, THE, "add", "en", None, at(22), at(22)),
]
LINES = [
    (1, 1, "﻿The ship, ship mast.", at(10), at(10)),
    (1, 2, "Mast oar «été»", at(11), at(11)),
    (1, 2, "Mast oar «été»", at(11), at(11)),  # delivered twice
    (2, 1, "ship ship", at(10), at(11)),
    (3, 1, "keel oar und", at(12), at(12)),
    (4, 1, "oar oar ship\r", at(18), at(18)),
    (5, 1, "hidden", at(18), at(18)),
    (6, 1, "anchor anchor anchor anchor", at(12), at(12)),
    (9, 1, "  ", at(22), at(22)),
    (9, 2, None, at(22), at(22)),
    (10, 1, "the 12 an", at(22), at(22)),
]
VARIANTS = [(" Mast ", "oar", None), ("mast", "pole", None), ("oar", "oar", None), ("", "ship", None)]


def ranked(group, *rows):
    return [(group, i + 1, *row) for i, row in enumerate(rows)]


EXPECTED = {
    counting.top_terms_by_collection: [
        *ranked("sea", ("oar", 3), ("ship", 3), ("mast", 2), ("«été»", 1)), *ranked("land", ("keel", 1), ("oar", 1)),
    ],
    # The list of English stop words holds only "mast"; other languages have none.
    counting.top_terms_by_language: [
        *ranked("en", ("ship", 2), ("the", 2), ("oar", 1), ("«été»", 1)), *ranked("de", ("oar", 2), ("ship", 1)),
        *ranked("unknown", ("keel", 1), ("oar", 1), ("und", 1)),
    ],
    counting.top_terms_by_genre: [
        *ranked("logbook", ("mast", 2), ("ship", 2), ("oar", 1), ("«été»", 1)), *ranked("verse", ("oar", 2), ("ship", 1)),
        *ranked("prose", ("keel", 1), ("oar", 1)),
    ],
    counting.top_terms_by_day: [
        *ranked(at(10).date(), ("ship", 2), ("mast", 1)), *ranked(at(11).date(), ("mast", 1), ("oar", 1), ("«été»", 1)),
        *ranked(at(12).date(), ("keel", 1), ("oar", 1)), *ranked(at(18).date(), ("oar", 2), ("ship", 1)),
    ],
    counting.tfidf_top_terms_by_doc: [
        *ranked(LOG, ("mast", 2, log(3) / 3), ("«été»", 1, log(3) / 6), ("ship", 2, log(1.5) / 3), ("oar", 1, 0.0)),
        *ranked(PLAN, ("keel", 1, log(3) / 2), ("oar", 1, 0.0)), *ranked(OLD, ("ship", 1, log(1.5) / 3), ("oar", 2, 0.0)),
    ],
    counting.stop_word_candidates: [("oar", 3, 1.0, 4), ("ship", 2, 2 / 3, 3)],
    counting.vocabulary_stats_by_doc: [
        (LOG, 2, 6, 4, 2, 4 / 6), (PLAN, 1, 2, 2, 2, 1.0), (OLD, 1, 3, 2, 1, 2 / 3), (EMPTY, 0, 0, 0, 0, None), (BLANK, 2, 0, 0, 0, None), (THE, 1, 0, 0, 0, None),
    ],
    counting.corpus_hapax: [("«été»", LOG, 2), ("keel", PLAN, 1)],
    counting.canonical_top_terms: [(1, "oar", 6, 2), (2, "ship", 3, 1), (3, "keel", 1, 1), (4, "«été»", 1, 1)],
    counting.top_terms_rank_changes: [
        ("anchor", 1, None, None), ("ship", 2, 2, 0), ("mast", 3, 3, 0), ("oar", 4, 1, 3), ("keel", 5, 4, 1), ("«été»", 6, 5, 1),
    ],
    counting.docs_without_words: [(EMPTY, 0, "no lines"), (BLANK, 2, "no text"), (THE, 1, "all filtered")],
    counting.words_with_marks: [("«été»", 1)],
    landing.folder_snapshot: [
        (LOG, 1, "log-1.txt", "add", at(10, 8), at(10, 9), 1), (OLD, 4, "old.txt", "replace", at(18), at(18), 2),
        (PLAN, 3, "plan.txt", "add", at(12), at(12), 1), (GONE, 6, "gone.txt", "add", at(12), at(12), 1),
    ],
    landing.path_history: [
        (LOG, 1, 1, 0, 0, 1, False), (OLD, 2, 1, 1, 0, 4, False), (PLAN, 1, 1, 0, 0, 3, False), (DRAFT, 1, 1, 0, 0, 5, True),
        (GONE, 2, 1, 0, 1, None, False), (EMPTY, 1, 1, 0, 0, 8, False), (BLANK, 1, 1, 0, 0, 9, False), (THE, 1, 1, 0, 0, 10, False),
    ],
    landing.late_landings: [(2, OLD, at(10, 8), at(11, 0, 1), 57_601)],
    landing.redelivered_lines: [(1, 2, 2, at(11))],
    landing.line_quality_by_file: [
        (1, LOG, 2, 3, 0, 0, 0, 1, 0, 0, 0), (2, OLD, 1, 1, 0, 0, 0, 0, 0, 0, 0), (3, PLAN, 1, 1, 0, 0, 0, 0, 0, 0, 0), (4, OLD, 1, 1, 0, 0, 0, 0, 0, 1, 0),
        (5, DRAFT, 1, 1, 0, 0, 0, 0, 0, 0, 0), (6, GONE, 1, 1, 0, 0, 0, 0, 0, 0, 0), (9, BLANK, 2, 2, 1, 0, 1, 0, 0, 0, 0), (10, THE, 1, 1, 0, 0, 0, 0, 0, 0, 0),
    ],
    lists.stop_list_review: [("the", 1, 2, False), ("und", 2, 1, False), ("The", 3, 0, True)],
    phrases.word_collocations: [
        ("ship", "ship", 1, 11 / 9), ("ship", "mast", 1, 11 / 6), ("mast", "oar", 1, 11 / 8), ("oar", "«été»", 1, 11 / 4), ("keel", "oar", 1, 11 / 4),
        ("oar", "oar", 1, 11 / 16), ("oar", "ship", 1, 11 / 12),
    ],
    phrases.keyword_in_context: [
        ("ship", LOG, 1, 2, "the", "ship mast"), ("ship", LOG, 1, 3, "the ship", "mast"), ("mast", LOG, 1, 4, "the ship ship", ""),
        ("mast", LOG, 2, 1, "", "oar «été»"), ("oar", LOG, 2, 2, "mast", "«été»"), ("«été»", LOG, 2, 3, "mast oar", ""),
        ("keel", PLAN, 1, 1, "", "oar und"), ("oar", PLAN, 1, 2, "keel", "und"),
        ("oar", OLD, 1, 1, "", "oar ship"), ("oar", OLD, 1, 2, "oar", "ship"), ("ship", OLD, 1, 3, "oar oar", ""),
    ],
    phrases.collection_vocabulary_overlap: [("land", "sea", 2, 4, 1, 1 / 5)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("folder"))
    write_corpus(spark, out, {}, stop_words=["the", "und", "The"], files_extra=FILES, lines_extra=LINES, variants=VARIANTS)
    english = spark.createDataFrame([("en", 1, "mast")], "list_name STRING, line_no BIGINT, entry STRING")
    english.write.mode("append").parquet(f"{out}/stop_lists.parquet")
    return out


def _plain(row) -> tuple:
    return tuple(v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in row)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_rows_worked_out_by_hand(spark, folder, job):
    got, want = (sorted(map(_plain, rows), key=lambda r: [str(v) for v in r if not isinstance(v, float)]) for rows in (job(spark, folder).collect(), EXPECTED[job]))
    assert len(got) == len(want)
    for row, expected in zip(got, want, strict=True):
        assert row == tuple(pytest.approx(v) if isinstance(v, float) else v for v in expected)
