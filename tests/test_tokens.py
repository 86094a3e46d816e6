"""Token rules on hand-written cases, including odd white space, digits and scripts."""

from __future__ import annotations

import pytest
from helpers import ASCII_PUNCTUATION, STANDARD_STOP_WORDS
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexitally.functions.text import literal_character, replace_patterns, report_label, report_line
from lexitally.operators.tokens import words

PUNCT_PATTERNS = ["\\" + c for c in ASCII_PUNCTUATION]

# (text, standard words, plain words)
CASES = [
    ("Ship's SHIP, ship-mast!", ["ship", "ship", "ship", "mast"], ["ship's", "ship,", "ship-mast!"]),
    ("ox oak", ["oak"], ["oak"]),
    ("2024 -15 +300 3.14 1,000 b2b", ["b2b"], ["3.14", "1,000", "b2b"]),
    ("The keel and THE sail", ["keel", "sail"], ["the", "keel", "and", "the", "sail"]),
    ("the, keel", ["keel"], ["the,", "keel"]),
    ("aft\tbow\frig", ["aft", "bow", "rig"], ["aft", "bow", "rig"]),
    ("aft\vbow aft\xa0bow", ["aft\vbow", "aft\xa0bow"], ["aft\vbow", "aft\xa0bow"]),
    ("«ÉTÉ» l’eau", ["«été»", "l’eau"], ["«été»", "l’eau"]),
    ("١٢٣", ["١٢٣"], ["١٢٣"]),
    ("123\N{LINE SEPARATOR}", ["123\N{LINE SEPARATOR}"], ["123\N{LINE SEPARATOR}"]),
    ("𝔞𝔟", [], []),
    ("--- ...", [], ["---", "..."]),
    ("", [], []),
    (None, [], []),
    ("  lead and trail  ", ["lead", "trail"], ["lead", "and", "trail"]),
    ("12th +- - +", ["12th"], ["12th"]),
]


def _words(spark, patterns, stop):
    lines = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CASES)], "line_no BIGINT, text STRING")
    stop_df = spark.createDataFrame([(w,) for w in stop], "term STRING") if stop is not None else None
    rows = words(lines, patterns, stop_df, with_pos=True).collect()
    out = {i: [] for i in range(len(CASES))}
    for r in sorted(rows, key=lambda r: (r["line_no"], r["pos"])):
        out[r["line_no"]].append(r["word"])
    return out


def test_standard_rules(spark):
    got = _words(spark, PUNCT_PATTERNS, STANDARD_STOP_WORDS)
    for i, (text, standard, _) in enumerate(CASES):
        assert got[i] == standard, text


def test_plain_rules(spark):
    got = _words(spark, None, None)
    for i, (text, _, plain) in enumerate(CASES):
        assert got[i] == plain, text


def test_positions_count_tokens_before_filtering(spark):
    lines = spark.createDataFrame([(1, " \tox oaken 12 keel")], "line_no BIGINT, text STRING")
    rows = words(lines, None, None, with_pos=True).collect()
    assert [(r["pos"], r["word"]) for r in rows] == [(2, "oaken"), (4, "keel")]


def test_null_stop_entry_removes_nothing(spark):
    lines = spark.createDataFrame([(1, "alpha beta")], "line_no BIGINT, text STRING")
    stop = spark.createDataFrame([(None,), ("beta",)], "term STRING")
    assert [r["word"] for r in words(lines, None, stop).collect()] == ["alpha"]


@pytest.mark.parametrize(
    "name,label",
    [
        ("tide-log-3.txt", "tidelog3"),
        ("act-89.txt.bak", "act89.txt"),
        ("memo 7.TXT", "memo 7"),
        ("scene-12", "scene12"),
        (".notes", ".notes"),
        ("x..", "x."),
        ("b c#.txt", "b c#"),
        ("c+d%.txt", "c+d%"),
        ("log-a-1.txt", "loga1"),
    ],
)
def test_report_label(spark, name, label):
    df = spark.createDataFrame([(name,)], "n STRING")
    assert df.select(report_label("n")).first()[0] == label


def test_report_line(spark):
    df = spark.createDataFrame([(1, "mast", 4), (100, "«été»", 12345)], "r BIGINT, w STRING, c BIGINT")
    assert [r[0] for r in df.select(report_line("r", "w", "c")).collect()] == ["1: mast, 4", "100: «été», 12345"]


def test_literal_character():
    assert literal_character("\\.") == "."
    assert literal_character("…") == "…"
    assert literal_character(".") is None
    assert literal_character("\\d") is None
    assert literal_character("\\1") is None
    assert literal_character("--") is None


alphabet = st.sampled_from(list("ab .,-'…—\t") + ["...", "--"])


@settings(max_examples=30, deadline=None)
@given(st.lists(alphabet, max_size=30).map("".join))
def test_fused_patterns_equal_sequential_regex(spark, text):
    patterns = ["\\.", "\\,", "--", "\\-", "\\.\\.\\.", "…", "\\'", "—"]
    df = spark.createDataFrame([(text,)], "t STRING")
    sequential = F.col("t")
    for p in patterns:
        sequential = F.regexp_replace(sequential, p, " ")
    fused, plain = df.select(replace_patterns("t", patterns), sequential).first()
    assert fused == plain


@pytest.mark.parametrize("patterns", [PUNCT_PATTERNS, None, ["\\-", "e+", "\\.", "«", "x", "\\]", "-", "^"]])
def test_words_without_positions_are_found_by_one_search(spark, patterns):
    texts = [t for t, _, _ in CASES] + ["a-b sEEn x-ray [x]keel^keel «mast» +12 -7x 𝔞𝔟𝔠.𝔞𝔟", "x" * 5000 + " keel" * 5000]
    lines = spark.createDataFrame(list(enumerate(texts)), "line_no BIGINT, text STRING")
    found = words(lines, patterns, None, with_pos=False)
    placed = words(lines, patterns, None, with_pos=True).select("line_no", "word")
    assert sorted(found.collect()) == sorted(placed.collect()) != []
    assert "regexp_extract_all" in found._jdf.queryExecution().optimizedPlan().toString()


def test_only_tokens_that_can_be_integers_are_searched_for_digits(spark):
    from lexitally.functions.text import is_integer

    tokens = ["", "+", "-", "12", "+12", "-0", "1-2", "12a", ":12", "keel", "١٢", None]
    df = spark.createDataFrame([(t,) for t in tokens], "token STRING")
    kept = df.filter(is_integer("token"))
    assert [r.token for r in kept.collect()] == ["", "+", "-", "12", "+12", "-0"]
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("< :") < plan.index("RLIKE")
