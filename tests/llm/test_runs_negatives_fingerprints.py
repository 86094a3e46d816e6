"""Periodic runs, hard negatives and fingerprints against direct computations on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexitally.llm.extensions import CommonExtensions
from lexitally.llm.fingerprints import DIGITS, fingerprint, likeness, merged
from lexitally.llm.hard_negatives import Anchor, Block, mine_hard_negatives
from lexitally.llm.periodic import find_runs, run_digests, without_periodic_runs


def _direct_runs(words: list, periods: int, shortest: int) -> list[tuple[int, int, int]]:
    found, seen = [], set()
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            if j > i and length >= max(shortest, periods * q) and (i, length) not in seen:
                seen.add((i, length))
                found.append((i, length, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def _loopy_text(rng: random.Random) -> list[int]:
    letters = rng.choice([1, 2, 3, 10])
    words = [rng.randrange(letters) for _ in range(rng.randint(0, 40))]
    if words and rng.random() < 0.5:
        at, q = rng.randrange(len(words)), rng.randint(1, 6)
        words[at:at] = words[at : at + q] * rng.randint(2, 12)
    return words


def test_common_extensions_equal_a_direct_comparison():
    rng = np.random.default_rng(5)
    for n in (1, 2, 14, 200):
        x = rng.integers(0, 2, n)
        x[n // 2 :] = x[: n - n // 2]
        a, b = (v.ravel() for v in np.meshgrid(np.arange(n), np.arange(n)))
        a, b = a[a != b], b[a != b]
        direct = [next((i for i in range(n) if max(p, q) + i >= n or x[p + i] != x[q + i]), n) for p, q in zip(a, b, strict=True)]
        assert CommonExtensions(x)(a, b).tolist() == direct


@pytest.mark.parametrize("periods,shortest", [(2, 1), (3, 2), (4, 6)])
def test_runs_equal_a_direct_search(periods, shortest):
    rng = random.Random(periods)
    for _ in range(150):
        texts = [_loopy_text(rng) for _ in range(rng.randint(0, 5))]
        got = find_runs([np.array(t, np.int64) for t in texts], periods, shortest)
        assert [[tuple(r) for r in rows.tolist()] for rows in got] == [_direct_runs(t, periods, shortest) for t in texts]


def test_runs_of_odd_documents(spark):
    rows = [(1, None, 1), (2, "", 1), (3, "a b a b a b a b c", 1), (3, "a b a b a b a b c", 1), (4, " x\tx\vx x x x x x x x ", 1)]
    long_text = "one two three " * 60_000
    docs = spark.createDataFrame([*rows, (5, long_text, 1)], "doc_id long, text string, n_words int")
    found = {r["doc_id"]: r for r in without_periodic_runs(docs).collect()}
    assert (found[1]["runs"], found[1]["collapsed"], found[2]["n_words"]) == ([], "", 0)
    assert [tuple(r) for r in found[3]["runs"]] == [(0, 8, 2)]
    assert found[3]["collapsed"] == "a b c"
    assert found[4]["n_words"] == 9 and found[4]["runs"] == []  # a no-break space is part of its word
    assert found[5]["collapsed"] == "one two three"
    digests = {r["doc_id"]: r for r in run_digests(docs).collect()}
    assert tuple(digests[3])[1:6] == (1, 0, 8, 2, 4000)
    assert tuple(digests[1])[1:6] == (0, None, None, None, None)
    assert run_digests(docs).count() == 6 and run_digests(docs.limit(0)).count() == 0


def _direct_negatives(rows, anchors, positives, negatives, percent):
    once = {}
    for vec_id, vector, label in rows:
        if None in (vec_id, vector, label) or None in vector or not np.isfinite(vector).all():
            continue
        row = (label, [int(np.floor(256 * x)) for x in vector])
        once[vec_id] = min(once.get(vec_id, row), row)
    found = []
    for a in anchors & set(once):
        score = {v: int(np.dot(once[v][1], once[a][1])) for v in once if v != a and len(once[v][1]) == len(once[a][1])}
        order = sorted(score, key=lambda v: (-score[v], v))
        for p in [v for v in order if once[v][0] == once[a][0]][:positives]:
            near = [v for v in order if once[v][0] != once[a][0] and percent[0] * score[p] <= 100 * score[v] <= percent[1] * score[p]]
            found += [(a, p, i + 1, v, score[p], score[v]) for i, v in enumerate(near[:negatives])]
    return sorted(found)


def test_hard_negatives_equal_a_direct_search(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-3, 4, 4).astype(float).tolist(), int(rng.integers(0, 3))) for i in range(400)]
    rows += [(5, rows[5][1], rows[5][2]), (6, [9.0, 0.0, 0.0, 0.0], 0), (7, [0.0] * 4, 1), (900, [1.0, 2.0], 1), (903, [1.0, 1.0], 2), (906, [2.0, 2.0], 1)]
    rows += [(901, None, 1), (902, [1.0, None, 1.0, 1.0], 1), (904, [float("nan")] * 4, 1), (905, [float("inf")] * 4, 1), (907, [1.0] * 4, None), (None, [1.0] * 4, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("rank", F.lit("another"))
    anchors = {v for v, _, _ in rows if v is not None and v % 30 == 0}
    for percent in ((30, 90), (-50, 100)):
        got = sorted(map(tuple, mine_hard_negatives(table.filter("vec_id % 30 = 0"), table, 3, 4, percent).collect()))
        assert got == _direct_negatives(rows, anchors, 3, 4, percent) and got
    assert mine_hard_negatives(table.limit(0), table.limit(0)).count() == 0


def test_a_block_is_left_once_its_rest_scores_too_low():
    vectors = np.random.default_rng(1).integers(0, 3, (4000, 2))
    vectors[:20] += 1000
    anchor = Anchor(-1, 0, np.array([5, 3]), np.array([0, 1 << 40]), True, 10)
    assert anchor.read(Block(np.arange(4000), np.zeros(4000, np.int64), vectors)) < 200
    assert {row for _, _, row, _ in anchor.found()} <= set(range(20))


def test_likeness_estimates_how_much_of_a_text_another_holds(spark):
    rng = random.Random(8)
    words = [f"w{rng.randrange(10**6)}" for _ in range(30_000)]
    text = lambda a, b: " ".join(words[a:b])
    pairs = [
        (text(0, 2000), text(1000, 30_000), 0.5), (text(0, 2000), text(0, 2000), 1.0), (text(0, 2000), text(2000, 4000), 0.0),
        (text(0, 12), text(0, 12) + " more", 1.0), ("", None, 1.0), ("", "one", 0.0), ("of " * 4000, "of " * 2000 + text(0, 2000), 0.5),
    ]
    df = spark.createDataFrame(pairs, "a string, b string, share double").select("share", fingerprint("a").alias("x"), fingerprint("b").alias("y"))
    for row in df.withColumn("likeness", likeness("x", "y")).collect():
        assert abs(row["likeness"] - row["share"]) < 0.12
    assert df.limit(0).withColumn("likeness", likeness("x", "y")).count() == 0


def test_fingerprints_merge(spark):
    rng = random.Random(9)
    words = [f"w{rng.randrange(10**6)}" for _ in range(3000)]
    # The second text starts with the last four words of the first, so both have all five-word runs.
    for cut in (20, 1500):
        parts = (" ".join(words[:cut]), " ".join(words[cut - 4 :]), " ".join(words))
        row = spark.createDataFrame([parts], "a string, b string, whole string").select(*(fingerprint(c).alias(c) for c in ("a", "b", "whole")))
        found = row.select(merged("a", "b").alias("m"), "whole").first()
        assert found["m"] == found["whole"] and len(found["m"]) % DIGITS == 0
