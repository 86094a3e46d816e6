"""Periodic runs: stretches of words that repeat themselves at a fixed distance.

Crawled pages hold loops such as "share this share this share this". A run of period q is a
longest stretch in which words q apart are identical. A run of k periods or more holds one
of the places 0, (k-1)q, 2(k-1)q, ... at which a word equals the one q further on. So each
period needs only that grid looked at, and all grids together grow as n log n. From the few
places that remain, common extensions to both sides give the run's borders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.llm.extensions import CommonExtensions

#: Words that are worked on together, short texts side by side, and grid places looked at in one go.
TOGETHER, PLACES = 1 << 17, 1 << 21
#: Words that must match beside a grid place before extensions are asked for.
NEAR = 4

RUN = "array<struct<start: long, length: long, period: long>>"


def _grid(x: np.ndarray, starts: np.ndarray, lengths: np.ndarray, periods: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places that may lie in a run, their periods and texts.

    A run matches at (periods - 1) * q places in a row, so about half of them, or `NEAR`, lie
    on one side of a grid place.
    """
    most = lengths // periods
    text = np.repeat(np.arange(len(lengths)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    step = (periods - 1) * period
    counts = (lengths[text] - period + step - 1) // step
    cuts = np.searchsorted(np.cumsum(counts), np.arange(PLACES, counts.sum() + PLACES, PLACES)) + 1
    begin = 0
    for cut in np.unique(np.minimum(cuts, len(text))):
        part = slice(begin, cut)
        begin = cut
        of = np.repeat(np.arange(part.start, part.stop), counts[part])
        nth = np.arange(len(of)) - np.repeat(np.cumsum(counts[part]) - counts[part], counts[part])
        place = starts[text[of]] + nth * step[of] + NEAR  # `x` has NEAR numbers before the texts
        q = period[of]
        hit = np.flatnonzero(x[place] == x[place + q])
        place, q, of = place[hit], q[hit], of[hit]
        need = np.minimum(((periods - 1) * q + 2) // 2, NEAR)
        right, left = (np.ones(len(place), bool) for _ in range(2))
        for i in range(1, NEAR):
            right &= (i >= need) | (x[place + i] == x[place + q + i])
            left &= (i >= need) | (x[place - i] == x[place + q - i])
        hit = np.flatnonzero(left | right)
        yield place[hit] - NEAR, q[hit], text[of[hit]]


def find_runs(texts: list[np.ndarray], periods: int = 4, shortest: int = 6) -> list[np.ndarray]:
    """For each text, given as word numbers, its runs as rows (start, length, period), by start, then period.

    A run has at least `periods` whole periods (2 or more) and `shortest` words. Its period is
    the smallest one, and no neighbouring word continues it.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    none = np.zeros((0, 3), np.int64)

    def joined(kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The kept texts side by side, each followed by a number that occurs once; their starts."""
        top = 1 + max((int(t.max()) for t in texts if len(t)), default=0)
        parts = [p for i, k in enumerate(kept) for p in (texts[k], [top + i])]
        return np.concatenate(parts) if parts else np.zeros(0, np.int64), np.cumsum(lengths[kept] + 1) - lengths[kept] - 1

    x, starts = joined(np.arange(len(texts)))
    edge = np.arange(-2 * NEAR, 0)
    found = list(_grid(np.concatenate((edge[:NEAR], x, edge[NEAR:])), starts, lengths, periods))
    place, q, text = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in range(3))
    if not len(place):
        return [none] * len(texts)
    # Only texts with such a place are sorted.
    kept, text = np.unique(text, return_inverse=True)
    old = starts[kept]
    x, starts = joined(kept)
    place = place - old[text] + starts[text]
    last = len(x) - 1
    ends = place + q + CommonExtensions(x)(place, place + q)
    begins = place + 1 - CommonExtensions(x[::-1])(last - place, last - place - q)
    long_enough = ends - begins >= np.maximum(shortest, periods * q)
    runs = np.unique(np.stack([begins, ends, q, text])[:, long_enough], axis=1)
    first = np.ones(runs.shape[1], bool)  # multiples of a run's period give the same borders
    first[1:] = (runs[:2, 1:] != runs[:2, :-1]).any(axis=0)
    begins, ends, q, text = runs[:, first]
    rows = np.stack([begins - starts[text], ends - begins, q], axis=1)
    rows = rows[np.lexsort((q, begins))]
    out = [none] * len(texts)
    cuts = np.flatnonzero(np.diff(text)) + 1
    for k, part in zip(text[np.concatenate(([0], cuts))] if len(text) else [], np.split(rows, cuts), strict=False):
        out[kept[k]] = part
    return out


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by one space, without those that lie in a run behind its first period."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def without_periodic_runs(documents: DataFrame, periods: int = 4, shortest: int = 6) -> DataFrame:
    """doc_id, n_words, runs (start, length, period: by start, then period) and collapsed of each row.

    Words are what ASCII white space separates. `collapsed` is the text with each run cut to
    its first period, its words joined by one space. A null text counts as empty: no runs and
    an empty `collapsed`. Repeated rows give repeated results, and an empty table gives none.
    Other columns are not read. A text of any length is worked on whole, in about 150 bytes
    of memory for each of its words.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int | None] = []
        texts: list[list[bytes]] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(doc_id)
                texts.append((text.as_py() or "").encode().split())
                held += len(texts[-1])
                if held >= TOGETHER:
                    yield results(ids, texts)
                    ids, texts, held = [], [], 0
        if ids:
            yield results(ids, texts)

    def results(ids: list[int | None], texts: list[list[bytes]]) -> pa.RecordBatch:
        numbers = {word: i for i, word in enumerate(set(chain.from_iterable(texts)))}
        runs = find_runs([np.fromiter(map(numbers.__getitem__, t), np.int64, len(t)) for t in texts], periods, shortest)
        rows = np.concatenate(runs)
        struct = pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(3)], ["start", "length", "period"])
        offsets = pa.array(np.concatenate(([0], np.cumsum([len(r) for r in runs]))), pa.int32())
        return pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()), pa.ListArray.from_arrays(offsets, struct),
                pa.array([collapse(t, r) for t, r in zip(texts, runs, strict=True)], pa.binary()).cast(pa.string()),
            ],
            ["doc_id", "n_words", "runs", "collapsed"],
        )

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(found, f"doc_id long, n_words long, runs {RUN}, collapsed string")


def _lines(runs: Column) -> Column:
    """The runs as text, one `start,length,period` a line."""
    return F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document the number of its runs, its longest one, and hashes of all runs and of the text without them.

    The longest run gives start, length, period and exponent_milli, a thousand times the number
    of its periods; ties go to the smallest start, then period. Without a run they are null.
    """
    found = without_periodic_runs(documents)
    order = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    return found.withColumn("longest", F.array_max(order)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(_lines(F.col("runs")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
