"""Removing repeated passages: every word in a window of words that occurred before.

Most windows of a corpus occur once. Each window is known by one of the eight-word runs
inside it, the first with the smallest hash, so equal windows have equal runs, and windows
that follow each other mostly share one. A window occurs at most as often as its run. A
count-min sketch of the runs, merged from the partitions' sketches, never underestimates
either, so windows that it counts once are left out at once. The second pass compares
exactly the windows that the sketch takes for repeated.

These travel together under their run's hash; windows of a frequent run travel under their
own, so a phrase that many texts share fills no task. A task sends each different window once
and settles its other copies itself, so a passage that fills a corpus stays a short list at
every key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.batches import documents_of, identified, key_groups, mix, original_id, runs
from lexitally.llm.sketch import FREQUENT, Sketch, maybe_in, sketched
from lexitally.llm.spans import covered, with_spans

WINDOW = 20
#: Cells of each of the sketch's rows, as a power of 2.
SKETCH = 27
#: Words that a task looks at together.
GATHERED = 1_000_000

SPANS = "doc_id long, text_key long, start int, end int"


def _hashes(words: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows of `size` words, the place of each window's run, and its hash."""
    if len(words) < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.uint64)
    level = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    whole, width, at, inner = None, 1, 0, level
    while width <= size:  # runs of 1, 2, 4, ... words make up a window of any size
        if width <= 8:
            inner = level
        if size & width:
            part = level[at : at + len(words) - size + 1]
            whole = part if whole is None else mix(whole, part)
            at += width
        level, width = mix(level[:-width], level[width:]), 2 * width
    places = first_least(inner, len(inner) - len(whole) + 1)
    return whole, places, inner[places]


def first_least(hashes: np.ndarray, size: int) -> np.ndarray:
    """Place of the least of every `size` consecutive hashes, by its upper half; the first of equals."""
    order = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    return (sliding_least(order, size) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    return np.concatenate((np.ones(min(1, len(values)), bool), values[1:] != values[:-1]))


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every `size` consecutive values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _candidates(batches: Iterator[pa.RecordBatch], sketch: Sketch, size: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows to compare (with their hashes), and spans settled here (without)."""
    for documents in _gathered(batches):
        documents = sorted({d[:2]: d for d in documents}.values())
        parts = []
        for i, (_, _, text) in enumerate(documents):
            hashes, _, keys = _hashes(text.encode().split(), size)
            at = np.flatnonzero(maybe_in(sketch.repeated, keys))
            if len(at):
                keys = np.where(maybe_in(sketch.frequent, keys), hashes, keys)
                parts.append((np.full(len(at), i), at, hashes[at], keys[at]))
        if not parts:
            continue
        doc, at, hashes, keys = (np.concatenate(p) for p in zip(*parts, strict=True))
        first = np.zeros(len(hashes), bool)
        first[np.unique(hashes, return_index=True)[1]] = True
        follows = (doc[1:] == doc[:-1]) & (at[1:] == at[:-1] + 1) & (first[1:] == first[:-1])
        follows &= (keys[1:] == keys[:-1]) | ~first[1:]
        starts = np.flatnonzero(np.concatenate(([True], ~follows)))
        ends = np.append(starts[1:], len(at))
        ids = [documents[i] for i in doc[starts]]
        # any key will do for a span that needs no comparison, so a common passage is spread
        key = np.where(first[starts], keys[starts].view(np.int64), np.array([d[1] for d in ids]))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(key),
                pa.array([d[0] for d in ids], pa.int64()),
                pa.array([d[1] for d in ids], pa.int64()),
                pa.array(at[starts], pa.int32()),
                pa.array(at[ends - 1] + size, pa.int32()),
                pa.array([hashes[a:b].tobytes() if first[a] else None for a, b in zip(starts, ends, strict=True)], pa.binary()),
            ],
            ["key", "doc_id", "text_key", "start", "end", "hashes"],
        )


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, int, str]]]:
    """Lists of documents with about as many words as a task looks at together."""
    found, size = [], 0
    for batch in batches:
        for document in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            found.append(document)
            size += len(document[2])
            if size > 6 * GATHERED:
                yield found
                found, size = [], 0
    if found:
        yield found


def _later(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Spans of the windows whose words occur earlier, from rows sorted by key and place."""
    for table in key_groups(batches, "key"):
        doc_id, text_key, start, end = (table[c].to_numpy() for c in ("doc_id", "text_key", "start", "end"))
        values = table["hashes"].to_pylist()
        settled = np.array([v is None for v in values])
        length = np.array([len(v) // 8 if v else 0 for v in values])
        hashes = np.frombuffer(b"".join(v for v in values if v), np.uint64)
        row = np.repeat(np.arange(len(values)), length)
        # windows of different keys differ, whatever their hashes
        told = mix(hashes, table["key"].to_numpy().view(np.uint64)[row])
        place = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
        _, first, which = np.unique(told, return_index=True, return_inverse=True)
        first = first[which]
        # a document that was delivered twice is not a copy of itself
        again = (place != place[first]) | (doc_id[row] != doc_id[row[first]]) | (text_key[row] != text_key[row[first]])
        joined = (row[1:] == row[:-1]) & again[1:] & again[:-1]
        opens = np.flatnonzero(again & ~np.append(False, joined)[: len(row)])
        closes = np.flatnonzero(again & ~np.append(joined, False)[: len(row)])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate((doc_id[settled], doc_id[row[opens]])), pa.int64()),
                pa.array(np.concatenate((text_key[settled], text_key[row[opens]])), pa.int64()),
                pa.array(np.concatenate((start[settled], place[opens])), pa.int32()),
                pa.array(np.concatenate((end[settled], place[closes] + size)), pa.int32()),
            ],
            ["doc_id", "text_key", "start", "end"],
        )


def repeated_windows(documents: DataFrame, window: int = WINDOW, sketch: int = SKETCH, frequent: int = FREQUENT) -> DataFrame:
    """Spans of words (doc_id, text_key, start, end) covered by windows that also start earlier.

    Takes documents(doc_id, text_key, text) with one row a document. Earlier means in a
    document with a smaller id, or before in the same one. A larger `sketch` (cells, as a
    power of 2) sends fewer windows to the second pass, and windows whose run occurs more than
    `frequent` times are dealt out one by one; neither changes the result.
    """
    def all_hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for text in batch.column("text").to_pylist():
            _, places, keys = _hashes(text.encode().split(), window)
            yield keys[changes(places)]

    bits = sketched(documents.select("text"), all_hashes, sketch, frequent)
    found = documents.select("doc_id", "text_key", "text").mapInArrow(
        lambda batches: _candidates(batches, bits.value, window),
        "key long, doc_id long, text_key long, start int, end int, hashes binary",
    )
    ordered = found.repartition("key").sortWithinPartitions("key", "doc_id", "text_key", "start")
    return ordered.mapInArrow(lambda batches: _later(batches, window), SPANS)


def without_repeated_windows(documents: DataFrame, window: int = WINDOW, sketch: int = SKETCH, frequent: int = FREQUENT) -> DataFrame:
    """Each row's doc_id, n_words, n_removed and kept_text: the words left, joined by a blank.

    Words are what ASCII white space separates. Null texts have none. Rows that repeat an id
    and its text are one document and get the same result; a row that shares only the id is
    another document, ordered by a hash of its text. Other columns are not read.
    """
    rows = identified(documents)
    spans = repeated_windows(rows, window, sketch, frequent)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words_in, removed, kept = [], [], []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                words = text.encode().split()
                gone = covered(len(words), found)
                words_in.append(len(words))
                removed.append(int(gone.sum()))
                if removed[-1]:
                    words = [w for a, b in zip(*runs(~gone), strict=True) for w in words[a:b]]
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words_in, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    found = with_spans(rows, spans).drop("text_key")
    kept = found.mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept_text string")
    return kept.withColumn("doc_id", original_id())


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents without repeated passages of 20 words or more, as a digest."""
    kept = without_repeated_windows(documents_of(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))
