"""Removing passages that occur more than once, by an enhanced suffix array.

A suffix array of a whole corpus would hold every byte's suffix. Here only chosen places
get one: of the 56-byte strings in each 200 bytes of text, the place of the one with the
smallest hash. The choice depends on those 200 bytes alone, so equal passages choose equal
places, and every passage of 200 bytes holds at least one. A count-min sketch leaves out the
places whose string occurs nowhere else.

The others are dealt out by their string. For each string, the suffixes are sorted, and a
scan with a stack walks the tree of their common prefixes from the leaves up. Where
branches meet, their occurrences share so much to the right of the place and no more;
how far they also agree to the left tells, with different bytes before it, a maximal
repeat. All occurrences below a node take part, each compared only with its neighbours in
the order of the texts before it, which agree with it longest.

A string that very many texts share, such as a line of a large site, would fill a task with
its suffixes. Its places are dealt out by the whole 200 bytes around them instead: equal ones
meet, and the strings of one line part into as many keys as there are texts around it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.batches import documents_of, identified, key_groups, mix, original_id, runs, widened
from lexitally.llm.sketch import FREQUENT, Sketch, maybe_in, sketched
from lexitally.llm.spans import covered, with_spans
from lexitally.llm.windows import changes, first_least

LENGTH = 200
#: Bytes of the string that a place is chosen by, for repeats of 200 bytes.
ANCHOR = 56
#: Cells of each of the sketch's rows, as a power of 2.
SKETCH = 27
#: Bytes that a task looks at together.
GATHERED = 8_000_000
#: Bytes of one text that are hashed together, so that a very long text needs no more memory for it.
STRETCH = 4_000_000
#: Rows that a task holds at most before it passes them on.
ROWS = 200_000


def anchors(text: bytes, length: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chosen places of a text, the hashes of their strings, and the first of the strings of
    `length` bytes that choose each place; the following ones up to the next place's do too."""
    found = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
    last = -1
    for start in range(0, len(text) - length + 1, STRETCH):
        places, hashes, first = _anchors(text[start : start + STRETCH + length - 1], length, anchor)
        known = int(places[0] + start == last)  # the stretch before chose it too
        last = places[-1] + start
        found.append((places[known:] + start, hashes[known:], first[known:] + start))
    places, hashes, first = (np.concatenate(parts) for parts in zip(*found, strict=True))
    return places, hashes, first


def _anchors(text: bytes, length: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for a stretch of at least `length` bytes."""
    level = (np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    whole, width, at = None, 1, 0
    while width <= anchor:
        if anchor & width:
            part = level[at : at + len(text) - anchor + 1]
            whole = part if whole is None else mix(whole, part)
            at += width
        level, width = mix(level[:-width], level[width:]) if len(level) > width else level[:0], 2 * width
    places = first_least(whole, length - anchor + 1)
    first = np.flatnonzero(changes(places))
    places = places[first]
    return places, whole[places], first


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n], "little") ^ int.from_bytes(b[:n], "little")
    return ((differing & -differing).bit_length() - 1) // 8 if differing else n


def maximal_repeats(before: list[bytes], after: list[bytes], length: int) -> list[tuple[int, int]]:
    """How far repeats of at least `length` bytes reach to the left and right of each place.

    `before` holds the texts before the places, backwards, and `after` those from the places
    on; no two places have both in common. (0, 0): no repeat.
    """
    n = len(after)
    reach = [(0, 0)] * n
    by_left = sorted(range(n), key=before.__getitem__)
    rank = [0] * n
    for r, i in enumerate(by_left):
        rank[i] = r

    def meet(small: list[int], large: list[int], right: int) -> list[int]:
        """Join two branches, as sorted ranks, that share `right` bytes after the place."""
        if len(small) > len(large):
            small, large = large, small
        for r in small:
            at = bisect_left(large, r)
            for other in large[max(0, at - 1) : at + 1]:
                i, j = by_left[r], by_left[other]
                left = _common(before[i], before[j])
                if left + right >= length:
                    for x in (i, j):
                        reach[x] = max(left, reach[x][0]), max(right, reach[x][1])
            large.insert(at, r)
        return large

    suffixes = sorted(range(n), key=after.__getitem__)
    stack: list[tuple[int, list[int]]] = []  # depth at which a branch joins the one before, its ranks
    for k, i in enumerate(suffixes):
        depth = _common(after[suffixes[k - 1]], after[i]) if k else 0
        branch = [rank[i]]
        # a branch that joins deeper than this suffix does is complete
        while len(stack) > 1 and stack[-1][0] > depth:
            joins, ranks = stack.pop()
            stack[-1] = stack[-1][0], meet(ranks, stack[-1][1], joins)
        stack.append((depth, branch))
    while len(stack) > 1:
        joins, ranks = stack.pop()
        stack[-1] = stack[-1][0], meet(ranks, stack[-1][1], joins)
    return reach


def _contexts(batches: Iterator[pa.RecordBatch], sketch: Sketch, length: int, anchor: int) -> Iterator[pa.RecordBatch]:
    """Places to compare, each different context once, and spans settled here (without texts).

    For places of frequent strings there is a row for each string of `length` bytes that
    chooses them, under its own hash and without texts on both sides.
    """
    back = length - anchor
    known: dict[tuple[bytes, bytes] | int, int] = {}
    rows: list[list] = []
    settled: list[tuple] = []
    size = 0

    def found() -> pa.RecordBatch:
        all_rows = [*rows, *settled]
        columns = zip(*all_rows, strict=True) if all_rows else [[]] * 7
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.bool_())
        names = ("key", "doc_id", "text_key", "place", "before", "after", "again")
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], list(names))

    for batch in batches:
        for doc_id, text_key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            data = text.encode()
            places, hashes, first = anchors(data, length, anchor)
            near = maybe_in(sketch.repeated, hashes)
            frequent = maybe_in(sketch.frequent, hashes)[near].tolist()
            last = np.append(first[1:], len(data) - length + 1)[near].tolist() if len(first) else []
            chosen = zip(places[near].tolist(), hashes[near].view(np.int64).tolist(), frequent, first[near].tolist(), last, strict=True)
            for place, key, often, start, end in chosen:
                if len(rows) + len(settled) > ROWS:
                    yield found()
                    known.clear(), rows.clear(), settled.clear()
                if often:
                    again = []
                    for at in range(start, end):
                        own = xxhash.xxh3_64_intdigest(data[at : at + length])
                        if (i := known.setdefault(own, len(rows))) == len(rows):
                            rows.append([own - (1 << 63), doc_id, text_key, at, b"", b"", False])
                        elif rows[i][1:4] != [doc_id, text_key, at]:
                            rows[i][6] = True
                            again.append(at)
                    if again:  # all of them hold the place, so they cover one span
                        reach = _reach(key, again[0], again[-1] + length, place)
                        settled.append((text_key, doc_id, text_key, place, None, reach, True))
                    continue
                context = data[max(0, place - back) : place][::-1], data[place : place + length]
                if (i := known.setdefault(context, len(rows))) == len(rows):
                    rows.append([key, doc_id, text_key, place, *context, False])
                elif rows[i][1:4] != [doc_id, text_key, place]:
                    rows[i][6] = True
                    # any key will do for a span that needs no comparison, so a common passage is spread
                    settled.append((text_key, doc_id, text_key, place, None, _reach(key, place - len(context[0]), place + len(context[1]), place), True))
            size += len(data)
            if size > GATHERED:
                yield found()
                known.clear(), rows.clear(), settled.clear()
                size = 0
    yield found()


def _reach(key: int, start: int, end: int, place: int) -> bytes:
    return np.array([key, place - start, end - place]).tobytes()


def _repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans of repeats, from places sorted by the string they were chosen by."""
    for table in key_groups(batches, "key"):
        spans = []
        contexts: dict[tuple[bytes, bytes], list[tuple]] = {}
        last = None

        def close(key: int) -> None:
            names = list(contexts)
            reach = maximal_repeats([b for b, _ in names], [a for _, a in names], length) if len(names) > 1 else [(0, 0)]
            for (before, after), (left, right) in zip(names, reach, strict=True):
                occurrences = contexts[before, after]
                if len({o[:3] for o in occurrences}) > 1 or any(again for *_, again in occurrences):
                    left, right = len(before), len(after) or length
                if left + right >= length:
                    spans.extend((doc_id, text_key, place - left, place + right, key) for doc_id, text_key, place, _ in occurrences)
            contexts.clear()

        for key, doc_id, text_key, place, before, after, again in zip(*(c.to_pylist() for c in table.columns), strict=True):
            if key != last and contexts:
                close(last)
            last = key
            if before is None:
                repeat, left, right = np.frombuffer(after, np.int64).tolist()
                spans.append((doc_id, text_key, place - left, place + right, repeat))
            else:
                contexts.setdefault((before, after), []).append((doc_id, text_key, place, again))
        if contexts:
            close(last)
        columns = zip(*spans, strict=True) if spans else [[]] * 5
        types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "text_key", "start", "end", "repeat"]
        )


def repeated_strings(documents: DataFrame, length: int = LENGTH, sketch: int = SKETCH, frequent: int = FREQUENT) -> DataFrame:
    """Spans of bytes (doc_id, text_key, start, end, repeat) that occur more than once.

    Takes documents(doc_id, text_key, text). Every occurrence of a repeat of at least
    `length` bytes is covered; spans with the same `repeat` share a string. A larger `sketch`
    (cells, as a power of 2) sends fewer places to the second pass, and places whose string
    occurs more than `frequent` times are dealt out by the strings of `length` bytes around
    them; neither changes which bytes are covered.
    """
    anchor = max(1, length * ANCHOR // LENGTH)

    def hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for text in batch.column("text").to_pylist():
            yield anchors(text.encode(), length, anchor)[1]

    rows = documents.select("doc_id", "text_key", "text")
    bits = sketched(rows.select("text"), hashes, sketch, frequent)
    places = rows.mapInArrow(
        lambda batches: _contexts(batches, bits.value, length, anchor),
        "key long, doc_id long, text_key long, place int, before binary, after binary, again boolean",
    )
    return (
        places.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(lambda batches: _repeats(batches, length), "doc_id long, text_key long, start int, end int, repeat long")
    )


def without_repeated_strings(
    documents: DataFrame,
    length: int = LENGTH,
    sketch: int = SKETCH,
    carry: tuple[str, ...] = (),
    as_text: bool = False,
    frequent: int = FREQUENT,
) -> DataFrame:
    """Each row's doc_id, n_bytes, n_removed, n_spans and kept (binary): its bytes that occur once.

    A byte goes if any string of `length` bytes around it starts anywhere else, in the same
    text too; matches don't cross texts. Null texts are empty. Rows that repeat an id and its
    text are one document and get the same result. Columns named in `carry` come along in a
    struct `carried`; others are not read. With `as_text`, `kept` is a string, without the
    rests of characters that were cut.
    """
    rows = identified(documents, F.struct(*(carry or [F.lit(0)])).alias("carried"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                data = text.encode()
                gone = covered(len(data), spans)
                kept = b"".join(data[a:b] for a, b in zip(*runs(~gone), strict=True)) if spans else data
                found.append((len(data), len(data) - len(kept), len(runs(gone)[0]), kept.decode(errors="ignore") if as_text else kept))
            columns = zip(*found, strict=True) if found else [[]] * 4
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string() if as_text else pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("carried"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                ["doc_id", "carried", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    marked = with_spans(rows, repeated_strings(rows, length, sketch, frequent)).drop("text_key")
    schema = widened(marked.select("doc_id", "carried"), n_bytes="long", n_removed="long", n_spans="long", kept="string" if as_text else "binary")
    return marked.mapInArrow(remove, schema).withColumn("doc_id", original_id())


def repeated_string_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents without strings of 200 bytes that occur twice, as a digest."""
    kept = without_repeated_strings(documents_of(spark, tables_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
