"""A count-min sketch of hashes, built by partition and merged.

The sketch says which hashes of a corpus may occur more than once. It can take a hash that
occurs once for a repeated one, never the reverse, so it serves to leave out most of what
needs no exact count. Two bits are kept of each count: whether it is more than one, and,
for groups of cells, whether it is so large that the hash's rows would fill a task. Its size
is fixed by the number of cells, whatever the corpus holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

#: Odd factors that give each of the sketch's rows its own hash.
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
#: Cells (as a power of 2) of a slice, the part of a row that is merged at one place.
SLICE = 20
#: Hashes that a task gathers before it passes on their cells.
GATHERED = 1 << 21
#: A hash with more occurrences is frequent.
FREQUENT = 2000
#: Cells (as a power of 2) that share a bit for frequent hashes.
SHARED = 4


class Sketch(NamedTuple):
    """Bits of the cells that may hold repeated and frequent hashes, one line for each row."""

    repeated: np.ndarray
    frequent: np.ndarray


Hashes = Callable[[pa.RecordBatch], Iterator[np.ndarray]]


def _cells(hashes: np.ndarray, row: int, size: int) -> np.ndarray:
    return (hashes * FACTORS[row]) >> np.uint64(64 - size)


def _packed(cells: np.ndarray) -> bytes:
    """Sorted cells of a slice as steps; their high bytes, mostly zero, stand together."""
    steps = np.diff(cells, prepend=np.uint32(0)).astype("<u4")
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4")
    return np.cumsum(steps, dtype=np.int64)


def sketched(rows: DataFrame, hashes: Hashes, size: int, frequent: int = FREQUENT) -> Broadcast:
    """The sketch of the hashes (uint64) that `hashes` finds in each batch of `rows`.

    `size` is the number of cells of each of its two rows as a power of 2; the broadcast
    value holds little more than one bit a cell, so it takes about 2**size / 4 bytes. A hash
    that occurs more than `frequent` times (65,534 at most) is marked as frequent.
    """
    size = max(size, SLICE)

    def partial(found: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        together = np.concatenate(found)
        for row in range(len(FACTORS)):
            cells = np.sort(_cells(together, row, size))
            first = np.concatenate(([True], cells[1:] != cells[:-1]))
            again, more = np.unique(cells[~first], return_counts=True)
            more = np.minimum(more, 0xFFFF).astype("<u2")
            cells = cells[first]
            cuts = np.arange(1, 1 << (size - SLICE), dtype=np.uint64) << np.uint64(SLICE)
            at = np.searchsorted(again, cuts)
            parts = zip(np.split(cells, np.searchsorted(cells, cuts)), np.split(again, at), np.split(more, at), strict=True)
            kept = [(i, a, b, c) for i, (a, b, c) in enumerate(parts) if len(a)]
            low = np.uint64((1 << SLICE) - 1)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([(row << (size - SLICE)) + i for i, *_ in kept], pa.int32()),
                    pa.array([_packed((a & low).astype(np.uint32)) for _, a, *_ in kept], pa.binary()),
                    pa.array([_packed((b & low).astype(np.uint32)) for _, _, b, _ in kept], pa.binary()),
                    pa.array([c.tobytes() for *_, c in kept], pa.binary()),
                ],
                ["slice", "seen", "again", "more"],
            )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = [], 0
        for batch in batches:
            for values in hashes(batch):
                found.append(values)
                n += len(values)
                if n >= GATHERED:
                    yield from partial(found)
                    found, n = [], 0
        if n:
            yield from partial(found)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, seen, again, more in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                count = counts.setdefault(i, np.zeros(1 << SLICE, np.uint16))
                for cells, times in ((_unpacked(seen), 1), (_unpacked(again), np.frombuffer(more, "<u2"))):
                    count[cells] += np.minimum(times, 0xFFFF - count[cells])  # stops at the largest number
        for i, count in counts.items():
            often = (count > frequent).reshape(-1, 1 << SHARED).any(axis=1)
            bits = [pa.array([np.packbits(marks).tobytes()], pa.binary()) for marks in (count > 1, often)]
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), *bits], ["slice", "repeated", "frequent"])

    parts = rows.mapInArrow(gather, "slice int, seen binary, again binary, more binary")
    merged = parts.repartition("slice").mapInArrow(merge, "slice int, repeated binary, frequent binary").toArrow()
    slices = len(FACTORS) << (size - SLICE)
    found = Sketch(np.zeros((slices, 1 << (SLICE - 3)), np.uint8), np.zeros((slices, 1 << (SLICE - 3 - SHARED)), np.uint8))
    for i, *marks in zip(*(c.to_pylist() for c in merged.columns), strict=True):
        for bits, mark in zip(found, marks, strict=True):
            bits[i] = np.frombuffer(mark, np.uint8)
    return rows.sparkSession.sparkContext.broadcast(Sketch(*(bits.reshape(len(FACTORS), -1) for bits in found)))


def maybe_in(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be one of those that `bits` of a sketch mark; a marked one always is."""
    size = int(bits.shape[1]).bit_length() + 2
    found = np.ones(len(hashes), bool)
    for row in range(len(FACTORS)):
        cells = _cells(hashes, row, size)
        found &= (bits[row, cells >> np.uint64(3)] >> (np.uint64(7) - (cells & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
    return found
