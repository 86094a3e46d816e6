"""Hard negatives for contrastive training: rows of another label that score close to a positive.

The search is Fagin's threshold algorithm on integer scores. A block of candidates is sorted
by each component. An anchor reads these lists from the end that its own component's sign
prefers, a few rows at a time, and scores each row it meets. What it has not met can score no
more than the components where it stands add up to. Once that lies strictly below the last
score that an open place could take, the rest of the block is left unread.

Anchors and blocks meet in cells: groups of anchors by groups of blocks. A cell carries an
anchor's best rows from block to block, so later blocks are mostly left early.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.llm.components import stored

#: Candidates in a block, anchors that a cell holds at once (on average), and rows read first.
BLOCK, ANCHORS, FIRST = 4096, 8192, 16
#: A window that holds every score.
ANY_SCORE = (-(1 << 62), 1 << 62)

LONGS = "array<long>"


class Block:
    """Candidates of one block, with a sorted list for each component."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.order = np.argsort(vectors, axis=0)


class Anchor:
    """An anchor with the best rows found so far, `k` for each of its score windows."""

    def __init__(self, vec_id: int, label: int, vector: np.ndarray, windows: np.ndarray, same_label: bool, k: int):
        self.vec_id, self.label, self.vector, self.same_label, self.k = vec_id, label, vector, same_label, k
        self.low, self.high = windows.reshape(-1, 2).T
        self.scores = self.ids = np.zeros(0, np.int64)

    def _places(self) -> tuple[np.ndarray, np.ndarray]:
        """For each window, where its k first rows stand among the best rows, and which of them exist."""
        at = np.searchsorted(-self.scores, -self.high)[:, None] + np.arange(self.k)
        inside = at < len(self.scores)
        at = np.minimum(at, max(0, len(self.scores) - 1))
        if len(self.scores):
            inside &= self.scores[at] >= self.low[:, None]
        return at, inside

    def _open_from(self) -> np.ndarray:
        """For each window, the lowest score with which an unseen row might still take a place."""
        at, inside = self._places()
        return np.where(inside[:, -1], self.scores[at[:, -1]], self.low) if len(self.scores) else self.low

    def read(self, block: Block) -> int:
        """Take the best rows of `block`; returns how many rows of each list were read."""
        n = len(block.ids)
        up = self.vector >= 0
        seen = np.zeros(n, bool)
        depth, step = 0, FIRST
        while depth < n:
            end = min(n, depth + step)
            met = np.concatenate((block.order[n - end : n - depth, up].ravel(), block.order[depth:end, ~up].ravel()))
            new = np.zeros(n, bool)
            new[met] = True
            rows = np.flatnonzero(new & ~seen)
            seen |= new
            self._take(block, rows)
            standing = np.where(up, block.order[n - end], block.order[end - 1])
            best_left = int((block.vectors[standing, np.arange(len(up))] * self.vector).sum())
            if (best_left < self._open_from()).all():
                return end
            depth, step = end, 2 * step
        return n

    def _take(self, block: Block, rows: np.ndarray) -> None:
        rows = rows[((block.labels[rows] == self.label) == self.same_label) & (block.ids[rows] != self.vec_id)]
        scores = np.concatenate((self.scores, block.vectors[rows] @ self.vector))
        ids = np.concatenate((self.ids, block.ids[rows]))
        order = np.lexsort((ids, -scores))
        self.scores, self.ids = scores[order], ids[order]
        at, inside = self._places()
        kept = np.unique(at[inside])
        self.scores, self.ids = self.scores[kept], self.ids[kept]

    def found(self) -> Iterator[tuple[int, int, int, int]]:
        """(anchor, number of the window, row, score) of all rows found."""
        at, inside = self._places()
        for window, place in zip(*np.nonzero(inside), strict=True):
            i = at[window, place]
            yield self.vec_id, int(window), int(self.ids[i]), int(self.scores[i])


def _blocks(rows: DataFrame) -> DataFrame:
    """Blocks (ids, labels, vectors) of rows(vec_id, label, vector), each of one vector length."""

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            for dims in np.unique(lengths):
                alike = batch.filter(pa.array(lengths == dims))
                for start in range(0, alike.num_rows, BLOCK):
                    part = alike.slice(start, BLOCK)
                    columns = [part.column("vec_id"), part.column("label"), part.column("vector").flatten()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns], ["ids", "labels", "vectors"]
                    )

    return rows.select("vec_id", "label", "vector").mapInArrow(group, f"ids {LONGS}, labels {LONGS}, vectors {LONGS}")


def _search(anchors: DataFrame, blocks: DataFrame, n_anchors: int, same_label: bool, k: int) -> DataFrame:
    """The k best rows of each score window of anchors(vec_id, label, vector, windows).

    Returns anchor_id, window, vec_id, score, rank. `windows` holds the lowest and the highest
    score of each window in turn.
    """
    cores = anchors.sparkSession.sparkContext.defaultParallelism
    down = -(-n_anchors // ANCHORS) or 1
    across = -(-cores // down)
    cell = lambda row, column: (row * across + column).alias("cell")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(down)).alias("row"), spread(across).alias("column"), "vec_id", "label", "vector", "windows"
    ).select(
        cell(F.col("row"), F.col("column")), F.array("vec_id").alias("ids"), F.array("label").alias("labels"),
        F.col("vector").alias("vectors"), "windows",
    )
    right = blocks.select(
        F.pmod(F.xxhash64("ids"), F.lit(across)).alias("column"), spread(down).alias("row"), "ids", "labels", "vectors"
    ).select(cell(F.col("row"), F.col("column")), "ids", "labels", "vectors", F.lit(None).cast(LONGS).alias("windows"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting = None, []
        for batch in batches:
            for i, at in enumerate(batch.column("cell").to_pylist()):
                if at != current:
                    yield from results(waiting)
                    current, waiting = at, []
                ids, labels, values = (batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in ("ids", "labels", "vectors"))
                windows = batch.column("windows")[i]
                if windows.is_valid:
                    windows = windows.values.to_numpy(zero_copy_only=False)
                    waiting.append(Anchor(int(ids[0]), int(labels[0]), values, windows, same_label, k))
                    continue
                block = Block(ids, labels, values.reshape(len(ids), -1))
                for anchor in waiting:
                    if len(anchor.vector) == block.vectors.shape[1]:
                        anchor.read(block)
        yield from results(waiting)

    def results(anchors: list[Anchor]) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(anchors), 256):
            rows = [row for anchor in anchors[start : start + 256] for row in anchor.found()]
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "window", "vec_id", "score"])

    # The anchors of a cell come before its blocks.
    cells = left.union(right).repartition("cell").sortWithinPartitions("cell", F.col("windows").isNull())
    found = cells.mapInArrow(read, "anchor_id long, window long, vec_id long, score long")
    best = Window.partitionBy("anchor_id", "window").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def _usable(rows: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and vector, its components scaled and rounded down, of rows that can take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    rows = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    vector = F.transform("embedding", lambda x: F.floor(scale * x).cast("long"))
    once = rows.select("vec_id", F.struct("label", vector.alias("vector")).alias("row")).groupBy("vec_id").agg(F.min("row").alias("row"))
    return once.select("vec_id", "row.label", "row.vector")


def _hundredths(score: Column, percent: int) -> tuple[Column, Column]:
    """`percent` hundredths of a whole score, rounded down and up."""
    whole = F.lit(percent) * score
    down = lambda x: ((x - F.pmod(x, F.lit(100))) / 100).cast("long")
    exact = lambda x: F.call_function("div", x - F.pmod(x, F.lit(100)), F.lit(100))
    return exact(whole), -exact(-whole)


def mine_hard_negatives(
    anchors: DataFrame, candidates: DataFrame, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90), scale: int = 256
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels near the positive's score.

    Both sides are rows (vec_id, embedding, label). Components are multiplied by `scale` and
    rounded down; a row's score is its inner product with the anchor. Higher scores come first,
    ties by smaller vec_id. An anchor's positives are its first `positives` other rows of the
    same label. Negatives score between the two given percentages of the positive's score.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Rows with a null id or label, or an embedding that is null or holds a null or a number that
    is not finite, take no part. Rows that repeat an id count as one, the smallest by label and
    vector. Vectors of unequal length do not meet. Fewer rows than asked for are all returned;
    without positives or negatives an anchor has no rows. Other columns are not read. Scores
    must fit in 64 bits.
    """
    rows = _usable(candidates, scale)
    blocks = stored(_blocks(rows), "vector-blocks")
    anchors = stored(_usable(anchors, scale), "anchors")
    n = anchors.count()
    every = F.array(*(F.lit(s).cast("long") for s in ANY_SCORE))
    first = _search(anchors.withColumn("windows", every), blocks, n, True, positives)
    first = stored(first.select("anchor_id", F.col("rank").alias("nth"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    low, high = _hundredths(F.col("positive_score"), percent[0])[1], _hundredths(F.col("positive_score"), percent[1])[0]
    windows = first.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("nth", low.alias("low"), high.alias("high")))).alias("w"))
    windows = windows.select(F.col("anchor_id").alias("vec_id"), F.flatten(F.transform("w", lambda w: F.array(w["low"], w["high"]))).alias("windows"))
    found = _search(anchors.join(windows, "vec_id"), blocks, n, False, negatives)
    named = found.withColumn("nth", F.col("window") + 1).join(first, ["anchor_id", "nth"])
    return named.select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
