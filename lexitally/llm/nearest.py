"""Exact nearest neighbours of a stated query set, by a block matrix join.

Vectors are grouped in blocks. Every block of queries meets every block of candidates in
one tile: the product of the two matrices of 8-bit numbers that stand for the vectors.
What rounding to 8 bits loses is known for each vector, so a tile gives bounds on every
distance. Only pairs whose lower bound is within the k-th smallest upper bound are
computed again in double precision. Heaps merge the tiles' winners, so nothing is lost.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Vectors in a block of either side: a tile takes 16 MB.
QUERY_BLOCK, CANDIDATE_BLOCK = 512, 4096


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Blocks (block, ids, values, dims) of the usable vectors of rows(vec_id, embedding)."""

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, tuple[list[int], list[np.ndarray]]] = {}
        block = TaskContext.get().partitionId() << 33

        def block_of(dims: int) -> pa.RecordBatch:
            nonlocal block
            ids, vectors = waiting.pop(dims)
            block += 1
            return pa.RecordBatch.from_pydict(
                {"block": [block], "ids": [np.array(ids, np.int64).tobytes()], "values": [np.stack(vectors).tobytes()], "dims": [dims]}
            )

        for batch in batches:
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if vec_id is None or not vector.is_valid or vector.values.null_count:
                    continue
                x = vector.values.to_numpy(zero_copy_only=False).astype(float)
                if not np.isfinite(x).all() or not x.any():
                    continue
                ids, vectors = waiting.setdefault(len(x), ([], []))
                ids.append(vec_id)
                vectors.append(x)
                if len(ids) == size:
                    yield block_of(len(x))
        for dims in list(waiting):
            yield block_of(dims)

    vectors = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    return vectors.mapInArrow(group, "block long, ids binary, values binary, dims long")


def _quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values, each vector's scale, and the length of what rounding took away."""
    scale = np.abs(x).max(axis=1) / 127
    q = np.rint(x / scale[:, None]).astype(np.int8)
    return q, scale, np.sqrt(((x - q * scale[:, None]) ** 2).sum(axis=1))


def tile(queries: np.ndarray, candidates: np.ndarray, query_ids: np.ndarray, candidate_ids: np.ndarray, k: int):
    """For each query, its k nearest candidates of the tile as (distance, id), nearest first.

    Rows that repeat an id are one candidate, at the nearest of them.
    """
    q, q_scale, q_lost = _quantised(queries)
    c, c_scale, c_lost = _quantised(candidates)
    # sums of products of 8-bit numbers are exact in floats: to 1,040 dimensions in single precision
    exact = np.float32 if q.shape[1] <= 1040 else np.float64
    product = (q.astype(exact) @ c.astype(exact).T).astype(float) * q_scale[:, None] * c_scale
    square = lambda v, s: (v.astype(float) ** 2).sum(axis=1) * s**2
    q_square, c_square = square(q, q_scale), square(c, c_scale)
    rough = np.sqrt(np.maximum(0, q_square[:, None] + c_square - 2 * product))
    lost = q_lost[:, None] + c_lost + 1e-6 * np.sqrt(q_square[:, None] + c_square)
    other = query_ids[:, None] != candidate_ids
    above = np.where(other, rough + lost, np.inf)
    by_id = np.argsort(candidate_ids, kind="stable")
    starts = np.flatnonzero(np.diff(candidate_ids[by_id], prepend=candidate_ids[by_id[0]] - 1))
    if len(starts) < len(by_id):
        above = np.minimum.reduceat(above[:, by_id], starts, axis=1)
    cut = np.partition(above, k - 1, axis=1)[:, k - 1 : k] if above.shape[1] > k else np.inf
    near = other & (rough - lost <= cut)
    for i in range(len(queries)):
        rows = np.flatnonzero(near[i])
        distance = np.sqrt(((candidates[rows] - queries[i]) ** 2).sum(axis=1))
        order = np.lexsort((candidate_ids[rows], distance))
        order = order[np.sort(np.unique(candidate_ids[rows[order]], return_index=True)[1])[:k]]
        yield distance[order], candidate_ids[rows[order]]


def grid(queries: int, candidates: int, tasks: int) -> tuple[int, int]:
    """Rows and columns of a grid of about `tasks` fields in which the two sides meet.

    Queries are copied once a column and candidates once a row, so the side with fewer
    vectors is copied more often. Copies grow with the square root of the tasks.
    """
    rows = min(tasks, max(1, round(math.sqrt(tasks * queries / max(1, candidates)))))
    return rows, -(-tasks // rows)


def nearest_vectors(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance) of each query's k nearest candidates.

    Both sides are rows (vec_id, embedding). A row is no candidate of a query with its own id.
    Vectors that are null, zero, or hold a null or a number that is not finite take no part;
    only vectors of equal length are compared. Ties go to the smaller id. An id that repeats
    is one candidate, at its nearest, and one query, from its nearest row. Fewer than k
    candidates are all returned. Other columns are not read.
    """
    rows, columns = grid(queries.count(), candidates.count(), candidates.sparkSession.sparkContext.defaultParallelism)
    own = lambda n: F.pmod(F.xxhash64("block"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = _blocks(queries, QUERY_BLOCK).select(
        "dims", F.col("ids").alias("query_ids"), F.col("values").alias("queries"), own(rows).alias("row"), every(columns).alias("column")
    )
    right = _blocks(candidates, CANDIDATE_BLOCK).select("dims", "ids", "values", own(columns).alias("column"), every(rows).alias("row"))

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                ids = [np.frombuffer(row[x], np.int64) for x in ("query_ids", "ids")]
                vectors = [np.frombuffer(row[x]).reshape(-1, row["dims"]) for x in ("queries", "values")]
                found = list(tile(*vectors, *ids, k))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[0]),
                        pa.array([d.tolist() for d, _ in found], pa.list_(pa.float64())),
                        pa.array([v.tolist() for _, v in found], pa.list_(pa.int64())),
                    ],
                    ["query_id", "scores", "vec_ids"],
                )

    def merge(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, float] = {}
        for part in parts:
            for scores, ids in zip(part.column("scores").to_pylist(), part.column("vec_ids").to_pylist(), strict=True):
                for score, vec_id in zip(scores, ids, strict=True):
                    best[vec_id] = min(score, best.get(vec_id, np.inf))
            best = {v: s for s, v in heapq.nsmallest(k, ((s, v) for v, s in best.items()))}
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0].as_py()] * len(best), pa.int64()), pa.array(range(1, len(best) + 1), pa.int32()),
             pa.array(list(best), pa.int64()), pa.array(list(best.values()), pa.float64())],
            ["query_id", "rank", "vec_id", "score"],
        )

    pairs = left.join(right, ["dims", "row", "column"])
    winners = pairs.mapInArrow(tiles, "query_id long, scores array<double>, vec_ids array<long>")
    return winners.groupBy("query_id").applyInArrow(merge, "query_id long, rank int, vec_id long, score double")


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest vectors of each vector whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_vectors(vectors.filter(F.col("vec_id") % 100 == 0), vectors)
