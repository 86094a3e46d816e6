"""Helpers for functions that run over Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def documents_of(spark, tables_dir: str) -> DataFrame:
    """The `documents` table of a folder."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


#: Stands for a null doc_id while a document is worked on.
NO_ID = -(1 << 63)


def known_id() -> Column:
    """doc_id with a value in place of null."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))


def id_and_key() -> tuple[Column, Column]:
    """doc_id (never null) and text_key, which together identify a document."""
    return known_id().alias("doc_id"), F.xxhash64(F.coalesce(F.col("text"), F.lit(""))).alias("text_key")


def identified(documents: DataFrame, *more: Column) -> DataFrame:
    """doc_id, text_key, text: a document is its id and its text.

    Rows that repeat both are deliveries of one document; rows that share only the id are
    documents of their own. A null text counts as empty, a null id comes before all others.
    """
    return documents.select(*id_and_key(), F.coalesce(F.col("text"), F.lit("")).alias("text"), *more)


def original_id() -> Column:
    """The doc_id as the input had it."""
    return F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id")


def widened(rows: DataFrame, **types: str) -> StructType:
    """The schema of `rows` with more columns behind."""
    schema = StructType(list(rows.schema.fields))
    for name, kind in types.items():
        schema.add(name, kind)
    return schema


def key_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that hold whole groups of equal keys, from batches sorted by `key`.

    Only the last, perhaps unfinished, group of a batch waits for the next batch.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if waiting and waiting[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(waiting)
            waiting = []
        start = int(np.searchsorted(keys, keys[-1], side="left"))
        if start:
            yield pa.Table.from_batches([*waiting, batch.slice(0, start)])
            waiting = []
        waiting.append(batch.slice(start))
    if waiting:
        yield pa.Table.from_batches(waiting)


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """64-bit hash of two hashes, in order, element by element."""
    h = (a * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(29)))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.view(np.int8), [0]))))
    return edges[::2], edges[1::2]
