"""Taking spans out of documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Each row of documents(doc_id, text_key, ...) with `spans`, its (start, end) pairs or null."""
    grouped = spans.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    same = (F.col("doc_id") == F.col("_id")) & (F.col("text_key") == F.col("_key"))
    return documents.join(grouped, same, "left").drop("_id", "_key")


def covered(length: int, spans: list[dict] | None) -> np.ndarray:
    """Which of `length` positions lie in a span."""
    change = np.zeros(length + 1, np.int32)
    if spans:
        np.add.at(change, [s["start"] for s in spans], 1)
        np.add.at(change, [s["end"] for s in spans], -1)
    return np.cumsum(change[:-1], dtype=np.int32) > 0
