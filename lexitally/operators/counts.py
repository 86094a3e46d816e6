"""Counting operators over word rows.

Counts are grouped aggregates: Spark computes a partial count inside each map task and
shuffles only one row per (group, word) per task, so a hot word or a huge document never
puts its raw occurrences into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_terms_by(words: DataFrame, by: Sequence[str], word: str = "word") -> DataFrame:
    """Occurrences per (group, word): by..., word, cnt."""
    return words.groupBy(*by, word).agg(F.count(F.lit(1)).alias("cnt"))


def count_terms(words: DataFrame, word: str = "word") -> DataFrame:
    """Occurrences per word over all rows: word, cnt."""
    return count_terms_by(words, [], word)


def count_kept_tokens(words: DataFrame) -> DataFrame:
    """Exactly one row: input_words = number of word rows (0 when there are none)."""
    return words.agg(F.count(F.lit(1)).alias("input_words"))


def sum_counts(counts: DataFrame, by: Sequence[str], cnt: str = "cnt") -> DataFrame:
    """Re-aggregate a count table to coarser groups."""
    return counts.groupBy(*by).agg(F.sum(cnt).cast("long").alias(cnt))


def document_frequency(doc_counts: DataFrame, doc: str = "path", word: str = "word") -> DataFrame:
    """Per word: docs (documents holding it) and cnt (total occurrences).

    Input has one row per (document, word), so counting rows per word counts documents.
    """
    return doc_counts.groupBy(word).agg(
        F.count(F.lit(1)).alias("docs"), F.sum("cnt").cast("long").alias("cnt")
    )
