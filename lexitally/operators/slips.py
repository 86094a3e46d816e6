"""Pairs of words that one slip of the pen turns into each other.

A slip inserts, deletes or replaces one code point, or swaps two neighbours. Two such words
share a key: one of them, or what is left of both without one code point. So words meet by an
equality join, not each with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(word: str) -> Column:
    """The word, and the word without each of its code points."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(F.substr(word, F.lit(1), i - 1), F.substr(word, i + 1)))
    return F.array_distinct(F.concat(F.array(word), shorter))


def _swapped(a: str, b: str) -> Column:
    """Whether two neighbouring code points of `a`, swapped, give `b`."""

    def swap(i: Column) -> Column:
        return F.concat(F.substr(a, F.lit(1), i - 1), F.substr(a, i + 1, F.lit(1)), F.substr(a, i, F.lit(1)), F.substr(a, i + 2))

    return (F.length(a) == F.length(b)) & F.exists(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(a) - 1)), lambda i: swap(i) == F.col(b))


def one_slip_apart(words: DataFrame, others: DataFrame) -> DataFrame:
    """Rows of words(word, ...) and others(other, ...) whose words are one slip apart; words must not repeat."""
    met = words.withColumn("key", F.explode(_keys("word"))).join(others.withColumn("key", F.explode(_keys("other"))), "key")
    found = met.drop("key").filter((F.col("word") != F.col("other")) & ((F.levenshtein("word", "other") == 1) | _swapped("word", "other")))
    return found.dropDuplicates(["word", "other"])
