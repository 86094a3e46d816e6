"""Words that one part of a corpus uses clearly more than another part.

The evidence is a log-likelihood ratio: twice the logarithm of how much likelier the counts
are if both parts have their own rate than if they share one. It grows with the counts, so a
word met once is never reported, however rare it is elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Chance alone passes this evidence once in 10,000 words.
EVIDENCE = 15.13


def evidence(a: Column, b: Column, m: Column, n: Column) -> Column:
    """Log-likelihood ratio of a word met `a` times among `m` and `b` times among `n` words; a, m and n above 0."""
    part = lambda met, words: met * F.log(met * (m + n) / (words * (a + b)))
    return 2 * (part(a, m) + F.when(b > 0, part(b, n)).otherwise(0.0))


def overused(counts: DataFrame, least: float = EVIDENCE) -> DataFrame:
    """The rows of counts(a, b, m, n, ...) whose word is more frequent in the first part, with g2, its evidence."""
    a, b, m, n = (F.col(c).cast("double") for c in "abmn")
    both = counts.filter((m > 0) & (n > 0) & (a > 0)).withColumn("g2", evidence(a, b, m, n))
    return both.filter((a / m > b / n) & (F.col("g2") >= least))
