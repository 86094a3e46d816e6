"""Sorting, top-k and per-group ranking of count tables.

Ranks start at 1 and are consecutive; tied words get different ranks, ordered by the word
itself (ascending by code point, which is Spark's binary string order), and the cut at k
can fall inside a tie.

* The corpus top-k is a ``limit`` over an ordering, planned as TakeOrderedAndProject:
  every task keeps its own k best rows and only those reach the final task. The rank is
  numbered afterwards over those k rows.
* Per-group top-k is ``row_number`` over a window partitioned by the group with a filter
  on the rank; Spark plans a group limit that drops rows beyond k inside each task before
  the shuffle, so a large group sends at most k rows per task.
* A ranking of all words is sorted in ranges, one a task. Each range's ranks start behind the
  words of the ranges before it, so no task sees the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.functions.text import report_line
from lexitally.operators.running import running_sums


def frequency_order(cnt: str = "cnt", word: str = "word") -> list[Column]:
    return [F.col(cnt).desc(), F.col(word).asc()]


def sort_by_frequency(counts: DataFrame, cnt: str = "cnt", word: str = "word") -> DataFrame:
    """All rows, ordered by count descending then word ascending (a range-partitioned sort)."""
    return counts.orderBy(*frequency_order(cnt, word))


def top_terms(counts: DataFrame, k: int = 100, cnt: str = "cnt", word: str = "word") -> DataFrame:
    """The k most frequent words: rank, word, cnt (plus any other columns)."""
    order = frequency_order(cnt, word)
    best = counts.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("long")
    return best.select(rank.alias("rank"), *best.columns)


def top_terms_by(
    counts: DataFrame, by: Sequence[str], k: int = 100, cnt: str = "cnt", word: str = "word",
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """The k first words of each group: by..., rank, word, cnt (plus other columns)."""
    order = list(order) if order is not None else frequency_order(cnt, word)
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("long")
    ranked = counts.withColumn("rank", rank).filter(F.col("rank") <= k)
    rest = [c for c in counts.columns if c not in by]
    return ranked.select(*by, "rank", *rest)


def format_ranking(ranked: DataFrame, rank: str = "rank", word: str = "word", cnt: str = "cnt") -> DataFrame:
    """Add the report line '<rank>: <word>, <count>'."""
    return ranked.withColumn("line", report_line(rank, word, cnt))


def rank_all(counts: DataFrame, stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """All rows (word, cnt, docs) with their rank, the running total of cnt and its share of the whole.

    `stored` computes a table once and returns it: the ranges must stay as they were dealt.
    """
    order = frequency_order()
    ranges = stored(counts.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    total = ranges.agg(F.sum("cnt")).first()[0]
    ranked = running_sums(ranges, [], order, F.col("range"), rank=F.lit(1), running=F.col("cnt"))
    return ranked.select("rank", "word", "cnt", "docs", "running", (F.col("running") / F.lit(total)).alias("share"))
