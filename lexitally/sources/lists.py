"""Loading and validating the lists that steer cleaning: stop words, skip patterns, variants.

A list is stored as a table of its file's lines (``list_name, line_no, entry``). Loading
a list validates it in one aggregate job and fails loudly, instead of silently running
with an empty or broken list.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitally.functions.text import is_blank, lower_text


class ListError(ValueError):
    """A list is missing, empty or holds an entry that cannot be used."""


@dataclass
class StopList:
    """Validated stop words: `terms` is a one-column DataFrame (term), `size` its row count."""

    name: str
    terms: DataFrame
    size: int


@dataclass
class PatternList:
    """Validated skip patterns in the order they are applied."""

    name: str
    patterns: list[str]


def stop_list_entries(stop_lists: DataFrame, list_name: str) -> DataFrame:
    """Distinct non-blank entries of one list with their first line and line count.

    Entries are compared exactly: no trimming, no case folding. `suspect` marks entries
    that can never equal a lower-cased token: an upper-case letter, a '"', or white space
    at either end.
    """
    rows = stop_lists.filter((F.col("list_name") == list_name) & F.col("entry").isNotNull())
    rows = rows.filter(~is_blank("entry"))
    return rows.groupBy(F.col("entry").alias("term")).agg(
        F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("occurrences")
    ).withColumn(
        "suspect",
        F.col("term").rlike("\\p{Lu}") | F.col("term").contains('"') | F.col("term").rlike("\\A\\s|\\s\\z"),
    )


def load_stop_list(stop_lists: DataFrame, list_name: str = "default") -> StopList:
    """Validate one stop list and return its terms; fails if missing or without entries."""
    size = stop_list_entries(stop_lists, list_name).count()
    if size == 0:
        present = stop_lists.filter(F.col("list_name") == list_name).limit(1).count()
        raise ListError(
            f"stop list {list_name!r} " + ("has no usable entry" if present else "does not exist")
        )
    terms = stop_list_entries(stop_lists, list_name).select("term")
    return StopList(list_name, terms, size)


def pattern_entries(skip_patterns: DataFrame, list_name: str) -> DataFrame:
    """Distinct non-blank patterns of one list with first line, order and validity."""
    rows = skip_patterns.filter((F.col("list_name") == list_name) & F.col("pattern").isNotNull())
    rows = rows.filter(~is_blank("pattern"))
    firsts = rows.groupBy("pattern").agg(F.min("line_no").alias("first_line"))
    # A list is a small file; ordering its entries is one small task.
    seq = F.row_number().over(Window.orderBy("first_line", "pattern")).cast("long")
    compiles = F.expr("try_reflect('java.util.regex.Pattern', 'compile', pattern)").isNotNull()
    return firsts.select("pattern", "first_line", seq.alias("seq"), compiles.alias("compiles"))


def load_skip_patterns(skip_patterns: DataFrame, list_name: str = "default") -> PatternList:
    """Validate one pattern list and return its patterns in application order.

    Fails if the list is missing or empty, or naming the first pattern (in list order)
    that is not a valid regular expression.
    """
    rows = pattern_entries(skip_patterns, list_name).orderBy("seq").collect()
    if not rows:
        present = skip_patterns.filter(F.col("list_name") == list_name).limit(1).count()
        raise ListError(
            f"pattern list {list_name!r} " + ("has no usable pattern" if present else "does not exist")
        )
    for r in rows:
        if not r["compiles"]:
            raise ListError(
                f"pattern list {list_name!r}: pattern {r['pattern']!r} on line {r['first_line']} does not compile"
            )
    return PatternList(list_name, [r["pattern"] for r in rows])


def skip_pattern_table(skip_patterns: DataFrame, list_name: str = "default") -> DataFrame:
    """The validated pattern table: pattern, first_line, seq (fails like load_skip_patterns)."""
    load_skip_patterns(skip_patterns, list_name)
    return pattern_entries(skip_patterns, list_name).drop("compiles")


def _clean_word(c: str):
    # Trim Unicode white space at both ends, then lower-case.
    return lower_text(F.regexp_replace(F.col(c), "(?U)\\A\\s+|\\s+\\z", ""))


def variant_pairs(word_variants: DataFrame) -> DataFrame:
    """Cleaned (variant, canonical) pairs: trimmed, lower-cased, no empty side, no self pair."""
    pairs = word_variants.select(_clean_word("variant").alias("variant"), _clean_word("canonical").alias("canonical"))
    return pairs.filter(
        F.col("variant").isNotNull()
        & F.col("canonical").isNotNull()
        & (F.col("variant") != "")
        & (F.col("canonical") != "")
        & (F.col("variant") != F.col("canonical"))
    ).distinct()


def variant_map(word_variants: DataFrame) -> DataFrame:
    """One canonical per variant: the smallest by code point when a variant has several."""
    return variant_pairs(word_variants).groupBy("variant").agg(F.min("canonical").alias("canonical"))
