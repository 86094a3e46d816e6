"""Token operators: lower-case, strip patterns, split, and the three keep rules.

Each operator takes and returns a DataFrame and carries other columns through, so they
compose with ``DataFrame.transform``. All of them are narrow (no shuffle) except the stop
word removal, which is a broadcast anti-join for a list of checked size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import code_points, is_integer, long_tokens, lower_text, replace_patterns, token_array
from lexitally.session import broadcast_if_small
from lexitally.sources.lists import StopList

MIN_LENGTH = 3


def lowercase_text(df: DataFrame, text: str = "text") -> DataFrame:
    return df.withColumn(text, lower_text(text))


def strip_patterns(df: DataFrame, patterns: Sequence[str], text: str = "text") -> DataFrame:
    """Replace each match of each pattern, in order, by one space."""
    return df.withColumn(text, replace_patterns(text, patterns))


def split_tokens(
    df: DataFrame, text: str = "text", token: str = "token", pos: str | None = "pos"
) -> DataFrame:
    """One row per token of `text`, split on runs of the five ASCII delimiters.

    `pos` numbers the tokens of a text from 1; pass ``pos=None`` when positions are not
    needed. Null, empty or blank texts give no rows. The text column is dropped.
    """
    rest = [c for c in df.columns if c != text]
    if pos is None:
        out = df.select(*rest, F.explode(token_array(text)).alias(token))
    else:
        out = df.select(*rest, F.posexplode(token_array(text)).alias(pos, token))
        out = out.withColumn(pos, (F.col(pos) + 1).cast("long"))
    return out.filter(F.col(token) != "")


def filter_short_tokens(df: DataFrame, min_length: int = MIN_LENGTH, token: str = "token") -> DataFrame:
    """Keep tokens of at least `min_length` code points."""
    return df.filter(code_points(token) >= min_length)


def drop_integer_tokens(df: DataFrame, token: str = "token") -> DataFrame:
    """Drop tokens that are wholly an optional sign and ASCII digits."""
    return df.filter(~is_integer(token))


def remove_stop_words(df: DataFrame, stop: StopList | DataFrame, token: str = "token") -> DataFrame:
    """Drop tokens equal (exactly) to a stop term; null terms never remove anything.

    The term table is broadcast when its counted size allows, so the anti-join runs
    inside the map stage; a larger table falls back to a shuffled anti-join.
    """
    if isinstance(stop, StopList):
        terms, size = stop.terms, stop.size
    else:
        terms, size = stop, None
    terms = terms.select(F.col(terms.columns[0]).alias("__term")).filter(F.col("__term").isNotNull())
    terms = broadcast_if_small(terms, rows=size)
    return df.join(terms, F.col(token) == F.col("__term"), "left_anti")


def keep_words(
    tokens: DataFrame,
    stop: StopList | DataFrame | None,
    min_length: int = MIN_LENGTH,
    token: str = "token",
) -> DataFrame:
    """Apply the length, integer and stop-word rules in that order."""
    out = drop_integer_tokens(filter_short_tokens(tokens, min_length, token), token)
    return out if stop is None else remove_stop_words(out, stop, token)


def words(
    lines: DataFrame,
    patterns: Sequence[str] | None,
    stop: StopList | DataFrame | None,
    min_length: int = MIN_LENGTH,
    with_pos: bool = True,
) -> DataFrame:
    """The full cleaning chain: lower-case, strip patterns, split, keep rules.

    Input has a `text` column; output replaces it by `word` (and `pos` unless
    ``with_pos=False``), carrying the other columns through.
    """
    lowered = lines.withColumn("text", lower_text("text"))
    if with_pos:
        tokens = split_tokens(strip_patterns(lowered, patterns or ()), "text", "word", "pos")
        return keep_words(tokens, stop, min_length, "word")
    rest = [c for c in lines.columns if c != "text"]
    tokens = lowered.select(*rest, F.explode(long_tokens("text", patterns or (), min_length)).alias("word"))
    tokens = drop_integer_tokens(tokens, "word")
    return tokens if stop is None else remove_stop_words(tokens, stop, "word")
