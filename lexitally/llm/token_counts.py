"""Token counts of documents, without producing the tokens' ids.

A byte-level tokenizer first cuts a text into pre-tokens and then each pre-token into
pieces, on its own. Texts repeat their pre-tokens, so each task counts the pieces of a
distinct pre-token once, looks the counts up for the pre-tokens of every document, and
adds them. Nothing is shuffled, and a document of any length needs only its own words.

The cut used here falls before each single space between two visible characters. There
every byte-level pre-tokenizer cuts too, whatever it does with the characters between.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexitally.llm.batches import documents_of

#: Distinct pre-tokens remembered in a task; beyond it the table starts anew.
REMEMBERED = 1_000_000

_ADJACENT_SPACE = re.compile(r"\s\s|\A\s|\s\Z")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


class PieceCounts(dict):
    """Pieces by pre-token: the text after a space, or after nothing if it starts a line."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.closing = {mark: self.pieces(mark) for mark in ",."}

    def pieces(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def __missing__(self, word: str) -> int:
        if word[-1:] in self.closing and word[-2:-1].isalpha():
            n = self[word[:-1]] + self.closing[word[-1]]
        else:
            n = self.pieces(word if word.startswith("\n") else f" {word}")
        self[word] = n
        return n

    def count(self, text: str) -> int:
        """Pieces of a whole text."""
        if not text:
            return 0
        if _ADJACENT_SPACE.search(text):
            first, *words = _SINGLE_SPACE.split(text)
            return self.pieces(first) + sum(
                self.pieces(f" {w}") if w[0] == "\n" else self[w] for w in words
            )
        first, *words = text.replace("\n", " \n").split(" ")
        return self.pieces(first) + sum(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def _counts(tokenizer_file: str) -> PieceCounts:
    return PieceCounts(Tokenizer.from_file(tokenizer_file))


def count_tokens(documents: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes, n_tokens, over_limit of each row of documents(doc_id, text).

    The tokenizer adds no token of its own; a special token's string inside a text counts as
    that token, which is the library's default. A null text counts as empty: 0 bytes, 0
    tokens. Repeated rows are counted each; other columns are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _counts(tokenizer_file)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            tokens = []
            for text in texts:
                tokens.append(counts.count(text or ""))
                if len(counts) > REMEMBERED:
                    counts.clear()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    rows = documents.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "text",
    )
    counted = rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level token counts of all documents, and which exceed a context of 1,024."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(documents_of(spark, tables_dir), os.path.join(folder, "byte_bpe_50k.json"))
