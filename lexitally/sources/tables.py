"""Access to the landing tables of a corpus folder.

A corpus is described by Parquet tables in one folder:

* ``corpus_files``  one row per landing of a file in the corpus folder (add, replace, delete)
* ``corpus_lines``  one row per delivered line; a line may be delivered more than once
* ``stop_lists``    stop-word list files, one row per line of each list
* ``skip_patterns`` punctuation pattern list files, one row per line of each list
* ``word_variants`` variant word forms and the canonical word they count as
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("corpus_files", "corpus_lines", "stop_lists", "skip_patterns", "word_variants")


class CorpusTables:
    """Lazily opened landing tables of one corpus; nothing is read until an action runs."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.tables_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def files(self) -> DataFrame:
        return self.table("corpus_files")

    @property
    def lines(self) -> DataFrame:
        return self.table("corpus_lines")

    @property
    def stop_lists(self) -> DataFrame:
        return self.table("stop_lists")

    @property
    def skip_patterns(self) -> DataFrame:
        return self.table("skip_patterns")

    @property
    def word_variants(self) -> DataFrame:
        return self.table("word_variants")
