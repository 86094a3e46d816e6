"""A corpus folder plus its cleaning rules: the common start of every word job.

``Corpus`` resolves the folder at a point in time, validates the stop list and pattern
list once, and exposes the word rows and count tables that the jobs build on. Nothing is
cached in memory: each job is one lazy plan, and tables that several outputs reuse are
written to storage by the jobs that need them (see ``plans.report``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.operators.counts import count_terms, count_terms_by
from lexitally.operators.tokens import MIN_LENGTH, words
from lexitally.sources.folder import CorpusFolder
from lexitally.session import ensure_checkpoint_dir, memoized
from lexitally.sources.lists import StopList, load_skip_patterns, load_stop_list, stop_list_entries
from lexitally.sources.tables import CorpusTables

DEFAULT_LIST = "default"


class Corpus:
    """The current folder of a corpus and the rules that turn its lines into words.

    `stop_list` and `patterns` name lists in the stop_lists and skip_patterns tables;
    None switches that step off. `as_of` fixes the folder at a time (UTC); None means all
    landings so far.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        as_of=None,
        stop_list: str | None = DEFAULT_LIST,
        patterns: str | None = DEFAULT_LIST,
        min_length: int = MIN_LENGTH,
    ):
        self.spark = spark
        self.tables = CorpusTables(spark, tables_dir)
        self.folder = CorpusFolder(self.tables.files, self.tables.lines, as_of)
        self.folder.count_files = lambda: memoized(
            spark, [self.tables.path("corpus_files")], ("current_files", str(self.folder.as_of)),
            lambda: self.folder.files.count(),
        )
        self.stop_list_name = stop_list
        self.pattern_list_name = patterns
        self.min_length = min_length

    def at(self, as_of) -> Corpus:
        """The same corpus and rules, with the folder as it stood at `as_of`."""
        other = Corpus(
            self.spark, self.tables.tables_dir, as_of, self.stop_list_name, self.pattern_list_name, self.min_length
        )
        other.__dict__.update({k: v for k, v in self.__dict__.items() if k in ("stop", "patterns")})
        return other

    @cached_property
    def stop(self) -> StopList | None:
        if self.stop_list_name is None:
            return None
        name = self.stop_list_name
        size = memoized(
            self.spark, [self.tables.path("stop_lists")], ("stop_list", name),
            lambda: load_stop_list(self.tables.stop_lists, name).size,
        )
        return StopList(name, stop_list_entries(self.tables.stop_lists, name).select("term"), size)

    @cached_property
    def patterns(self) -> list[str] | None:
        if self.pattern_list_name is None:
            return None
        name = self.pattern_list_name
        return memoized(
            self.spark, [self.tables.path("skip_patterns")], ("patterns", name),
            lambda: load_skip_patterns(self.tables.skip_patterns, name).patterns,
        )

    def words(self, with_pos: bool = False, columns: Sequence[str] = (), stop: StopList | DataFrame | None | str = "rules") -> DataFrame:
        """Kept words of current lines, keyed by file: file_id, line_no, [pos], word, columns..."""
        stop_list = self.stop if stop == "rules" else stop
        lines = self.folder.lines(("text", *columns))
        return words(lines, self.patterns, stop_list, self.min_length, with_pos)

    def document_words(self, with_pos: bool = True) -> DataFrame:
        """Kept words with their document: path, line_no, [pos], word."""
        w = self.folder.attach(self.words(with_pos=with_pos), "path")
        return w.select("path", "line_no", *(["pos"] if with_pos else []), "word")

    def counts_by_file(self) -> DataFrame:
        """file_id, word, cnt over current documents."""
        return count_terms_by(self.words(), ["file_id"])

    def stored(self, df: DataFrame) -> DataFrame:
        """Compute `df` once into the shared checkpoint folder, for plans that read it repeatedly.

        A reliable checkpoint survives the loss of the executors that computed it and cuts
        the lineage, so later stages neither recompute the tokenization nor depend on it.
        """
        ensure_checkpoint_dir(self.spark)
        return df.checkpoint(eager=True)

    def counts_by_doc(self) -> DataFrame:
        """path, word, cnt over current documents (counted by file, then named)."""
        return self.folder.attach(self.counts_by_file(), "path").select("path", "word", "cnt")

    def counts(self) -> DataFrame:
        """word, cnt over the whole current corpus."""
        return count_terms(self.words())
