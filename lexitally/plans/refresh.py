"""An incrementally maintained per-document count table.

The table holds ``path, word, cnt, file_id`` for the folder as of some time. Each version
also keeps the files it reflects, with the number of lines delivered for each. A refresh
recounts only the paths whose current landing or number of lines changed since: a new or
replaced path gets the counts of its new landing, a file that received lines is counted
again, a deleted (or now hidden) path loses its rows, every other path keeps its rows.

Storage: the table is split into buckets by a hash of the path. A refresh writes the buckets
of the changed paths anew, under ``data/<commit>/bucket=<b>``, and then points the small file
``_current`` at the folder of each bucket. Readers follow the pointer, so a refresh that fails
half way leaves the previous version current; a refresh without changes writes nothing.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.operators.counts import count_terms_by
from lexitally.operators.tokens import words
from lexitally.plans.cleaning import CURRENT_DOCUMENTS_SQL, WORDS_CTE_SQL
from lexitally.plans.corpus import Corpus
from lexitally.session import broadcast_if_small, fresh_dir, hadoop_path, read_small_file, write_small_file

T0 = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)

REFRESH_DOCUMENT_COUNTS_SQL = (
    "WITH" + CURRENT_DOCUMENTS_SQL + "," + WORDS_CTE_SQL
    + "SELECT path, word, count(*)::BIGINT AS cnt, file_id FROM words GROUP BY path, word, file_id"
)


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("path"), F.lit(buckets))


#: Parts of a new table that are rewritten one by one.
BUCKETS = 64
COUNTS = "path string, word string, cnt long, file_id long"


class DocumentCountsTable:
    """`buckets` counts for a new table; an existing one keeps its own number."""

    def __init__(self, spark: SparkSession, tables_dir: str, path: str, buckets: int = BUCKETS):
        self.spark = spark
        self.tables_dir = tables_dir
        self.path = path.rstrip("/")
        self.buckets = buckets

    def _pointer(self) -> dict | None:
        """The commit of the file table and of each bucket that holds rows, and the number of buckets."""
        raw = read_small_file(self.spark, f"{self.path}/_current")
        return json.loads(raw) if raw else None

    def read(self) -> DataFrame:
        ptr = self._pointer()
        if ptr is None:
            raise FileNotFoundError(f"no count table at {self.path}")
        return self._read(ptr["commits"])

    def _read(self, commits: dict[str, str]) -> DataFrame:
        if not commits:
            return self.spark.createDataFrame([], COUNTS)
        folders = [f"{self.path}/data/{commit}/bucket={bucket}" for bucket, commit in sorted(commits.items())]
        return self.spark.read.schema(COUNTS).parquet(*folders)

    def _commit(self, counts: DataFrame, files: DataFrame, kept: dict[str, str], buckets: int) -> None:
        """Store rows under a name of their own, so what a failed run left is never in the way."""
        commit = uuid.uuid4().hex
        data = f"{self.path}/data/{commit}"
        # Several tasks share a bucket, as one document may hold much of it.
        dealt = counts.withColumn("bucket", _bucket(buckets)).repartition("bucket", F.pmod(F.xxhash64("word"), F.lit(4)))
        dealt.write.partitionBy("bucket").parquet(data)
        files.write.parquet(f"{self.path}/files/{commit}")
        fs, root = hadoop_path(self.spark, data)
        written = [name.removeprefix("bucket=") for s in fs.listStatus(root) if (name := s.getPath().getName()).startswith("bucket=")]
        pointer = {"files": commit, "buckets": buckets, "commits": kept | dict.fromkeys(written, commit)}
        write_small_file(self.spark, f"{self.path}/_current", json.dumps(pointer))

    @staticmethod
    def _files(corpus: Corpus) -> DataFrame:
        """Current files with the number of lines delivered for each: path, file_id, lines."""
        delivered = corpus.folder.all_lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
        current = corpus.folder.files.select("path", "file_id").join(delivered, "file_id", "left")
        return corpus.stored(current.select("path", "file_id", F.coalesce("lines", F.lit(0)).alias("lines")))

    def _counts(self, corpus: Corpus, file_ids: DataFrame | None = None) -> DataFrame:
        """Counts of current documents (optionally only the given landings): path, word, cnt, file_id."""
        lines = corpus.folder.lines()
        if file_ids is not None:
            lines = lines.join(file_ids, "file_id", "left_semi")
        per_file = count_terms_by(words(lines, corpus.patterns, corpus.stop, corpus.min_length, False), ["file_id"])
        return corpus.folder.attach(per_file, "path").select("path", "word", "cnt", "file_id")

    def build(self, as_of) -> DataFrame:
        """Count the whole folder as of `as_of` into a new table."""
        if self._pointer() is not None:
            raise FileExistsError(f"a count table already exists at {self.path}")
        corpus = Corpus(self.spark, self.tables_dir, as_of=as_of)
        self._commit(self._counts(corpus), self._files(corpus), {}, self.buckets)
        return self.read()

    def refresh(self, to=None) -> DataFrame:
        """Bring the table to the folder as of `to` (None: all landings), recounting changed paths only."""
        ptr = self._pointer()
        if ptr is None:
            raise FileNotFoundError(f"no count table at {self.path}; build it first")
        corpus = Corpus(self.spark, self.tables_dir, as_of=to)
        files = self._files(corpus)
        known = self.spark.read.parquet(f"{self.path}/files/{ptr['files']}")
        before = known.select("path", F.struct("file_id", "lines").alias("before"))
        after = files.select("path", F.struct("file_id", "lines").alias("after"))
        changed = before.join(after, "path", "full").filter(
            ~F.col("before").eqNullSafe(F.col("after"))
        )
        changed = corpus.stored(changed)
        n_changed = changed.count()
        if not n_changed:
            return self.read()
        new_ids = changed.filter(F.col("after").isNotNull()).select(F.col("after.file_id").alias("file_id"))
        fresh = self._counts(corpus, broadcast_if_small(new_ids, rows=n_changed))
        touched = {str(r[0]) for r in changed.select(_bucket(ptr["buckets"])).distinct().collect()}
        before = self._read({b: c for b, c in ptr["commits"].items() if b in touched})
        kept = before.join(broadcast_if_small(changed.select("path"), rows=n_changed), "path", "left_anti")
        others = {b: c for b, c in ptr["commits"].items() if b not in touched}
        self._commit(kept.unionByName(fresh), files, others, ptr["buckets"])
        return self.read()


def refresh_document_counts(spark: SparkSession, tables_dir: str, t0=T0, t1=None) -> DataFrame:
    """Build the count table as of `t0`, then refresh it with the landings up to `t1`."""
    table = DocumentCountsTable(spark, tables_dir, fresh_dir(spark, "document-counts"))
    table.build(t0)
    return table.refresh(t1)
