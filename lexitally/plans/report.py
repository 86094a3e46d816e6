"""The frequency report job: corpus top-k and one top-k report per document.

The job tokenizes the current folder once and stores the complete per-document count
table. Both rankings are computed from that stored table: the per-document ranking
directly, the corpus ranking by summing it by word. Summing already-truncated per-document
reports would be wrong, since a word can lead the corpus without leading any document.

Output layout under the output folder:

* ``counts/``            complete per-document counts (path, word, cnt), Parquet
* ``ranked/scope=<s>/``  both rankings as a table (label, rank, word, cnt, line), Parquet
* ``corpus/``            the corpus report, one text file in rank order
* ``by_doc/label=<l>/``  one text file per document label, in rank order
* ``skipped/``           documents left out because their label collides, Parquet
* ``_stages/<stage>/``   a marker per finished stage with the fingerprint of its inputs

The rankings are computed once, into ``ranked/``; the text reports and the rows the job
returns are read from that table. The markers make a rerun after a failure resume from the last finished stage: a stage
whose marker matches the current inputs is reused; any other stage is rewritten whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.text import report_label, report_line
from lexitally.operators.counts import sum_counts
from lexitally.operators.ranking import top_terms, top_terms_by
from lexitally.plans.cleaning import CURRENT_DOCUMENTS_SQL, WORDS_CTE_SQL
from lexitally.plans.corpus import Corpus
from lexitally.session import (
    broadcast_if_small,
    fresh_dir,
    listing_fingerprint,
    path_exists,
    read_small_file,
    stored_table,
    write_small_file,
)
from lexitally.sinks.text import write_counts, write_report, write_reports_by
from lexitally.sources.textfiles import land_text_folder

K = 100
STAGES = ("counts", "ranked", "corpus", "by_doc", "skipped")
REPORT_COLUMNS = ("scope", "label", "rank", "word", "cnt", "line")


# --- reference SQL (DuckDB) -----------------------------------------------------------

# Report label: drop the last extension (a final '.' and what follows, when the '.' is not
# the first character), then every hyphen.
_LABELS_CTE_SQL = r"""
labels AS (
  SELECT path, file_id, file_name,
         replace(regexp_replace(file_name, '^(.+)\.[^.]*$', '\1'), '-', '') AS label
  FROM current_files),
shared AS (SELECT label, count(*) AS n FROM labels GROUP BY label HAVING count(*) > 1)
"""


def report_sql(words_cte: str) -> str:
    return (
        "WITH" + CURRENT_DOCUMENTS_SQL + "," + words_cte + "," + _LABELS_CTE_SQL
        + """
SELECT 'corpus' AS scope, NULL::VARCHAR AS label, rank, word, cnt,
       rank::VARCHAR || ': ' || word || ', ' || cnt::VARCHAR AS line
FROM (SELECT row_number() OVER (ORDER BY count(*) DESC, word)::BIGINT AS rank, word, count(*)::BIGINT AS cnt
      FROM words GROUP BY word QUALIFY rank <= 100)
UNION ALL
SELECT 'document', l.label, rank, word, cnt, rank::VARCHAR || ': ' || word || ', ' || cnt::VARCHAR
FROM (SELECT path, row_number() OVER (PARTITION BY path ORDER BY count(*) DESC, word)::BIGINT AS rank,
             word, count(*)::BIGINT AS cnt
      FROM words GROUP BY path, word QUALIFY rank <= 100) r
JOIN labels l USING (path)
WHERE l.label NOT IN (SELECT label FROM shared)
"""
    )


# Plain words: lower-case, split, length and integer rules only.
_PLAIN_WORDS_CTE_SQL = r"""
plain_arrays AS (
  SELECT path, line_no,
         regexp_split_to_array(trim(lower(text), ' ' || chr(9) || chr(10) || chr(13) || chr(12)),
                               '[ \t\n\r\f]+') AS arr
  FROM docs WHERE text IS NOT NULL),
words AS (
  SELECT * FROM (SELECT path, line_no, unnest(arr) AS word FROM plain_arrays)
  WHERE length(word) >= 3 AND NOT regexp_full_match(word, '[-+]?[0-9]*'))
"""

FREQUENCY_REPORT_SQL = report_sql(WORDS_CTE_SQL)
FREQUENCY_REPORT_PLAIN_SQL = report_sql(_PLAIN_WORDS_CTE_SQL)
CORPUS_REPORT_SQL = "SELECT rank, word, cnt, line FROM (" + FREQUENCY_REPORT_SQL + ") WHERE scope = 'corpus'"
DOCUMENT_REPORTS_SQL = "SELECT label, rank, word, cnt, line FROM (" + FREQUENCY_REPORT_SQL + ") WHERE scope = 'document'"
MATERIALIZE_COUNTS_SQL = (
    "WITH" + CURRENT_DOCUMENTS_SQL + "," + WORDS_CTE_SQL
    + "SELECT path, word, count(*)::BIGINT AS cnt FROM words GROUP BY path, word"
)
LABEL_DOCUMENTS_SQL = "WITH" + CURRENT_DOCUMENTS_SQL + "," + _LABELS_CTE_SQL + "SELECT path, file_name, label FROM labels"
LABEL_COLLISIONS_SQL = (
    "WITH" + CURRENT_DOCUMENTS_SQL + "," + _LABELS_CTE_SQL
    + "SELECT l.label, l.path, l.file_id, s.n::BIGINT AS n FROM labels l JOIN shared s USING (label)"
)


class UsageError(ValueError):
    """Wrong arguments for the report job."""


# --- labels --------------------------------------------------------------------------


def document_labels(corpus: Corpus) -> DataFrame:
    """Current documents with their report label: path, file_id, file_name, label."""
    files = corpus.folder.files
    return files.select("path", "file_id", "file_name", report_label("file_name").alias("label"))


def collisions(labels: DataFrame) -> DataFrame:
    """Documents whose label is shared by another current document: label, path, file_id, n.

    Label counts are a grouped aggregate joined back; a label shared by very many files
    (say every folder's 'notes.txt') is counted with partial aggregation, not in one task.
    """
    shared = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return labels.join(shared, "label").select("label", "path", "file_id", "n")


def label_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current document's report label: path, file_name, label."""
    return document_labels(Corpus(spark, tables_dir)).select("path", "file_name", "label")


def label_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current documents whose report labels collide."""
    return collisions(document_labels(Corpus(spark, tables_dir)))


# --- rankings from a stored count table ---------------------------------------------


def corpus_ranking(doc_counts: DataFrame, k: int = K) -> DataFrame:
    """rank, word, cnt, line of the corpus top k, from per-document counts."""
    ranked = top_terms(sum_counts(doc_counts, ["word"]), k)
    return ranked.select("rank", "word", "cnt", report_line("rank", "word", "cnt").alias("line"))


def document_ranking(doc_counts: DataFrame, labels: DataFrame, k: int = K, more: Sequence[str] = ()) -> DataFrame:
    """label, rank, word, cnt, `more`, line per document whose label no other document shares.

    Paths begin alike, so sorting by them alone compares whole strings; a hash in front tells
    most documents apart at once.
    """
    shared = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    unique = labels.join(shared.select("label"), "label", "left_anti").select("path", "label")
    key, hashed = ["path_hash", "path"], {"path_hash": F.xxhash64("path")}
    ranked = top_terms_by(doc_counts.withColumns(hashed), key, k)
    named = ranked.join(broadcast_if_small(unique.withColumns(hashed)), key)
    return named.select("label", "rank", "word", "cnt", *more, report_line("rank", "word", "cnt").alias("line"))


def report_rows(corpus_ranked: DataFrame, doc_ranked: DataFrame) -> DataFrame:
    """Both rankings in one frame: scope, label, rank, word, cnt, line."""
    c = corpus_ranked.select(
        F.lit("corpus").alias("scope"), F.lit(None).cast("string").alias("label"), "rank", "word", "cnt", "line"
    )
    d = doc_ranked.select(F.lit("document").alias("scope"), "label", "rank", "word", "cnt", "line")
    return c.unionByName(d)


# --- stage bookkeeping ---------------------------------------------------------------


def input_fingerprint(spark: SparkSession, paths: Sequence[str], params: dict) -> str:
    """Fingerprint of a stage's inputs: the file listing of `paths` and the parameters."""
    return listing_fingerprint(spark, paths, params)


class StageLog:
    """Markers of finished stages, stored beside the outputs they describe."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.root = f"{output_dir}/_stages"

    def finished(self, stage: str, fingerprint: str) -> bool:
        return read_small_file(self.spark, f"{self.root}/{stage}") == fingerprint

    def mark(self, stage: str, fingerprint: str) -> None:
        write_small_file(self.spark, f"{self.root}/{stage}", fingerprint)


# --- the job -------------------------------------------------------------------------


class FrequencyReport:
    """Counts, ranks and writes the corpus report and the per-document reports.

    `stop_list` and `patterns` name lists to apply; None runs the plain variant (no
    pattern stripping, no stop words). `resume=True` reuses stages whose markers match the
    current inputs and rewrites the others; `resume=False` refuses an existing output.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        output_dir: str,
        stop_list: str | None = "default",
        patterns: str | None = "default",
        k: int = K,
        resume: bool = False,
    ):
        if (stop_list is None) != (patterns is None):
            raise UsageError("give both list names or neither")
        self.spark = spark
        self.output_dir = output_dir.rstrip("/")
        self.corpus = Corpus(spark, tables_dir, stop_list=stop_list, patterns=patterns)
        self.k = k
        self.resume = resume
        self.log = StageLog(spark, self.output_dir)

    def path(self, stage: str) -> str:
        return f"{self.output_dir}/{stage}"

    def _fingerprints(self) -> dict[str, str]:
        tables = self.corpus.tables
        params = {
            "tables": tables.tables_dir,
            "stop_list": self.corpus.stop_list_name,
            "patterns": self.corpus.pattern_list_name,
            "min_length": self.corpus.min_length,
        }
        base = input_fingerprint(
            self.spark,
            [tables.path(n) for n in ("corpus_files", "corpus_lines", "stop_lists", "skip_patterns")],
            params,
        )
        reports = hashlib.sha256(f"{base}:k={self.k}".encode()).hexdigest()
        return {"counts": base, "ranked": reports, "corpus": reports, "by_doc": reports, "skipped": base}

    def run(self, stop_after: str | None = None) -> DataFrame | None:
        """Run (or resume) every stage and return the report rows read from storage.

        `stop_after` ends the run after the named stage (returning None), as an interrupted
        run would; a later run with ``resume=True`` picks up from there.
        """
        if not self.resume and path_exists(self.spark, self.output_dir):
            raise FileExistsError(f"output folder {self.output_dir} already exists")
        # Validate both lists before any work is written.
        _ = self.corpus.stop, self.corpus.patterns
        fps = self._fingerprints()
        mode = "overwrite" if self.resume else "errorifexists"
        counts_path = self.path("counts")
        labels = document_labels(self.corpus)

        for stage in STAGES:
            if self.resume and self.log.finished(stage, fps[stage]):
                if stage == stop_after:
                    return None
                continue
            self.log.mark(stage, "")  # what is being rewritten is not finished
            if stage == "counts":
                write_counts(self.corpus.counts_by_doc(), counts_path, mode)
            elif stage == "ranked":
                doc_counts = self.spark.read.parquet(counts_path)
                rows = report_rows(corpus_ranking(doc_counts, self.k), document_ranking(doc_counts, labels, self.k))
                rows.write.mode(mode).partitionBy("scope").parquet(self.path("ranked"))
            elif stage == "corpus":
                write_report(self._ranked("corpus"), self.path("corpus"), mode)
            elif stage == "by_doc":
                write_reports_by(self._ranked("document"), self.path("by_doc"), "label", mode)
            else:
                collisions(labels).write.mode(mode).parquet(self.path("skipped"))
            self.log.mark(stage, fps[stage])
            if stage == stop_after:
                return None
        return self.rows()

    def _ranked(self, scope: str) -> DataFrame:
        stored = self.spark.read.parquet(self.path("ranked"))
        return stored.filter(F.col("scope") == scope)

    def rows(self) -> DataFrame:
        """Report rows as stored by the ranking stage: scope, label, rank, word, cnt, line."""
        return self.spark.read.parquet(self.path("ranked")).select(*REPORT_COLUMNS)


def run_from_args(spark: SparkSession, args: Sequence[str]) -> DataFrame:
    """Command-line form: ``[--resume] <tables> <output> [<stop list> <pattern list>]``.

    ``--resume`` goes on with an existing output, reusing its finished stages. Two arguments run the plain report; four apply the named lists. Other argument counts
    are refused.
    """
    resume = list(args[:1]) == ["--resume"]
    args = args[resume:]
    if len(args) == 2:
        return FrequencyReport(spark, args[0], args[1], None, None, resume=resume).run()
    if len(args) == 4:
        return FrequencyReport(spark, args[0], args[1], args[2], args[3], resume=resume).run()
    raise UsageError("usage: [--resume] <tables> <output> [<stop list> <pattern list>]")


# --- registered jobs -----------------------------------------------------------------


def frequency_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Both reports with the default stop list and patterns; writes into a fresh folder."""
    out = output_dir or fresh_dir(spark, "frequency-report")
    return FrequencyReport(spark, tables_dir, out, "default", "default").run()


def frequency_report_plain(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Both reports without pattern stripping or stop words."""
    out = output_dir or fresh_dir(spark, "frequency-report-plain")
    return FrequencyReport(spark, tables_dir, out, None, None).run()


def corpus_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None, k: int = K) -> DataFrame:
    """Corpus half of the report job: writes the counts table and the corpus report."""
    out = (output_dir or fresh_dir(spark, "corpus-report")).rstrip("/")
    corpus = Corpus(spark, tables_dir)
    write_counts(corpus.counts(), f"{out}/counts")
    ranked = corpus_ranking(spark.read.parquet(f"{out}/counts"), k)
    write_report(ranked, f"{out}/corpus")
    return ranked


def document_reports(spark: SparkSession, tables_dir: str, output_dir: str | None = None, k: int = K) -> DataFrame:
    """Per-document half of the report job: counts table, one report per label, collisions."""
    out = (output_dir or fresh_dir(spark, "document-reports")).rstrip("/")
    corpus = Corpus(spark, tables_dir)
    write_counts(corpus.counts_by_doc(), f"{out}/counts")
    doc_counts = spark.read.parquet(f"{out}/counts")
    labels = document_labels(corpus)
    ranked = stored_table(document_ranking(doc_counts, labels, k))  # for the files and for the caller
    write_reports_by(ranked, f"{out}/by_doc", "label")
    collisions(labels).write.parquet(f"{out}/skipped")
    return ranked


def materialize_counts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the complete per-document count table (failing if the target exists) and read it back."""
    out = output_dir or fresh_dir(spark, "counts")
    write_counts(Corpus(spark, tables_dir).counts_by_doc(), out)
    return spark.read.parquet(out)


def frequency_report_restart(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the report job so that it resumes after an interruption.

    Without an output folder, the job is first stopped after its counts stage and then
    resumed; the result equals one clean run.
    """
    if output_dir is None:
        output_dir = fresh_dir(spark, "frequency-report-restart")
        FrequencyReport(spark, tables_dir, output_dir, resume=True).run(stop_after="counts")
    return FrequencyReport(spark, tables_dir, output_dir, resume=True).run()


def report_text_folder(
    spark: SparkSession, text_folder: str, output_dir: str, stop_list_file: str, pattern_file: str, k: int = K
) -> DataFrame:
    """Both reports over a plain folder of text files, with two plain list files.

    Reads files in sub-folders too. Raises if a list file is missing or has no usable entry,
    or if the output folder exists.
    """
    for path in (stop_list_file, pattern_file):
        if not path_exists(spark, path):
            raise FileNotFoundError(f"list file {path} does not exist")
    if path_exists(spark, output_dir):
        raise FileExistsError(f"output folder {output_dir} already exists")
    tables = land_text_folder(spark, text_folder, fresh_dir(spark, "landed"), stop_list_file, pattern_file, recursive=True)
    return FrequencyReport(spark, tables, output_dir, k=k).run()
