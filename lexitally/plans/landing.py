"""Jobs about the landing tables themselves: folder state, delivery defects, ingestion.

These jobs read the registry of landings (corpus_files) and the delivered lines
(corpus_lines) and report what a reader must cope with before any word is counted:
replaced and deleted files, hidden names, late landings, re-delivered lines, lines of
unregistered files and raw text defects.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.text import (
    BOM,
    code_points,
    file_name_of,
    is_blank,
    is_hidden,
    strip_bom,
    whole_seconds_between,
)
from lexitally.plans.report import StageLog, input_fingerprint
from lexitally.session import broadcast_if_small, fresh_dir
from lexitally.sources.folder import folder_snapshot as _snapshot
from lexitally.sources.tables import CorpusTables

SNAPSHOT_TIME = dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)
MAX_DELAY_SECONDS = 2 * 3600
LONG_LINE = 10_000

FOLDER_SNAPSHOT_SQL = r"""
SELECT path, file_id, string_split(path, '/')[-1] AS file_name, action, modified_at, landed_at, landings
FROM (
  SELECT f.*, count(*) OVER (PARTITION BY path) AS landings,
         row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) AS rn
  FROM corpus_files f WHERE landed_at <= TIMESTAMPTZ '2026-03-20 00:00:00+00')
WHERE rn = 1 AND action <> 'delete'
  AND NOT (starts_with(string_split(path, '/')[-1], '_') OR starts_with(string_split(path, '/')[-1], '.'))
"""

PATH_HISTORY_SQL = r"""
SELECT path, count(*)::BIGINT AS landings,
       count(*) FILTER (WHERE action = 'add')::BIGINT AS adds,
       count(*) FILTER (WHERE action = 'replace')::BIGINT AS replaces,
       count(*) FILTER (WHERE action = 'delete')::BIGINT AS deletes,
       CASE WHEN arg_max(action, (landed_at, file_id)) = 'delete' THEN NULL
            ELSE arg_max(file_id, (landed_at, file_id)) END AS current_file_id,
       starts_with(string_split(path, '/')[-1], '_') OR starts_with(string_split(path, '/')[-1], '.') AS hidden
FROM corpus_files GROUP BY path
"""

LATE_LANDINGS_SQL = r"""
SELECT file_id, path, modified_at, landed_at,
       floor(epoch_us(landed_at - modified_at) / 1000000)::BIGINT AS delay_seconds
FROM corpus_files
WHERE action IN ('add', 'replace') AND landed_at - modified_at > INTERVAL 2 HOUR
"""

REDELIVERED_LINES_SQL = r"""
SELECT file_id, line_no, count(*)::BIGINT AS copies, min(landed_at) AS first_landed
FROM corpus_lines GROUP BY file_id, line_no HAVING count(*) >= 2
"""

ORPHAN_LINES_SQL = r"""
SELECT file_id, count(DISTINCT line_no)::BIGINT AS lines, count(*)::BIGINT AS deliveries,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM corpus_lines WHERE file_id NOT IN (SELECT file_id FROM corpus_files) GROUP BY file_id
"""

LINE_QUALITY_BY_FILE_SQL = r"""
WITH l AS (
  SELECT file_id, line_no, count(*) AS deliveries, any_value(text) AS text
  FROM corpus_lines WHERE file_id IN (SELECT file_id FROM corpus_files) GROUP BY file_id, line_no)
SELECT l.file_id, f.path, count(*)::BIGINT AS lines, sum(deliveries)::BIGINT AS deliveries,
       count(*) FILTER (WHERE text IS NULL)::BIGINT AS null_text,
       count(*) FILTER (WHERE text = '')::BIGINT AS empty,
       count(*) FILTER (WHERE text <> '' AND regexp_full_match(text, '[ \t\n\r\f\v]*'))::BIGINT AS blank,
       count(*) FILTER (WHERE line_no = 1 AND starts_with(text, chr(65279)))::BIGINT AS bom,
       count(*) FILTER (WHERE contains(text, chr(65533)))::BIGINT AS replacement,
       count(*) FILTER (WHERE ends_with(text, chr(13)))::BIGINT AS trailing_cr,
       count(*) FILTER (WHERE length(text) > 10000)::BIGINT AS long_lines
FROM l JOIN corpus_files f USING (file_id) GROUP BY l.file_id, f.path
"""

INGEST_CORPUS_LINES_SQL = r"""
SELECT l.file_id, f.path, l.line_no,
       CASE WHEN l.line_no = 1 AND starts_with(l.text, chr(65279)) THEN substr(l.text, 2) ELSE l.text END AS text,
       l.written_at, l.landed_at, l.copies
FROM (SELECT file_id, line_no, any_value(text) AS text, any_value(written_at) AS written_at,
             any_value(landed_at) AS landed_at, count(*)::BIGINT AS copies
      FROM corpus_lines GROUP BY file_id, line_no) l
JOIN corpus_files f USING (file_id) WHERE f.action IN ('add', 'replace')
"""


def folder_snapshot(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_TIME) -> DataFrame:
    """The files the folder held at `as_of`, after replacements and deletions, hidden names excluded."""
    return _snapshot(CorpusTables(spark, tables_dir).files, as_of)


def path_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per path: landings, adds, replaces, deletes, the current file_id and whether it is hidden."""
    files = CorpusTables(spark, tables_dir).files
    counts = files.groupBy("path").agg(
        F.count(F.lit(1)).alias("landings"),
        *[F.count(F.when(F.col("action") == a, 1)).alias(n) for a, n in
          (("add", "adds"), ("replace", "replaces"), ("delete", "deletes"))],
        F.max(F.struct("landed_at", "file_id", "action")).alias("latest"),
    )
    current = F.when(F.col("latest.action") == "delete", F.lit(None)).otherwise(F.col("latest.file_id"))
    return counts.select(
        "path", "landings", "adds", "replaces", "deletes", current.cast("long").alias("current_file_id"),
        is_hidden(file_name_of("path")).alias("hidden"),
    )


def late_landings(spark: SparkSession, tables_dir: str, max_delay_seconds: int = MAX_DELAY_SECONDS) -> DataFrame:
    """Landings (add or replace) that reached the folder more than `max_delay_seconds` after modification."""
    files = CorpusTables(spark, tables_dir).files
    delay_us = F.unix_micros("landed_at") - F.unix_micros("modified_at")
    late = files.filter(F.col("action").isin("add", "replace") & (delay_us > max_delay_seconds * 1_000_000))
    return late.select(
        "file_id", "path", "modified_at", "landed_at", whole_seconds_between("landed_at", "modified_at").alias("delay_seconds")
    )


def _line_deliveries(lines: DataFrame) -> DataFrame:
    """One row per (file_id, line_no) with its number of copies.

    Copies are equal in every column, so grouping by the whole row keeps one row per line
    and stays a hash aggregate (taking the first text of a group would need a sort).
    """
    return lines.groupBy("file_id", "line_no", "text", "written_at", "landed_at").agg(
        F.count(F.lit(1)).alias("copies")
    )


def redelivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines delivered two or more times: file_id, line_no, copies, first_landed."""
    lines = CorpusTables(spark, tables_dir).lines.select("file_id", "line_no", "landed_at")
    grouped = lines.groupBy("file_id", "line_no").agg(
        F.count(F.lit(1)).alias("copies"), F.min("landed_at").alias("first_landed")
    )
    return grouped.filter(F.col("copies") >= 2)


def _registered(tables: CorpusTables) -> DataFrame:
    ids = tables.files.select("file_id")
    return broadcast_if_small(ids)


def orphan_lines(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Lines of files without a registry row, summarised per file; the lines go to a side table."""
    tables = CorpusTables(spark, tables_dir)
    orphans = tables.lines.join(_registered(tables), "file_id", "left_anti")
    out = quarantine_dir or fresh_dir(spark, "orphan-lines")
    orphans.write.parquet(out)
    stored = spark.read.parquet(out)
    per_line = stored.groupBy("file_id", "line_no").agg(
        F.count(F.lit(1)).alias("d"), F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi")
    )
    return per_line.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("d").cast("long").alias("deliveries"),
        F.min("lo").alias("first_landed"),
        F.max("hi").alias("last_landed"),
    )


def _n(cond):
    return F.count(F.when(cond, 1))


def line_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered file with lines: raw line defects counted over distinct lines."""
    tables = CorpusTables(spark, tables_dir)
    lines = tables.lines.select("file_id", "line_no", "text").join(_registered(tables), "file_id", "left_semi")
    lines = lines.repartition("file_id", "line_no")  # lets the join split a file that holds very many lines
    per_line = lines.groupBy("file_id", "line_no", "text").agg(F.count(F.lit(1)).alias("d"))
    t = F.col("text")
    per_file = per_line.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("d").cast("long").alias("deliveries"),
        _n(t.isNull()).alias("null_text"),
        _n(t == "").alias("empty"),
        _n((t != "") & is_blank(t)).alias("blank"),
        _n((F.col("line_no") == 1) & t.startswith(BOM)).alias("bom"),
        _n(t.contains("\ufffd")).alias("replacement"),
        _n(t.endswith("\r")).alias("trailing_cr"),
        _n(code_points(t) > LONG_LINE).alias("long_lines"),
    )
    paths = broadcast_if_small(tables.files.select("file_id", "path"))
    return per_file.join(paths, "file_id").select(
        "file_id", "path", "lines", "deliveries", "null_text", "empty", "blank", "bom", "replacement",
        "trailing_cr", "long_lines",
    )


class LineIngest:
    """Land delivered lines as a clean line table plus a quarantine, exactly once per input.

    Output folder layout: ``lines/status=clean`` (the clean table), ``lines/status=unknown
    file`` and ``lines/status=deleted file`` (quarantine), ``summary/`` (copies dropped) and
    ``_stages/`` (input fingerprint). A rerun on unchanged input changes nothing.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, output_dir: str):
        self.spark = spark
        self.tables = CorpusTables(spark, tables_dir)
        self.output_dir = output_dir.rstrip("/")
        self.log = StageLog(spark, self.output_dir)

    def run(self) -> DataFrame:
        fp = input_fingerprint(
            self.spark, [self.tables.path("corpus_files"), self.tables.path("corpus_lines")], {"job": "ingest"}
        )
        if not self.log.finished("lines", fp):
            self.log.mark("lines", "")  # a run that ends before its marker leaves none behind
            deliveries = _line_deliveries(self.tables.lines)
            files = self.tables.files.select("file_id", "path", "action")
            placed = deliveries.join(broadcast_if_small(files), "file_id", "left")
            status = (
                F.when(F.col("action").isNull(), "unknown file")
                .when(F.col("action") == "delete", "deleted file")
                .otherwise("clean")
            )
            out = placed.select(
                "file_id", "path", "line_no", strip_bom("text", "line_no").alias("text"), "written_at", "landed_at",
                "copies", status.alias("status"),
            )
            out.write.mode("overwrite").partitionBy("status").parquet(f"{self.output_dir}/lines")
            stored = self.spark.read.parquet(f"{self.output_dir}/lines")
            stored.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("copies_dropped")) \
                .coalesce(1).write.mode("overwrite").json(f"{self.output_dir}/summary")
            self.log.mark("lines", fp)
        return self.clean()

    def clean(self) -> DataFrame:
        stored = self.spark.read.parquet(f"{self.output_dir}/lines")
        return stored.filter(F.col("status") == "clean").drop("status")

    def quarantine(self) -> DataFrame:
        stored = self.spark.read.parquet(f"{self.output_dir}/lines")
        return stored.filter(F.col("status") != "clean").withColumnRenamed("status", "reason")


def ingest_corpus_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean line table: each delivered line once, with its path and number of copies."""
    out = output_dir or fresh_dir(spark, "ingest")
    return LineIngest(spark, tables_dir, out).run()
