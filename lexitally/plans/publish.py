"""A published folder of per-document reports, brought up to date file by file.

The folder holds one text file for each report, and a table with each report's fingerprint.
An update compares fingerprints and writes new and changed reports only, so readers that
watch modification times see what really changed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.plans.corpus import Corpus
from lexitally.plans.report import DOCUMENT_REPORTS_SQL, document_labels, document_ranking
from lexitally.session import ensure_checkpoint_dir, fresh_dir, hadoop_path, path_exists, read_small_file, write_small_file
from lexitally.sinks.text import write_reports_by

T0 = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2026, 3, 29, tzinfo=dt.timezone.utc)


def _reports_at_sql(t: dt.datetime) -> str:
    """label, lines and text of each document report made from what had landed by `t`."""
    landed = f"WHERE landed_at <= TIMESTAMPTZ '{t}'"
    reports = DOCUMENT_REPORTS_SQL.replace("FROM corpus_files f)", f"FROM corpus_files f {landed})")
    reports = reports.replace("FROM corpus_lines GROUP BY", f"FROM corpus_lines {landed} GROUP BY")
    return f"SELECT label, count(*)::BIGINT AS lines, string_agg(line, chr(10) ORDER BY rank) AS report FROM ({reports}) GROUP BY label"


PUBLISH_REPORT_CHANGES_SQL = f"""
SELECT label, CASE WHEN old.label IS NULL THEN 'added' WHEN new.label IS NULL THEN 'removed'
                   WHEN old.report = new.report THEN 'unchanged' ELSE 'changed' END AS action,
       coalesce(new.lines, 0)::BIGINT AS lines
FROM ({_reports_at_sql(T0)}) old FULL JOIN ({_reports_at_sql(T1)}) new USING (label)
"""


class PublishedReports:
    """Reports as files ``by_doc/label=<label>/`` of a folder, with their fingerprints beside them.

    The table of fingerprints is replaced last. So after a run that stopped half way, the next
    one finds the same differences and writes those files again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.run = uuid.uuid4().hex
        self.own = not path_exists(spark, self.reports)  # no earlier run left files there

    @property
    def reports(self) -> str:
        return f"{self.path}/by_doc"

    def _state(self) -> DataFrame:
        """label, fingerprint, lines and run (which wrote the file) of every published report."""
        version = read_small_file(self.spark, f"{self.path}/_current")
        schema = "label string, fingerprint string, lines long, run string"
        if not version:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/_state/{version}")

    def publish(self, reports: DataFrame) -> DataFrame:
        """Bring the folder to `reports` (label, rank, line): label, action and lines of each report then or now.

        The action is added, changed, removed or unchanged. The file of a removed report is
        deleted if this object wrote it; one from an earlier run is left for the owner of the
        folder, who finds it by the action.
        """
        ensure_checkpoint_dir(self.spark)
        in_order = F.array_sort(F.collect_list(F.struct("rank", "line")))  # a report has at most k lines
        text = F.array_join(F.transform(in_order, lambda r: r["line"]), "\n")
        new = reports.groupBy("label").agg(F.count("*").alias("lines"), F.sha2(text, 256).alias("fingerprint"))
        old = self._state().select("label", F.col("fingerprint").alias("before"), F.col("run").alias("writer"))
        action = F.when(F.col("before").isNull(), "added").when(F.col("fingerprint").isNull(), "removed")
        action = action.when(F.col("before") == F.col("fingerprint"), "unchanged").otherwise("changed")
        compared = new.join(old, "label", "full").withColumn("action", action).fillna(0, ["lines"]).checkpoint()
        counts = {r["action"]: r["count"] for r in compared.groupBy("action").count().collect()}
        if counts.keys() & {"added", "changed"}:
            fresh = compared.filter(F.col("action").isin("added", "changed")).select("label")
            write_reports_by(reports.join(fresh, "label", "left_semi"), self.reports, mode="overwrite", replace="dynamic", own=self.own)
        if "removed" in counts:
            self._remove(compared.filter((F.col("action") == "removed") & (F.col("writer") == self.run)))
        if counts.keys() - {"unchanged"}:
            version = uuid.uuid4().hex
            writer = F.when(F.col("action") == "unchanged", F.col("writer")).otherwise(self.run)
            kept = compared.filter("action <> 'removed'").select("label", "fingerprint", "lines", writer.alias("run"))
            kept.write.parquet(f"{self.path}/_state/{version}")
            write_small_file(self.spark, f"{self.path}/_current", version)
        return compared.select("label", "action", "lines")

    def _remove(self, removed: DataFrame) -> None:
        folder_of = self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
        for row in removed.select("label").toLocalIterator():
            fs, folder = hadoop_path(self.spark, f"{self.reports}/{folder_of('label', row['label'])}")
            fs.delete(folder, True)


def reports_at(spark: SparkSession, tables_dir: str, as_of: dt.datetime) -> DataFrame:
    """The document reports made from the files and lines that had landed by `as_of`: label, rank, word, cnt, line."""
    corpus = Corpus(spark, tables_dir, as_of=as_of)
    corpus.folder.all_lines = corpus.folder.all_lines.filter(F.col("landed_at") <= F.lit(as_of))
    return corpus.stored(document_ranking(corpus.stored(corpus.counts_by_doc()), document_labels(corpus)))


def publish_report_changes(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, t0: dt.datetime = T0, t1: dt.datetime = T1
) -> DataFrame:
    """Publish the reports as of `t0`, then bring them to `t1`: label, action, lines."""
    published = PublishedReports(spark, output_dir or fresh_dir(spark, "published-reports"))
    published.publish(reports_at(spark, tables_dir, t0))
    return published.publish(reports_at(spark, tables_dir, t1))
