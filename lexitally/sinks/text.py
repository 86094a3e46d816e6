"""Writers for ranked reports and count tables.

Reports are small by construction (k rows per report), so each report is written by one
task in rank order. Count tables are complete and large; they are written as Parquet by
all tasks and read back, so later stages reuse them without re-reading any line.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.session import local_path, write_small_file
from lexitally.sinks.files import write_files


def write_counts(counts: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store a count table as Parquet; by default fails if the target already exists."""
    counts.write.mode(mode).parquet(path)


def write_report(ranked: DataFrame, path: str, mode: str = "errorifexists", line: str = "line", rank: str = "rank") -> None:
    """Write one ranking as a single text file, lines in rank order.

    `ranked` holds one report (at most k rows), so gathering it into one task is bounded.
    """
    ranked.select(rank, line).coalesce(1).sortWithinPartitions(rank).select(line).write.mode(mode).text(path)


def _write_parallelism(df: DataFrame) -> int:
    try:
        return max(1, df.sparkSession.sparkContext.defaultParallelism)
    except Exception:
        return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def report_file(by: str, value: bytes) -> bytes:
    """Where the report of a value stands: a folder that Spark reads as a partition, holding one file."""
    escaped = re.sub(rb"[\x01-\x1f\x7f\"#%'*/:=?\\{\[\]^]", lambda c: b"%%%02X" % ord(c[0]), value)
    return by.encode() + b"=" + (escaped or b"__HIVE_DEFAULT_PARTITION__") + b"/part-00000.txt"


def write_reports_by(ranked: DataFrame, path: str, by: str = "label", mode: str = "errorifexists",
                     line: str = "line", rank: str = "rank", replace: str = "static", own: bool = False) -> None:
    """Write one text file per value of `by` (folder ``by=<value>``), lines in rank order.

    In mode "overwrite", `replace` = "dynamic" leaves the files of all other values as they are.
    `own` says that all reports there were written by this function in the same run, so that a
    new file can take the place of the old one.

    All rows of one report are sent to one task by hashing `by`; a report has at most k
    rows, so no task receives more than its share of reports. The number of writing
    tasks is the cluster's default parallelism: the cost of this write is one file per
    report, so it is spread over every core rather than coalesced by data size.
    """
    spark = ranked.sparkSession
    in_order = (
        ranked.select(by, rank, line)
        .repartition(_write_parallelism(ranked), by)
        .sortWithinPartitions(by, rank)
        .select(by, line)
    )
    writer = lambda rows: rows.write.mode(mode).option("partitionOverwriteMode", replace).partitionBy(by)
    local = local_path(spark, path)
    if local is None or (replace == "dynamic" and not own):
        writer(in_order).text(path)
        return
    if replace == "static":  # Spark refuses or empties the folder, as `mode` says
        writer(in_order.limit(0)).option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").text(path)
    write_files(in_order, local, lambda value: report_file(by, value))
    write_small_file(spark, f"{path}/_SUCCESS", "")


def read_reports_by(spark: SparkSession, path: str, by: str = "label") -> DataFrame:
    """Read reports written by `write_reports_by`: one row per line, `by` kept as a string.

    An empty value is stored in Spark's default-partition folder and reads back as null;
    report keys are never null, so null is read as the empty string it came from.
    """
    reports = spark.read.schema(f"value STRING, {by} STRING").text(path)
    return reports.select(F.col("value").alias("line"), F.coalesce(F.col(by), F.lit("")).alias(by))
