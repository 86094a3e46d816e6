"""Land a folder of plain text files (and list files) as corpus tables.

Users often start from a folder of text documents plus two list files, one stop word and
one regular expression per line. ``land_text_folder`` writes that input as the landing
tables every job reads:

* ``corpus_files``: one ``add`` landing per file; the path and name come from each row's
  file metadata (percent-decoded), the times from the file's modification time.
* ``corpus_lines``: one row per line as Spark's text reader splits it (LF, CR or CRLF; a
  UTF-8 byte-order mark at the start of a file is dropped by the reader). Lines of a file
  get unique increasing ids as ``line_no``; they are not consecutive, since numbering the
  lines of one file consecutively would need one task to read the whole file.
* ``stop_lists`` / ``skip_patterns``: the list files, under the list name ``default``. A
  list file is small; it is read whole so its line numbers are exact, which keeps the
  order in which patterns apply.

Files whose names start with '_' or '.' are skipped by Spark's file listing, as they are
by the folder rules of the tables.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.session import list_files

LIST_SCHEMAS = {
    "stop_lists": ("entry", "list_name STRING, line_no BIGINT, entry STRING"),
    "skip_patterns": ("pattern", "list_name STRING, line_no BIGINT, pattern STRING"),
}


def _decoded_path(col: str = "_metadata.file_path"):
    """File path as text: strip the scheme, decode percent escapes ('+' stays '+')."""
    raw = F.regexp_replace(F.col(col), "^file:", "")
    return F.url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))


def list_empty_files(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """One row per file under `folder` without content, which no Spark reader returns: path, modified_at.

    As when Spark reads a folder, the driver lists it once and skips hidden names.
    """
    found = [
        (re.sub("^file:/+", "/", path), modified)
        for path, size, modified in list_files(spark, folder, recursive)
        if size == 0 and not path.rsplit("/", 1)[1].startswith(("_", "."))
    ]
    rows = spark.createDataFrame(found, "path string, millis long")
    return rows.select("path", F.timestamp_millis("millis").alias("modified_at"))


def read_text_lines(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """One row per line of every text file under `folder`: path, file_name, text, modified_at."""
    reader = spark.read.option("recursiveFileLookup", "true") if recursive else spark.read
    df = reader.text(folder).select("value", "_metadata")
    path = _decoded_path()
    return df.select(
        path.alias("path"),
        F.substring_index(path, "/", -1).alias("file_name"),
        F.col("value").alias("text"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )


def read_list_file(spark: SparkSession, path: str, list_name: str, column: str) -> DataFrame:
    """A list file as (list_name, line_no, <column>) rows with exact line numbers.

    LF, CR and CRLF each end a line, as in text files; blank entries are kept, since the
    loaders decide what a blank entry means.
    """
    whole = spark.read.text(path, wholetext=True)
    # A final line terminator ends the last entry; it does not open another one.
    body = F.regexp_replace(F.col("value"), "(\\r\\n|\\r|\\n)\\z", "")
    lines = whole.select(F.posexplode(F.split(body, "\\r\\n|\\r|\\n", -1)).alias("i", column))
    return lines.select(F.lit(list_name).alias("list_name"), (F.col("i") + 1).cast("long").alias("line_no"), column)


def land_text_folder(
    spark: SparkSession,
    text_folder: str,
    tables_dir: str,
    stop_list_file: str | None = None,
    pattern_file: str | None = None,
    recursive: bool = False,
) -> str:
    """Write the landing tables for a folder of text files into `tables_dir`; returns it."""
    out = tables_dir.rstrip("/")
    lines = read_text_lines(spark, text_folder, recursive)
    with_ids = lines.withColumn("file_id", F.xxhash64("path")).withColumn(
        "line_no", F.monotonically_increasing_id() + 1
    )
    files = with_ids.groupBy("path").agg(F.max("modified_at").alias("modified_at"))
    files = files.unionByName(list_empty_files(spark, text_folder, recursive)).withColumn("file_id", F.xxhash64("path"))
    files.select(
        "file_id", "path", F.lit("add").alias("action"), F.lit(None).cast("string").alias("declared_lang"),
        F.lit(None).cast("string").alias("genre"), "modified_at", F.col("modified_at").alias("landed_at"),
    ).write.parquet(f"{out}/corpus_files.parquet")
    with_ids.select(
        "file_id", "line_no", "text", F.col("modified_at").alias("written_at"), F.col("modified_at").alias("landed_at")
    ).write.parquet(f"{out}/corpus_lines.parquet")
    for table, source in (("stop_lists", stop_list_file), ("skip_patterns", pattern_file)):
        column, schema = LIST_SCHEMAS[table]
        rows = read_list_file(spark, source, "default", column) if source else spark.createDataFrame([], schema)
        rows.write.parquet(f"{out}/{table}.parquet")
    spark.createDataFrame([], "variant STRING, canonical STRING, lang STRING").write.parquet(
        f"{out}/word_variants.parquet"
    )
    return out
