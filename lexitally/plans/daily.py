"""The corpus report as it stood at the end of every day.

Each landing of a file is valid from its day until the day of the path's next landing. So a
line adds its words on one day and takes them away on another, and each day's counts follow
from the changes up to it: the lines are counted once, however many days there are.

The reports are kept in a table with a partition for each day. Writing some days again
replaces the rows of those days only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.functions.text import file_name_of, is_hidden, utc_date
from lexitally.operators.counts import count_terms_by
from lexitally.operators.ranking import top_terms_by
from lexitally.operators.tokens import words
from lexitally.plans.cleaning import CURRENT_DOCUMENTS_SQL, WORDS_CTE_SQL
from lexitally.plans.corpus import Corpus
from lexitally.session import broadcast_if_small, fresh_dir
from lexitally.sources.folder import distinct_lines, lines_of

# The folder is resolved anew for each day from the landings up to its end.
BACKFILL_DAILY_REPORTS_SQL = (
    "WITH days AS (SELECT DISTINCT landed_at::DATE AS day FROM corpus_files UNION SELECT DISTINCT landed_at::DATE FROM corpus_lines),"
    + CURRENT_DOCUMENTS_SQL.replace(
        "SELECT f.*,", "SELECT f.*, day,"
    ).replace("PARTITION BY path", "PARTITION BY day, path").replace("FROM corpus_files f)", "FROM corpus_files f JOIN days ON landed_at::DATE <= day)")
    .replace("SELECT c.path,", "SELECT c.day, c.path,").replace("JOIN current_files c USING (file_id)", "JOIN current_files c ON c.file_id = l.file_id AND l.landed_at::DATE <= c.day")
    + ","
    + WORDS_CTE_SQL.replace("SELECT path, file_id,", "SELECT day, path, file_id,")
    + """SELECT day, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, word)::BIGINT AS rank, word, count(*)::BIGINT AS cnt
FROM words GROUP BY day, word QUALIFY rank <= 100"""
)


def landing_periods(files: DataFrame) -> DataFrame:
    """file_id, begins and ends (a day, or null) of every landing that the folder holds at the end of some day."""
    following = F.lead("landed_at").over(Window.partitionBy("path").orderBy("landed_at", "file_id"))
    periods = files.select("file_id", "path", "action", utc_date("landed_at").alias("begins"), utc_date(following).alias("ends"))
    shown = (F.col("action") != "delete") & ~is_hidden(file_name_of("path"))
    return periods.filter(shown & (F.col("ends").isNull() | (F.col("begins") < F.col("ends")))).select("file_id", "begins", "ends")


def daily_changes(corpus: Corpus) -> DataFrame:
    """day, word, change: by how much each word's count differs from the day before; no row without a change."""
    periods = corpus.stored(landing_periods(corpus.tables.files))
    n = periods.count()
    columns = ("text", "landed_at")
    lines = distinct_lines(lines_of(corpus.tables.lines.select("file_id", "line_no", *columns), periods.select("file_id"), n), columns)
    dated = lines.withColumn("landed", utc_date("landed_at")).drop("landed_at")
    counts = count_terms_by(words(dated, corpus.patterns, corpus.stop, corpus.min_length, False), ["file_id", "landed"])
    valid = counts.join(broadcast_if_small(periods, rows=n), "file_id").withColumn("begins", F.greatest("begins", "landed"))
    valid = valid.filter(F.col("ends").isNull() | (F.col("begins") < F.col("ends")))
    both = F.array(F.struct(F.col("begins").alias("day"), F.col("cnt").alias("change")), F.struct(F.col("ends").alias("day"), (-F.col("cnt")).alias("change")))
    changes = valid.select("word", F.explode(both).alias("c")).select("word", "c.*").filter(F.col("day").isNotNull())
    return changes.groupBy("day", "word").agg(F.sum("change").alias("change")).filter("change <> 0")


def landing_days(corpus: Corpus) -> DataFrame:
    """day of every UTC date on which a file or a line landed."""
    both = corpus.tables.files.select("landed_at").union(corpus.tables.lines.select("landed_at"))
    return both.select(utc_date("landed_at").alias("day")).distinct()


def daily_top_terms(changes: DataFrame, days: DataFrame, k: int = 100) -> DataFrame:
    """day, rank, word, cnt: the k most frequent words at the end of each of `days`.

    A count holds until the word's next change and is repeated for the days between. Only the
    k first words of a day in each task are shuffled.
    """
    # One number for each calendar day.
    listed = days.agg(F.array_sort(F.collect_set("day")).alias("days"))
    by_word = Window.partitionBy("word").orderBy("day")
    counts = changes.select(
        "word", F.col("day").alias("begins"), F.lead("day").over(by_word).alias("ends"), F.sum("change").over(by_word).alias("cnt")
    )
    held = F.filter("days", lambda d: (d >= F.col("begins")) & (F.col("ends").isNull() | (d < F.col("ends"))))
    known = counts.filter("cnt > 0").withColumn("days", F.lit(listed.first()[0]).cast("array<date>"))
    return top_terms_by(known.select("word", "cnt", F.explode(held).alias("day")), ["day"], k)


class DailyReports:
    """A table of daily reports: one partition for each day."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, reports: DataFrame, days: DataFrame) -> None:
        """Replace the reports of `days`; other days keep theirs. A day without words is kept as such."""
        empty = days.select("day", F.lit(0).cast("long").alias("rank"), F.lit(None).cast("string").alias("word"), F.lit(0).cast("long").alias("cnt"))
        rows = reports.select("day", "rank", "word", "cnt").union(empty).repartition("day").sortWithinPartitions("day", "rank")
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(self.path)

    def read(self) -> DataFrame:
        """day, rank, word, cnt of all days."""
        stored = self.spark.read.schema("rank long, word string, cnt long, day date").parquet(self.path)
        return stored.filter("rank > 0").select("day", "rank", "word", "cnt")


def backfill_daily_reports(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, days: Sequence[dt.date] | None = None, k: int = 100
) -> DataFrame:
    """The k most frequent words at the end of every past day: day, rank, word, cnt.

    `days` limits the run to some days of an existing table, whose other days stay as they are.
    """
    corpus = Corpus(spark, tables_dir)
    wanted = landing_days(corpus)
    if days is not None:
        wanted = wanted.filter(F.col("day").isin(list(days)))
    wanted = corpus.stored(wanted)
    table = DailyReports(spark, output_dir or fresh_dir(spark, "daily-reports"))
    table.write(daily_top_terms(daily_changes(corpus), wanted, k), wanted)
    return table.read()
