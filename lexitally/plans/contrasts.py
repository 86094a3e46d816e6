"""What stands out: words of a collection, words of a day, and words that look misspelt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.functions.text import collection_of, utc_date
from lexitally.operators.contrast import overused
from lexitally.operators.counts import count_terms_by
from lexitally.operators.slips import one_slip_apart
from lexitally.plans.cleaning import CURRENT_DOCUMENTS_SQL, WORDS_CTE_SQL
from lexitally.plans.corpus import Corpus
from lexitally.plans.lists import variant_groups

_WORDS = "WITH" + CURRENT_DOCUMENTS_SQL + "," + WORDS_CTE_SQL
_EVIDENCE = "2 * (a * ln(a * (m + n) / (m * (a + b))) + if(b = 0, 0, b * ln(b * (m + n) / (n * (a + b)))))"

COLLECTION_KEYWORDS_SQL = _WORDS + f""",
named AS (SELECT regexp_extract(path, '^/corpus/([^/]*)/', 1) AS collection, word FROM words),
counts AS (
  SELECT c.collection, c.word, c.a::DOUBLE AS a, (w.total - c.a)::DOUBLE AS b, s.m::DOUBLE AS m, ((SELECT count(*) FROM named) - s.m)::DOUBLE AS n
  FROM (SELECT collection, word, count(*) AS a FROM named GROUP BY ALL) c
  JOIN (SELECT word, count(*) AS total FROM named GROUP BY word) w USING (word)
  JOIN (SELECT collection, count(*) AS m FROM named GROUP BY collection) s USING (collection))
SELECT collection, word, a::BIGINT AS cnt, b::BIGINT AS rest_cnt, {_EVIDENCE} AS g2
FROM counts WHERE n > 0 AND a / m > b / n AND {_EVIDENCE} >= 15.13
"""

# Each day is joined with the words of the seven days before it.
TRENDING_WORDS_SQL = _WORDS + f""",
daily AS (SELECT timezone('UTC', written_at)::DATE AS day, word, count(*) AS c FROM words GROUP BY ALL),
days AS (SELECT day, sum(c) AS m FROM daily GROUP BY day),
weeks AS (SELECT d.day, e.word, sum(e.c) AS b FROM days d JOIN daily e ON e.day BETWEEN d.day - 7 AND d.day - 1 GROUP BY ALL),
counts AS (
  SELECT day, word, c::DOUBLE AS a, coalesce(b, 0)::DOUBLE AS b, m::DOUBLE AS m, n::DOUBLE AS n
  FROM daily JOIN days USING (day) JOIN (SELECT day, sum(b) AS n FROM weeks GROUP BY day) USING (day) LEFT JOIN weeks USING (day, word))
SELECT day, word, a::BIGINT AS cnt, b::BIGINT AS week_cnt, {_EVIDENCE} AS g2 FROM counts WHERE a / m > b / n AND {_EVIDENCE} >= 15.13
"""


def collection_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a collection uses clearly more than all others together: collection, word, cnt, rest_cnt, g2."""
    corpus = Corpus(spark, tables_dir)
    collection = corpus.folder.file_side("path").select("file_id", collection_of("path").alias("collection"))
    per_file = corpus.counts_by_file().join(collection, "file_id")
    counts = corpus.stored(per_file.groupBy("collection", "word").agg(F.sum("cnt").alias("a")))
    totals = counts.groupBy("word").agg(F.sum("a").alias("total"))
    sizes = counts.groupBy("collection").agg(F.sum("a").alias("m"))
    every = counts.agg(F.sum("a")).first()[0]
    rows = counts.join(totals, "word").join(sizes, "collection")
    found = overused(rows.withColumns({"b": F.col("total") - F.col("a"), "n": F.lit(every) - F.col("m")}))
    return found.select("collection", "word", F.col("a").alias("cnt"), F.col("b").alias("rest_cnt"), "g2")


def trending_words(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Words written clearly more often on a day than in the `days` before it: day, word, cnt, week_cnt, g2."""
    corpus = Corpus(spark, tables_dir)
    words = corpus.words(columns=("written_at",)).withColumn("day", utc_date("written_at"))
    counts = corpus.stored(count_terms_by(words, ["day"]).withColumn("number", F.unix_date("day")))
    before = lambda w: w.orderBy("number").rangeBetween(-days, -1)
    # One row for each calendar day.
    sizes = counts.groupBy("number").agg(F.sum("cnt").alias("m")).withColumn("n", F.sum("m").over(before(Window.partitionBy())))
    earlier = F.coalesce(F.sum("cnt").over(before(Window.partitionBy("word"))), F.lit(0))
    found = overused(counts.withColumn("b", earlier).join(sizes, "number").withColumnRenamed("cnt", "a"))
    return found.select("day", "word", F.col("a").alias("cnt"), F.col("b").alias("week_cnt"), "g2")


def misspelling_candidates(spark: SparkSession, tables_dir: str, times: int = 20, min_length: int = 5) -> DataFrame:
    """Words one slip away from a word `times` as frequent: word, cnt, correction, correction_cnt, corrections.

    The correction is the most frequent such word. Forms of one word do not correct each other.
    """
    corpus = Corpus(spark, tables_dir)
    counts = corpus.stored(corpus.counts())
    frequent = counts.filter(F.col("cnt") >= times).select(F.col("word").alias("other"), F.col("cnt").alias("other_cnt"))
    met = one_slip_apart(counts.filter(F.length("word") >= min_length), frequent).filter(F.col("other_cnt") >= times * F.col("cnt"))
    families = corpus.stored(variant_groups(spark, tables_dir).select("word", "family"))
    met = met.join(families, "word", "left").join(families.toDF("other", "other_family"), "other", "left")
    met = met.filter(~F.coalesce(F.col("family") == F.col("other_family"), F.lit(False)))
    best = F.min(F.struct((-F.col("other_cnt")).alias("less"), "other")).alias("best")
    found = met.groupBy("word", "cnt").agg(best, F.count("*").alias("corrections"))
    return found.select("word", "cnt", F.col("best.other").alias("correction"), (-F.col("best.less")).alias("correction_cnt"), "corrections")
