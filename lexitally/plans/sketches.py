"""Approximate answers in bounded memory: distinct words, heavy hitters, quantiles.

Each estimate is a mergeable sketch computed by Spark's built-in aggregates: every task
builds a partial sketch of fixed size and only sketches are shuffled, so memory does not
grow with the data and no group is gathered into one task.

* Distinct words: HyperLogLog++ (``approx_count_distinct``) with a 1% relative standard
  error, five standard errors inside the 5% bound; hashing is fixed, so the same input
  gives the same estimate.
* Heavy hitters: the frequent-items sketch behind ``approx_top_k``. With M tracked items
  its count error is at most 3.5/M of the total, so tracking 50,000 items bounds the
  error near 0.007% of all kept words; a word is reported when its estimate reaches
  0.3% of the total, between the 0.1% and 0.5% lines the report promises.
* Quantiles: ``percentile_approx`` with accuracy 10,000 returns actual values whose rank
  error is at most 1/10,000 of the population.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.text import collection_of
from lexitally.plans.corpus import Corpus

# Size of a distinct-count sketch as a power of 2; 14 gives a standard error below 1%.
SKETCH_BITS = 14
TRACKED_ITEMS = 50_000
REPORT_SHARE = 0.003
QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct kept words per collection, plus collection '*' for the whole corpus."""
    corpus = Corpus(spark, tables_dir)
    coll = corpus.folder.file_side("path").select("file_id", collection_of("path").alias("collection"))
    words = corpus.words().join(coll, "file_id")
    sketches = corpus.stored(words.groupBy("collection").agg(F.hll_sketch_agg("word", SKETCH_BITS).alias("sketch")))
    whole = sketches.agg(F.lit("*").alias("collection"), F.hll_union_agg("sketch").alias("sketch"))
    estimate = F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("long")
    return sketches.unionByName(whole).select("collection", estimate.alias("distinct_est"))


def approx_top_terms(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Heavy-hitter words with estimated counts: word, cnt_est (at most k rows)."""
    words = Corpus(spark, tables_dir).words()
    sketch = words.agg(
        F.expr(f"approx_top_k(word, {k}, {TRACKED_ITEMS})").alias("top"), F.count(F.lit(1)).alias("n")
    )
    items = sketch.select("n", F.explode("top").alias("t"))
    return items.filter(F.col("t.count") >= F.col("n") * F.lit(REPORT_SHARE)).select(
        F.col("t.item").alias("word"), F.col("t.count").cast("long").alias("cnt_est")
    )


def approx_words_per_line_quantiles(spark: SparkSession, tables_dir: str, qs=QUANTILES) -> DataFrame:
    """Quantiles of kept words per line, over current lines with at least one kept word."""
    per_line = Corpus(spark, tables_dir).words().groupBy("file_id", "line_no").agg(F.count(F.lit(1)).alias("n"))
    est = per_line.agg(F.percentile_approx("n", list(qs), 10_000).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value"))
    return est.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.value").cast("long").alias("value")
    )
