"""The frequency report with inflected and variant forms counted as their base word.

The length, integer and stop-word rules apply to the words as written; only what they keep
is merged. The stored count table keeps the forms apart, so both rankings can tell how many
forms a base word stands for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.text import report_line
from lexitally.operators.ranking import top_terms
from lexitally.plans.corpus import Corpus
from lexitally.plans.lists import resolve_chains
from lexitally.plans.report import K, collisions, document_labels, document_ranking
from lexitally.session import broadcast_if_small, fresh_dir, path_exists
from lexitally.sinks.text import write_counts, write_report, write_reports_by
from lexitally.sources.lists import variant_map


def merged_forms_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None, k: int = K) -> DataFrame:
    """Both reports over base words: scope, label, rank, word, cnt, forms, line.

    Writes ``counts/`` (path, word, form, cnt), ``ranked/``, ``corpus/``, ``by_doc/`` and
    ``skipped/`` under the output folder, which must not exist yet.
    """
    out = (output_dir or fresh_dir(spark, "merged-forms-report")).rstrip("/")
    if path_exists(spark, out):
        raise FileExistsError(f"output folder {out} already exists")
    corpus = Corpus(spark, tables_dir)
    bases = resolve_chains(variant_map(corpus.tables.word_variants))
    bases = broadcast_if_small(bases.select(F.col("variant").alias("form"), F.col("canonical").alias("base")))
    forms = corpus.counts_by_doc().withColumnRenamed("word", "form").join(bases, "form", "left")
    write_counts(forms.select("path", F.coalesce("base", "form").alias("word"), "form", "cnt"), f"{out}/counts")

    stored = spark.read.parquet(f"{out}/counts")
    merged = (F.sum("cnt").alias("cnt"), F.count(F.lit(1)).alias("forms"))
    by_word = stored.groupBy("word", "form").agg(F.sum("cnt").alias("cnt")).groupBy("word").agg(*merged)
    whole = top_terms(by_word, k).withColumn("line", report_line("rank", "word", "cnt"))
    labels = document_labels(corpus)
    each = document_ranking(stored.groupBy("path", "word").agg(*merged), labels, k, more=["forms"])
    rows = whole.withColumns({"scope": F.lit("corpus"), "label": F.lit(None).cast("string")}).unionByName(
        each.withColumn("scope", F.lit("document"))
    )
    rows.select("scope", "label", "rank", "word", "cnt", "forms", "line").write.parquet(f"{out}/ranked")

    ranked = spark.read.parquet(f"{out}/ranked")
    write_report(ranked.filter("scope = 'corpus'"), f"{out}/corpus")
    write_reports_by(ranked.filter("scope = 'document'"), f"{out}/by_doc", "label")
    collisions(labels).write.parquet(f"{out}/skipped")
    return ranked
