"""Genre and language models over current documents.

Documents are current files with at least one kept word, represented by their per-file
word counts. The genre model learns from documents whose current landing carries a
genre; the language model learns from documents with a declared language and keeps
function words (no stop list), since they carry most of the signal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.operators.classify import predict, scores, train
from lexitally.operators.counts import count_terms_by
from lexitally.plans.corpus import Corpus
from lexitally.plans.counting import declared_lang

EVAL_FOLDS = 5


def _genre_documents(corpus: Corpus) -> DataFrame:
    """doc (file_id), label (genre or null), word, cnt for current documents with words."""
    per_file = corpus.stored(corpus.counts_by_file())
    genre = corpus.folder.file_side("genre").withColumnRenamed("genre", "label")
    return per_file.join(genre, "file_id").withColumnRenamed("file_id", "doc")


def _language_documents(corpus: Corpus) -> DataFrame:
    """doc, label (cleaned declared language or null), word, cnt; words keep function words."""
    per_file = corpus.stored(count_terms_by(corpus.words(stop=None), ["file_id"]))
    lang = corpus.folder.file_side("declared_lang").select(
        "file_id", declared_lang().alias("label")
    )
    return per_file.join(lang, "file_id").withColumnRenamed("file_id", "doc")


def _with_path(corpus: Corpus, df: DataFrame) -> DataFrame:
    return corpus.folder.attach(df.withColumnRenamed("doc", "file_id"), "path")


def _classify_unlabelled(corpus: Corpus, docs: DataFrame) -> DataFrame:
    labelled = docs.filter(F.col("label").isNotNull())
    unlabelled = docs.filter(F.col("label").isNull()).select("doc", "word", "cnt")
    model = train(labelled)
    best = predict(scores(model, unlabelled))
    return _with_path(corpus, best).select("path", "predicted", "score")


def genre_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted genre of each unlabelled current document: path, predicted, score."""
    corpus = Corpus(spark, tables_dir)
    return _classify_unlabelled(corpus, _genre_documents(corpus))


def genre_classifier_eval(spark: SparkSession, tables_dir: str, folds: int = EVAL_FOLDS) -> DataFrame:
    """Held-out quality of the genre model: per genre precision and recall, overall accuracy.

    Labelled documents whose current file_id is a multiple of `folds` are held out.
    """
    corpus = Corpus(spark, tables_dir)
    labelled = _genre_documents(corpus).filter(F.col("label").isNotNull())
    held_out = (F.col("doc") % folds) == 0
    train_rows, test_rows = labelled.filter(~held_out), labelled.filter(held_out)
    truth = test_rows.select("doc", F.col("label").alias("actual")).distinct()
    best = predict(scores(train(train_rows), test_rows.select("doc", "word", "cnt")))
    judged = truth.join(best, "doc")
    genres = train_rows.select("label").union(test_rows.select("label")).distinct()
    return evaluate(judged, genres)


def evaluate(judged: DataFrame, labels: DataFrame) -> DataFrame:
    """Per-label precision and recall plus overall accuracy from (doc, actual, predicted) rows.

    One row per label of `labels` (column ``label``) and a row '*' over all judged rows.
    A ratio with a zero denominator is null; '*' carries only accuracy.
    """
    right = F.col("actual") == F.col("predicted")
    actual = judged.groupBy(F.col("actual").alias("label")).agg(
        F.count(F.lit(1)).alias("test_docs"), F.count(F.when(right, 1)).alias("tp")
    )
    predicted = judged.groupBy(F.col("predicted").alias("label")).agg(F.count(F.lit(1)).alias("predicted_docs"))
    per_label = labels.join(actual, "label", "left").join(predicted, "label", "left")
    tp = F.coalesce("tp", F.lit(0))
    per_label = per_label.select(
        F.col("label").alias("genre"),
        F.coalesce("test_docs", F.lit(0)).cast("long").alias("test_docs"),
        (tp / F.col("predicted_docs")).alias("precision"),
        (tp / F.col("test_docs")).alias("recall"),
        F.lit(None).cast("double").alias("accuracy"),
    )
    overall = judged.agg(
        F.lit("*").alias("genre"),
        F.count(F.lit(1)).cast("long").alias("test_docs"),
        F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"),
        F.try_divide(F.count(F.when(right, 1)), F.count(F.lit(1))).alias("accuracy"),
    )
    return per_label.unionByName(overall)


def language_identifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each current document without a declared language."""
    corpus = Corpus(spark, tables_dir)
    return _classify_unlabelled(corpus, _language_documents(corpus))


def declared_language_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled documents whose words point to another language than the declared one."""
    corpus = Corpus(spark, tables_dir)
    labelled = _language_documents(corpus).filter(F.col("label").isNotNull())
    all_scores = scores(train(labelled), labelled.select("doc", "word", "cnt"))
    best = predict(all_scores)
    declared = labelled.select("doc", F.col("label").alias("declared")).distinct()
    declared_score = all_scores.withColumnRenamed("label", "declared").withColumnRenamed("score", "declared_score")
    flagged = (
        best.join(declared, "doc")
        .filter(F.col("predicted") != F.col("declared"))
        .join(declared_score, ["doc", "declared"])
        .select("doc", "declared", "predicted", (F.col("score") - F.col("declared_score")).alias("margin"))
    )
    return _with_path(corpus, flagged).select("path", "declared", "predicted", "margin")
