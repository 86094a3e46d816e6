"""Multinomial naive Bayes over word counts, as joins and grouped sums.

For class g with prior p_g (share of training documents), T_g training words and |V|
distinct training words, a word's log-probability is ln(n_gw + 1) - ln(T_g + |V|). A
document's score for g is

    ln p_g - S_d * ln(T_g + |V|) + sum over its words w with n_gw > 0 of c_dw * ln(n_gw + 1)

where S_d counts the document's words that are in V (words outside V are ignored). Only
the last sum depends on (word, class) pairs, and it is a join of the document's words
with the non-zero class counts; the other terms need one number per document and one per
class. The classes are few (genres, languages); one row for each comes to the driver, and each document's score row per class is generated from them, so no cross join of
documents and classes is planned.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitally.session import broadcast_if_small


def train(labelled: DataFrame, doc: str = "doc", label: str = "label") -> dict:
    """Fit the model from rows (doc, label, word, cnt) of labelled documents.

    Returns the class table as a small list plus the (word, class) count table as a
    DataFrame: {"classes": [(label, ln prior, ln(T + |V|))], "word_counts": DataFrame,
    "vocabulary": DataFrame}.
    """
    docs_per_class = labelled.select(doc, label).distinct().groupBy(label).agg(F.count(F.lit(1)).alias("docs"))
    words_per_class = labelled.groupBy(label).agg(F.sum("cnt").alias("total"))
    vocab = labelled.select("word").distinct()
    n_vocab = vocab.count()
    rows = docs_per_class.join(words_per_class, label).collect()
    n_docs = sum(r["docs"] for r in rows)
    classes = sorted(
        (r[label], math.log(r["docs"] / n_docs), math.log(r["total"] + n_vocab)) for r in rows
    )
    word_counts = labelled.groupBy(label, "word").agg(F.sum("cnt").alias("n"))
    return {"classes": classes, "word_counts": word_counts, "vocabulary": vocab, "vocabulary_size": n_vocab}


def scores(model: dict, docs: DataFrame, doc: str = "doc", label: str = "label") -> DataFrame:
    """Score every document of rows (doc, word, cnt) for every class: doc, label, score."""
    in_vocab = docs.join(broadcast_if_small(model["vocabulary"], rows=model["vocabulary_size"]), "word", "left_semi")
    sizes = in_vocab.groupBy(doc).agg(F.sum("cnt").alias("s"))
    all_docs = docs.select(doc).distinct().join(sizes, doc, "left").fillna(0, ["s"])
    per_class = F.array(
        *[
            F.struct(F.lit(g).alias(label), F.lit(prior).alias("prior"), F.lit(norm).alias("norm"))
            for g, prior, norm in model["classes"]
        ]
    ).cast(f"array<struct<{label}:string,prior:double,norm:double>>")  # without classes nothing is scored
    base = all_docs.select(doc, "s", F.explode(per_class).alias("c")).select(
        doc, F.col("c." + label).alias(label), (F.col("c.prior") - F.col("s") * F.col("c.norm")).alias("base")
    )
    hits = (
        in_vocab.join(model["word_counts"], "word")
        .groupBy(doc, label)
        .agg(F.sum(F.col("cnt") * F.log(F.col("n") + 1)).alias("hits"))
    )
    scored = base.join(hits, [doc, label], "left")
    return scored.select(doc, label, (F.col("base") + F.coalesce("hits", F.lit(0.0))).alias("score"))


def predict(scored: DataFrame, doc: str = "doc", label: str = "label") -> DataFrame:
    """Best class per document (ties to the smallest label): doc, predicted, score."""
    best = F.row_number().over(Window.partitionBy(doc).orderBy(F.col("score").desc(), F.col(label).asc()))
    return (
        scored.withColumn("__r", best)
        .filter(F.col("__r") == 1)
        .select(doc, F.col(label).alias("predicted"), "score")
    )
