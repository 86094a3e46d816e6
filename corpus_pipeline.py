"""From a raw corpus to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written to the
shared folder and read again as the next stage's docs. All stages but the last return the
columns of `documents`, whatever further ones it has and however they are called.

Everywhere, a null text counts as empty, a null doc_id comes before all others, a document is
known by its id and its text, and an empty table gives an empty one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.llm import contamination, language, packing, simhash, suffixes
from lexitally.llm.batches import documents_of, id_and_key, known_id
from lexitally.llm.components import stored


def with_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; a missing label is filled in.

    Texts without a letter go, null and empty ones too. If no document has a label to learn
    from, all others stay as they are. Repeated rows all stay, however long their text.
    """
    langs, likelihoods = language.fit_languages(docs.filter(~language.held_out()))
    if not langs:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    own = {c: f"own_{i}_{c}" for i, c in enumerate(docs.columns) if c in ("lang_pred", "score")}  # names of the prediction
    found = language.identify_languages(docs.withColumnsRenamed(own), langs, likelihoods)
    found = found.filter(F.col("lang_pred") != language.UNDETERMINED).withColumn("lang", F.coalesce("lang", "lang_pred"))
    return found.drop("lang_pred", "score").withColumnsRenamed({new: old for old, new in own.items()}).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Texts without words are near duplicates of each other. Rows that repeat id and text are one.
    """
    groups = simhash.near_duplicates(docs)
    kept = groups.groupBy("component").agg(F.min(F.struct(known_id().alias("doc_id"), "text_key")).alias("kept"))
    doc_id, text_key = id_and_key()
    keys = docs.withColumns({"_doc": doc_id, "_text": text_key})
    found = keys.join(kept.select(F.col("kept.doc_id").alias("_doc"), F.col("kept.text_key").alias("_text")), ["_doc", "_text"])
    copy = F.row_number().over(Window.partitionBy("_doc", "_text").orderBy("_doc"))  # rows delivered twice
    return found.withColumn("_copy", copy).filter("_copy = 1").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of 200 bytes or more that occur twice; emptied ones go.

    No copy of such a passage stays, the first one neither: what sites repeat is rarely worth
    learning. Documents that were empty before stay, and n_chars follows the text.
    """
    others = tuple(c for c in docs.columns if c != "text")
    found = suffixes.without_repeated_strings(docs, carry=others, as_text=True)
    found = found.filter("n_removed = 0 or n_removed < n_bytes")
    return found.select("carried.*", F.col("kept").alias("text")).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that no benchmark passage makes up a twentieth of; those without words stay."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = contamination.contamination(docs, benchmark).filter("contaminated")
    doc_id, text_key = id_and_key()
    gone = found.select(known_id().alias("_doc"), F.col("text_key").alias("_text"))
    keys = docs.withColumns({"_doc": doc_id, "_text": text_key})
    return keys.join(gone, ["_doc", "_text"], "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of at most 2,048 tokens; each row is packed, repeated ones too."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", with_known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("benchmark passages", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the `documents` table of a folder."""
    docs = documents_of(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
