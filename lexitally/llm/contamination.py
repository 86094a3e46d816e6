"""Benchmark passages in training documents, found through a positional index.

A benchmark text is cut into windows of words. Each window is looked up by its rarest
words: their postings (document and position) in the training documents, moved back by the
word's offset in the window, must name the same start. The starts that all lists share are
few, and there the whole window is compared with the document's words. With a slop, the
lists need only come so near, and every word of the window must stand that near its place.

The index stores postings of only the words that windows are looked up by, and no texts;
the words of a document are read again only where lists met. Everything here is DataFrame operations that Spark runs without Python.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.llm.batches import documents_of, id_and_key, original_id
from lexitally.llm.components import stored
from lexitally.session import broadcast_if_small

WINDOW = 13
#: Rarest words of a window whose lists are intersected.
LISTS = 3
#: Rows up to which a table about the benchmark is broadcast; a larger one is shuffled.
BROADCAST_ROWS = 500_000

_DROPPED = "".join(c for c in map(chr, range(128)) if not c.isalnum() and c != " ")


def words(text: Column) -> Column:
    """Words of a text: runs of letters, digits and characters beyond ASCII; A-Z in lower case."""
    plain = F.translate(text, string.ascii_uppercase + _DROPPED, string.ascii_lowercase + " " * len(_DROPPED))
    return F.filter(F.split(F.coalesce(plain, F.lit("")), " "), lambda w: w != "")


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """window (an id) and words of each different window, with the item_ids that have it.

    An item of fewer words than `size`, but at least one, is one window.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("all")).filter("size(all) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - size + 1))
    cut = items.select("item_id", "all", F.explode(starts).alias("start")).select("item_id", F.slice("all", F.col("start"), size).alias("words"))
    return (
        cut.groupBy("words").agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("window", F.xxhash64("words"))
    )


def _terms(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """Postings (word, doc_id, text_key, pos) of the words in `wanted`."""
    rows = documents.select("doc_id", "text_key", F.posexplode("words").alias("pos", "word"))
    return rows.join(broadcast_if_small(wanted, max_rows=BROADCAST_ROWS), "word")


def lookups(windows: DataFrame, documents: DataFrame, lists: int = LISTS) -> DataFrame:
    """window, rank (1: rarest), word and offset of the words that each window is looked up by.

    Rare is what the training documents have least often.
    """
    offsets = windows.select("window", F.posexplode("words").alias("offset", "word"))
    counts = _terms(documents, offsets.select("word").distinct()).groupBy("word").agg(F.count("*").alias("n"))
    order = Window.partitionBy("window").orderBy(F.coalesce("n", F.lit(0)), "offset")
    ranked = offsets.join(counts, "word", "left").withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= lists).select("window", "rank", "word", "offset")


def positional_index(documents: DataFrame, lookup: DataFrame) -> DataFrame:
    """Stored postings (word, doc_id, text_key, pos) of the words that windows are looked up by."""
    return stored(_terms(documents, lookup.select("word").distinct()), "postings")


def matches(
    documents: DataFrame, index: DataFrame, lookup: DataFrame, windows: DataFrame, lists: int = LISTS, slop: int = 0
) -> DataFrame:
    """Where windows occur: window, doc_id, text_key, start, length, exact.

    The lists of a window's rarest words are intersected one by one, each moved by the word's
    offset. With a `slop`, a window also occurs at a start from which each of its words stands
    at most so many places off its own; `exact` tells phrases from such proximity matches.
    """
    small = lambda rows: broadcast_if_small(rows, max_rows=BROADCAST_ROWS)
    keys = ["window", "doc_id", "text_key", "start"]

    def listed(rank: int) -> DataFrame:
        places = index.join(small(lookup.filter(F.col("rank") == rank).select("window", "word", "offset")), "word")
        at = F.col("pos") - F.col("offset")
        near = F.explode(F.sequence(at - slop, at + slop)) if slop else at
        return places.select("window", "doc_id", "text_key", near.alias("start")).filter("start >= 0").distinct()

    found = listed(1).join(small(windows.select("window", F.col("words").alias("phrase"))), "window")
    for rank in range(2, lists + 1):
        # windows with fewer words have no such list
        short = found.filter(F.size("phrase") < rank)
        found = found.filter(F.size("phrase") >= rank).join(listed(rank), keys, "left_semi").unionByName(short)
    found = stored(found, "starts")
    document = ["doc_id", "text_key"]
    texts = documents.select(*document, "words").join(small(found.select(*document).distinct()), document, "left_semi")
    exact = F.slice("words", F.col("start") + 1, F.size("phrase")) == F.col("phrase")
    placed = texts.join(small(found), document).withColumns({"length": F.size("phrase"), "exact": exact})
    if not slop:
        return placed.filter("exact").select(*keys, "length", "exact").distinct()
    first = lambda offset: F.greatest(F.lit(0), F.col("start") + offset - slop)
    around = lambda offset: F.slice("words", first(offset) + 1, F.col("start") + offset + slop + 1 - first(offset))
    all_near = F.forall(F.transform("phrase", lambda word, offset: F.array_contains(around(offset), word)), lambda near: near)
    return placed.filter(all_near).select(*keys, "length", "exact").distinct()


def contamination(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """How much of each of documents(doc_id, text) is in windows of benchmark(item_id, text).

    Returns doc_id, text_key, n_words, n_hit, n_items, item_ids (sorted, joined by commas) and
    contaminated: at least one word in twenty is hit. Null texts have no words. Rows that
    repeat an id and its text are one document and get the same result. Benchmark items with
    equal ids count as one. Other columns are not read.
    """
    rows = documents.select(*id_and_key(), words(F.col("text")).alias("words"))
    windows = stored(benchmark_windows(benchmark, size), "windows")
    lookup = stored(lookups(windows, rows), "lookups")
    found = matches(rows, positional_index(rows, lookup), lookup, windows)
    found = found.select("window", "doc_id", "text_key", "start", (F.col("start") + F.col("length")).alias("end"))
    found = stored(found, "matches")

    document = ["doc_id", "text_key"]
    before = Window.partitionBy(*document).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    hit = found.select(*document, "start", "end").distinct().withColumn("new", F.greatest(new, F.lit(0)))
    hit = hit.groupBy(*document).agg(F.sum("new").alias("n_hit"))
    item_ids = windows.select("window", F.explode("item_ids").alias("item_id"))
    items = found.select(*document, "window").distinct().join(broadcast_if_small(item_ids, max_rows=BROADCAST_ROWS), "window")
    items = items.groupBy(*document).agg(F.array_sort(F.collect_set("item_id")).alias("items"))

    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    counted = rows.select(*document, F.size("words").cast("long").alias("n_words"))
    return (
        counted.join(hit.join(items, document), document, "left")
        .select(
            *document, "n_words", n_hit.alias("n_hit"),
            F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
            F.coalesce(F.array_join("items", ","), F.lit("")).alias("item_ids"),
        )
        .withColumn("n_items", F.greatest("n_items", F.lit(0)))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
        .withColumn("doc_id", original_id())
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contamination of all documents by the benchmark's passages of 13 words."""
    found = contamination(documents_of(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2("item_ids", 256).alias("items_sha256"), "contaminated"
    )
