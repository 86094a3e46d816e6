"""Words in company: neighbours, context, shared vocabularies, and inflected forms.

These jobs look at how words are used rather than how often: which words stand together,
where the report's words occur, which collections share a vocabulary, and which words look
like forms of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.functions.text import collection_of, lower_text, replace_patterns, token_array
from lexitally.operators.counts import count_terms_by
from lexitally.operators.ranking import top_terms
from lexitally.plans.cleaning import CURRENT_DOCUMENTS_SQL, WORDS_CTE_SQL
from lexitally.plans.corpus import Corpus
from lexitally.session import broadcast_if_small
from lexitally.sources.lists import variant_pairs

_WORDS = "WITH" + CURRENT_DOCUMENTS_SQL + "," + WORDS_CTE_SQL

WORD_COLLOCATIONS_SQL = _WORDS + r""",
counts AS (SELECT word, count(*) AS c FROM words GROUP BY word),
pairs AS (
  SELECT a.word AS word_1, b.word AS word_2, count(*)::BIGINT AS cnt
  FROM words a JOIN words b ON a.file_id = b.file_id AND a.line_no = b.line_no AND b.pos = a.pos + 1
  GROUP BY ALL)
SELECT word_1, word_2, cnt, cnt::DOUBLE * (SELECT count(*) FROM words) / (x.c::DOUBLE * y.c) AS lift
FROM pairs JOIN counts x ON x.word = word_1 JOIN counts y ON y.word = word_2
"""

KEYWORD_IN_CONTEXT_SQL = _WORDS + r""",
top AS (SELECT word FROM words GROUP BY word ORDER BY count(*) DESC, word LIMIT 100)
SELECT w.word, w.path, w.line_no, w.pos::BIGINT AS pos,
       array_to_string(arr[greatest(w.pos - 5, 1) : w.pos - 1], ' ') AS before,
       array_to_string(arr[w.pos + 1 : w.pos + 5], ' ') AS after
FROM words w JOIN top USING (word)
JOIN clean_arrays c ON c.file_id = w.file_id AND c.line_no = w.line_no
"""

COLLECTION_VOCABULARY_OVERLAP_SQL = _WORDS + r""",
vocabulary AS (SELECT DISTINCT regexp_extract(path, '^/corpus/([^/]*)/', 1) AS collection, word FROM words),
sizes AS (SELECT collection, count(*)::BIGINT AS n FROM vocabulary GROUP BY collection),
common AS (
  SELECT a.collection AS a, b.collection AS b, count(*)::BIGINT AS n
  FROM vocabulary a JOIN vocabulary b ON a.word = b.word AND a.collection < b.collection GROUP BY ALL)
SELECT x.collection AS collection_a, y.collection AS collection_b, x.n AS words_a, y.n AS words_b,
       coalesce(c.n, 0)::BIGINT AS shared, coalesce(c.n, 0)::DOUBLE / (x.n + y.n - coalesce(c.n, 0)) AS jaccard
FROM sizes x JOIN sizes y ON x.collection < y.collection
LEFT JOIN common c ON c.a = x.collection AND c.b = y.collection
"""


def word_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that directly follow each other on a line: word_1, word_2, cnt, lift.

    `lift` is how many times more often the pair occurs than if words stood at random.
    A dropped token (stop word, number) between two words separates them.
    """
    corpus = Corpus(spark, tables_dir)
    words = corpus.words(with_pos=True)
    line = Window.partitionBy("file_id", "line_no").orderBy("pos")
    following = words.select(
        F.col("word").alias("word_1"), F.lead("word").over(line).alias("word_2"),
        (F.lead("pos").over(line) - F.col("pos")).alias("step"),
    )
    pairs = count_terms_by(following.filter("step = 1"), ["word_1"], "word_2")
    counts = corpus.stored(corpus.counts())
    total = counts.agg(F.sum("cnt")).first()[0] or 0
    n_words = counts.count()
    for side in ("1", "2"):
        named = counts.select(F.col("word").alias(f"word_{side}"), F.col("cnt").cast("double").alias(f"c{side}"))
        pairs = pairs.join(broadcast_if_small(named, rows=n_words), f"word_{side}")
    lift = F.col("cnt").cast("double") * F.lit(float(total)) / (F.col("c1") * F.col("c2"))
    return pairs.select("word_1", "word_2", "cnt", lift.alias("lift"))


def keyword_in_context(spark: SparkSession, tables_dir: str, k: int = 100, width: int = 5) -> DataFrame:
    """Each use of the corpus's k most frequent words with the tokens around it.

    Columns: word, path, line_no, pos, before, after. The context holds up to `width` tokens
    of the same line on either side, dropped ones included.
    """
    corpus = Corpus(spark, tables_dir)
    keywords = [r.word for r in top_terms(corpus.counts(), k).collect()]  # k words at most
    tokens = corpus.folder.lines().select(
        "file_id", "line_no", token_array(replace_patterns(lower_text("text"), corpus.patterns)).alias("tokens")
    )
    places = F.filter(F.sequence(F.lit(1), F.size("tokens")), lambda i: F.get("tokens", i - 1).isin(keywords))
    use = lambda i: F.struct(
        F.get("tokens", i - 1).alias("word"), i.cast("long").alias("pos"),
        F.array_join(F.slice("tokens", F.greatest(i - width, F.lit(1)), F.least(i - 1, F.lit(width))), " ").alias("before"),
        F.array_join(F.slice("tokens", i + 1, F.lit(width)), " ").alias("after"),
    )
    found = tokens.filter(F.size("tokens") > 0).select("file_id", "line_no", F.inline(F.transform(places, use)))
    return corpus.folder.attach(found, "path").select("word", "path", "line_no", "pos", "before", "after")


def collection_vocabulary_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the vocabularies of each two collections overlap.

    Columns: collection_a, collection_b, words_a, words_b, shared, jaccard. Words are first
    counted by the set of collections that hold them, so a pair of collections meets once for
    each such set and not once for each word.
    """
    corpus = Corpus(spark, tables_dir)
    collections = corpus.folder.file_side("path").select("file_id", collection_of("path").alias("collection"))
    held = corpus.counts_by_file().join(collections, "file_id").select("collection", "word").distinct()
    held_by = held.groupBy("word").agg(F.sort_array(F.collect_set("collection")).alias("holders"))
    sets = corpus.stored(held_by.groupBy("holders").agg(F.count(F.lit(1)).alias("n")))
    each = sets.select(F.explode("holders").alias("collection"), "n")
    sizes = corpus.stored(each.groupBy("collection").agg(F.sum("n").alias("words")))
    # the set of all collections, held by no word, brings in the pairs that share nothing
    everyone = sizes.agg(F.sort_array(F.collect_set("collection")).alias("holders")).withColumn("n", F.lit(0).cast("long"))
    first = sets.unionByName(everyone).select("n", "holders", F.posexplode("holders").alias("i", "collection_a"))
    pairs = first.select("n", "collection_a", F.explode(F.slice("holders", F.col("i") + 2, F.size("holders"))).alias("collection_b"))
    shared = pairs.groupBy("collection_a", "collection_b").agg(F.sum("n").alias("shared"))
    for side in ("a", "b"):
        named = sizes.select(F.col("collection").alias(f"collection_{side}"), F.col("words").alias(f"words_{side}"))
        shared = shared.join(named, f"collection_{side}")
    jaccard = F.col("shared") / (F.col("words_a") + F.col("words_b") - F.col("shared"))
    return shared.select("collection_a", "collection_b", "words_a", "words_b", "shared", jaccard.alias("jaccard"))


def variant_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that look like another word with an ending that known variants have.

    Columns: variant, canonical, ending, support (known pairs with that ending), variant_cnt,
    canonical_cnt. Known variants are left out.
    """
    corpus = Corpus(spark, tables_dir)
    known = corpus.stored(variant_pairs(corpus.tables.word_variants))
    longer = known.filter(F.col("variant").startswith(F.col("canonical")))
    ending = F.substr("variant", F.char_length("canonical") + 1)
    endings = corpus.stored(longer.groupBy(ending.alias("ending")).agg(F.count(F.lit(1)).alias("support")))
    longest = endings.agg(F.max(F.char_length("ending"))).first()[0] or 0
    counts = corpus.stored(corpus.counts())
    new = counts.join(broadcast_if_small(known.select(F.col("variant").alias("word")).distinct()), "word", "left_anti")
    size = F.char_length("word")
    cuts = new.filter(size > 1).select("*", F.explode(F.sequence(F.lit(1), F.least(size - 1, F.lit(max(1, longest))))).alias("cut"))
    split = cuts.select(
        F.col("word").alias("variant"), F.col("cnt").alias("variant_cnt"),
        F.substr("word", F.lit(1), size - F.col("cut")).alias("canonical"),
        F.substr("word", size - F.col("cut") + 1).alias("ending"),
    )
    shorter = counts.select(F.col("word").alias("canonical"), F.col("cnt").alias("canonical_cnt"))
    found = split.join(broadcast_if_small(endings), "ending").join(shorter, "canonical")
    return found.select("variant", "canonical", "ending", "support", "variant_cnt", "canonical_cnt")
