"""Counting and ranking jobs over the kept words of the current folder.

All jobs share the plan of ``Corpus``: current files, a semi-join of lines onto them,
de-duplication of re-delivered lines, the cleaning chain, and grouped counts with
partial aggregation. Scalars that a formula needs (the number of documents, the total
of kept words) are computed as one-row aggregates and read back as literals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.text import (
    code_points,
    collection_of,
    is_blank,
    is_integer,
    lower_text,
    replace_patterns,
    report_line,
    token_array,
    utc_date,
)
from lexitally.operators.counts import count_kept_tokens as _count_kept, count_terms_by, document_frequency as _df
from lexitally.operators.ranking import rank_all, sort_by_frequency as _sort, top_terms as _top, top_terms_by
from lexitally.operators.tokens import words as clean
from lexitally.plans.cleaning import CURRENT_DOCUMENTS_SQL, WORDS_CTE_SQL
from lexitally.plans.corpus import Corpus
from lexitally.session import broadcast_if_small
from lexitally.sources.folder import current_files, distinct_lines, lines_of
from lexitally.sources.lists import variant_map

T0 = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2026, 3, 29, tzinfo=dt.timezone.utc)

_WITH_WORDS = "WITH" + CURRENT_DOCUMENTS_SQL + "," + WORDS_CTE_SQL

COUNT_TERMS_BY_DOC_SQL = _WITH_WORDS + "SELECT path, word, count(*)::BIGINT AS cnt FROM words GROUP BY path, word"
COUNT_TERMS_SQL = _WITH_WORDS + "SELECT word, count(*)::BIGINT AS cnt FROM words GROUP BY word"
COUNT_KEPT_TOKENS_SQL = _WITH_WORDS + "SELECT count(*)::BIGINT AS input_words FROM words"
SORT_BY_FREQUENCY_SQL = COUNT_TERMS_SQL + " ORDER BY cnt DESC, word"
TOP_TERMS_SQL = (
    _WITH_WORDS
    + "SELECT row_number() OVER (ORDER BY count(*) DESC, word)::BIGINT AS rank, word, count(*)::BIGINT AS cnt"
    + " FROM words GROUP BY word QUALIFY rank <= 100"
)
TOP_TERMS_BY_DOC_SQL = (
    _WITH_WORDS
    + "SELECT path, row_number() OVER (PARTITION BY path ORDER BY count(*) DESC, word)::BIGINT AS rank,"
    + " word, count(*)::BIGINT AS cnt FROM words GROUP BY path, word QUALIFY rank <= 100"
)
FORMAT_RANKING_SQL = (
    "SELECT rank, rank::VARCHAR || ': ' || word || ', ' || cnt::VARCHAR AS line FROM (" + TOP_TERMS_SQL + ")"
)
DOCUMENT_FREQUENCY_SQL = (
    _WITH_WORDS + "SELECT word, count(DISTINCT path)::BIGINT AS docs, count(*)::BIGINT AS cnt FROM words GROUP BY word"
)
TOP_TERMS_BY_COLLECTION_SQL = (
    _WITH_WORDS
    + "SELECT collection, row_number() OVER (PARTITION BY collection ORDER BY count(*) DESC, word)::BIGINT AS rank,"
    + " word, count(*)::BIGINT AS cnt FROM (SELECT regexp_extract(path, '^/corpus/([^/]*)/', 1) AS collection, word"
    + " FROM words) GROUP BY collection, word QUALIFY rank <= 20"
)
TOP_TERMS_BY_DAY_SQL = (
    _WITH_WORDS
    + "SELECT day, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, word)::BIGINT AS rank,"
    + " word, count(*)::BIGINT AS cnt FROM (SELECT CAST(timezone('UTC', written_at) AS DATE) AS day, word"
    + " FROM words) GROUP BY day, word QUALIFY rank <= 10"
)
WORD_LENGTH_HISTOGRAM_SQL = (
    _WITH_WORDS
    + "SELECT length(word)::BIGINT AS length, count(*)::BIGINT AS occurrences,"
    + " count(DISTINCT word)::BIGINT AS distinct_words FROM words GROUP BY 1"
)
CORPUS_HAPAX_SQL = (
    _WITH_WORDS
    + "SELECT word, any_value(path) AS path, any_value(line_no)::BIGINT AS line_no FROM words"
    + " GROUP BY word HAVING count(*) = 1"
)

TOP_TERMS_BY_GENRE_SQL = (
    _WITH_WORDS
    + "SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY count(*) DESC, word)::BIGINT AS rank,"
    + " word, count(*)::BIGINT AS cnt FROM words JOIN current_files USING (file_id)"
    + " WHERE genre IS NOT NULL GROUP BY genre, word QUALIFY rank <= 25"
)
TOP_TERMS_BY_LANGUAGE_SQL = (
    _WITH_WORDS.replace("words AS (", "kept AS (", 1).replace("    AND word NOT IN (SELECT term FROM stop_terms))", ")")
    + r""", langs AS (
  SELECT file_id, coalesce(nullif(lower(regexp_replace(declared_lang, '^\s+|\s+$', '', 'g')), ''), 'unknown') AS lang
  FROM current_files),
lang_stop AS (
  SELECT DISTINCT list_name AS lang, entry AS word FROM stop_lists WHERE NOT regexp_full_match(entry, '\s*'))
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, word)::BIGINT AS rank,
       word, count(*)::BIGINT AS cnt
FROM kept JOIN langs USING (file_id)
WHERE (lang, word) NOT IN (SELECT (lang, word) FROM lang_stop)
GROUP BY lang, word QUALIFY rank <= 50"""
)
STOP_WORD_CANDIDATES_SQL = (
    _WITH_WORDS
    + "SELECT word, count(DISTINCT path)::BIGINT AS docs,"
    + " count(DISTINCT path) / (SELECT count(DISTINCT path) FROM words) AS share, count(*)::BIGINT AS cnt"
    + " FROM words GROUP BY word HAVING count(DISTINCT path) / (SELECT count(DISTINCT path) FROM words) >= 0.5"
)
VOCABULARY_STATS_BY_DOC_SQL = (
    _WITH_WORDS
    + """, per_word AS (SELECT path, word, count(*) AS c FROM words GROUP BY path, word),
per_doc AS (SELECT path, sum(c)::BIGINT AS tokens, count(*)::BIGINT AS distinct_words,
                   count(*) FILTER (WHERE c = 1)::BIGINT AS hapax FROM per_word GROUP BY path),
line_counts AS (SELECT path, count(*)::BIGINT AS lines FROM docs GROUP BY path)
SELECT f.path, coalesce(l.lines, 0)::BIGINT AS lines, coalesce(d.tokens, 0)::BIGINT AS tokens,
       coalesce(d.distinct_words, 0)::BIGINT AS distinct_words, coalesce(d.hapax, 0)::BIGINT AS hapax,
       CASE WHEN d.tokens > 0 THEN d.distinct_words / d.tokens END AS ttr
FROM current_files f LEFT JOIN line_counts l USING (path) LEFT JOIN per_doc d USING (path)"""
)
FILTER_STAGE_COUNTS_SQL = (
    _WITH_WORDS
    + """, staged AS (
  SELECT CASE WHEN length(word) < 3 THEN 'short'
              WHEN regexp_full_match(word, '[-+]?[0-9]*') THEN 'integer'
              WHEN word IN (SELECT term FROM stop_terms) THEN 'stop' ELSE 'kept' END AS stage
  FROM pieces)
SELECT s.stage, coalesce(n, 0)::BIGINT AS tokens
FROM (VALUES ('short'), ('integer'), ('stop'), ('kept')) s(stage)
LEFT JOIN (SELECT stage, count(*) AS n FROM staged GROUP BY stage) c USING (stage)"""
)
CANONICAL_TOP_TERMS_SQL = (
    _WITH_WORDS
    + r""", pairs AS (
  SELECT lower(regexp_replace(variant, '^\s+|\s+$', '', 'g')) AS variant,
         lower(regexp_replace(canonical, '^\s+|\s+$', '', 'g')) AS canonical
  FROM word_variants),
vmap AS (SELECT variant, min(canonical) AS canonical FROM pairs
         WHERE variant <> '' AND canonical <> '' AND variant <> canonical GROUP BY variant),
counts AS (SELECT word, count(*) AS cnt FROM words GROUP BY word),
merged AS (SELECT coalesce(v.canonical, c.word) AS word, sum(cnt)::BIGINT AS cnt, count(*)::BIGINT AS forms
           FROM counts c LEFT JOIN vmap v ON c.word = v.variant GROUP BY 1)
SELECT row_number() OVER (ORDER BY cnt DESC, word)::BIGINT AS rank, word, cnt, forms
FROM merged QUALIFY rank <= 100"""
)
DOCS_WITHOUT_WORDS_SQL = (
    _WITH_WORDS
    + r"""
SELECT f.path, coalesce(l.lines, 0)::BIGINT AS lines,
       CASE WHEN coalesce(l.lines, 0) = 0 THEN 'no lines'
            WHEN coalesce(l.text_lines, 0) = 0 THEN 'no text' ELSE 'all filtered' END AS reason
FROM current_files f
LEFT JOIN (SELECT path, count(*) AS lines,
                  count(*) FILTER (WHERE text IS NOT NULL AND NOT regexp_full_match(text, '[ \t\n\r\f\v]*')) AS text_lines
           FROM docs GROUP BY path) l USING (path)
WHERE f.path NOT IN (SELECT path FROM words)"""
)
WORDS_WITH_MARKS_SQL = (
    _WITH_WORDS
    + r"SELECT word, count(*)::BIGINT AS cnt FROM words GROUP BY word HAVING regexp_matches(word, '[^\pL\pM\p{Nd}]')"
)
TOP_TERMS_COVERAGE_SQL = (
    _WITH_WORDS
    + """, ranked AS (SELECT row_number() OVER (ORDER BY count(*) DESC, word) AS rank, count(*) AS cnt
                FROM words GROUP BY word)
SELECT k::BIGINT AS k, least(k, (SELECT count(*) FROM ranked))::BIGINT AS words,
       coalesce((SELECT sum(cnt) FROM ranked WHERE rank <= k), 0)::BIGINT AS covered,
       (SELECT sum(cnt) FROM ranked WHERE rank <= k) / (SELECT sum(cnt) FROM ranked) AS share
FROM (VALUES (10), (100), (1000), (10000)) t(k)"""
)
ZIPF_FIT_SQL = (
    _WITH_WORDS
    + """, ranked AS (SELECT row_number() OVER (ORDER BY count(*) DESC, word) AS rank, count(*) AS cnt
                FROM words GROUP BY word QUALIFY rank <= 1000)
SELECT count(*)::BIGINT AS words, regr_slope(ln(cnt), ln(rank)) AS slope,
       regr_intercept(ln(cnt), ln(rank)) AS intercept, regr_r2(ln(cnt), ln(rank)) AS r2
FROM ranked"""
)
FULL_WORD_RANKING_SQL = (
    _WITH_WORDS
    + """SELECT row_number() OVER by_count AS rank, word, cnt, docs, (sum(cnt) OVER by_count)::BIGINT AS running,
       (sum(cnt) OVER by_count)::DOUBLE / sum(cnt) OVER () AS share
FROM (SELECT word, count(*)::BIGINT AS cnt, count(DISTINCT path)::BIGINT AS docs FROM words GROUP BY word)
WINDOW by_count AS (ORDER BY cnt DESC, word)"""
)
TFIDF_TOP_TERMS_BY_DOC_SQL = (
    _WITH_WORDS
    + """, per_word AS (SELECT path, word, count(*) AS cnt FROM words GROUP BY path, word),
totals AS (SELECT path, sum(cnt) AS total FROM per_word GROUP BY path),
dfs AS (SELECT word, count(*) AS docs FROM per_word GROUP BY word),
n AS (SELECT count(*) AS n FROM totals)
SELECT path, row_number() OVER (PARTITION BY path ORDER BY score DESC, word)::BIGINT AS rank,
       word, cnt::BIGINT AS cnt, score
FROM (SELECT p.path, p.word, p.cnt, (p.cnt / t.total) * ln((SELECT n FROM n) / d.docs) AS score
      FROM per_word p JOIN totals t USING (path) JOIN dfs d USING (word))
QUALIFY rank <= 10"""
)


def _at_time_sql(t: str) -> str:
    """The word CTEs for the folder as of `t`, current files restricted to landings at or before it."""
    return (
        "WITH"
        + CURRENT_DOCUMENTS_SQL.replace(
            "FROM corpus_files f)", f"FROM corpus_files f WHERE landed_at <= TIMESTAMPTZ '{t}')"
        )
        + ","
        + WORDS_CTE_SQL
    )


TERM_COUNT_CHANGES_SQL = (
    "SELECT word, coalesce(a.cnt, 0)::BIGINT AS cnt_t0, coalesce(b.cnt, 0)::BIGINT AS cnt_t1,"
    " (coalesce(b.cnt, 0) - coalesce(a.cnt, 0))::BIGINT AS delta FROM ("
    + _at_time_sql("2026-03-15 00:00:00+00") + " SELECT word, count(*) AS cnt FROM words GROUP BY word) a FULL JOIN ("
    + _at_time_sql("2026-03-29 00:00:00+00") + " SELECT word, count(*) AS cnt FROM words GROUP BY word) b USING (word)"
)
TOP_TERMS_RANK_CHANGES_SQL = (
    "WITH a AS (" + _at_time_sql("2026-03-15 00:00:00+00")
    + " SELECT word, row_number() OVER (ORDER BY count(*) DESC, word)::BIGINT AS r FROM words GROUP BY word"
    + " QUALIFY r <= 100), b AS (" + _at_time_sql("2026-03-29 00:00:00+00")
    + " SELECT word, row_number() OVER (ORDER BY count(*) DESC, word)::BIGINT AS r FROM words GROUP BY word"
    + " QUALIFY r <= 100) SELECT word, a.r AS rank_t0, b.r AS rank_t1, a.r - b.r AS move FROM a FULL JOIN b USING (word)"
)


def count_terms_by_doc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word per current document: path, word, cnt."""
    return Corpus(spark, tables_dir).counts_by_doc()


def count_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word over the current corpus: word, cnt."""
    return Corpus(spark, tables_dir).counts()


def count_kept_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total kept word occurrences: one row, input_words."""
    return _count_kept(Corpus(spark, tables_dir).words())


def sort_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole corpus count table in descending count, then word, order."""
    return _sort(Corpus(spark, tables_dir).counts())


def top_terms(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent words: rank, word, cnt."""
    return _top(Corpus(spark, tables_dir).counts(), k)


def top_terms_by_doc(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Each current document's k most frequent words: path, rank, word, cnt."""
    return top_terms_by(Corpus(spark, tables_dir).counts_by_doc(), ["path"], k)


def format_ranking(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Corpus top k as report lines: rank, line."""
    ranked = _top(Corpus(spark, tables_dir).counts(), k)
    return ranked.select("rank", report_line("rank", "word", "cnt").alias("line"))


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word: docs holding it and its total count."""
    return _df(Corpus(spark, tables_dir).counts_by_file(), doc="file_id")


def _counts_by_attribute(corpus: Corpus, attribute: DataFrame, name: str) -> DataFrame:
    """Word counts per (attribute, word), the attribute joined per file before counting."""
    per_file = corpus.counts_by_file()
    return per_file.join(attribute, "file_id").groupBy(name, "word").agg(F.sum("cnt").cast("long").alias("cnt"))


def top_terms_by_collection(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent words within each collection (folder under /corpus)."""
    corpus = Corpus(spark, tables_dir)
    coll = corpus.folder.file_side("path").select("file_id", collection_of("path").alias("collection"))
    return top_terms_by(_counts_by_attribute(corpus, coll, "collection"), ["collection"], k)


def top_terms_by_genre(spark: SparkSession, tables_dir: str, k: int = 25) -> DataFrame:
    """The k most frequent words per hand-labelled genre (unlabelled documents left out)."""
    corpus = Corpus(spark, tables_dir)
    genre = corpus.folder.file_side("genre").filter(F.col("genre").isNotNull())
    return top_terms_by(_counts_by_attribute(corpus, genre, "genre"), ["genre"], k)


def declared_lang(c: str = "declared_lang"):
    """Declared language trimmed of white space and lower-cased; null when null or empty."""
    lang = F.lower(F.regexp_replace(F.col(c), "(?U)\\A\\s+|\\s+\\z", ""))
    return F.when(lang != "", lang)


def clean_lang(c: str = "declared_lang"):
    """Declared language as ranked by language: cleaned, with 'unknown' for null or empty."""
    return F.coalesce(declared_lang(c), F.lit("unknown"))


def top_terms_by_language(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The k most frequent words per declared language, each without its own stop list."""
    corpus = Corpus(spark, tables_dir)
    lang = corpus.folder.file_side("declared_lang").select("file_id", clean_lang().alias("lang"))
    words = corpus.words(stop=None).join(lang, "file_id")
    stops = (
        corpus.tables.stop_lists.filter(F.col("entry").isNotNull() & ~is_blank("entry"))
        .select(F.col("list_name").alias("lang"), F.col("entry").alias("word"))
        .distinct()
    )
    kept = words.join(broadcast_if_small(stops), ["lang", "word"], "left_anti")
    return top_terms_by(count_terms_by(kept, ["lang"]), ["lang"], k)


def top_terms_by_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent words of each UTC day of writing."""
    corpus = Corpus(spark, tables_dir)
    words = corpus.words(columns=("written_at",)).withColumn("day", utc_date("written_at"))
    return top_terms_by(count_terms_by(words, ["day"]), ["day"], k)


def _n_documents_with_words(counts_by_file: DataFrame) -> int:
    return counts_by_file.select("file_id").distinct().count()


def tfidf_top_terms_by_doc(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each document's k most distinctive words by tf * ln(N / docs)."""
    corpus = Corpus(spark, tables_dir)
    per_file = corpus.stored(corpus.counts_by_file())
    n = _n_documents_with_words(per_file)
    docs = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("docs"))
    # Totals per document as a grouped aggregate (one row per document, broadcast when
    # small): a window over each document would hold a huge document's vocabulary in one task.
    totals = broadcast_if_small(per_file.groupBy("file_id").agg(F.sum("cnt").alias("total")), rows=n)
    scored = (
        per_file.join(docs, "word")
        .join(totals, "file_id")
        .withColumn("score", (F.col("cnt") / F.col("total")) * F.log(F.lit(float(n)) / F.col("docs")))
    )
    ranked = top_terms_by(scored, ["file_id"], k, order=[F.col("score").desc(), F.col("word").asc()])
    return corpus.folder.attach(ranked, "path").select("path", "rank", "word", "cnt", "score")


def stop_word_candidates(spark: SparkSession, tables_dir: str, min_share: float = 0.5) -> DataFrame:
    """Words present in at least `min_share` of the documents with words."""
    corpus = Corpus(spark, tables_dir)
    per_file = corpus.stored(corpus.counts_by_file())
    n = _n_documents_with_words(per_file)
    df = _df(per_file, doc="file_id")
    if n == 0:
        return df.limit(0).select("word", "docs", F.lit(None).cast("double").alias("share"), "cnt")
    share = (F.col("docs") / F.lit(float(n))).alias("share")
    return df.select("word", "docs", share, "cnt").filter(F.col("share") >= min_share)


def vocabulary_stats_by_doc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current document: lines, tokens, distinct words, hapax and type-token ratio."""
    corpus = Corpus(spark, tables_dir)
    per_file = corpus.counts_by_file().groupBy("file_id").agg(
        F.sum("cnt").cast("long").alias("tokens"),
        F.count(F.lit(1)).alias("distinct_words"),
        F.count(F.when(F.col("cnt") == 1, 1)).alias("hapax"),
    )
    lines = corpus.folder.lines(()).groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
    files = corpus.folder.files.select("file_id", "path")
    out = files.join(lines, "file_id", "left").join(per_file, "file_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "path",
        F.coalesce("lines", zero).alias("lines"),
        F.coalesce("tokens", zero).alias("tokens"),
        F.coalesce("distinct_words", zero).alias("distinct_words"),
        F.coalesce("hapax", zero).alias("hapax"),
        F.when(F.col("tokens") > 0, F.col("distinct_words") / F.col("tokens")).alias("ttr"),
    )


def corpus_hapax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words occurring exactly once in the corpus, with their path and line."""
    corpus = Corpus(spark, tables_dir)
    # A word kept once has a single occurrence, so the minimum file and line are that
    # occurrence's; plain min aggregates keep this a hash aggregate.
    once = (
        corpus.words()
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"), F.min("file_id").alias("file_id"), F.min("line_no").alias("line_no"))
        .filter(F.col("n") == 1)
        .select("word", "file_id", "line_no")
    )
    return corpus.folder.attach(once, "path").select("word", "path", "line_no")


def word_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept words by length in code points: occurrences and distinct words."""
    counts = Corpus(spark, tables_dir).counts()
    return counts.groupBy(code_points("word").cast("long").alias("length")).agg(
        F.sum("cnt").cast("long").alias("occurrences"), F.count(F.lit(1)).alias("distinct_words")
    )


def filter_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every split token assigned to the first rule that removes it: short, integer, stop, kept."""
    corpus = Corpus(spark, tables_dir)
    text = replace_patterns(lower_text("text"), corpus.patterns)
    tokens = corpus.folder.lines().select(F.explode(token_array(text)).alias("token")).filter(F.col("token") != "")
    stops = broadcast_if_small(corpus.stop.terms.select(F.col("term").alias("__stop")), rows=corpus.stop.size)
    flagged = tokens.join(stops, F.col("token") == F.col("__stop"), "left")
    stage = (
        F.when(code_points("token") < 3, "short")
        .when(is_integer("token"), "integer")
        .when(F.col("__stop").isNotNull(), "stop")
        .otherwise("kept")
    )
    sums = flagged.select(stage.alias("stage")).agg(
        *[F.count(F.when(F.col("stage") == s, 1)).alias(s) for s in ("short", "integer", "stop", "kept")]
    )
    return sums.select(
        F.expr("stack(4, 'short', short, 'integer', integer, 'stop', stop, 'kept', kept) AS (stage, tokens)")
    ).select("stage", F.col("tokens").cast("long"))


def canonical_top_terms(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Corpus top k after mapping each word one step to its canonical form: rank, word, cnt, forms."""
    corpus = Corpus(spark, tables_dir)
    vmap = broadcast_if_small(variant_map(corpus.tables.word_variants))
    counts = corpus.counts().join(vmap, F.col("word") == F.col("variant"), "left")
    merged = counts.groupBy(F.coalesce("canonical", "word").alias("word")).agg(
        F.sum("cnt").cast("long").alias("cnt"), F.count(F.lit(1)).alias("forms")
    )
    return _top(merged, k).select("rank", "word", "cnt", "forms")


def counts_at_two_times(corpus: Corpus, t0, t1) -> tuple[DataFrame, DataFrame]:
    """Word counts (word, cnt) of the folder at `t0` and at `t1`, from one tokenization pass.

    A landing's lines do not depend on the time, so per-file counts are computed once for
    every file current at either time and summed separately for each time.
    """
    files = corpus.tables.files
    f0 = current_files(files, t0).select("file_id", F.lit(True).alias("at0"))
    f1 = current_files(files, t1).select("file_id", F.lit(True).alias("at1"))
    either = corpus.stored(f0.join(f1, "file_id", "full"))
    n = either.count()
    lines = corpus.folder.all_lines.select("file_id", "line_no", "text")
    lines = lines_of(lines, either.select("file_id"), n)
    per_file = count_terms_by(
        clean(distinct_lines(lines), corpus.patterns, corpus.stop, corpus.min_length, False), ["file_id"]
    )
    per_file = corpus.stored(per_file.join(broadcast_if_small(either, rows=n), "file_id"))

    def at(flag: str) -> DataFrame:
        return per_file.filter(F.col(flag)).groupBy("word").agg(F.sum("cnt").cast("long").alias("cnt"))

    return at("at0"), at("at1")


def term_count_changes(spark: SparkSession, tables_dir: str, t0=T0, t1=T1) -> DataFrame:
    """Word counts of the folder at two times: word, cnt_t0, cnt_t1, delta."""
    c0, c1 = counts_at_two_times(Corpus(spark, tables_dir), t0, t1)
    both = c0.withColumnRenamed("cnt", "cnt_t0").join(c1.withColumnRenamed("cnt", "cnt_t1"), "word", "full")
    zero = F.lit(0).cast("long")
    return both.select(
        "word",
        F.coalesce("cnt_t0", zero).alias("cnt_t0"),
        F.coalesce("cnt_t1", zero).alias("cnt_t1"),
        (F.coalesce("cnt_t1", zero) - F.coalesce("cnt_t0", zero)).alias("delta"),
    )


def top_terms_rank_changes(spark: SparkSession, tables_dir: str, t0=T0, t1=T1, k: int = 100) -> DataFrame:
    """Movement of words in the corpus top k between two times: word, rank_t0, rank_t1, move."""
    c0, c1 = counts_at_two_times(Corpus(spark, tables_dir), t0, t1)
    r0 = _top(c0, k).select("word", F.col("rank").alias("rank_t0"))
    r1 = _top(c1, k).select("word", F.col("rank").alias("rank_t1"))
    both = r0.join(r1, "word", "full")
    return both.select("word", "rank_t0", "rank_t1", (F.col("rank_t0") - F.col("rank_t1")).alias("move"))


def docs_without_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current documents that yield no kept word, with the reason."""
    corpus = Corpus(spark, tables_dir)
    lines = corpus.folder.lines().groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("text").isNotNull() & ~is_blank("text"), 1)).alias("text_lines"),
    )
    with_words = corpus.words().select("file_id").distinct()
    files = corpus.folder.files.select("file_id", "path").join(with_words, "file_id", "left_anti")
    out = files.join(lines, "file_id", "left").withColumn("lines", F.coalesce("lines", F.lit(0).cast("long")))
    reason = (
        F.when(F.col("lines") == 0, "no lines")
        .when(F.coalesce("text_lines", F.lit(0)) == 0, "no text")
        .otherwise("all filtered")
    )
    return out.select("path", "lines", reason.alias("reason"))


def words_with_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept words holding a code point that is not a letter, mark or decimal digit."""
    counts = Corpus(spark, tables_dir).counts()
    return counts.filter(F.col("word").rlike("[^\\p{L}\\p{M}\\p{Nd}]")).select("word", "cnt")


COVERAGE_KS = (10, 100, 1000, 10000)


def top_terms_coverage(spark: SparkSession, tables_dir: str, ks=COVERAGE_KS) -> DataFrame:
    """Share of kept occurrences covered by the top k words, for several k."""
    corpus = Corpus(spark, tables_dir)
    counts = corpus.stored(corpus.counts())
    totals = counts.agg(F.count(F.lit(1)).alias("n"), F.sum("cnt").alias("total")).first()
    n, total = int(totals["n"]), int(totals["total"] or 0)
    top = _top(counts, max(ks))
    sums = top.agg(*[F.sum(F.when(F.col("rank") <= k, F.col("cnt")).otherwise(0)).alias(f"c{k}") for k in ks])
    rows = ", ".join(f"{k}L, {min(k, n)}L, c{k}" for k in ks)
    out = sums.select(F.expr(f"stack({len(ks)}, {rows}) AS (k, words, covered)"))
    share = F.col("covered") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return out.select(
        F.col("k").cast("long"), F.col("words").cast("long"), F.coalesce(F.col("covered"), F.lit(0)).cast("long").alias("covered"),
        share.alias("share"),
    )


def word_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverted index: word, docs, postings = [(path, cnt)] by cnt descending then path."""
    counts = Corpus(spark, tables_dir).counts_by_doc()
    grouped = counts.groupBy("word").agg(
        F.count(F.lit(1)).alias("docs"),
        F.sort_array(F.collect_list(F.struct((-F.col("cnt")).alias("neg"), "path", "cnt"))).alias("p"),
    )
    postings = F.transform("p", lambda s: F.struct(s["path"].alias("path"), s["cnt"].alias("cnt")))
    return grouped.select("word", "docs", postings.alias("postings"))


def zipf_fit(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    """Least-squares fit of ln(cnt) on ln(rank) over the top k: words, slope, intercept, r2."""
    top = _top(Corpus(spark, tables_dir).counts(), k)
    x, y = F.log(F.col("rank").cast("double")), F.log(F.col("cnt").cast("double"))
    pts = top.select(x.alias("x"), y.alias("y"))
    n = F.count(F.lit(1))
    enough = n >= 2
    return pts.agg(
        n.alias("words"),
        F.when(enough, F.regr_slope("y", "x")).alias("slope"),
        F.when(enough, F.regr_intercept("y", "x")).alias("intercept"),
        F.when(enough, F.regr_r2("y", "x")).alias("r2"),
    )


def full_word_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of the current corpus: rank, word, cnt, docs, running (count up to this rank), share of all words."""
    corpus = Corpus(spark, tables_dir)
    return rank_all(_df(corpus.counts_by_file(), doc="file_id"), corpus.stored)
