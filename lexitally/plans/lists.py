"""Jobs over the cleaning lists: loading and reviewing them, variant chains and families.

The variant graph jobs are iterative. Each round is a join of the current frontier with
the (broadcast, size-checked) variant map; a round's result is checkpointed to the shared
checkpoint folder so the lineage, and the plan, stays the size of one round however many
rounds a long chain needs. Iteration stops when a round changes nothing, so no chain is
cut short.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.text import literal_character, lower_text
from lexitally.plans.cleaning import CURRENT_DOCUMENTS_SQL, WORDS_CTE_SQL
from lexitally.plans.corpus import Corpus
from lexitally.session import broadcast_if_small, ensure_checkpoint_dir, fresh_dir
from lexitally.sources.lists import load_stop_list as validate_stop_list
from lexitally.sources.lists import skip_pattern_table, stop_list_entries, variant_map, variant_pairs
from lexitally.sources.tables import CorpusTables

LOAD_STOP_LIST_SQL = r"""
SELECT entry AS term, min(line_no)::BIGINT AS first_line, count(*)::BIGINT AS occurrences,
       (regexp_matches(entry, '[[:upper:]]') OR contains(entry, '"')
        OR regexp_matches(entry, '^\s') OR regexp_matches(entry, '\s$')) AS suspect
FROM stop_lists
WHERE list_name = 'default' AND NOT regexp_full_match(entry, '\s*')
GROUP BY entry
"""

LOAD_SKIP_PATTERNS_SQL = r"""
SELECT pattern, min(line_no)::BIGINT AS first_line,
       row_number() OVER (ORDER BY min(line_no), pattern)::BIGINT AS seq
FROM skip_patterns
WHERE list_name = 'default' AND NOT regexp_full_match(pattern, '\s*')
GROUP BY pattern
"""


def load_stop_list(
    spark: SparkSession, tables_dir: str, list_name: str = "default", warnings_dir: str | None = None
) -> DataFrame:
    """Validated stop-list table: term, first_line, occurrences, suspect.

    Fails if the list does not exist or has no non-blank entry. Suspect entries (which can
    never match a lower-cased token) are written to a warning side table.
    """
    tables = CorpusTables(spark, tables_dir)
    validate_stop_list(tables.stop_lists, list_name)
    entries = stop_list_entries(tables.stop_lists, list_name)
    entries.filter("suspect").write.parquet(warnings_dir or fresh_dir(spark, f"stop-list-warnings-{list_name}"))
    return entries


STOP_LIST_REVIEW_SQL = (
    "WITH" + CURRENT_DOCUMENTS_SQL + "," + WORDS_CTE_SQL
    + r""", candidates AS (
  SELECT word, count(*) AS n FROM pieces
  WHERE length(word) >= 3 AND NOT regexp_full_match(word, '[-+]?[0-9]*') GROUP BY word),
entries AS (
  SELECT entry AS term, min(line_no)::BIGINT AS first_line FROM stop_lists
  WHERE list_name = 'default' AND NOT regexp_full_match(entry, '\s*') GROUP BY entry)
SELECT e.term, e.first_line, coalesce(c.n, 0)::BIGINT AS removed,
       (regexp_matches(e.term, '[[:upper:]]') OR contains(e.term, '"')
        OR regexp_matches(e.term, '^\s') OR regexp_matches(e.term, '\s$')) AS suspect
FROM entries e LEFT JOIN candidates c ON c.word = e.term"""
)


def stop_list_review(spark: SparkSession, tables_dir: str, list_name: str = "default") -> DataFrame:
    """Per stop-list entry: how many word occurrences it removes from the current corpus.

    Tokens are those that pass the length and integer rules after pattern stripping, so
    `removed` is exactly what the entry takes out of the counts. An entry that removes
    nothing is either unused in this corpus or, if `suspect`, unable to match any
    lower-cased token. Columns: term, first_line, removed, suspect.
    """
    corpus = Corpus(spark, tables_dir, stop_list=list_name)
    entries = stop_list_entries(corpus.tables.stop_lists, list_name)
    candidates = corpus.words(stop=None).groupBy("word").agg(F.count(F.lit(1)).alias("removed"))
    matched = entries.join(candidates, F.col("term") == F.col("word"), "left")
    return matched.select("term", "first_line", F.coalesce("removed", F.lit(0)).cast("long").alias("removed"), "suspect")


def load_skip_patterns(spark: SparkSession, tables_dir: str, list_name: str = "default") -> DataFrame:
    """Validated pattern table: pattern, first_line, seq; fails on a pattern that does not compile."""
    return skip_pattern_table(CorpusTables(spark, tables_dir).skip_patterns, list_name)


def pattern_match_counts(spark: SparkSession, tables_dir: str, list_name: str = "extended") -> DataFrame:
    """Per pattern of a list: matches it replaced and lines where it matched at least once.

    Patterns apply in list order to the lower-cased text, each to the output of the one
    before, exactly as in cleaning; a pattern's count is taken on the text it sees. A run
    of consecutive single-character patterns only turns characters into spaces, so one regex
    pass keeps the line's characters of the run, its marks, and one ``translate`` replaces
    them. Every other pattern is one step of ``regexp_count`` and ``regexp_replace``. Lines
    with equal marks and counts are grouped before the marks are told apart by pattern.
    """
    corpus = Corpus(spark, tables_dir, patterns=list_name)
    patterns = corpus.patterns
    lines = corpus.folder.lines().select(lower_text("text").alias("t"))
    text = F.col("t")
    done: list[str] = []
    matches: list[Column] = []
    while len(matches) < len(patterns):
        i = j = len(matches)
        while j < len(patterns) and literal_character(patterns[j]) not in (None, " "):
            j += 1
        if j > i:
            chars = [literal_character(p) for p in patterns[i:j]]
            run = "".join(dict.fromkeys(chars))
            others = "[^" + "".join(f"\\x{{{ord(c):x}}}" for c in run) + "]+"
            marks = F.regexp_replace(text, F.lit(others), F.lit("")).alias(f"m{i}")
            lines = lines.select(*done, marks, F.translate(text, run, " " * len(run)).alias("t"))
            of = lambda c, m=F.col(f"m{i}"): F.length(m) - F.length(F.translate(m, c, ""))
            # a character that an earlier pattern of the run replaced is no longer there
            matches += [F.lit(0) if c in chars[:x] else of(c) for x, c in enumerate(chars)]
        else:
            p = patterns[i]
            lines = lines.select(*done, F.regexp_count(text, F.lit(p)).alias(f"m{i}"), F.regexp_replace(text, p, " ").alias("t"))
            matches.append(F.col(f"m{i}"))
        done.append(f"m{i}")
    alike = lines.groupBy(*done).agg(F.count(F.lit(1)).alias("n"))
    per_pattern = F.array(*[F.struct(F.lit(i + 1).alias("seq"), m.alias("m")) for i, m in enumerate(matches)])
    tall = alike.select("n", F.explode(per_pattern).alias("x")).select("x.seq", "x.m", "n")
    sums = tall.groupBy("seq").agg(
        F.sum(F.col("m") * F.col("n")).alias("matches"), F.sum(F.when(F.col("m") > 0, F.col("n"))).alias("lines")
    )
    names = F.array(*[F.struct(F.lit(i + 1).alias("seq"), F.lit(p).alias("pattern")) for i, p in enumerate(patterns)])
    listed = lines.sparkSession.range(1).select(F.explode(names).alias("p")).select("p.seq", "p.pattern")
    zero = F.lit(0).cast("long")
    return listed.join(sums, "seq", "left").select(
        "pattern", F.col("seq").cast("long"), F.coalesce("matches", zero).alias("matches"),
        F.coalesce("lines", zero).alias("lines"),
    )


def _checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage by writing the frame to the shared checkpoint folder."""
    return df.checkpoint(eager=True)


def resolve_chains(vmap: DataFrame) -> DataFrame:
    """Follow variant -> canonical until a word that is not a variant, or a repeated word.

    Every walker carries the words it visited; walks are as long as the chains in the
    map, and each round advances every unfinished walker by one mapping. A walk that
    returns to a visited word has entered a cycle and resolves to the smallest word of
    that cycle. Output: variant, canonical, steps.
    """
    spark = vmap.sparkSession
    ensure_checkpoint_dir(spark)
    vmap = vmap.select(F.col("variant").alias("__from"), F.col("canonical").alias("__to"))
    vmap = broadcast_if_small(vmap)
    active = vmap.select(
        F.col("__from").alias("variant"), F.col("__from").alias("cur"),
        F.array(F.col("__from")).alias("visited"), F.lit(0).cast("long").alias("steps"),
    )
    parts: list[DataFrame] = []
    while True:
        step = active.join(vmap, F.col("cur") == F.col("__from"), "left")
        nxt = F.col("__to")
        finished_end = step.filter(nxt.isNull()).select(
            "variant", F.col("cur").alias("canonical"), "steps"
        )
        moved = step.filter(nxt.isNotNull()).withColumn("steps", F.col("steps") + 1)
        pos = F.array_position("visited", nxt)
        cycle = moved.filter(pos > 0).select(
            "variant",
            F.array_min(F.slice("visited", pos.cast("int"), F.size("visited"))).alias("canonical"),
            "steps",
        )
        # Each round's finished walkers are stored once; the parts are combined at the end.
        parts.append(_checkpointed(finished_end.unionByName(cycle)))
        active = _checkpointed(
            moved.filter(pos == 0).select(
                "variant", nxt.alias("cur"), F.concat("visited", F.array(nxt)).alias("visited"), "steps"
            )
        )
        if active.isEmpty():
            return reduce(DataFrame.unionByName, parts)


def resolve_variant_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned variant with its final canonical word and the steps to reach it."""
    return resolve_chains(variant_map(CorpusTables(spark, tables_dir).word_variants))


def connected_families(pairs: DataFrame) -> DataFrame:
    """Connected components of an undirected word graph by min-label propagation.

    Each round every word takes the smallest label among itself and its neighbours; the
    rounds stop when no label changes, which takes as many rounds as the widest family is
    across. Output: word, family (smallest word of its component), size.
    """
    spark = pairs.sparkSession
    ensure_checkpoint_dir(spark)
    edges = pairs.select(F.col("variant").alias("a"), F.col("canonical").alias("b"))
    edges = _checkpointed(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = _checkpointed(edges.select(F.col("a").alias("word")).distinct().withColumn("label", F.col("word")))
    while True:
        offers = edges.join(labels, F.col("a") == F.col("word")).select(F.col("b").alias("word"), "label")
        new = labels.unionByName(offers).groupBy("word").agg(F.min("label").alias("label"))
        new = _checkpointed(new)
        changed = new.join(labels.withColumnRenamed("label", "old"), "word").filter(F.col("label") < F.col("old"))
        if changed.isEmpty():
            break
        labels = new
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("word", F.col("label").alias("family"), "size")


def variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families of words linked by the variant table, named by their smallest member."""
    return connected_families(variant_pairs(CorpusTables(spark, tables_dir).word_variants))


def stop_list_fixpoint(spark: SparkSession, tables_dir: str, min_share: float = 0.5) -> DataFrame:
    """Grow the stop list with words in at least `min_share` of the documents until none qualifies.

    A word's document count does not depend on which other words are stop words, so it
    is computed once; each round only recounts the documents that still have a word
    outside the grown list. Output: word, round, share.
    """
    ensure_checkpoint_dir(spark)
    corpus = Corpus(spark, tables_dir)
    presence = _checkpointed(corpus.counts_by_file().select("file_id", "word"))
    docs = _checkpointed(presence.groupBy("word").agg(F.count(F.lit(1)).alias("docs")))
    added = None
    n_added = 0
    rnd = 0
    while True:
        rnd += 1
        remaining = presence if added is None else presence.join(
            broadcast_if_small(added.select("word"), rows=n_added), "word", "left_anti"
        )
        n = remaining.select("file_id").distinct().count()
        if n == 0:
            break
        pool = docs if added is None else docs.join(added.select("word"), "word", "left_anti")
        new = pool.filter(F.col("docs") / F.lit(float(n)) >= min_share).select(
            "word", F.lit(rnd).cast("long").alias("round"), (F.col("docs") / F.lit(float(n))).alias("share")
        )
        new = _checkpointed(new)
        k = new.count()
        if k == 0:
            break
        added = new if added is None else _checkpointed(added.unionByName(new))
        n_added += k
    if added is None:
        return spark.createDataFrame([], "word STRING, round BIGINT, share DOUBLE")
    return added
