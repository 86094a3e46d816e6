"""What a change of the word lists would do to the reports, before the change is made.

The current corpus is cleaned by the patterns in use and by the proposed ones. Lines that both
leave the same are split and counted once for both runs. The runs share one count table, from
which each removes its own stop words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.text import lower_text, replace_patterns
from lexitally.operators.tokens import keep_words, remove_stop_words, split_tokens
from lexitally.plans.cleaning import WORDS_CTE_SQL
from lexitally.plans.corpus import DEFAULT_LIST, Corpus
from lexitally.plans.report import FREQUENCY_REPORT_SQL, K, corpus_ranking, document_labels, document_ranking, report_rows, report_sql
from lexitally.session import fresh_dir
from lexitally.sinks.text import write_counts
from lexitally.sources.lists import StopList, load_skip_patterns, load_stop_list

#: The proposed lists: patterns that also cover typographic marks, and stop words of several languages.
PATTERNS, STOP_LISTS = "extended", ("default", "en", "de", "es", "fr")

# The patterns of a list are applied as one alternation.
_NEW_WORDS_SQL = WORDS_CTE_SQL.replace("list_name = 'default'", f"list_name IN {STOP_LISTS}").replace(
    "'[[:punct:]]'",
    f"(SELECT string_agg('(?:' || pattern || ')', '|') FROM skip_patterns WHERE list_name = '{PATTERNS}'"
    r" AND NOT regexp_full_match(pattern, '\s*'))",
)
PREVIEW_LIST_CHANGE_SQL = f"""
SELECT scope, label, word, max(rank) FILTER (WHERE run = 'old') AS old_rank, max(rank) FILTER (WHERE run = 'new') AS new_rank,
       max(cnt) FILTER (WHERE run = 'old') AS old_cnt, max(cnt) FILTER (WHERE run = 'new') AS new_cnt
FROM (SELECT 'old' AS run, * FROM ({FREQUENCY_REPORT_SQL}) UNION ALL SELECT 'new', * FROM ({report_sql(_NEW_WORDS_SQL)}))
GROUP BY scope, label, word
"""


def joined_stop_lists(stop_lists: DataFrame, names: Sequence[str]) -> StopList:
    """The entries of several stop lists as one; fails if any of them is missing or empty."""
    lists = [load_stop_list(stop_lists, name) for name in names]
    terms = lists[0].terms
    for more in lists[1:]:
        terms = terms.union(more.terms)
    return StopList("+".join(names), terms.distinct(), sum(x.size for x in lists))


def preview_list_change(
    spark: SparkSession, tables_dir: str, patterns: str = PATTERNS, stop_lists: Sequence[str] = STOP_LISTS, k: int = K
) -> DataFrame:
    """Every report word's place now and under the proposed lists.

    Columns: scope, label, word, old_rank, new_rank, old_cnt, new_cnt. A word that one of the
    two reports lacks has no rank and count there. Fails if a list is missing, has no usable
    entry, or holds a pattern that does not compile.
    """
    corpus = Corpus(spark, tables_dir, stop_list=DEFAULT_LIST, patterns=DEFAULT_LIST)
    rules = {
        "old": (corpus.patterns, corpus.stop),
        "new": (load_skip_patterns(corpus.tables.skip_patterns, patterns).patterns, joined_stop_lists(corpus.tables.stop_lists, stop_lists)),
    }
    lowered = corpus.folder.lines().select("file_id", lower_text("text").alias("text"))
    cleaned = lowered.select("file_id", *(replace_patterns("text", rule[0]).alias(run) for run, rule in rules.items()))
    of_run = lambda text, old, new: F.struct(F.col(text).alias("text"), F.lit(old).alias("old"), F.lit(new).alias("new"))
    texts = F.when(F.col("old") == F.col("new"), F.array(of_run("old", 1, 1))).otherwise(F.array(of_run("old", 1, 0), of_run("new", 0, 1)))
    tokens = split_tokens(cleaned.select("file_id", F.inline(texts)), "text", "word", pos=None)
    found = keep_words(tokens, None, corpus.min_length, "word")
    counts = found.groupBy("file_id", "word").agg(*(F.sum(run).alias(run) for run in rules))
    stored = fresh_dir(spark, "list-change")
    write_counts(corpus.folder.attach(counts, "path").select("path", "word", *rules), stored)

    labels = document_labels(corpus)
    reports = []
    for run, (_, stop) in rules.items():
        own = spark.read.parquet(stored).filter(F.col(run) > 0).select("path", "word", F.col(run).alias("cnt"))
        own = remove_stop_words(own, stop, "word")
        reports.append(report_rows(corpus_ranking(own, k), document_ranking(own, labels, k)).withColumn("run", F.lit(run)))
    of = lambda value, run: F.max(F.when(F.col("run") == run, F.col(value))).alias(f"{run}_{value}")
    return reports[0].unionByName(reports[1]).groupBy("scope", "label", "word").agg(
        of("rank", "old"), of("rank", "new"), of("cnt", "old"), of("cnt", "new")
    )
