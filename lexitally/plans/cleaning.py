"""Jobs that read the current folder and walk the cleaning chain step by step.

Each job takes a Spark session and the folder of landing tables and returns a DataFrame.
The SQL constants state the same results in DuckDB's dialect over the raw tables; the
test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.text import lower_text, replace_patterns
from lexitally.operators import tokens as tok
from lexitally.plans.corpus import Corpus

# --- reference SQL (DuckDB) -----------------------------------------------------------

# Current files (latest landing per path, not deleted, not hidden) and their distinct
# lines, with a byte-order mark opening line 1 removed.
CURRENT_DOCUMENTS_SQL = r"""
current_files AS (
  SELECT * FROM (
    SELECT f.*, string_split(path, '/')[-1] AS file_name,
           row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) AS rn
    FROM corpus_files f)
  WHERE rn = 1 AND action <> 'delete'
    AND NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))),
distinct_lines AS (
  SELECT file_id, line_no, any_value(text) AS text, any_value(written_at) AS written_at,
         any_value(landed_at) AS landed_at
  FROM corpus_lines GROUP BY file_id, line_no),
docs AS (
  SELECT c.path, c.file_name, c.file_id, l.line_no, l.written_at, l.landed_at,
         CASE WHEN l.line_no = 1 AND starts_with(l.text, chr(65279)) THEN substr(l.text, 2)
              ELSE l.text END AS text
  FROM distinct_lines l JOIN current_files c USING (file_id))
"""

# Tokens of lower-cased text split on the five ASCII delimiters, numbered from 1.
SPLIT_TOKENS_CTE_SQL = r"""
split_arrays AS (
  SELECT path, line_no,
         regexp_split_to_array(trim(lower(text), ' ' || chr(9) || chr(10) || chr(13) || chr(12)),
                               '[ \t\n\r\f]+') AS arr
  FROM docs WHERE text IS NOT NULL),
split AS (
  SELECT * FROM (
    SELECT path, line_no, generate_subscripts(arr, 1) AS pos, unnest(arr) AS token FROM split_arrays)
  WHERE token <> '')
"""

# Kept words: the default pattern list is the 32 ASCII punctuation characters.
WORDS_CTE_SQL = r"""
stop_terms AS (
  SELECT DISTINCT entry AS term FROM stop_lists
  WHERE list_name = 'default' AND NOT regexp_full_match(entry, '\s*')),
clean_arrays AS (
  SELECT path, file_id, line_no, written_at, landed_at,
         regexp_split_to_array(
           trim(regexp_replace(lower(text), '[[:punct:]]', ' ', 'g'),
                ' ' || chr(9) || chr(10) || chr(13) || chr(12)),
           '[ \t\n\r\f]+') AS arr
  FROM docs WHERE text IS NOT NULL),
pieces AS (
  SELECT * FROM (
    SELECT path, file_id, line_no, written_at, landed_at, generate_subscripts(arr, 1) AS pos,
           unnest(arr) AS word
    FROM clean_arrays)
  WHERE word <> ''),
words AS (
  SELECT path, file_id, line_no, written_at, landed_at, pos, word FROM pieces
  WHERE length(word) >= 3
    AND NOT regexp_full_match(word, '[-+]?[0-9]*')
    AND word NOT IN (SELECT term FROM stop_terms))
"""

SCAN_DOCUMENTS_SQL = (
    "WITH" + CURRENT_DOCUMENTS_SQL + "SELECT path, file_name, file_id, line_no, text FROM docs"
)
SCAN_TEXT_LINES_SQL = "WITH" + CURRENT_DOCUMENTS_SQL + "SELECT text FROM docs"
LOWERCASE_TEXT_SQL = "WITH" + CURRENT_DOCUMENTS_SQL + "SELECT path, line_no, lower(text) AS text FROM docs"
STRIP_PUNCTUATION_SQL = (
    "WITH" + CURRENT_DOCUMENTS_SQL
    + "SELECT path, line_no, regexp_replace(lower(text), '[[:punct:]]', ' ', 'g') AS text FROM docs"
)
SPLIT_TOKENS_SQL = "WITH" + CURRENT_DOCUMENTS_SQL + "," + SPLIT_TOKENS_CTE_SQL + "SELECT path, line_no, pos, token FROM split"
FILTER_SHORT_TOKENS_SQL = SPLIT_TOKENS_SQL + " WHERE length(token) >= 3"
DROP_INTEGER_TOKENS_SQL = SPLIT_TOKENS_SQL + " WHERE NOT regexp_full_match(token, '[-+]?[0-9]*')"
REMOVE_STOP_WORDS_SQL = (
    SPLIT_TOKENS_SQL
    + r" WHERE token NOT IN (SELECT entry FROM stop_lists WHERE list_name = 'default'"
    + r" AND NOT regexp_full_match(entry, '\s*'))"
)
TOKENIZE_WORDS_SQL = "WITH" + CURRENT_DOCUMENTS_SQL + "," + WORDS_CTE_SQL + "SELECT path, line_no, pos, word FROM words"


# --- jobs -----------------------------------------------------------------------------


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the current folder tagged with path and file name, each line once."""
    return Corpus(spark, tables_dir).folder.documents()


def scan_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bare text of every current line (the multiset of line texts)."""
    return Corpus(spark, tables_dir).folder.lines().select("text")


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Corpus(spark, tables_dir).folder.documents(file_columns=("path",)).select("path", "line_no", "text")


def lowercase_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current line lower-cased."""
    return _documents(spark, tables_dir).withColumn("text", lower_text("text"))


def strip_punctuation(spark: SparkSession, tables_dir: str, list_name: str = "default") -> DataFrame:
    """Every current line lower-cased, each skip-pattern match replaced by a space."""
    corpus = Corpus(spark, tables_dir, patterns=list_name)
    docs = corpus.folder.documents(file_columns=("path",)).select("path", "line_no", "text")
    return docs.withColumn("text", replace_patterns(lower_text("text"), corpus.patterns))


def split_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every lower-cased current line, numbered within the line, no filtering."""
    lowered = lowercase_text(spark, tables_dir)
    return tok.split_tokens(lowered, "text", "token", "pos").select("path", "line_no", "pos", "token")


def filter_short_tokens(spark: SparkSession, tables_dir: str, min_length: int = tok.MIN_LENGTH) -> DataFrame:
    """Split tokens of at least `min_length` code points."""
    return tok.filter_short_tokens(split_tokens(spark, tables_dir), min_length)


def drop_integer_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split tokens that are not wholly a sign and ASCII digits."""
    return tok.drop_integer_tokens(split_tokens(spark, tables_dir))


def remove_stop_words(spark: SparkSession, tables_dir: str, list_name: str = "default") -> DataFrame:
    """Split tokens that equal no entry of the stop list (exact comparison)."""
    corpus = Corpus(spark, tables_dir, stop_list=list_name)
    return tok.remove_stop_words(split_tokens(spark, tables_dir), corpus.stop)


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept words of every current line: path, line_no, pos, word."""
    return Corpus(spark, tables_dir).document_words(with_pos=True)
