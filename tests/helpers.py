"""Helpers for building small corpora and comparing results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

CORPUS_TABLES = ("corpus_files", "corpus_lines", "stop_lists", "skip_patterns", "word_variants")

# The 32 ASCII punctuation characters, each escaped, as a default pattern list holds them.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
STANDARD_STOP_WORDS = "the and that for was with this are from der die und que les des los".split()

T = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, tuple):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in CORPUS_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def duck_rows(con, sql: str):
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def write_corpus(spark, folder: str, docs: dict[str, list[str | None]], stop_words=STANDARD_STOP_WORDS,
                 patterns=None, files_extra=(), lines_extra=(), variants=()):
    """Write corpus tables for small hand-made documents: {path: [line, ...]}."""
    patterns = ["\\" + c for c in ASCII_PUNCTUATION] if patterns is None else patterns
    files, lines = [], []
    for i, (path, texts) in enumerate(docs.items(), start=1):
        landed = T + dt.timedelta(minutes=i)
        files.append((i, path, "add", "en", None, landed, landed))
        for n, text in enumerate(texts, start=1):
            lines.append((i, n, text, landed, landed))
    files += list(files_extra)
    lines += list(lines_extra)
    spark.createDataFrame(
        files,
        "file_id BIGINT, path STRING, action STRING, declared_lang STRING, genre STRING, "
        "modified_at TIMESTAMP, landed_at TIMESTAMP",
    ).write.parquet(f"{folder}/corpus_files.parquet")
    spark.createDataFrame(
        lines, "file_id BIGINT, line_no BIGINT, text STRING, written_at TIMESTAMP, landed_at TIMESTAMP"
    ).write.parquet(f"{folder}/corpus_lines.parquet")
    spark.createDataFrame(
        [("default", i + 1, w) for i, w in enumerate(stop_words)], "list_name STRING, line_no BIGINT, entry STRING"
    ).write.parquet(f"{folder}/stop_lists.parquet")
    spark.createDataFrame(
        [("default", i + 1, p) for i, p in enumerate(patterns)], "list_name STRING, line_no BIGINT, pattern STRING"
    ).write.parquet(f"{folder}/skip_patterns.parquet")
    spark.createDataFrame(
        list(variants), "variant STRING, canonical STRING, lang STRING"
    ).write.parquet(f"{folder}/word_variants.parquet")
    return folder
