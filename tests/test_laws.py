"""Laws that tie the counting jobs together, checked on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest
from conftest import tables
from pyspark.sql import functions as F

from lexitally.operators.ranking import top_terms
from lexitally.plans import counting
from lexitally.plans.corpus import Corpus


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return tables(request.param)


def test_counts_agree(spark, folder):
    by_doc = counting.count_terms_by_doc(spark, folder)
    terms = counting.count_terms(spark, folder)
    kept = counting.count_kept_tokens(spark, folder).first()["input_words"]
    summed = by_doc.groupBy("word").agg(F.sum("cnt").alias("cnt"))
    assert summed.exceptAll(terms).isEmpty() and terms.exceptAll(summed.select("word", F.col("cnt").cast("long"))).isEmpty()
    assert terms.agg(F.sum("cnt")).first()[0] == kept
    assert by_doc.filter(F.col("cnt") < 1).isEmpty()


def test_stage_counts_account_for_every_token(spark, folder):
    stages = {r["stage"]: r["tokens"] for r in counting.filter_stage_counts(spark, folder).collect()}
    assert list(stages) == ["short", "integer", "stop", "kept"]
    assert stages["kept"] == counting.count_kept_tokens(spark, folder).first()[0]


def test_length_histogram_sums(spark, folder):
    h = counting.word_length_histogram(spark, folder).agg(F.sum("occurrences"), F.sum("distinct_words")).first()
    assert h[0] == counting.count_kept_tokens(spark, folder).first()[0]
    assert h[1] == counting.count_terms(spark, folder).count()


def test_top_k_is_prefix_of_top_k_plus_one(spark, folder):
    counts = Corpus(spark, folder).counts()
    a = [tuple(r) for r in top_terms(counts, 40).orderBy("rank").collect()]
    b = [tuple(r) for r in top_terms(counts, 41).orderBy("rank").collect()]
    assert a == b[:40]


def test_sorted_order_is_delivered(spark, folder):
    rows = counting.sort_by_frequency(spark, folder).collect()
    keys = [(-r["cnt"], r["word"].encode("utf-8")) for r in rows]
    assert keys == sorted(keys)


def test_repartitioned_input_changes_nothing(spark, folder, tmp_path):
    lines = spark.read.parquet(f"{folder}/corpus_lines.parquet").repartition(13)
    split = str(tmp_path / "tables")
    lines.write.parquet(f"{split}/corpus_lines.parquet")
    for t in ("corpus_files", "stop_lists", "skip_patterns", "word_variants"):
        spark.read.parquet(f"{folder}/{t}.parquet").write.parquet(f"{split}/{t}.parquet")
    a = counting.top_terms_by_doc(spark, folder)
    b = counting.top_terms_by_doc(spark, split)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_document_frequency_bounds(spark, folder):
    df = counting.document_frequency(spark, folder)
    n_docs = Corpus(spark, folder).counts_by_file().select("file_id").distinct().count()
    assert df.filter((F.col("docs") > F.col("cnt")) | (F.col("docs") > n_docs)).isEmpty()


def test_coverage_and_zipf_shapes(spark, folder):
    cov = counting.top_terms_coverage(spark, folder).orderBy("k").collect()
    assert [r["k"] for r in cov] == [10, 100, 1000, 10000]
    assert all(0 < r["share"] <= 1 for r in cov)
    assert [r["covered"] for r in cov] == sorted(r["covered"] for r in cov)
    z = counting.zipf_fit(spark, folder).first()
    assert z["words"] == min(1000, counting.count_terms(spark, folder).count())
    assert z["slope"] < 0 and 0 <= z["r2"] <= 1


def test_changes_between_times_equal_separate_counts(spark, folder):
    corpus = Corpus(spark, folder)
    a = {r["word"]: r["cnt"] for r in corpus.at(counting.T0).counts().collect()}
    b = {r["word"]: r["cnt"] for r in corpus.at(counting.T1).counts().collect()}
    got = {r["word"]: (r["cnt_t0"], r["cnt_t1"], r["delta"]) for r in counting.term_count_changes(spark, folder).collect()}
    assert got == {w: (a.get(w, 0), b.get(w, 0), b.get(w, 0) - a.get(w, 0)) for w in set(a) | set(b)}


def test_split_then_join_equals_collapsed_text(spark, folder):
    import re

    from lexitally.plans import cleaning

    tokens = {}
    for r in cleaning.split_tokens(spark, folder).collect():
        tokens.setdefault((r["path"], r["line_no"]), []).append((r["pos"], r["token"]))
    for r in cleaning.lowercase_text(spark, folder).collect():
        expected = re.sub(r"[ \t\n\r\f]+", " ", r["text"] or "").strip(" ")
        got = " ".join(t for _, t in sorted(tokens.get((r["path"], r["line_no"]), [])))
        assert got == expected


def test_lower_case_is_idempotent_and_patterns_keep_length(spark, folder):
    from lexitally.functions.text import code_points, lower_text
    from lexitally.plans import cleaning

    lowered = cleaning.lowercase_text(spark, folder)
    assert lowered.filter(lower_text("text") != F.col("text")).isEmpty()
    stripped = cleaning.strip_punctuation(spark, folder).withColumnRenamed("text", "s")
    both = stripped.join(lowered, ["path", "line_no"])
    assert both.filter(code_points("s") != code_points("text")).isEmpty()


def test_stop_list_fixpoint_equals_round_by_round_simulation(spark, folder):
    from lexitally.plans import lists

    present = {}
    for r in Corpus(spark, folder).counts_by_doc().collect():
        present.setdefault(r["path"], set()).add(r["word"])
    added, rnd, expected = set(), 0, {}
    while True:
        rnd += 1
        docs = [ws - added for ws in present.values() if ws - added]
        if not docs:
            break
        counts = {}
        for ws in docs:
            for w in ws:
                counts[w] = counts.get(w, 0) + 1
        new = {w: c / len(docs) for w, c in counts.items() if c / len(docs) >= 0.5}
        if not new:
            break
        for w, share in new.items():
            expected[w] = (rnd, share)
        added |= set(new)
    got = {r["word"]: (r["round"], r["share"]) for r in lists.stop_list_fixpoint(spark, folder).collect()}
    assert set(got) == set(expected)
    assert all(got[w][0] == expected[w][0] and abs(got[w][1] - expected[w][1]) < 1e-12 for w in got)
