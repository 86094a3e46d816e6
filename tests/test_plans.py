"""Physical plans: built-in operators only, filters pushed to the scan, bounded top-k."""

from __future__ import annotations

import pytest
from conftest import tables

from lexitally.plans import cleaning, counting, lists


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job", [cleaning.tokenize_words, counting.count_terms, counting.top_terms, counting.top_terms_by_doc]
)
def test_no_python_evaluation(spark, job):
    p = plan(job(spark, tables("sf0.01")))
    assert "PythonUDF" not in p and "EvalPython" not in p and "ArrowEvalPython" not in p


def test_corpus_top_k_is_take_ordered(spark):
    p = plan(counting.top_terms(spark, tables("sf0.01")))
    assert "TakeOrderedAndProject" in p


def test_per_document_top_k_limits_groups_before_the_shuffle(spark):
    df = counting.top_terms_by_doc(spark, tables("sf0.01"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in final


def test_lines_scan_reads_only_needed_columns_and_joins_by_broadcast(spark):
    p = plan(counting.count_terms(spark, tables("sf0.01")))
    assert "ReadSchema: struct<file_id:bigint,line_no:bigint,text:string>" in p
    assert "BroadcastHashJoin" in p and "LeftSemi" in p and "LeftAnti" in p


def test_counting_uses_hash_aggregates_on_lines(spark):
    p = plan(counting.count_terms(spark, tables("sf0.01")))
    assert "HashAggregate(keys=[file_id" in p


def test_pattern_matches_are_told_apart_after_grouping_the_lines(spark):
    p = plan(lists.pattern_match_counts(spark, tables("sf0.001")))
    assert "Generate explode" in p and p.index("Generate explode(array(struct(seq, 1, m") < p.index("HashAggregate(keys=[m0")
