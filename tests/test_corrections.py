"""Edge cases with rows made up for the test: locale, repeated patterns, huge files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexitally.functions.text import lower_text
from lexitally.operators.classify import predict, scores, train
from lexitally.plans.lists import pattern_match_counts
from lexitally.plans.sketches import approx_distinct_words
from lexitally.sources.folder import lines_of
from lexitally.sources.textfiles import land_text_folder


def test_lower_case_does_not_follow_the_locale(spark):
    locale = spark._jvm.java.util.Locale
    before = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        row = spark.createDataFrame([("TITLE É",)], "t string").select(lower_text("t").alias("t"))
        assert row.first().t == "title é" and row.dtypes == [("t", "string")]
    finally:
        locale.setDefault(before)


def test_no_labels_means_no_prediction(spark):
    none = spark.createDataFrame([], "doc long, label string, word string, cnt long")
    asked = spark.createDataFrame([(1, "word", 2)], "doc long, word string, cnt long")
    assert predict(scores(train(none), asked)).collect() == []


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("texts")
    (folder / "a b#c+d%e.txt").write_text("dash - here -\n")
    (folder / "empty.txt").write_text("")
    lists = tmp_path_factory.mktemp("lists")
    (lists / "patterns").write_text("-\n\\-\n")
    (lists / "stop").write_text("dash\nhere\n")
    return land_text_folder(spark, str(folder), str(lists / "tables"), str(lists / "stop"), str(lists / "patterns"))


def test_empty_files_are_landed(spark, landed):
    names = spark.read.parquet(f"{landed}/corpus_files.parquet").select(F.substring_index("path", "/", -1)).collect()
    assert sorted(r[0] for r in names) == ["a b#c+d%e.txt", "empty.txt"]
    folders = spark.read.parquet(f"{landed}/corpus_files.parquet").select(F.regexp_replace("path", "/[^/]*$", "")).distinct()
    assert folders.count() == 1


def test_a_repeated_pattern_finds_nothing_left(spark, landed):
    found = pattern_match_counts(spark, landed, "default").collect()
    assert {r.pattern: r.matches for r in found} == {"-": 2, "\\-": 0}


def test_a_corpus_without_words_has_none(spark, landed):
    assert {(r.collection, r.distinct_est) for r in approx_distinct_words(spark, landed).collect()} == {("*", 0)}


def test_a_file_with_very_many_lines_is_split(spark, tmp_path):
    rows = spark.range(200_000).select((F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id"))).alias("file_id"), F.col("id").alias("line_no"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    rows.repartition(8).write.parquet(str(tmp_path / "lines"))
    rows.select("file_id").distinct().write.parquet(str(tmp_path / "files"))
    lines, files = (spark.read.parquet(str(tmp_path / name)) for name in ("lines", "files"))
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    for key, value in low.items():
        spark.conf.set(key, value)
    try:
        once = lines_of(lines, files, n_files=10**9).distinct()
        assert len(once.collect()) == 200_000
        assert "skew=true" in once._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in low:
            spark.conf.unset(key)


def test_a_task_gets_whole_stretches_of_a_document(spark):
    lines = spark.range(12_000).selectExpr("id % 4 AS file_id", "id div 4 AS line_no", "string(id) AS text")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        dealt = lines_of(lines, lines.select("file_id").distinct(), n_files=10**9).withColumn("task", F.spark_partition_id())
        stretches = dealt.selectExpr("file_id", "line_no div 1000 AS stretch", "task").distinct().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(stretches) == 12 and len({r.task for r in stretches}) > 1
