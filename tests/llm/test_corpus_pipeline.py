"""Each stage of the corpus pipeline on small made-up documents with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
from lexitally.llm import pages, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, lang_pred string, _copy string"


def _text(rng: random.Random, syllables: str, words: int) -> str:
    return " ".join("".join(rng.choices(syllables.split(), k=3)) for _ in range(words))


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, "s", len(t or ""), 99.0, "mine", "x") for i, t, lang in rows], SCHEMA)


def _ids(df) -> list:
    return sorted((r["doc_id"] for r in df.collect()), key=lambda i: (i is not None, i))


def test_language_stage(spark):
    rng = random.Random(1)
    north, south = "ska fjo dre kvi", "lla ció que ñar"
    rows = [(i, _text(rng, north if i % 2 else south, 30), "no" if i % 2 else "su") for i in range(60)]
    rows += [(70, _text(rng, north, 30), None), (70, _text(rng, north, 30), None), (71, None, "no"), (72, "", None), (73, "12 34", "su"), (None, _text(rng, south, 30), None)]
    docs = _documents(spark, rows)
    found = corpus_pipeline.with_known_language(spark, docs, "")
    assert found.columns == docs.columns and _ids(found) == [None, *range(60), 70, 70]
    assert {(r["score"], r["lang_pred"]) for r in found.collect()} == {(99.0, "mine")}
    assert {r["doc_id"]: r["lang"] for r in found.collect() if r["doc_id"] in (None, 70)} == {None: "su", 70: "no"}
    # Without any label, only texts without a letter go.
    unlabelled = _documents(spark, [(i, t, None) for i, t, _ in rows])
    assert _ids(corpus_pipeline.with_known_language(spark, unlabelled, "")) == [None, *range(60), 70, 70]
    assert corpus_pipeline.with_known_language(spark, docs.limit(0), "").count() == 0


def test_duplicate_repeat_and_benchmark_stages(spark, tmp_path):
    rng = random.Random(2)
    texts = [_text(rng, "ba ko li mu ra se ti vo", 80) for _ in range(8)]
    rows = [(i, t, "en") for i, t in enumerate(texts)] + [(20, texts[3], "en"), (3, texts[3], "en"), (21, None, None), (22, "", None), (None, texts[5], "en")]
    docs = _documents(spark, rows)
    one = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert one.columns == docs.columns and _ids(one) == [None, 0, 1, 2, 3, 4, 6, 7, 21]

    passage = texts[0][:300]
    shared = _documents(spark, [(1, f"{texts[1]} {passage}", "en"), (2, f"{passage} {texts[2]}", "en"), (3, passage, "en"), (4, None, "en")])
    left = corpus_pipeline.without_repeats(spark, shared, "")
    kept = {r["doc_id"]: r for r in left.collect()}
    assert left.columns == docs.columns and set(kept) == {1, 2, 4}
    assert kept[1]["text"].strip() == texts[1] and kept[1]["n_chars"] == len(kept[1]["text"]) and kept[1]["score"] == 99.0

    spark.createDataFrame([("q1", texts[6])], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns and len(_ids(clean)) == len(rows) - 1 and 6 not in _ids(clean)

    places = corpus_pipeline.packed(spark, docs, "")
    assert places.select("doc_id").distinct().count() == len({i for i, _, _ in rows})
    for stage in (corpus_pipeline.one_of_each_group, corpus_pipeline.without_repeats, corpus_pipeline.without_benchmarks, corpus_pipeline.packed):
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_sections_of_an_article_stay_whatever_their_ids(spark):
    page = (
        "<body><div id='menu'>Home</div><article><h2 id='privacy'>On privacy</h2><p>A first paragraph with several words in it.</p>"
        "<section id='related-work'><h3 id='comments'>Earlier comments</h3><p>Others have written about this before us.</p></section>"
        "<figure><img src='x'><figcaption>A drawing of the old harbour</figcaption></figure><div class='related'>More stories</div>"
        "<div class='comments-area'><p>Nice article, thank you so much for it.</p></div></article><form>Search here</form></body>"
    )
    row = pages.extract_text(spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")).first()
    assert row["text"].split("\n") == [
        "On privacy", "A first paragraph with several words in it.", "Earlier comments", "Others have written about this before us.",
        "A drawing of the old harbour",
    ]


def test_every_insult_of_the_labelled_texts_teaches(spark):
    rng = random.Random(4)
    word = lambda letters: "".join(rng.choices(letters, k=8))
    insults = [word("qxzjkvw") for _ in range(400)]  # made-up words
    ordinary = [word("aeiourstlnmd") for _ in range(600)]
    text = lambda *more: " ".join([*rng.choices(ordinary, k=12), *more])
    rows = [(i, text(insults[i // 8]) if i < 3200 else text(), int(i < 3200)) for i in range(9000)]
    machine = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    asked = spark.createDataFrame([(i, text(insults[i]) if i < 400 else text()) for i in range(800)], "doc_id long, text string")
    found = {r["doc_id"] for r in toxicity.score_toxicity(asked, machine).collect() if r["predicted"]}
    assert len([i for i in found if i < 400]) >= 396 and len([i for i in found if i >= 400]) <= 4
