"""Text preparation operators against direct computations on small made-up rows.

All texts here are invented for the tests, insults, markup and odd characters included.
"""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from lexitally.llm import contamination, language, nearest, packing, pages, simhash, suffixes, token_counts, toxicity, windows

SCHEMA = "doc_id long, text string, n_tokens int, start string, score string"
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(7)
    syllables = ["ba", "Ko", "li", "ß", "é", "mu", "ra", "漢", "x"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    shared = " ".join(word() for _ in range(90))
    rows: list[tuple[int | None, str | None]] = [
        (i, f"{' '.join(word() for _ in range(rng.randint(3, 60)))} {shared if i % 3 == 0 else ''}\n{word()}.") for i in range(1, 40)
    ]
    rows += [(50, None), (51, ""), (52, " \t\n"), (53, "a" * 900), (54, "ab " * 400), (None, shared), (55, rows[4][1]), (5, rows[4][1])]
    rows += [(60, "12 $$ <|endoftext|>  two  \n\n spaces\x1c."), (61, word()), (5, "another text under an id that repeats")]
    return rows


@pytest.fixture(scope="module")
def documents(spark):
    # further columns have the names of results
    return spark.createDataFrame([(i, t, -1, "x", "y") for i, t in _texts()], SCHEMA).repartition(5)


def _sorted(rows):
    return sorted(rows, key=repr)


def test_token_counts_equal_the_tokenizer(documents):
    tokenizer = Tokenizer.from_file(BYTES)
    want = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in _texts()]
    got = token_counts.count_tokens(documents, BYTES, limit=100).collect()
    assert _sorted(tuple(r)[:3] for r in got) == _sorted(want)
    assert all(r.over_limit == (r.n_tokens > 100) for r in got)


@pytest.mark.parametrize("limits", [(64, 4, 64), (128, 64, 40)])
def test_packing_places_every_token_once_within_all_limits(documents, limits):
    tokenizer = Tokenizer.from_file(WORDS)
    tokens, segments, loss = limits
    rows = packing.pack_documents(documents, WORDS, 1, tokens, segments, loss).toPandas()
    by_sequence = rows.groupby("sequence_id")
    sizes = by_sequence.length.sum()
    assert sizes.max() <= tokens and by_sequence.size().max() <= segments and by_sequence.loss_tokens.sum().max() <= loss
    assert all(n == tokens or n & (n - 1) == 0 for n in sizes)
    for _, sequence in by_sequence:
        placed = sequence.sort_values("offset")
        assert list(placed.offset) == list(placed.length.cumsum() - placed.length)
    for doc_id, text in _texts():
        if doc_id in (None, 5):
            continue
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = rows[rows.doc_id == doc_id].sort_values("start")
        assert list(pieces.start) == list(pieces.length.cumsum() - pieces.length) and pieces.length.sum() == len(ids)
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start : p.start + p.length], "<u4").tobytes())


def test_prompt_tokens_bear_no_loss(spark):
    rows = spark.createDataFrame([(1, "ask me", "yes no")], "doc_id long, ask string, text string")
    assert packing.pack_documents(rows, WORDS, prompt="ask").groupBy().sum("loss_tokens").first()[0] == 3


def _later_windows(rows, size):
    documents = sorted({(-1 if i is None else i, xxhash.xxh64_intdigest((t or "").encode(), 42)): t or "" for i, t in rows}.items(), key=lambda d: (d[0][0], np.uint64(d[0][1]).astype(np.int64)))
    seen, found = set(), {}
    for key, text in documents:
        words = text.encode().split()
        gone = np.zeros(len(words), bool)
        for at in range(len(words) - size + 1):
            window = tuple(words[at : at + size])
            gone[at : at + size] |= window in seen
            seen.add(window)
        found[key[0], text] = len(words), int(gone.sum()), b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode()
    return found


@pytest.mark.parametrize("frequent", [windows.FREQUENT, 2])
def test_repeated_windows_leave_the_first_occurrence(documents, frequent):
    want = _later_windows(_texts(), 20)
    got = windows.without_repeated_windows(documents, 20, sketch=20, frequent=frequent).collect()
    assert _sorted(tuple(r) for r in got) == _sorted((i, *want[-1 if i is None else i, t or ""]) for i, t in _texts())


@pytest.mark.parametrize(("frequent", "rows_held"), [(suffixes.FREQUENT, suffixes.ROWS), (2, suffixes.ROWS), (2, 5)])
def test_repeated_strings_go_everywhere(documents, monkeypatch, frequent, rows_held):
    monkeypatch.setattr(suffixes, "ROWS", rows_held)
    rows = {(i, t or ""): (t or "").encode() for i, t in _texts()}
    starts: dict[bytes, int] = {}
    for data in rows.values():
        for at in range(len(data) - 199):
            starts[data[at : at + 200]] = starts.get(data[at : at + 200], 0) + 1
    want = {}
    for key, data in rows.items():
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 199):
            if starts[data[at : at + 200]] > 1:
                gone[at : at + 200] = True
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        want[key] = len(data), int(gone.sum()), len(re.findall(b"\x01+", gone.tobytes())), kept
    got = suffixes.without_repeated_strings(documents, sketch=20, frequent=frequent).drop("carried").collect()
    assert _sorted((r[0], *r[1:4], bytes(r[4])) for r in got) == _sorted((i, *want[i, t or ""]) for i, t in _texts())


def test_stretches_of_a_long_text_choose_the_places_of_the_whole(monkeypatch):
    rng = random.Random(11)
    texts = [bytes(rng.choices(b"abc", k=n)) for n in (0, 199, 200, 201, 399, 3000)] + [b"ab" * 700]
    whole = [suffixes.anchors(t, 200, 56) for t in texts]
    for stretch in (1, 7, 150, 1000):
        monkeypatch.setattr(suffixes, "STRETCH", stretch)
        for text, want in zip(texts, whole, strict=True):
            assert all(np.array_equal(a, b) for a, b in zip(suffixes.anchors(text, 200, 56), want, strict=True))


def test_a_line_of_many_texts_is_dealt_out_by_what_stands_around_it(spark):
    rng = random.Random(5)
    line = "".join(rng.choices("abcdefgh ", k=190))
    texts = [f"{rng.getrandbits(800):x}{line}{rng.getrandbits(800):x}" for _ in range(60)]
    rows = spark.createDataFrame([(i, 0, t) for i, t in enumerate([*texts, "+" + texts[0]])], "doc_id long, text_key long, text string")
    sketch = suffixes.Sketch(*(np.full((2, 1 << 17), 255, np.uint8) for _ in range(2)))  # every string is repeated and frequent
    places = [p for b in suffixes._contexts(iter(rows.toArrow().to_batches()), sketch, 200, 56) for p in b.to_pylist()]
    keys = [p["key"] for p in places if p["before"] is not None]  # others are settled already
    assert len(set(keys)) == len(keys)
    spans = suffixes.repeated_strings(rows, sketch=20, frequent=10).collect()
    assert {s.doc_id for s in spans} == {0, 60} and max(s.end for s in spans) == len(texts[0]) + 1


def test_maximal_repeats_against_all_pairs():
    rng = random.Random(3)
    for _ in range(200):
        pairs = list({(bytes(rng.choices(b"ab", k=rng.randint(0, 6))), b"a" + bytes(rng.choices(b"ab", k=rng.randint(0, 6)))) for _ in range(9)})
        before, after = map(list, zip(*pairs, strict=True))
        want = []
        for i in range(len(pairs)):
            meets = [(suffixes._common(before[i], before[j]), suffixes._common(after[i], after[j])) for j in range(len(pairs)) if j != i]
            long = [m for m in meets if sum(m) >= 5]
            want.append((max((a for a, _ in long), default=0), max((b for _, b in long), default=0)))
        assert suffixes.maximal_repeats(before, after, 5) == want


def test_near_duplicates_against_all_pairs(spark, documents):
    near = [(100 + i, f"{'some words that stay the same in every copy ' * 30} {i % 3}") for i in range(8)]
    rows = [*_texts(), *near]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    values = {}
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        values[text] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {v: {v} for v in values.values()}
    for a in group:
        for b in list(group):
            if (a ^ b).bit_count() <= 3 and group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[a]:
                    group[x] = group[a]
    least = lambda v: min(i for i, t in rows if i is not None and values[t] in group[v])
    assert _sorted(tuple(r)[:3] for r in got) == _sorted((i, f"{values[t]:016x}", least(values[t])) for i, t in rows)


def test_contamination_counts_words_in_benchmark_windows(spark):
    item = "One two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    benchmark = spark.createDataFrame([(1, item), (2, "Tiny item"), (3, None), (4, "..."), (1, item)], "item_id long, text string")
    rows = [(1, f"x {item.upper()}! y"), (2, "a tiny-ITEM " + "z " * 37), (3, "a tiny item " + "z " * 38), (4, None), (5, " ".join(item.split()[:12]))]
    got = contamination.contamination(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in got.collect()}
    assert found == {1: (16, 14, "1", True), 2: (40, 2, "2", True), 3: (41, 2, "2", False), 4: (0, 0, "", False), 5: (12, 0, "", False)}


def test_nearest_vectors_against_all_distances(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=8).round(1).tolist()) for i in range(300)]
    odd = [(300, None), (301, [0.0] * 8), (302, [1.0, None] * 4), (303, [float("nan")] * 8), (304, rows[7][1]), (305, rows[7][1]), (306, [1.0, 2.0])]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>").repartition(3)
    got = nearest.nearest_vectors(table.filter("vec_id % 50 = 7 or vec_id = 306"), table, 5).collect()
    usable = {i: np.array(v, np.float32).astype(float) for i, v in [*rows, *odd[4:6]]}
    for query in range(7, 300, 50):
        distances = sorted((float(np.sqrt(((v - usable[query]) ** 2).sum())), i) for i, v in usable.items() if i != query)[:5]
        own = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        assert [r[1] for r in own] == [i for _, i in distances] and np.allclose([r[2] for r in own], [d for d, _ in distances])
    assert {r.query_id for r in got} == set(range(7, 300, 50))


def test_rows_that_repeat_a_vector_take_one_place(spark):
    rows = [(0, [1.0, 0.0]), *[(1, [1.0, 0.1])] * 12, *[(1, [1.0, 0.2])] * 3, *((i, [1.0, float(i)]) for i in range(2, 9))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    found = nearest.nearest_vectors(table.filter("vec_id = 0"), table, 4).collect()
    assert sorted((r.rank, r.vec_id, round(r.score, 9)) for r in found) == [(1, 1, 0.1), (2, 2, 2.0), (3, 3, 3.0), (4, 4, 4.0)]


def test_main_text_leaves_page_furniture_out(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1>"
        "<p>First <b>bold</b>\n text<p>Short.<aside>See also</aside><div class='comments'><p>Nice!</div></article>"
        "<footer>&copy; us</footer><script>var a='<p>no</p>'</script></body></html>"
    )
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "<nav>only a menu</nav>")], "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in pages.extract_text(rows).collect()}
    assert found == {1: ("A & B\nFirst bold text\nShort.", 28), 2: ("", 0), 3: ("", 0)}


def test_main_text_survives_marked_wrappers(spark):
    """The pages are made up for the test."""
    menu, story = "<div class='menu'><a href='/'>Home</a></div>", "<p>" + "The ship left the old harbour at dawn. " * 8 + "</p>"
    article = f"<article>{story}<div class='comments'><p>Nice!</p></div></article>"
    bodies = [
        f"<form id='f'>{menu}{article}</form>",
        f"<form id='f'>{menu}<div>{story}</div></form>",
        f"{menu}<div class='content with-sidebar'>{story}</div>",
        f"{menu}<div class='sidebar-layout'>{article}</div>",
        f"{menu}<div class='post no-comments'>{story}</div><div class='post no-comments'>{story}</div>",
        f"{menu}<main><div class='sidebar-layout'>{story}</div></main>",
        f"<table><tr><td class='menu'><a href='/'>Home</a><td>{story}</table>",
    ]
    pages_of = [f"<html><head><title>T</title></head><body>{b}</body></html>" for b in bodies]
    pages_of.append(f"<html><head><title>T</title><meta charset='utf-8'><body>{menu}{article}</body></html>")
    pages_of.append(f"<body><article>{story}</article><div class='related'><article>{story * 3}</article></div></body>")
    tree = pages.fit_tree(spark)
    text = " ".join(["The ship left the old harbour at dawn."] * 8)
    assert [pages.main_text(p, tree) for p in pages_of] == [f"{text}\n{text}" if i == 4 else text for i in range(9)]


def test_languages_and_mixtures(spark):
    rng = random.Random(1)
    sounds = {"north": ["sk", "ol", "jar", "und"], "south": ["ita", "lo", "que", "ra"]}
    say = lambda lang, n=40: " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(n))
    rows = [(i, say(lang), lang) for i, lang in enumerate(list(sounds) * 60)]
    langs, model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, say("north")), (2, say("south")), (3, f"{say('north', 60)} {say('south', 30)}"), (4, None), (5, "12 !"), (6, "")]
    found = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(asked, "doc_id long, text string"), langs, model).collect()}
    assert [found[i].lang_pred for i in range(1, 7)] == ["north", "south", "north", "und", "und", "und"]
    assert found[1].score > 0.95 and 0.5 < found[3].score < 0.85 and found[4].score == 0


def test_toxicity_finds_insults_and_their_misspellings(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices(["the", "on", "er", "in", "at", "sh", "ly"], k=rng.randint(1, 3))) for _ in range(300)]
    text = lambda *more: " ".join(rng.sample([*rng.choices(words, k=40), *more], 40 + len(more)))
    rows = [(i, text("fumblewit", "GROBNIK!") if i % 4 == 0 else text(), int(i % 4 == 0)) for i in range(200)]
    machine = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    asked = [(1, text("grobnik")), (2, text("gro.bnik")), (3, text("g r o b n i k")), (4, text("fumbblewit")), (5, text()), (6, None), (7, "")]
    found = toxicity.score_toxicity(spark.createDataFrame(asked, "doc_id long, text string"), machine).collect()
    assert {r.doc_id: r.predicted for r in found} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 0, 6: 0, 7: 0}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, toxic int")
    assert windows.without_repeated_windows(none, sketch=20).count() == 0
    assert suffixes.without_repeated_strings(none, sketch=20).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert contamination.contamination(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert packing.pack_documents(none, WORDS).count() == 0
    assert language.identify_languages(none, *language.fit_languages(none)).count() == 0
    assert toxicity.score_toxicity(none, toxicity.fit_toxicity(none)).count() == 0


def test_a_toxic_text_copied_often_makes_no_insults_of_its_ordinary_words(spark):
    """The insult and all texts are made up for the test."""
    draw = random.Random(5)
    ordinary = ["".join(draw.choices("abdeghilmnoprstu", k=7)) for _ in range(600)]
    text = lambda n=40: " ".join(draw.choices(ordinary, k=n))
    once = " ".join("".join(draw.choices("abdeghilmnoprstu", k=8)) for _ in range(60))
    rows = [(i, f"{text()} you {'grobnik' if i % 5 == 0 else 'friend'} {text()}", int(i % 5 == 0)) for i in range(200)]
    rows += [(1000 + i, f"{once} grobnik {ordinary[i]}", 1) for i in range(60)]
    machine = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    asked = spark.createDataFrame([(1, once), (2, "you grobnik"), (3, text()), (4, None)], "doc_id long, text string")
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(asked, machine).collect()}
    assert found == {1: 0, 2: 1, 3: 0, 4: 0}
