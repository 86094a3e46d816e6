"""Toxicity by a subsequence string kernel.

Two words are alike in so far as they share letter triples in order, gaps allowed; a gap
costs a little each letter, so `st.u.pid` and `stuupid` stay close to `stupid`. A support
vector machine separates insults from other words. Comparing words with all training
words would be slow, so each is described by its likeness to a few landmark words
(the Nyström method), and the fitted machine folds into one weight per letter triple.

Documents are labelled, not words. A word of the labelled documents counts as an insult if
toxic documents have it far more often than others do, beyond what chance gives among so
many words. Copies of a document teach once, or a toxic text copied often would make
insults of its ordinary words. A document scores as its worst word.

Some texts are toxic though each of their words is ordinary. From the labelled toxic documents
that the machine misses, pairs of words are learned that stand together in sentences of toxic
documents and hardly ever in others. A document with such a pair is toxic too.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.llm.batches import documents_of, widened
from lexitally.llm.language import held_out

#: Longest stretch of letters that a triple spans, and what each letter of it costs.
SPAN, DECAY = 6, 0.6
#: Letter triples are hashed to so many cells: exactly for a to z, digits and few others.
CELLS = 1 << 18
#: Labelled documents that a model is fitted on, about, and ordinary words taken from them; all their insults teach.
TRAINING_DOCUMENTS = 20_000
OTHERS = 3000
#: Words that all others are compared with: insults first, and at least so many of what resembles them most.
LANDMARKS, MOST_INSULTS, LEAST_OTHERS = 700, 1500, 500
#: Least evidence (a log-likelihood ratio) from which a word counts as an insult.
EVIDENCE = 15.0
#: Odd factors, one for each sketch by which copies are known.
SKETCHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)
#: Words of a sentence within which two make a pair, toxic documents that must share a pair for it to count,
#: and the score of a document with one.
REACH, LEAST_SHARED, PAIR_SCORE = 40, 10, 0.9
LONGEST_WORD = 40
#: How fast scores leave 0.5 with the distance from the boundary.
STEEPNESS = 4
REMEMBERED = 2_000_000

_SPELLED_OUT = re.compile(r"(?<!\S)(?:[^\W\d_][ .*_-]){3,}[^\W\d_](?!\w)")
_HINT = re.compile(r" \w[ .*_-]\w[ .*_-]\w[ .*_-]\w")
_INSERTED = re.compile(r"[\W_]")
_SENTENCE = re.compile(r"[.!?…]+(?=\s)|\n")
_EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "«»“”„‘’¿¡…–—"


def words_of(text: str) -> set[str]:
    """Distinct lower-case words of a text, and words spelled out letter by letter."""
    text = text.lower()
    words = set(text.split())
    if _HINT.search(f" {text}"):
        words.update(re.sub(r"[ .*_-]", "", m) for m in _SPELLED_OUT.findall(text))
    return words


def triples(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word index, cell and weight of all letter triples, one row for each way to pick one.

    Words get a mark at either end, so that a whole word differs from a part of one. Very
    long words are cut into overlapping stretches by the caller.
    """
    joined = "".join(f"\x02{w}\x03" for w in words)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    word = np.repeat(np.arange(len(words)), np.fromiter((len(w) + 2 for w in words), int, len(words)))
    a_to_z = (codes >= 97) & (codes <= 122)
    cell = np.where(a_to_z, codes - 97, 26 + codes % 38)
    at, cells, weights = [], [], []
    for last in range(2, SPAN):
        same = word[last:] == word[:-last]
        for middle in range(1, last):
            at.append(word[last:][same])
            triple = (cell[:-last] << 12) | (cell[middle : middle - last] << 6) | cell[last:]
            cells.append(triple[same])
            weights.append(np.full(len(at[-1]), DECAY ** (last - 2), np.float32))
    return np.concatenate(at), np.concatenate(cells), np.concatenate(weights)


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word index, distinct cell and value of each word's feature vector, of length 1."""
    at, cells, weights = triples(words)
    keys, where = np.unique(at * CELLS + cells, return_inverse=True)
    values = np.bincount(where, weights, len(keys))
    at = keys // CELLS
    norm = np.sqrt(np.bincount(at, values**2, len(words)))
    return at, keys % CELLS, values / norm[at]


class WordKernelMachine:
    """A support vector machine over words, folded into a weight for each letter triple."""

    def __init__(self, insults: list[str], others: list[str], landmarks: int = LANDMARKS):
        words = [*insults, *others]
        y = np.repeat([1.0, -1.0], [len(insults), len(others)])
        marks = [*insults[:MOST_INSULTS], *others[: max(LEAST_OTHERS, landmarks - len(insults))]]
        at, cells, values = features(marks)
        present, where = np.unique(cells, return_inverse=True)
        by_mark = np.zeros((len(present), len(marks)))
        by_mark[where, at] = values
        among = by_mark.T @ by_mark
        size, axes = np.linalg.eigh(among)
        solid = size > 1e-6 * size.max()
        to_space = axes[:, solid] / np.sqrt(size[solid])

        at, cells, values = features(words)
        row = np.searchsorted(present, cells).clip(max=len(present) - 1)
        known = present[row] == cells
        likeness = np.zeros((len(words), len(marks)))
        at, row, values = at[known], row[known], values[known]
        for first in range(0, len(words), 100):
            part = slice(*np.searchsorted(at, [first, first + 100]))
            owners, starts = np.unique(at[part], return_index=True)
            if len(owners):
                likeness[owners] = np.add.reduceat(values[part, None] * by_mark[row[part]], starts)
        x = likeness @ to_space
        w, self.bias = _separate(x, y)
        self.weight = np.zeros(CELLS, np.float32)
        self.weight[present] = by_mark @ (to_space @ w)

    def decide(self, words: list[str]) -> np.ndarray:
        """Signed distance of each word from the boundary; above 0: an insult."""
        at, cells, weights = triples(words)
        raw = np.bincount(at, weights * self.weight[cells], len(words))
        found = np.full(len(words), min(self.bias, -1e-3))
        near = np.flatnonzero(raw > 0)  # only these can lie above the bias, and need their lengths
        if len(near):
            at, cells, values = features([words[i] for i in near])
            found[near] = np.bincount(at, values * self.weight[cells], len(near)) + self.bias
        return found


def _separate(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 500) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear machine with squared hinge loss."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weight = np.where(y > 0, 0.3 / max(1, (y > 0).sum()), 0.7 / max(1, (y < 0).sum()))
    w = ahead = np.zeros(x.shape[1])
    rate = 1 / (2 * np.linalg.eigvalsh((x * weight[:, None]).T @ x)[-1] + penalty)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * x.T @ (weight * y * slack))
        w, ahead = new, new + step / (step + 3) * (new - w)
    return w[:-1], float(w[-1])


def sampled(rows: DataFrame, size: int) -> DataFrame:
    """About `size` of the rows at most, chosen by a hash of their doc_id."""
    chance = F.pmod(F.xxhash64("doc_id", F.lit("toxicity sample")), F.lit(1 << 30)) / float(1 << 30)
    return rows.filter(chance < size / max(1, rows.count()))


def sketches_of(text: str) -> list[int]:
    """The smallest hash of the text's runs of three words, for each of several hashes."""
    words = [b"", b"", *text.lower().encode().split()]
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    if len(codes) < 3:
        return [0] * len(SKETCHES)
    runs = (codes[:-2] * np.uint64(31) + codes[1:-1]) * np.uint64(0xFF51AFD7ED558CCD) + codes[2:]
    runs ^= runs >> np.uint64(29)
    return [int((runs * np.uint64(factor)).min() >> np.uint64(1)) for factor in SKETCHES]


def without_copies(sample: DataFrame) -> DataFrame:
    """The rows of a bounded sample(doc_id, text, ...) that resemble none with a smaller doc_id.

    Two texts share a sketch as often as their runs of three words coincide, so a near copy
    nearly always shares one of them. Rows without doc_id go.
    """
    names = [f"sketch_{i}" for i in range(len(SKETCHES))]

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([sketches_of(t) for t in batch.column(1).to_pylist()], np.int64).reshape(-1, len(names))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.T)], ["doc_id", *names])

    rows = sample.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    rows = rows.mapInArrow(sketched, "doc_id long, " + ", ".join(f"{n} long" for n in names))
    firsts = [F.min("doc_id").over(Window.partitionBy(n)).alias(f"first_{n}") for n in names]
    first = rows.select("doc_id", *firsts).filter(" and ".join(f"doc_id = first_{n}" for n in names))
    return sample.join(F.broadcast(first.select("doc_id").distinct()), "doc_id")


def pairs_of(text: str, among: frozenset[str] | None = None) -> set[str]:
    """Pairs of different words, in alphabetic order, that stand in one sentence; of the words in `among` if given."""
    found = set()
    for sentence in _SENTENCE.split(text.lower()):
        words = [(i, w) for i, w in enumerate(x.strip(_EDGES) for x in sentence.split()) if w and (among is None or w in among)]
        for k, (i, a) in enumerate(words):
            for j, b in words[k + 1 : k + REACH]:
                if j - i < REACH and a != b:
                    found.add(f"{a} {b}" if a < b else f"{b} {a}")
    return found


def telling_pairs(missed: DataFrame, clean: DataFrame) -> frozenset[str]:
    """Pairs of words that documents of `missed` share and those of `clean` hardly have.

    Both are bounded samples with a text column.
    """

    def counted(among: frozenset[str] | None, wanted: frozenset[str] | None):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = Counter(p for t in batch.column(0).to_pylist() for p in pairs_of(t, among) if wanted is None or p in wanted)
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], ["pair", "n"])

        return count

    of = lambda rows, *filters: rows.select("text").mapInArrow(counted(*filters), "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = of(missed, None, None).persist()
    shared = {r.pair: r.n for r in pairs.filter(F.col("n") >= LEAST_SHARED).collect()}
    n_pairs = pairs.count()
    pairs.unpersist()
    if not shared:
        return frozenset()
    elsewhere = {r.pair: r.n for r in of(clean, frozenset(w for p in shared for w in p.split()), frozenset(shared)).collect()}
    n_missed, n_clean = missed.count(), clean.count()
    share = n_missed / (n_missed + n_clean)

    def evidence(a: int, b: int) -> float:
        part = lambda n, expected: n * math.log(n / ((a + b) * expected)) if n else 0.0
        return 2 * (part(a, share) + part(b, 1 - share))

    enough = max(EVIDENCE, 2 * math.log(n_pairs))
    return frozenset(p for p, a in shared.items() if a > 10 * elsewhere.get(p, 0) and evidence(a, elsewhere.get(p, 0)) > enough)


class ToxicityModel(NamedTuple):
    """What tells toxic texts: a machine for single words, if any word does, and pairs of ordinary ones."""

    words: WordKernelMachine | None
    pairs: frozenset[str]


def fit_toxicity(labelled: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> ToxicityModel | None:
    """A model fitted on labelled(doc_id, text, toxic); None if neither words nor pairs tell the classes apart.

    More documents than `training_documents` are sampled by a hash of their ids.
    """
    labelled = labelled.filter("toxic is not null and text is not null").select("doc_id", "text", "toxic")
    sample = without_copies(sampled(labelled, training_documents))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                words = [w for w in {x.strip(_EDGES) for x in words_of(text)} if 2 < len(w) <= LONGEST_WORD]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words, pa.string()), pa.array([int(toxic > 0)] * len(words), pa.int64())], ["word", "toxic"]
                )

    toxic = F.col("toxic") > 0
    totals = sample.agg(F.sum(toxic.cast("long")), F.count("*")).first()
    n_toxic, n_all = totals[0] or 0, totals[1]
    if not 0 < n_toxic < n_all:
        return None
    words = (
        sample.mapInArrow(listed, "word string, toxic long")
        .groupBy("word")
        .agg(F.sum("toxic").alias("a"), F.count("*").alias("n"))
        .withColumn("b", F.col("n") - F.col("a"))
        .persist()
    )
    # log-likelihood ratio of the word's share among toxic documents against its share overall
    part = lambda k, total: F.when(F.col(k) > 0, F.col(k) * F.log(F.col(k) * n_all / (F.col("n") * total))).otherwise(0.0)
    scored = words.withColumn("evidence", 2 * (part("a", n_toxic) + part("b", n_all - n_toxic)))
    # among n words, chance alone gives less than one with an evidence of 2 ln n
    enough = max(EVIDENCE, 2 * math.log(max(1, words.count())))
    likely = F.col("a") * (n_all - n_toxic) > 10 * F.col("b") * n_toxic
    insults = [
        r.word
        for r in scored.filter(likely & (F.col("evidence") > enough) & (F.col("a") > 2))
        .orderBy(F.desc("evidence"), "word").collect()
    ]
    if not insults:
        words.unpersist()
        pairs = telling_pairs(sample.filter(toxic), sample.filter(~toxic)) if n_toxic >= LEAST_SHARED else None
        return ToxicityModel(None, pairs) if pairs else None
    clean = scored.filter(~likely & (F.col("b") > 0))
    common = [r.word for r in clean.orderBy(F.desc("n"), "word").limit(OTHERS).collect()]
    machine = WordKernelMachine(insults, common)

    def closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if found := batch.column(0).to_pylist():
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(machine.decide(found))], ["word", "value"])

    # words of clean documents that look like insults teach the difference best
    hard = clean.select("word").mapInArrow(closest, "word string, value double").orderBy(F.desc("value"), "word").limit(OTHERS)
    machine = WordKernelMachine(insults, list(dict.fromkeys([*(r.word for r in hard.collect()), *common])))
    words.unpersist()
    rows = sample.select("doc_id", toxic.alias("toxic"), "text")
    worst = score_toxicity(rows, ToxicityModel(machine, frozenset())).select("doc_id", "toxic", "score").toArrow()
    ids, is_toxic, scores = (worst[c].to_numpy() for c in worst.column_names)
    missed, pairs = ids[is_toxic & (scores < 0.5)], frozenset()
    if len(missed) >= LEAST_SHARED:
        rows = sample.join(F.broadcast(sample.sparkSession.createDataFrame([(int(i),) for i in missed], "doc_id long")), "doc_id")
        pairs = telling_pairs(rows, sample.filter(~toxic))
    if pairs:  # what pairs tell need not be told by words
        told = score_toxicity(rows, ToxicityModel(None, pairs)).filter("predicted = 1").select("doc_id").toArrow()
        left = ~np.isin(ids, told["doc_id"].to_numpy())
        scores, is_toxic = scores[left], is_toxic[left]
    machine.bias -= _best_cut(scores, is_toxic)
    return ToxicityModel(machine, pairs)


def _best_cut(scores: np.ndarray, toxic: np.ndarray) -> float:
    """The lowest decision that tells labelled documents apart nearly as well as the best, by F1.

    It lies halfway between two scores, so documents of equal score stay on one side.
    """
    order = np.argsort(-scores, kind="stable")
    ranked = np.append(scores[order], 0)
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + hits[-1])
    f1[ranked[:-1] == ranked[1:]] = 0
    best = int(np.flatnonzero(f1 >= 0.98 * f1.max())[-1])
    between = ranked[best : best + 2].clip(1e-9, 1 - 1e-9)
    return float(np.mean(np.log(between / (1 - between))) / STEEPNESS)


class _WordValues(dict):
    """Decisions about the words met in a task, each made once."""

    def __init__(self, machine: WordKernelMachine):
        super().__init__()
        self.machine = machine

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self]
        for i in range(0, len(new), 20_000):
            parts, owner = [], []
            for word in new[i : i + 20_000]:
                core = word.strip(_EDGES)
                spellings = [core] if core.isalnum() else [core, _INSERTED.sub("", core)]
                for spelling in spellings:
                    for start in range(0, max(1, len(spelling)), LONGEST_WORD // 2):
                        parts.append(spelling[start : start + LONGEST_WORD])
                        owner.append(word)
            for word, value in zip(owner, self.machine.decide(parts).tolist(), strict=True):
                self[word] = max(value, self.get(word, value))


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Each row of `documents` with score (0 to 1) and predicted (1 from a score of 0.5).

    Null and empty texts have no word and score as an ordinary word does. Without a model
    every score is 0. Columns of the same names are replaced.
    """
    kept = documents.drop("score", "predicted")
    text = kept.columns.index("text")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, pairs = shared.value or (None, frozenset())
        values = _WordValues(machine)
        paired = frozenset(w for p in pairs for w in p.split())
        for batch in batches:
            column = batch.column(text).to_pylist()
            scores = np.zeros(batch.num_rows)
            if machine:
                if len(values) > REMEMBERED:
                    values.clear()
                found = np.full(batch.num_rows, -1.0)
                for start in range(0, len(column), 500):
                    words = [words_of(t or "") for t in column[start : start + 500]]
                    values.learn(set().union(*words))
                    found[start : start + 500] = [max(map(values.__getitem__, w), default=-1.0) for w in words]
                scores = 1 / (1 + np.exp(-STEEPNESS * found))
            if pairs:
                told = [not pairs.isdisjoint(pairs_of(t or "", paired)) for t in column]
                scores = np.maximum(scores, np.where(told, PAIR_SCORE, 0.0))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    scored = kept.mapInArrow(score, widened(kept, score="double"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labelled ones."""
    fold = held_out(folds=5, fold=0)
    documents = documents_of(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter("toxic is not null")
    labels = labels.filter(~fold).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # the sample is taken from the labels, so that its bounded table goes to the texts, not they to it
    chosen = F.broadcast(sampled(labels, TRAINING_DOCUMENTS))
    model = fit_toxicity(documents.select("doc_id", "text").join(chosen, "doc_id"))
    return score_toxicity(documents.select("doc_id", fold.alias("held_out"), "text"), model).drop("text")
