"""Language identification by mixture inference.

Each language has a distribution over letter trigrams, learned from labelled texts. A
document is taken as a mixture: expectation-maximisation finds the share of each language
that makes its trigrams most likely. Languages are then dropped from the mixture one by one
while the likelihood, less a penalty for each language kept, rises. The language with the
largest share is the document's.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.batches import documents_of, widened

#: Trigrams are hashed to so many cells.
CELLS = 1 << 17
#: Characters of a text that are looked at together.
STRETCH = 1 << 20
#: Labelled documents per language that a model is fitted on, about.
TRAINING_DOCUMENTS = 4000
#: Added to each cell's count, so that no trigram is impossible.
SMOOTHING = 0.05
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Cells of a text's letter trigrams and how often each occurs; other characters count as one blank between words.

    Long texts are read in stretches, so that memory is bounded by the number of cells.
    """
    text = f" {text.lower()} "
    found, before = [], np.empty(0, np.uint32)
    for start in range(0, len(text), STRETCH):
        codes = np.frombuffer(text[start : start + STRETCH].encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.concatenate((before, np.where(_letters()[codes], codes, np.uint32(32))))
        codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
        before = codes[-2:]
        if len(codes) > 2:
            h = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1]) * np.uint32(0x85EBCA77) + codes[2:]
            found.append(np.unique((h * np.uint32(0xC2B2AE3D)) >> np.uint32(15), return_counts=True))
    if len(found) == 1:
        return found[0]
    total = np.zeros(CELLS if found else 0, np.int64)
    for cells, counts in found:
        total[cells] += counts
    cells = np.flatnonzero(total)
    return cells, total[cells]


def mixture(likelihood: np.ndarray, counts: np.ndarray, steps: int = 12) -> tuple[np.ndarray, float]:
    """Shares of the languages (columns) that fit the trigrams (rows, with their counts), and the log-likelihood."""
    share = np.full(likelihood.shape[1], 1 / likelihood.shape[1], np.float32)
    part = (counts / counts.sum()).astype(np.float32)
    for _ in range(steps):
        share = share * ((part / (likelihood @ share)) @ likelihood)
    return share, float(np.log(likelihood @ share) @ counts.astype(float))


def identify(cells: np.ndarray, counts: np.ndarray, likelihoods: np.ndarray) -> tuple[int, float]:
    """Index and share of the main language of a text with these trigrams."""
    likelihood = likelihoods[cells]
    kept = np.arange(likelihood.shape[1])
    share, fit = mixture(likelihood, counts)
    penalty = 0.5 * np.log(counts.sum()) + 1
    while len(kept) > 1:
        # languages with next to no share leave together, then one by one
        stay = share >= max(0.02, min(share.min() * 1.000001, share.max()))
        stay &= np.arange(len(share)) != np.argmin(share)
        fewer, fewer_fit = mixture(likelihood[:, kept[stay]], counts)
        if fewer_fit + penalty * (len(kept) - stay.sum()) < fit:
            break
        kept, share, fit = kept[stay], fewer, fewer_fit
    return int(kept[np.argmax(share)]), float(min(1.0, share.max()))


def fit_languages(labelled: DataFrame, documents_per_language: int = TRAINING_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """Languages, and each trigram cell's probability in each of them, from labelled(doc_id, text, lang).

    A language with more documents gives about `documents_per_language` of them, chosen by a
    hash of their ids. Rows without a language, and texts without a letter, teach nothing.
    """
    usable = labelled.select("doc_id", "text", "lang").filter("lang is not null and text is not null")
    sizes = {r.lang: r.n for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return [], np.empty((CELLS, 0), np.float32)
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, documents_per_language / n)])
    chance = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 30)) / float(1 << 30)
    sample = usable.filter(chance < shares[F.col("lang")]).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if lang not in found:
                    found[lang] = np.zeros(CELLS, np.int64)
                cells, counts = trigrams(text)
                found[lang][cells] += counts
        for lang, counts in found.items():
            cells = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(cells), pa.string()), pa.array(cells), pa.array(counts[cells])],
                ["lang", "cell", "n"],
            )

    totals = sample.mapInArrow(count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    table = totals.toArrow()
    langs = sorted(set(table["lang"].to_pylist()))
    counts = np.zeros((CELLS, len(langs)))
    columns = np.searchsorted(langs, table["lang"].to_pylist())
    counts[table["cell"].to_numpy(), columns] = table["n"].to_numpy()
    return langs, ((counts + SMOOTHING) / (counts + SMOOTHING).sum(axis=0)).astype(np.float32)


def identify_languages(documents: DataFrame, langs: list[str], likelihoods: np.ndarray) -> DataFrame:
    """Each row of `documents` with lang_pred and score, the share of that language in the text.

    lang_pred is `und`, with score 0, for a null text, one without a letter, and when no
    language has been learned. Of languages with equal shares the first by name is taken.
    Columns of the same names are replaced.
    """
    model = documents.sparkSession.sparkContext.broadcast(likelihoods)
    kept = documents.drop("lang_pred", "score")
    text = kept.columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, shares = [], []
            for value in batch.column(text).to_pylist():
                cells, counts = trigrams(value or "")
                i, share = identify(cells, counts, model.value) if len(cells) and langs else (None, 0.0)
                found.append(UNDETERMINED if i is None else langs[i])
                shares.append(share)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.string()), pa.array(shares, pa.float64())],
                [*batch.schema.names, "lang_pred", "score"],
            )

    return kept.mapInArrow(predict, widened(kept, lang_pred="string", score="double"))


def held_out(doc_id: str = "doc_id", folds: int = 4, fold: int = 2) -> F.Column:
    """Whether a document is kept from training: a fold of the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of all documents, learned from three quarters of the labelled ones."""
    documents = documents_of(spark, tables_dir)
    langs, likelihoods = fit_languages(documents.filter(~held_out()))
    rows = documents.select("doc_id", held_out().alias("held_out"), "text")
    return identify_languages(rows, langs, likelihoods).drop("text")
