"""Fingerprints of texts that tell how much of one text another one holds.

A fingerprint keeps every hash of five words in a row that lies below a fixed share of all
hashes. So it grows with its text, and the share of a short text that a very long one holds
shows as well as between texts of one length. The fingerprint of several texts together is
that of their joined hashes, without a look at the texts.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from lexitally.llm.batches import mix

#: Words in a row that give one hash, and the share of hashes that a fingerprint keeps.
WORDS, KEPT = 5, 1 / 8
#: Hexadecimal digits of a hash in a fingerprint, and hashes that it keeps at least.
DIGITS, LEAST = 10, 16
#: Texts that are worked on together.
TOGETHER = 256


def _shingle_hashes(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of `WORDS` words (fewer: of all words) and the number of the text it is in."""
    every = list(chain.from_iterable(texts))
    hashes = {word: xxhash.xxh64_intdigest(word) for word in set(every)}
    words = np.array(list(map(hashes.__getitem__, every)), np.uint64)
    lengths = np.array([len(t) for t in texts], np.int64)
    text = np.repeat(np.arange(len(texts)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(words))  # words from here to the end of the text
    first = left == lengths[text]
    found = mix(words, np.minimum(lengths, WORDS)[text].astype(np.uint64))
    padded = np.append(words, np.zeros(WORDS, np.uint64))
    for i in range(1, WORDS):
        found = np.where(left > i, mix(found, padded[i : i + len(words)]), found)
    whole = first | (left >= WORDS)
    return found[whole], text[whole]


def _told_apart(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The hashes, with one of its own for each time that a text repeats a shingle."""
    keys = mix(hashes, text.astype(np.uint64))
    order = np.argsort(keys)
    new = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    nth = np.arange(len(order)) - np.repeat(new, np.diff(new, append=len(order)))
    again = np.flatnonzero(nth)
    hashes[order[again]] = mix(hashes[order[again]], nth[again].astype(np.uint64))
    return hashes


def fingerprints_of(texts: list[str | None], kept: float = KEPT) -> list[str]:
    """The fingerprint of each text; see `fingerprint`."""
    hashes, text = _shingle_hashes([(t or "").encode().split() for t in texts])
    hashes = _told_apart(hashes, text) >> np.uint64(64 - 4 * DIGITS)
    low = hashes < _bound(kept)
    few = np.bincount(text[low], minlength=len(texts)) < LEAST
    found: list[list[int]] = [[] for _ in texts]
    stays = low | few[text]
    for i, value in zip(text[stays].tolist(), hashes[stays].tolist(), strict=True):
        found[i].append(value)
    return ["".join(f"{value:0{DIGITS}x}" for value in (sorted(f)[:LEAST] if few[i] else sorted(f))) for i, f in enumerate(found)]


def _bound(kept: float) -> int:
    return int(kept * 16**DIGITS)


def fingerprint(text: Column | str, kept: float = KEPT) -> Column:
    """The fingerprint of a text: its hashes below the share `kept`, ascending, as hexadecimal digits.

    A text with fewer than `LEAST` such hashes keeps its `LEAST` lowest, so short texts have
    something to compare. Words are what ASCII white space separates; fewer than five give one
    hash together. Only texts without a word (null ones too) have an empty fingerprint. Texts
    with equal words have equal fingerprints. Work and fingerprint grow with the text.
    """

    @F.arrow_udf("string")
    def compute(texts: pa.Array) -> pa.Array:
        parts = (texts[i : i + TOGETHER].to_pylist() for i in range(0, len(texts), TOGETHER))
        return pa.array([f for part in parts for f in fingerprints_of(part, kept)], pa.string())

    return compute(text)


def _split(fingerprint: str) -> list[str]:
    return [fingerprint[i : i + DIGITS] for i in range(0, len(fingerprint), DIGITS)]


def _alike(a: str, b: str, bound: str) -> float:
    if a == b:
        return 1.0
    x, y = _split(a), _split(b)
    # Up to there both hold all hashes of their texts; "g" comes behind all digits.
    reach = min(max(h[-1], bound) if len(h) >= LEAST else "g" for h in (x, y))
    x, y = ({h for h in hashes if h <= reach} for hashes in (x, y))
    return len(x & y) / min(len(x), len(y)) if x and y else 0.0


def likeness(a: Column | str, b: Column | str, kept: float = KEPT) -> Column:
    """The share (0 to 1) of the smaller fingerprint's hashes that the other one holds.

    It estimates how much of the shorter text the longer one holds, from the range in which
    both fingerprints are complete. Two empty fingerprints are alike (1); an empty one and
    another are not (0). Null counts as empty.
    """
    bound = f"{_bound(kept):0{DIGITS}x}"

    @F.arrow_udf("double")
    def compute(a: pa.Array, b: pa.Array) -> pa.Array:
        pairs = zip(a.to_pylist(), b.to_pylist(), strict=True)
        return pa.array([_alike(x or "", y or "", bound) for x, y in pairs], pa.float64())

    return compute(a, b)


def merged(a: Column | str, b: Column | str, kept: float = KEPT) -> Column:
    """The fingerprint of the hashes of two texts together, from their fingerprints."""
    hashes = lambda f: F.regexp_extract_all(f, F.lit(f".{{{DIGITS}}}"), F.lit(0))
    together = F.array_sort(F.array_union(hashes(a), hashes(b)))
    low = F.filter(together, lambda h: h < f"{_bound(kept):0{DIGITS}x}")
    return F.array_join(F.when(F.size(low) >= LEAST, low).otherwise(F.slice(together, 1, LEAST)), "")
