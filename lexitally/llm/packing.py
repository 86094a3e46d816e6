"""Packing documents into training sequences under several limits at once.

A sequence has room for a number of tokens, of segments and of tokens that bear loss.
Choosing what goes into it is vector bin packing: of the pieces that fit, the one goes in
next whose demands have the largest dot product with the room that is left, so a piece
lands where what it needs most is most plentiful. Texts may be cut, so when nothing fits,
a piece is cut to fill the sequence exactly.

Each task packs the rows of its own partition and holds a bounded pool of pieces, so
nothing is shuffled. What is left at a task's end goes into sequences whose lengths are
powers of two, which training batches take without padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexitally.llm.batches import documents_of

REMEMBERED = 1_000_000
#: Pieces that a task holds before it fills sequences from them.
POOL = 1024

COLUMNS = {
    "doc_id": pa.int64(),
    "start": pa.int64(),
    "length": pa.int64(),
    "ids_crc32": pa.int64(),
    "doc_tokens": pa.int64(),
    "sequence_id": pa.int64(),
    "offset": pa.int64(),
    "loss_tokens": pa.int64(),
}


class WordIds(dict):
    """Ids of each distinct word, as little-endian 32-bit numbers.

    For tokenizers that drop white space and lower-case: they never join characters
    across white space, so a text's ids are those of its words, one after another.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.closing = {mark: self.ids(mark) for mark in ",."}

    def ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and not word.islower() and (lower := word.lower()) != word and "<|" not in word:
            ids = self[lower]
        elif word[-1:] in self.closing and word[-2:-1].lower().isalpha():
            ids = self[word[:-1]] + self.closing[word[-1]]
        else:
            ids = self.ids(word)
        self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        # str.split also cuts at these four control characters, which are no white space to tokenizers
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return self.ids(text)
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def _word_ids(tokenizer_file: str) -> WordIds:
    return WordIds(Tokenizer.from_file(tokenizer_file))


class Packer:
    """Fills sequences from a pool of pieces; `rows` holds what has been placed.

    A piece is (doc_id, start, end, ids of the document, how many of them bear no loss).
    """

    def __init__(self, tokens: int, segments: int, loss_tokens: int, first_sequence: int):
        self.limits = np.array([tokens, segments, loss_tokens], float)
        self.sequence = first_sequence
        self.pieces: list[tuple[int, int, int, bytes, int]] = []
        self.rows: list[tuple[int, ...]] = []

    def add(self, doc_id: int, ids: bytes, prompt: int = 0) -> None:
        """Pool a document; parts that fill a sequence on their own are placed at once."""
        start, end, size = 0, len(ids) // 4, int(self.limits[0])
        while end - start >= size <= self.limits[2]:
            self._place([(doc_id, start, start + size, ids, prompt)])
            start += size
        if start < end:
            self.pieces.append((doc_id, start, end, ids, prompt))
        if len(self.pieces) >= POOL:
            self.fill(POOL // 2)

    def fill(self, keep: int = 0) -> None:
        """Place pieces until no more than `keep` are left."""
        while len(self.pieces) > keep:
            pieces, self.pieces = self.pieces, []
            needs = np.array([self._needs(p) for p in pieces], float)
            waiting = np.ones(len(pieces), bool)
            while waiting.sum() > keep:
                self._fill_one(pieces, needs, waiting)
            self.pieces += [p for p, left in zip(pieces, waiting, strict=True) if left]

    @staticmethod
    def _needs(piece: tuple) -> tuple[int, int, int]:
        _, start, end, _, prompt = piece
        return end - start, 1, max(0, end - max(start, prompt))

    def _fill_one(self, pieces: list, needs: np.ndarray, waiting: np.ndarray) -> None:
        room, chosen = self.limits.copy(), []
        while room.all() and waiting.any():
            value = needs @ (room / self.limits**2)
            fits = waiting & (needs <= room).all(axis=1)
            long = waiting & (needs[:, 0] >= room[0])
            if room[1] == 1 and long.any():  # the last segment fills the sequence
                fits = long
            i = int(np.argmax(np.where(fits if fits.any() else waiting, value, -1)))
            doc_id, start, end, ids, prompt = pieces[i]
            cut = min(end, start + int(room[0]), max(start, prompt) + int(room[2]))
            chosen.append((doc_id, start, cut, ids, prompt))
            room -= self._needs(chosen[-1])
            if cut == end:
                waiting[i] = False
            else:
                pieces[i] = (doc_id, cut, end, ids, prompt)
                needs[i] = self._needs(pieces[i])
        if room[0]:
            filled = int(self.limits[0] - room[0])
            self._give_back(chosen, filled - (1 << filled.bit_length() - 1))
        self._place(chosen)

    def _give_back(self, chosen: list, tokens: int) -> None:
        """Return the last `tokens` of a sequence to the pool."""
        while tokens:
            doc_id, start, end, ids, prompt = chosen.pop()
            cut = max(start, end - tokens)
            tokens -= end - cut
            self.pieces.append((doc_id, cut, end, ids, prompt))
            if cut > start:
                chosen.append((doc_id, start, cut, ids, prompt))

    def _place(self, chosen: list) -> None:
        offset = 0
        for piece in chosen:
            doc_id, start, end, ids, _ = piece
            crc = zlib.crc32(memoryview(ids)[4 * start : 4 * end])
            loss = self._needs(piece)[2]
            self.rows.append((doc_id, start, end - start, crc, len(ids) // 4, self.sequence, offset, loss))
            offset += end - start
        self.sequence += 1


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int = 1,
    max_tokens: int = 2048,
    max_segments: int = 64,
    max_loss_tokens: int = 2048,
    prompt: str | None = None,
) -> DataFrame:
    """One row per placed piece of documents(doc_id, text): where its tokens went.

    `end_id` closes every document. `prompt` may name a text column whose tokens come first
    and bear no loss, as in instruction data; without it every token bears loss. Each token
    of each row is in exactly one piece; a null text is empty and has the closing token
    alone. Repeated rows are packed each. Other columns are not read.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        packer = Packer(max_tokens, max_segments, max_loss_tokens, TaskContext.get().partitionId() << 33)

        def placed() -> pa.RecordBatch:
            columns = zip(*packer.rows, strict=True) if packer.rows else [[]] * len(COLUMNS)
            packer.rows = []
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, COLUMNS.values(), strict=True)], list(COLUMNS))

        for batch in batches:
            for doc_id, before, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                head = words.of(before or "")
                packer.add(doc_id, head + words.of(text or "") + end, len(head) // 4)
            yield placed()
        packer.fill()
        yield placed()

    rows = documents.select(
        F.col("doc_id").cast("long"),
        (F.col(prompt) if prompt else F.lit("")).alias("prompt"),
        "text",
    )
    return rows.mapInArrow(pack, ", ".join(f"{c} long" for c in COLUMNS))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of at most 2,048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(documents_of(spark, tables_dir), os.path.join(folder, "word_bpe_49k.json"))
