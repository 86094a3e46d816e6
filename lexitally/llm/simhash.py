"""Near-duplicate documents by SimHash fingerprints.

Two documents are linked if their 64-bit fingerprints differ in few bits. Equal
fingerprints meet first, so copies cost one row for each distinct fingerprint. For the
others, the fingerprint is a ring of segments, one more than the bits that may differ. If
two fingerprints are close, some chain of consecutive segments starts with an equal
segment, and its first n segments together differ in at most n - 1 bits (the pigeonring
principle). The first segment and half of the second, one of which must agree, form the
join key; the chain's further budgets drop most pairs before the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.batches import documents_of, id_and_key, key_groups
from lexitally.llm.components import connected_components, stored

SEED = 42
#: Fingerprints of one key that are compared in one group; larger keys are cut into blocks.
BLOCK = 1000

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str, shingle: int = 3) -> int:
    """Majority of the bits of all shingles' XXH64 hashes; 0 for a text without words."""
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)),
        np.uint64,
    )
    bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits += np.unpackbits(hashes[i : i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big")


def _segments(distance: int) -> list[tuple[int, int]]:
    """First bit and width of each of distance + 1 segments."""
    cuts = [64 * i // (distance + 1) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]


def _mask(first: int, width: int) -> int:
    return ((1 << width) - 1) << first


def close_pairs(values: np.ndarray, groups: np.ndarray, chain: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs within a group that differ in at most `distance` bits.

    `groups` is sorted; `chain` is the segment at which the chain of each group starts.
    """
    segments = _segments(distance)
    masks = np.array(
        [[sum(_mask(*segments[(start + i) % len(segments)]) for i in range(n)) for n in range(1, len(segments) + 1)] for start in range(len(segments))],
        np.uint64,
    )
    left, right = [], []
    for step in range(1, len(values)):
        a = np.flatnonzero(groups[step:] == groups[:-step])
        if not len(a):
            break
        differing = values[a] ^ values[a + step]
        for n in range(len(segments)):  # the first n + 1 segments may differ in n bits
            stay = np.bitwise_count(differing & masks[chain[a], n]) <= n
            a, differing = a[stay], differing[stay]
        left.append(a)
        right.append(a + step)
    return np.concatenate([*left, np.empty(0, int)]), np.concatenate([*right, np.empty(0, int)])


def _spanning(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest position that each of n positions reaches."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def linked_fingerprints(fingerprints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (a long column) within `distance` bits.

    Within a group of close fingerprints only a spanning tree is returned, not every pair.
    """
    value, keys = F.col("fingerprint"), []
    segments = _segments(distance)
    for i, segment in enumerate(segments):
        first, width = segments[(i + 1) % len(segments)]
        for half in ((first, width // 2), (first + width // 2, width - width // 2)):
            mask = _mask(*segment) | _mask(*half)
            keys.append(F.struct(F.lit(i).alias("chain"), F.xxhash64(F.lit(len(keys)), value.bitwiseAND(F.lit(mask - (mask >> 63 << 64)))).alias("key")))
    keyed = fingerprints.select("fingerprint", F.explode(F.array(*keys)).alias("k")).select("fingerprint", "k.*")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint", F.lit("block")), blocks).cast("int")
    # every two blocks of a large key meet in one group
    met = (
        keyed.join(sizes, "key")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "chain", "fingerprint")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_groups(batches, "group"):
            values = table["fingerprint"].to_numpy()
            left, right = close_pairs(values.view(np.uint64), table["group"].to_numpy(), table["chain"].to_numpy(), distance)
            root = _spanning(len(values), left, right)
            joined = np.flatnonzero(root != np.arange(len(values)))
            yield pa.RecordBatch.from_arrays([pa.array(values[joined]), pa.array(values[root[joined]])], ["a", "b"])

    return met.repartition("group").sortWithinPartitions("group").mapInArrow(link, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, fingerprint (hex) and component_id of each row of documents(doc_id, text).

    component_id is the smallest doc_id that links reach. Two more columns tell rows and
    groups apart where ids repeat: text_key, a hash of the text, and component, the group's
    smallest fingerprint. A text without words, null texts
    included, has fingerprint zero and links like any other; fewer words than a shingle are
    one shingle. Rows that repeat an id each have a row. Other columns are not read.
    """

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t or "", shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found.view(np.int64))], ["doc_id", "text_key", "fingerprint"])

    rows = documents.select(F.col("doc_id").cast("long"), "text", id_and_key()[1])
    marked = stored(rows.mapInArrow(fingerprints, "doc_id long, text_key long, fingerprint long"), "fingerprints")
    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    found = connected_components(linked_fingerprints(firsts.select("fingerprint"), distance))
    groups = firsts.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = groups.join(smallest, "component").select("fingerprint", "component", "component_id")
    return marked.join(ids, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "text_key", "component"
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints and near-duplicate groups of all documents."""
    return near_duplicates(documents_of(spark, tables_dir))
