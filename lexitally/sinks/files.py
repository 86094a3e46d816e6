"""Text files that tasks write by themselves, for folders on a local or mounted disk.

Spark's writers create each file through Hadoop's file system, which starts several processes
for every new file on such a disk. With one small file per document that is nearly all the work.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_file(path: bytes, lines: Iterator[bytes]) -> None:
    """Write `lines` to `path`, where the file appears whole or not at all; its folder is made if needed."""
    folder = os.path.dirname(path)
    os.makedirs(folder, exist_ok=True)
    unfinished = os.path.join(folder, b"._" + uuid.uuid4().hex.encode())
    with open(unfinished, "xb") as out:
        try:
            out.writelines(line + b"\n" for line in lines)
        except BaseException:
            os.unlink(unfinished)
            raise
    os.replace(unfinished, path)


def write_files(rows: DataFrame, folder: str, place: Callable[[bytes], bytes]) -> int:
    """Write `rows` (name, line) as text files below `folder`; returns the number of files.

    The rows of a file must follow each other in one partition, in the order of its lines. `place`
    gives a name's path below the folder. A null line adds nothing, so a file can be empty.
    """
    root = os.fsencode(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for b in batches for pair in zip(*(c.to_numpy(zero_copy_only=False) for c in b.columns)))
        files = 0
        for name, own in groupby(pairs, itemgetter(0)):
            write_file(os.path.join(root, place(name)), (line for _, line in own if line is not None))
            files += 1
        yield pa.RecordBatch.from_pydict({"files": pa.array([files], pa.int64())})

    as_bytes = rows.select(*(F.col(c).cast("binary").alias(c) for c in rows.columns))
    return as_bytes.mapInArrow(write, "files long").agg(F.sum("files")).first()[0] or 0
