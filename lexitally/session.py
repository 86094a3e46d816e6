"""Session-level helpers: where to keep intermediate tables and when to broadcast.

Intermediate tables (materialized counts, stage markers, streaming checkpoints) go under
the shared folder that the session names in `spark.checkpoint.dir` (or that the
application set with ``SparkContext.setCheckpointDir``). Nothing here chooses that folder:
a cluster names one every executor can reach, and a local test session sets its own
before calling in.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Upper bound on the rows of a side we broadcast to every task. A side is broadcast only
# after it has been counted and found below this bound; otherwise the join shuffles.
BROADCAST_MAX_ROWS = 500_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises if none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that all executors share "
            "(for example on HDFS or object storage)"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point `SparkContext.checkpoint` at the configured folder and return it."""
    root = checkpoint_root(spark)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/lexitally/{name}-{uuid.uuid4().hex}"


def stored_table(df: DataFrame) -> DataFrame:
    """Compute `df` once into a new Parquet table under the checkpoint folder, and return that table.

    Parquet takes a fraction of the space of a checkpoint, which keeps rows as they are in memory.
    """
    path = fresh_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds `path`, and the path as that system takes it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def local_path(spark: SparkSession, path: str) -> str | None:
    """`path` as the operating system takes it, if it is on a local or mounted disk; else None."""
    fs, hpath = hadoop_path(spark, path)
    return fs.makeQualified(hpath).toUri().getPath() if fs.getUri().getScheme() == "file" else None


def list_files(spark: SparkSession, path: str, recursive: bool = True) -> Iterator[tuple[str, int, int]]:
    """Path, size and modification time (in milliseconds) of each file under `path`, or of that file itself.

    On a local or mounted disk, Hadoop's listing starts a process for every file, so Python lists those.
    """
    local = local_path(spark, path)
    if local is None:
        fs, root = hadoop_path(spark, path)
        found = fs.listFiles(root, recursive)
        while found.hasNext():
            status = found.next()
            yield status.getPath().toString(), status.getLen(), status.getModificationTime()
        return
    folders = os.walk(local, followlinks=True) if os.path.isdir(local) else [(os.path.dirname(local), [], [os.path.basename(local)])]
    for folder, _, names in folders:
        for name in names:
            if not (name.startswith(".") and name.endswith(".crc")):  # Hadoop's checksums
                status = os.stat(os.path.join(folder, name))
                shown = os.fsencode(os.path.join(folder, name)).decode("utf-8", "replace")
                yield f"file:{shown}", status.st_size, status.st_mtime_ns // 1_000_000
        if not recursive:
            return


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def write_small_file(spark: SparkSession, path: str, content: str) -> None:
    """Write (or rewrite) a small text file, such as a stage marker.

    A reader that catches the file half written sees content that matches nothing and
    treats the stage as unfinished, which is the safe reading.
    """
    fs, hpath = hadoop_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(content.encode("utf-8")))
    finally:
        out.close()


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """Content of a small text file, or None when it does not exist."""
    fs, hpath = hadoop_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def broadcast_if_small(df: DataFrame, rows: int | None = None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only for a side whose counted size is below `max_rows`.

    `rows` may pass a count already taken; otherwise the side is counted here, which is
    one aggregate job over a small table.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= max_rows else df


def listing_fingerprint(spark: SparkSession, paths: Sequence[str], params: dict | None = None) -> str:
    """Hash of the files under `paths` (names, sizes, modification times) and `params`.

    Uses the file system listing only, so it costs no scan of the data. Any rewrite of an
    input changes the fingerprint.
    """
    h = hashlib.sha256(json.dumps(params or {}, sort_keys=True, default=str).encode())
    for p in paths:
        fs, hp = hadoop_path(spark, p)
        if not fs.exists(hp):
            h.update(f"{p}:missing".encode())
            continue
        entries = [f"{file}:{size}:{modified}" for file, size, modified in list_files(spark, p)]
        for e in sorted(entries):
            h.update(e.encode())
    return h.hexdigest()


_MEMO: dict[tuple, object] = {}


def memoized(spark: SparkSession, inputs: Sequence[str], key: tuple, compute: Callable[[], object]):
    """Small results (a validated list, a row count) reused while their input files are unchanged.

    The key includes a listing fingerprint of `inputs`, so a rewritten input is recomputed.
    """
    k = (id(spark), key, listing_fingerprint(spark, inputs))
    if k not in _MEMO:
        _MEMO[k] = compute()
    return _MEMO[k]
