"""A corpus written out as a plain folder of text files, each under its exact name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.session import fresh_dir, hadoop_path, local_path
from lexitally.sinks.files import write_files


def write_text_folder(files: DataFrame, lines: DataFrame, folder: str) -> None:
    """Write the lines (file_id, line_no, text) of each of `files` (file_id, path) as one UTF-8 text file.

    A file stands at its path below `folder`, which must not exist; a file without lines is
    empty, and a null text an empty line. On a local or mounted disk the tasks write each file
    under its name.
    """
    spark = files.sparkSession
    fs, root = hadoop_path(spark, folder.rstrip("/"))
    if fs.exists(root):
        raise FileExistsError(f"folder {folder} already exists")
    texts = lines.select("file_id", "line_no", F.coalesce("text", F.lit("")).alias("text"))
    local = local_path(spark, folder.rstrip("/"))
    if local is None:
        _write_and_move(files, texts, folder.rstrip("/"))
        return
    fs.mkdirs(root)
    named = texts.join(files.select("file_id", "path"), "file_id").select("path", "line_no", "text")
    # A row without a line for every file, so that those without lines are written too.
    every = named.unionByName(files.select("path"), allowMissingColumns=True)
    in_order = every.repartition("path").sortWithinPartitions("path", "line_no").select("path", "text")
    write_files(in_order, local, lambda path: path.lstrip(b"/"))


def _write_and_move(files: DataFrame, texts: DataFrame, folder: str) -> None:
    """Write the files to any store that Spark reaches.

    Spark's writers name files themselves. So they write to a folder of their own, one file a
    task at a time, and each finished file is then moved to its name.
    """
    spark = files.sparkSession
    staged = fresh_dir(spark, "text-files")
    wanted = texts.join(files.select("file_id"), "file_id", "left_semi")
    in_order = wanted.repartition("file_id").sortWithinPartitions("file_id", "line_no").select("file_id", "text")
    in_order.write.option("maxRecordsPerFile", 0).partitionBy("file_id").text(staged)
    for row in files.select("file_id", "path").toLocalIterator():
        _, target = hadoop_path(spark, f"{folder}/{row['path'].lstrip('/')}")
        store, written = hadoop_path(spark, f"{staged}/file_id={row['file_id']}")
        store.mkdirs(target.getParent())
        if not store.exists(written):
            store.create(target, False).close()
        elif not store.rename(store.listStatus(written)[0].getPath(), target):
            raise OSError(f"cannot write {target}")
