"""The corpus folder as it stands at a point in time, and the lines of its files.

The folder at time T holds, for each path, its latest landing with ``landed_at <= T``
(ties go to the larger ``file_id``), unless that landing is a delete or the file name is
hidden (starts with '_' or '.'). Lines are delivered at least once; a line is identified
by ``(file_id, line_no)`` and all copies are equal, so every count reads each line once.

Scale notes:

* The latest landing per path is a grouped ``max`` over a struct, so it aggregates
  partially on the map side and never collects one path's landings into one task.
* Lines are restricted to current files with a semi-join. The current-file table is
  broadcast only after it is counted and found small; beyond that the join shuffles and
  adaptive execution splits a hot file (one file may hold a large share of all lines).
* Copies are removed with a whole-row de-duplication, keyed by ``(file_id, line_no)`` and
  the line's values. The partial aggregate collapses copies inside each map task, so a
  line delivered very many times still reaches the shuffle at most once per task, and the
  shuffle key spreads the lines of one huge file over all tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import file_name_of, is_hidden, strip_bom
from lexitally.session import BROADCAST_MAX_ROWS, broadcast_if_small

LANDING_FIELDS = ("landed_at", "file_id", "action", "declared_lang", "genre", "modified_at")

# Lines of large folders are dealt to tasks in stretches of one file.
STRETCH = "__stretch"
STRETCH_LINES = 1000


def as_timestamp(t: dt.datetime | str | None):
    """Normalise a time parameter to an aware UTC datetime (strings are read as UTC)."""
    if t is None or isinstance(t, dt.datetime):
        if isinstance(t, dt.datetime) and t.tzinfo is None:
            return t.replace(tzinfo=dt.timezone.utc)
        return t
    parsed = dt.datetime.fromisoformat(t.replace(" UTC", "").replace("Z", ""))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def landings_until(files: DataFrame, as_of=None) -> DataFrame:
    """Landings that reached the folder at or before `as_of` (all of them when None)."""
    as_of = as_timestamp(as_of)
    return files if as_of is None else files.filter(F.col("landed_at") <= F.lit(as_of))


def latest_landings(files: DataFrame, as_of=None, fields=LANDING_FIELDS) -> DataFrame:
    """One row per path: its latest landing at or before `as_of`, and its landing count.

    Columns: path, the requested landing `fields` (landed_at, file_id and action are always
    included, as they decide which landing is latest), landings, file_name, hidden. Asking
    only for the fields a job needs keeps the scan and the aggregate narrow: the struct
    that orders landings is built before the aggregate, so unused fields cannot be pruned
    afterwards.
    """
    wanted = ["landed_at", "file_id", "action", *[c for c in fields if c not in ("landed_at", "file_id", "action")]]
    wanted = [c for c in wanted if c in files.columns]
    latest = landings_until(files, as_of).groupBy("path").agg(
        F.max(F.struct(*wanted)).alias("latest"), F.count(F.lit(1)).alias("landings")
    )
    return latest.select(
        "path",
        *[F.col("latest." + c).alias(c) for c in wanted],
        "landings",
        file_name_of("path").alias("file_name"),
        is_hidden(file_name_of("path")).alias("hidden"),
    )


def current_files(files: DataFrame, as_of=None, fields=LANDING_FIELDS) -> DataFrame:
    """Files the folder holds at `as_of`: latest landing per path, not deleted, not hidden."""
    latest = latest_landings(files, as_of, fields)
    return latest.filter((F.col("action") != "delete") & ~F.col("hidden")).drop("hidden")


def folder_snapshot(files: DataFrame, as_of=None) -> DataFrame:
    """The folder listing at `as_of`, in the shape users see it."""
    return current_files(files, as_of).select(
        "path", "file_id", "file_name", "action", "modified_at", "landed_at", "landings"
    )


def distinct_lines(lines: DataFrame, columns=("text",)) -> DataFrame:
    """Each delivered line once, with a byte-order mark opening line 1 removed.

    Copies of a line are equal in every column, so de-duplicating whole rows keeps exactly
    one row per (file_id, line_no). Whole-row ``distinct`` runs as a hash aggregate with a
    map-side partial step; keying on (file_id, line_no) alone would need ``first(text)``,
    which Spark can only evaluate with a sort-based aggregate.
    """
    keep = ["file_id", "line_no", *[c for c in columns if c not in ("file_id", "line_no")]]
    dealt_by = [c for c in lines.columns if c == STRETCH]
    out = lines.select(*keep, *dealt_by).distinct().select(*keep)
    if "text" in keep:
        out = out.withColumn("text", strip_bom("text", "line_no"))
    return out


def lines_of(lines: DataFrame, files: DataFrame, n_files: int) -> DataFrame:
    """The lines of `files` (file_id), ready for the removal of copies.

    Files too many to broadcast are joined by a shuffle on file_id. The exchange behind it
    keeps that partitioning from being used again for the lines, which frees adaptive
    execution to split the join where one file holds very many of them. It deals out stretches
    of lines: a task that has most of a document's lines counts most of its words at once.
    """
    found = lines.join(broadcast_if_small(files, rows=n_files), "file_id", "left_semi")
    if n_files <= BROADCAST_MAX_ROWS:
        return found
    return found.withColumn(STRETCH, F.floor(F.col("line_no") / STRETCH_LINES)).repartition("file_id", STRETCH)


class CorpusFolder:
    """The folder at one point in time, with its current files and their lines.

    The count of current files is taken once per instance; it decides whether the file
    table is broadcast into joins with the (much larger) line table.
    """

    def __init__(self, files: DataFrame, lines: DataFrame, as_of=None):
        self.all_files = files
        self.all_lines = lines
        self.as_of = as_timestamp(as_of)
        self._n_files: int | None = None
        self.count_files = lambda: self.files.count()

    @property
    def files(self) -> DataFrame:
        return current_files(self.all_files, self.as_of)

    @property
    def n_files(self) -> int:
        if self._n_files is None:
            self._n_files = self.count_files()
        return self._n_files

    def file_side(self, *columns: str) -> DataFrame:
        """Narrow projection of the current files, broadcast when its count allows."""
        narrow = current_files(self.all_files, self.as_of, [c for c in columns if c in LANDING_FIELDS])
        return broadcast_if_small(narrow.select("file_id", *columns), rows=self.n_files)

    def lines(self, columns=("text",)) -> DataFrame:
        """Distinct lines of current files: file_id, line_no and the requested columns."""
        keep = ["file_id", "line_no", *[c for c in columns if c not in ("file_id", "line_no")]]
        current = current_files(self.all_files, self.as_of, []).select("file_id")
        return distinct_lines(lines_of(self.all_lines.select(*keep), current, self.n_files), columns)

    def documents(self, columns=("text",), file_columns=("path", "file_name")) -> DataFrame:
        """Lines tagged with their document: path, file_name, file_id, line_no, text, ..."""
        docs = self.lines(columns).join(self.file_side(*file_columns), "file_id")
        return docs.select(*file_columns, "file_id", "line_no", *[c for c in columns if c not in ("file_id", "line_no")])

    def attach(self, df: DataFrame, *file_columns: str) -> DataFrame:
        """Join current-file attributes (path, genre, ...) onto rows keyed by file_id."""
        return df.join(self.file_side(*file_columns), "file_id")
