"""Connected components of a graph given as links, without collecting them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.session import fresh_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """`rows` written to the shared folder and read again, which ends their lineage."""
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) of every node that links(a, b) names.

    Alternates two steps until every link leads straight to its component's smallest node:
    link each node's larger neighbours, then its smaller ones, to the smallest neighbour.
    The number of rounds grows with the logarithm of the longest path.
    """
    star = stored(_ordered(links.select("a", "b")).distinct(), "links")
    before = None
    while True:
        both = star.select("a", "b").union(star.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = _ordered(both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct()
        # here every link leads from a larger node `a` to a smaller one `b`
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        star = stored(_ordered(small.union(least)).distinct(), "links")
        state = star.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = star.select("b").distinct()
    return star.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("b", "b"))


def _ordered(links: DataFrame) -> DataFrame:
    """Links from the larger node to the smaller; a node's link to itself goes."""
    return links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
