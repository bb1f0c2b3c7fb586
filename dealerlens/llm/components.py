"""Connected components of a graph of links.

Alternates two steps that keep connectivity and bend every link towards the
smallest node in reach: neighbours above a node are linked to the smallest
neighbour, then neighbours below it are.  The number of rounds grows with the
logarithm of the longest chain, whatever the shape of the components.  A node
with a great many links costs one aggregated row for each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlens.session import ensure_checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return (moved.where("a != b")
            .unionByName(least.select("a", F.col("m").alias("b"))).distinct())


def _state(links: DataFrame) -> tuple:
    """Tells two sets of links apart without fetching them."""
    return tuple(links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b")),
                           F.bit_xor(F.xxhash64("b", "a"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` that isn't its own root.

    ``links`` has two columns ``a`` and ``b`` of one orderable type; the root
    is the smallest node of the component.  Links from a node to itself and
    links with a NULL end are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a != b").checkpoint()
    before = _state(links)
    while before[0]:
        links = _small_star(_large_star(links)).checkpoint()
        now = _state(links)
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
