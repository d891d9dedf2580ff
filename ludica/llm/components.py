"""Connected components of a graph too large for one machine, given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludica.sources.storage import materialize


def _to_smallest(links: DataFrame, of_larger: bool) -> DataFrame:
    """Hang neighbours on the smallest one: a node's larger neighbours, or its smaller ones and itself."""
    pairs = links if of_larger else links.where("a > b")
    smallest = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("s"))
    if of_larger:
        return pairs.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("s").alias("b"))
    return (pairs.join(smallest, "a").select(F.col("b").alias("a"), F.col("s").alias("b"))
            .unionByName(smallest.withColumnRenamed("s", "b")))


def connected_components(links: DataFrame, work_dir: str) -> DataFrame:
    """Node and component (its smallest node) for every node with a link; ``links`` has the columns a and b.

    Links are rewritten in turns, each time as a written table, until every node hangs on the smallest node of
    its component. No step gathers a node's neighbours in one place; only their minimum is taken.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), f"{work_dir}/links-0")
    turn, before = 0, None
    while True:
        state = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        turn, before = turn + 1, state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = materialize(_to_smallest(_to_smallest(both, True), False).where("a <> b").distinct(),
                            f"{work_dir}/links-{turn}")
