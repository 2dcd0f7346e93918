"""Connected components of a graph given as links, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; the component is its smallest id.

    Two steps alternate until nothing changes.  The first hangs every larger
    neighbour of an id on the smallest id around it, the second hangs the
    smaller ones there.  Both keep the graph connected and flatten it, so long
    chains shrink by half at least.
    """
    def hang(pairs: DataFrame, larger: bool) -> DataFrame:
        around = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else pairs
        least = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        joined = around.join(least, "a")
        kept = joined.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")) if larger \
            else joined.select("a", "b", "m").select(F.explode(F.array(
                F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
                F.struct(F.col("a").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        return kept.filter(F.col("a") != F.col("b")).distinct()

    pairs = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter(F.col("a") != F.col("b")).distinct())
    mark = None
    while True:
        found = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == mark:
            return (pairs.select(F.col("a").alias("id"), F.col("b").alias("component"))
                    .unionByName(pairs.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()))
        mark = found
        pairs = materialize(hang(hang(pairs, larger=True), larger=False))
