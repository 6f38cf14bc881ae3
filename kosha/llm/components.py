"""Connected components of a link table, computed by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosha.session import reliable_checkpoint


def _to_smallest(pairs: DataFrame, smaller_only: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest id near it.

    With ``smaller_only`` a node looks at its smaller neighbours and moves them
    and itself; otherwise it looks at all and moves the larger ones.
    """
    if smaller_only:
        near = pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    else:
        near = pairs.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            pairs.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
    smallest = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = near.join(smallest, "u")
    if smaller_only:
        moved = moved.select(F.col("v").alias("a"), F.col("m").alias("b")).union(
            smallest.select(F.col("u").alias("a"), F.col("m").alias("b"))
        )
    else:
        moved = moved.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Give each linked node the smallest node it reaches.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and
    self-links don't matter, and links with a null end are ignored.  Returns
    ``node`` and ``root``, one row per node that has a link to another.

    Every pass contracts the links towards the smallest ids, so the number of
    passes grows with the logarithm of the longest chain.  A hub is handled by
    an aggregate and a join, never as one group of rows.
    """
    pairs = reliable_checkpoint(links.select("a", "b").where("a <> b").distinct())
    state = None
    while True:
        pairs = reliable_checkpoint(_to_smallest(_to_smallest(pairs, False), True))
        sums = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(sums) == state:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = tuple(sums)
