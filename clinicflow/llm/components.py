"""Connected components of a graph that lies in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.common import checkpointed


def connected(links: DataFrame) -> DataFrame:
    """node and root, the smallest node of its component, for all nodes but the roots.

    links has the columns a and b in any order; loops and repeated rows do no harm.  Each
    round first hangs every node's larger neighbours on its smallest one, then the node and
    its smaller neighbours, until only stars are left.  A hub's links are never gathered in
    one row: its smallest neighbour is an aggregate that is joined back.
    """
    stars, before = checkpointed(_ordered(links.select("a", "b"))), None
    while True:
        size = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == before or size[0] == 0:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = size
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = _ordered(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = checkpointed(_ordered(small.union(least)))


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node a to the smaller node b."""
    return links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
