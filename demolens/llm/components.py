"""Connected components of a graph given as links, by alternating stars.

In a large star every node links its greater neighbours to its least neighbour; in a small star
it does so with its smaller ones. Taken in turns, the two leave each component as one star
around its least node. Only links move; no component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demolens.operators.lineage import materialize


def _star(links: DataFrame) -> DataFrame:
    """For each node ``a``, links from its neighbours and itself to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return links.join(least, "a")


def component_of(links: DataFrame) -> DataFrame:
    """(``node``, ``component``): the least node reachable, for all linked nodes but the least ones themselves.

    ``links`` has the columns ``a`` and ``b``, of any type with an order.
    """
    both = lambda x: x.select("a", "b").unionAll(x.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links, before = materialize(links.where("a != b").distinct()), None
    while True:
        large = _star(both(links)).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        ends = _star(large)
        small = ends.select("a", F.col("least").alias("b")).unionAll(ends.select(F.col("b").alias("a"), F.col("least").alias("b")))
        links = materialize(small.where("a != b").distinct())
        after = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
