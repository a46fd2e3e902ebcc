"""Connected components of a graph given as a table of links.

Links are rewritten in turns until every component is a star around its smallest
node: first each node hands its larger neighbours to its smallest neighbour, then
its smaller ones.  Both steps are a grouped minimum and a join, so no task needs
all neighbours of a node, and the number of turns grows with the logarithm of the
longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.frames import shuffled, store


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each link (u, v) with the smallest of u's neighbours and u itself as m."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return links.join(shuffled(smallest), "u")


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) of every node with a link to another; component is its smallest node.

    Links have no direction.  Repeated links, links of a node to itself and links
    with a null end change nothing.
    """
    u, v = F.greatest(a, b), F.least(a, b)
    stars = store(links.where(F.col(a) != F.col(b)).select(u.alias("u"), v.alias("v")).distinct(), "links")
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen or not state[0]:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        seen = state
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _to_smallest(large)
        stars = store(
            small.select(F.col("u"), F.col("m").alias("v"))
            .unionByName(small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")))
            .distinct(),
            "links",
        )
