"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrocast.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every end of the links (a, b); a component is named by its smallest id.

    Alternates two star operations: hang each node's larger neighbours under the smallest node it
    knows, then do the same with its smaller ones. The number of rounds grows with the logarithm of
    a component's size. Neighbours are reduced to a minimum before they are joined, so a node with
    any number of links does not have to fit one task. Ids that occur in no link are not returned.
    """
    stars = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u > v").distinct(), "stars")
    state = None
    while True:
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), "m").union(lowest)
        stars = stored(small.where("u > m").select("u", F.col("m").alias("v")).distinct(), "stars")
        before, state = state, stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before:
            break
    return stars.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        stars.select("v", "v").distinct())
