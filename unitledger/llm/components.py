"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.llm.batches import written


def _starred(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or else the smaller) neighbours of each node to its least neighbour."""
    both = links.union(links.select("b", "a")) if larger else links
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    least = least.withColumn("least", F.least("a", "least"))
    joined = both.join(least, "a")
    if larger:
        stars = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        stars = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))
        )
    return stars.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach: (node, component).

    `links` has the long columns a and b, in any direction; null ends, self-links and
    repeated links are ignored. Stars are re-hung on ever smaller centres until nothing
    changes, which takes a number of steps logarithmic in the length of the longest chain.
    Only links are kept between steps, never a whole component in one place.
    """
    ends = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    ends, seen = written(ends), None
    while True:
        state = ends.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        ends = written(_starred(_starred(ends, larger=True), larger=False))
    return ends.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        ends.select("b", "b").distinct()
    )
