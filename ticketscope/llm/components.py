"""Connected components of a table of links, by alternating star contractions.

Every step is a partial aggregation and a join that adaptive execution can
split, so a node with very many links isn't gathered in one task. The number
of steps grows with the logarithm of the longest chain of links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketscope.llm.tables import checkpointed


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("least", "node"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.col("least").alias("low")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = (edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.union(least.select("high", F.col("least").alias("low")))


def components(links: DataFrame) -> DataFrame:
    """(id, component_id): the smallest id reachable from each id that has a link to another.

    `links` has two id columns. Repeated links, links in both directions and
    links of an id to itself change nothing; ids without other links are left
    out, as they are their own component.
    """
    a, b = links.columns[:2]
    edges = checkpointed(links.where(F.col(a) != F.col(b))
                         .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    state = None
    while True:
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if seen == state:
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component_id"))
        state = seen
        edges = checkpointed(_small_star(_large_star(edges).distinct()).distinct())
