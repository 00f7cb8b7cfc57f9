"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opswatch.llm.common import saved


def lowered(pairs: DataFrame) -> DataFrame:
    """Link every larger neighbour ``a`` of a node ``b`` to the least node around ``b``."""
    both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("low"))
    around = both.where("a > b").join(least, F.col("b") == F.col("node"))
    return around.select("a", F.least("b", "low").alias("b"))


def gathered(pairs: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of them."""
    least = pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    near = pairs.join(least, F.col("a") == F.col("node"))
    return near.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("node", "low")).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The least node of each component: node, root, for every node that isn't a root itself.

    ``links`` has two long columns a and b.  Links are pulled towards smaller
    nodes, in alternating steps, until each component is a star; a component of
    n nodes needs about log(n) turns.
    """
    pairs, before = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        pairs, before = saved(gathered(lowered(pairs))), state
