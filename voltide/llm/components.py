"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltide.session import stored


def components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (columns ``a``, ``b``): rows (node, root).

    ``root`` is the component's smallest node.  Every round merges each node into its smallest
    neighbour and keeps only the links between the merged nodes, so a path at least halves and a
    star vanishes at once.  Links and labels stay distributed; each round is written out, so a
    lost executor costs one round at most.  Empty input gives an empty result.
    """
    links = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        merged = stored(both.groupBy(F.col("a").alias("node"))
                        .agg(F.least("node", F.min("b")).alias("root")), "merged")
        if labels is None:
            labels = merged
        else:
            step = merged.select(F.col("node").alias("root"), F.col("root").alias("next"))
            labels = labels.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        left = merged.select(F.col("node").alias("a"), F.col("root").alias("x"))
        right = merged.select(F.col("node").alias("b"), F.col("root").alias("y"))
        links = stored(links.join(left, "a").join(right, "b")
                       .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                       .filter("a <> b").distinct(), "links")
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stored(labels, "components")
