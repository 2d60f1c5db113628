"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach; columns node, component.

    ``links`` has two columns ``a`` and ``b`` of one ordered type, in either order; nulls and
    self-links are ignored, and nodes without a link don't appear. Every round joins each node
    to its smallest neighbour, follows two such steps and shrinks the graph to the nodes that
    remain, at most half of them. Nodes with any number of links are safe: a round only takes
    minima per node, which tasks combine before the shuffle.
    """
    edges = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), "links")
    found = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        lowest = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("other"))
                        .select("node", F.least("node", "other").alias("to")), "lowest-neighbour")
        ahead = lowest.select(F.col("node").alias("to"), F.col("to").alias("next"))
        step = stored(lowest.join(ahead, "to").select("node", F.col("next").alias("to")), "shrink-step")
        if found is None:
            found = step.select("node", F.col("to").alias("component"))
        else:
            moved = step.select(F.col("node").alias("component"), "to")
            found = stored(found.join(moved, "component", "left")
                           .select("node", F.coalesce("to", "component").alias("component")), "components")
        ends_a, ends_b = (step.select(F.col("node").alias(c), F.col("to").alias(f"to_{c}")) for c in "ab")
        edges = stored(edges.join(ends_a, "a").join(ends_b, "b").where("to_a <> to_b")
                       .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(),
                       "links")
    return found if found is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
