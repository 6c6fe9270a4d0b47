"""Connected components of a link table, labelled by their smallest member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstack.llm.tables import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links(a, b)`` the smallest node it can reach.

    Returns ``(node, component)``.  In each round every node joins its smallest
    neighbour, and that one's in turn; links between nodes that are now one are
    dropped.  What is left shrinks at least by half, and only whether any links are
    left reaches the driver.  Rows with a null end are ignored, and no links give an
    empty result.
    """
    ends = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    edges = staged(links.where("a IS NOT NULL AND b IS NOT NULL").select(*ends).distinct(), "links")
    labels = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = staged(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("up")), "hooks")
        above = lowest.select(F.col("node").alias("up"), F.col("up").alias("top"))
        step = staged(lowest.join(above, "up").select("node", "top"), "hooks")
        if labels is None:
            labels = step.withColumnRenamed("top", "component")
        else:
            moved = labels.join(step.withColumnRenamed("node", "component"), "component", "left")
            labels = staged(moved.select("node", F.coalesce("top", "component").alias("component")), "labels")
        edges = (
            edges.join(step.select(F.col("node").alias("a"), F.col("top").alias("new_a")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("top").alias("new_b")), "b")
            .where("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
        )
        edges = staged(edges.distinct(), "links")
        if not edges.limit(1).count():
            return labels
