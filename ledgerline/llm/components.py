"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import cut_lineage


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node in its neighbourhood.

    ``links`` holds (a, b) with a > b. The large star moves the neighbours above a node, the
    small star moves the node and its neighbours below it.
    """
    around = links.union(links.select("b", "a")) if large else links
    around = around.toDF("node", "other")
    least = around.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    if large:
        moved = around.where("other > node").join(least, "node").select("other", "least")
        return moved.toDF("a", "b").distinct()
    moved = around.join(least, "node").select("other", "least").where("other != least")
    return moved.union(least).toDF("a", "b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Find the smallest node that each linked node can reach.

    ``links`` has two columns of one orderable type; direction, repeats and self-links do not
    matter, and links with a NULL end are ignored. Returns ``node`` and ``root``, one row per
    node that has a link to another; a table without links gives no rows. Alternating large and
    small stars end in one star per component after about log(n)^2 rounds; each round moves
    every link once and is written to the checkpoint folder.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    links, before = cut_lineage(links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.toDF("node", "root").unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
        links = cut_lineage(_star(_star(links, large=True), large=False))
