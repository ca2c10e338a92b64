"""Connected components of a graph held in Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Link nodes to the smallest node around them.

    ``large``: every node's larger neighbours move to its smallest neighbour
    (or to the node itself); otherwise every node and its smaller neighbours do.
    """
    if large:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges
    lowest = around.groupBy("a").agg(F.min("b").alias("low")).select(
        "a", F.least("a", "low").alias("low"))
    moved = around.join(lowest, "a")
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        moved = moved.unionByName(lowest.select("a", F.col("low").alias("b")))
    return moved.where("a != b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``, both ``long``.

    The component is the smallest node that can be reached.  Large and small
    stars alternate until the links no longer change; each state is written
    to the checkpoint folder, so a lost executor costs no earlier step, and
    only a count and a checksum of the links reach the driver.  Repeated
    links, links of a node to itself and an empty table are fine.
    """
    edges = (links.where("a != b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
             .checkpoint(eager=True))
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        edges = _stars(_stars(edges, large=True), large=False).checkpoint(eager=True)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
