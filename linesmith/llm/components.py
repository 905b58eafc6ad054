"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.llm.work_tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges (a long, b long)`` with the smallest node it is connected to.

    Returns ``(node, component)`` with one row per node that has an edge to
    another node. Each round links the neighbours of a node to the smallest of
    them, first the larger ones, then the smaller ones, until the edges stop
    changing; they then form one star per component. Only minima per node are
    gathered, so a node with very many neighbours is no hot group, and nothing
    but two totals per round reaches the driver.
    """
    e = written(
        edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges"
    )
    before = None
    while True:
        state = e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        # Edges compress well, so the planner takes them for a small table and would broadcast them without the hints.
        wide = both.where("v > u").hint("merge").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        root = wide.groupBy("u").agg(F.min("v").alias("m"))
        e = written(
            wide.hint("merge").join(root, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u != v").distinct(),
            "edges",
        )
    return e.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        e.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
