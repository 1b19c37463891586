"""Connected components of a large graph by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from price_ledger.llm.shared import stage


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or not larger) neighbours to the smallest node around it."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not large:
        both = both.where("b < a")
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    near = both.where("b > a") if large else both.unionByName(low.select("a", F.col("a").alias("b")))
    return near.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (a, b) to the smallest node it is connected with.

    The edges and each star are written to the shared folder: a star reads its edges several
    times, so without that the plan, which the driver holds, would repeat all steps before it.
    Only a count and a checksum reach the driver.  Returns node, component.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stage(edges, "edges")
    seen = None
    while True:
        edges = stage(_star(edges, large=True), "large_star")
        edges = stage(_star(edges, large=False), "small_star")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
