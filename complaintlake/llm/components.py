"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlake.llm.staging import Stages


def connected_components(edges: DataFrame, stages: Stages, name: str) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) can reach, as (id, component).

    Every round first links each node's larger neighbours to its smallest one, then does the same
    for its smaller neighbours, until every component is a star around its smallest node. Nodes
    without an edge are left out. Each round is stored, so no round is ever repeated.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges, before = stages.keep(f"{name}-0", edges.filter("a <> b").select(high, low).distinct()), None
    for turn in count(1):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.filter("b > a").join(smallest, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = smaller.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()
        edges = stages.keep(f"{name}-{turn}", edges)
        stages.drop(f"{name}-{turn - 1}")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
