"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.steps import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) but the roots themselves; the
    root is the smallest node of the component.

    Star by star: each node first hands its larger neighbours to its smallest one,
    then itself and its smaller neighbours, until nothing changes. That takes few
    turns however long the chains are, and a turn moves each edge twice. What a node
    is joined with is written out first, as Spark splits the rows of a node with very
    many neighbours only where no grouping fixes how the other side is dealt out.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "edges"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy(F.col("a").alias("of")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
        smallest = stored(smallest, "smallest")
        large = both.where("b > a").join(smallest, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = stored(large.distinct(), "larger")
        smallest = stored(large.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least")), "smallest")
        small = large.join(smallest, F.col("a") == F.col("of")).select("a", "b", "least")
        edges = stored(
            small.select("a", F.col("least").alias("b"))
            .unionByName(small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
            .distinct(),
            "edges",
        )
        # all edges of a finished graph lead straight to the roots and stay the same
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
