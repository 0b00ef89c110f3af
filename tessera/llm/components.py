"""Connected components of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import written


def components(links: DataFrame) -> DataFrame:
    """Label every node that has a link with the smallest node of its component: columns node, root.

    ``links`` has two columns of one type; direction, repeats and self-links don't matter, and links with
    a null are ignored. Each pass first hangs every node's larger neighbours on its smallest one, then its
    smaller neighbours, until each component is a star. Minima are combined before the shuffle, so a node
    with very many links is no burden, and a chain of n nodes takes about log n passes.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where((a != b)).distinct()
    edges, before = written(edges, "links"), None
    while True:
        both = edges.union(edges.select("root", "node"))
        smallest = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("low"))
        hung = both.join(smallest, "node").where(F.col("root") > F.col("node")).select(F.col("root").alias("node"), F.col("low").alias("root"))
        hung = written(hung.distinct(), "links")
        smallest = hung.groupBy("node").agg(F.min("root").alias("low"))
        moved = hung.join(smallest, "node").where(F.col("root") != F.col("low")).select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = written(moved.union(smallest.select("node", F.col("low").alias("root"))).distinct(), "links")
        state = edges.agg(F.count("node"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
