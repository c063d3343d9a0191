"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallpulse.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges``, whose first two columns name two linked nodes.

    ``root`` is the smallest node of the component. Every round links each node's larger
    neighbours, then its smaller ones, to its smallest neighbour, until all links are stars. The
    rounds grow with the logarithm of a component's diameter, and a node with very many links
    never brings them together in one task. Edges with a null end are ignored.
    """
    a, b = edges.columns[:2]
    links = stored(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low"))).distinct(), "links")
    digest = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    while True:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        stars = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("root").alias("low")).distinct()
        least = stars.groupBy("high").agg(F.min("low").alias("root"))
        links = stored(stars.join(least, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("root").alias("low"))
                       .where("high != low").distinct(), "links")
        before, digest = digest, links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if digest == before:
            return links.select("high", "low").union(links.select("low", "low").distinct()).toDF("node", "root")
