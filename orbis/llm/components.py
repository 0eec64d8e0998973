"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbis.llm.text import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``component_id``, the smallest id reachable, for each end of a link.

    ``links`` has the columns ``a`` and ``b`` (bigint). Two steps alternate
    until nothing changes: each node passes the smallest id it knows to its
    larger neighbours, then to its smaller ones. That takes about as many rounds
    as the logarithm of the longest path. The minimum of a node is summed up
    before it is shuffled and joined back, so a node with very many links is
    never gathered in one task.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    before = None
    while True:
        both = edges.unionAll(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), "m").where("u > m")
        edges = stored(smaller.distinct().withColumnRenamed("m", "v"), "components")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    roots = edges.select("v").distinct().select(F.col("v").alias("doc_id"), F.col("v").alias("component_id"))
    return edges.select(F.col("u").alias("doc_id"), F.col("v").alias("component_id")).unionAll(roots)
