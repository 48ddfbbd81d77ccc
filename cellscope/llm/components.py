"""Connected components of links between documents, by pointing every document to ever smaller ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, hub) for links (node, hub) with hub < node: afterwards each node's hub is the smallest of its component.

    The smallest nodes have no row. Each round hands the smallest hub of a node to its other
    hubs and then skips a step towards the smallest, so rounds grow with the logarithm of the
    longest chain.
    """
    links = stored(links.distinct())
    while True:
        best = links.groupBy("node").agg(F.min("hub").alias("least"))
        across = links.join(best, "node").where("hub <> least").select(F.col("hub").alias("node"), F.col("least").alias("hub"))
        joined = best.withColumnRenamed("least", "hub").unionByName(across)
        above = joined.groupBy(F.col("node").alias("hub")).agg(F.min("hub").alias("higher"))
        after = stored(joined.join(above, "hub", "left").select("node", F.coalesce("higher", "hub").alias("hub")).distinct())
        parents = after.select(F.col("node").alias("hub")).distinct()
        open_ends = after.join(parents, "hub", "left_semi").limit(1).count()
        if not open_ends and not after.groupBy("node").count().where("count > 1").limit(1).count():
            return after
        links = after
