"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab.session import cut_lineage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node reachable from every linked node, as (node, component).

    Every node is repeatedly moved under the smallest neighbour it knows, first its larger, then
    its smaller neighbours, until the links form one star per component.  Each step is a grouped
    minimum and a join, so no component has to fit anywhere.  Nodes without links are not listed;
    null ends and links of a node with itself are ignored.
    """
    stars = cut_lineage(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                        .where("high > low").distinct())
    seen = None
    while True:
        both = stars.union(stars.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        larger = larger.where("high > low").distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high")
        stars = cut_lineage(smaller.select(F.explode(F.array(F.struct("high", F.col("least").alias("low")),
                                                             F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("s"))
                            .select("s.*").where("high > low").distinct())
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen:
            return stars.toDF("node", "component")
        seen = state
