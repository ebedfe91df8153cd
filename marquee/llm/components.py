"""Connected components of a graph of any size, by alternating star contractions.

Every round points each node's larger neighbours to the smallest node around it, then
does the same with its smaller neighbours. Paths shorten by at least half in a few
rounds, until every node points straight to the smallest one of its component. Each
round is two grouped minima and two joins, and its result is stored, so a lost executor
costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.store import stored


def _point_to_lowest(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the lowest node around it.
    ``links`` has ``high`` > ``low``."""
    seen = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if larger:
        seen = seen.union(links.select(F.col("low").alias("node"), F.col("high").alias("other")))
    lowest = seen.groupBy("node").agg(F.min("other").alias("lowest")).withColumn("lowest", F.least("node", "lowest"))
    around = seen.join(lowest, "node")
    if larger:
        moved = around.filter(F.col("other") > F.col("node")).select(F.col("other").alias("high"), F.col("lowest").alias("low"))
    else:
        moved = around.select(F.col("other").alias("high"), F.col("lowest").alias("low"))
        moved = moved.union(lowest.select(F.col("node").alias("high"), F.col("lowest").alias("low")))
    return moved.filter(F.col("high") > F.col("low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest ``component`` node it reaches, given links ``high`` and
    ``low`` with ``high`` > ``low``. Nodes that are smallest themselves are left out, so a
    graph without links gives an empty result."""
    state = None
    while True:
        links = stored(_point_to_lowest(_point_to_lowest(links, larger=True), larger=False), "links")
        sums = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if sums == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = sums
