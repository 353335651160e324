"""Connected components of a large graph, by alternating star contractions.

Every round links each node's larger neighbours to its smallest one, then each
node and its smaller neighbours to the smallest; the edges turn into stars whose
centres are the smallest nodes. Each round is written out, so no lineage builds
up and nothing but two counts reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmatch.llm.common import materialize


def _stars(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    lowest = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(lowest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return small.union(lowest).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) of one sortable type to ``(node, root)``, the root being the
    smallest node that can be reached; nodes that are roots themselves have no row."""
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    stars, seen = materialize(ordered, "component_edges"), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen, stars = state, materialize(_stars(stars), "component_edges")
