"""Connected components of a large graph, by alternating star contractions.

Every round links each node's larger neighbours to its smallest one, then each node and
its smaller neighbours to the smallest. The links turn into stars around the smallest nodes,
in few rounds even for long chains. Each round is written out, so no lineage builds up, and only two counts
reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmatch.session import materialize


def _contracted(links: DataFrame) -> DataFrame:
    """``links`` (node, to), where ``to`` is the smaller one."""
    ends = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    smallest = ends.groupBy("node").agg(F.min("to").alias("least")).select("node", F.least("node", "least").alias("least"))
    outer = ends.where("to > node").join(smallest, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
    centre = outer.groupBy("node").agg(F.min("to").alias("least"))
    inner = outer.join(centre, "node").where("to > least").select(F.col("to").alias("node"), F.col("least").alias("to"))
    return inner.unionByName(centre.withColumnRenamed("least", "to")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node; the root is the smallest node of its component.

    ``links`` has two columns of one sortable type, in any order and with repeats.
    """
    a, b = links.columns
    ordered = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct()
    loops = ordered.where("node = to")
    current, before = materialize(ordered.where("node > to"), "component_links"), None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        current, before = materialize(_contracted(current), "component_links"), state
    roots = current.select(F.col("to").alias("node"), F.col("to").alias("root")).unionByName(
        loops.select("node", F.col("node").alias("root"))).distinct()
    members = current.select("node", F.col("to").alias("root"))
    return members.unionByName(roots.join(members, "node", "left_anti"))
