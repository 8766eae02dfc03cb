"""Connected components of a link table, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcap.session import checkpointed


def _to_least(links: DataFrame, around: DataFrame) -> DataFrame:
    """``links`` (node, other) with each node's smallest neighbour or itself.

    The aggregate is checkpointed, so that the join deals both sides anew and
    Spark can split a node with very many links.
    """
    least = checkpointed(around.groupBy("node").agg(F.min("other").alias("least")))
    return links.join(least.withColumn("least", F.least("node", "least")), "node")


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node: the smallest node it can reach.

    ``links`` has columns node and other, in any direction. Large-star and
    small-star steps alternate until every link points at its root; each step
    is a partial aggregate and a join, never adds links, and is checkpointed.
    Roots themselves are left out.
    """
    turned = [F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")]
    links = checkpointed(links.where("node != other").select(*turned).distinct())
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _to_least(both, both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        large = large.distinct()
        pulled = _to_least(large, large)
        small = pulled.select(F.col("other").alias("node"), F.col("least").alias("other")).unionByName(
            pulled.select("node", F.col("least").alias("other"))
        )
        links = checkpointed(small.where("node != other").distinct())
        state = links.select(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, other))")).first()
        if state == seen or not state[0]:
            return links.withColumnRenamed("other", "root")
        seen = state
