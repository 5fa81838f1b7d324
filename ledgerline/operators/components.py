"""Connected components over a bipartite node--key graph.

Nodes that share a key (an email address, a phone number) are linked, and
groups are the transitive closure of links.  The graph is kept as star edges
(node, key) -- never as all pairs of nodes sharing a key, which would grow
with the square of a popular key's size.  Labels propagate by alternating
two partial-aggregated group-bys (min label per key, then per node) until
nothing changes; each round's labels are checkpointed, so the lineage stays
one round long and a lost executor recomputes one round at most.

Rounds cost many shuffles, each with files for every partition, however few
links there are.  Up to ``FEW_LINKS`` links are therefore joined by one task.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ledgerline.session import materialize

#: Links that one task can hold, whatever the number of partitions.
FEW_LINKS = 200_000


def _joined_at_once(links: DataFrame) -> DataFrame:
    """(node, label) from at most ``FEW_LINKS`` distinct (node, key)."""

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        above, first, kind = {}, {}, None  # a node's way to the smallest of its group; a key's first node

        def smallest(node):
            while above[node] != node:
                above[node] = node = above[above[node]]
            return node

        for batch in batches:
            kind = batch.schema.field(0).type
            for node, key in zip(*(column.to_pylist() for column in batch.columns)):
                above.setdefault(node, node)
                if node is not None and key is not None:
                    low, high = sorted((smallest(node), smallest(first.setdefault(key, node))))
                    above[high] = low
        if above:
            labels = pa.array([smallest(node) for node in above], kind)
            yield pa.RecordBatch.from_arrays([pa.array(list(above), kind), labels], ["node", "label"])

    kind = links.schema["node"].dataType
    return links.coalesce(1).mapInArrow(run, StructType([StructField("node", kind), StructField("label", kind)]))


def connected_components(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """(node, component) where component is the smallest node of its group.

    ``edges`` holds one row per (node, key) link; nodes without any key must
    be added by the caller as singleton groups.
    """
    links = materialize(edges.select(F.col(node).alias("node"), F.col(key).alias("key")).distinct())
    if links.count() <= FEW_LINKS:
        return materialize(_joined_at_once(links)).select(F.col("node").alias(node), F.col("label").alias("component"))
    labels = materialize(links.select("node").distinct().withColumn("label", F.col("node")))
    while True:
        per_key = links.join(labels, "node").groupBy("key").agg(F.min("label").alias("key_label"))
        reached = links.join(per_key, "key").groupBy("node").agg(F.min("key_label").alias("reached"))
        stepped = labels.join(reached, "node", "left").select(
            "node", F.least("label", F.coalesce("reached", "label")).alias("label")
        )
        # Pointer jumping: a node takes its label's own label, halving the
        # length of label chains each round.
        jumped = stepped.join(
            stepped.select(F.col("node").alias("label"), F.col("label").alias("label_of_label")),
            "label",
            "left",
        ).select("node", F.least("label", F.coalesce("label_of_label", "label")).alias("label"))
        new = materialize(jumped)
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = new
        if changed == 0:
            return labels.select(F.col("node").alias(node), F.col("label").alias("component"))
