"""Connected components of a large graph by label exchange, with every round stored in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``); a component is named by its least node.

    Each round, a node and the node it currently points to both learn the
    least label among the node's neighbours, and then follow their label one
    step further. Labels only fall, and the rounds end when none changes; their
    number grows with the logarithm of the longest path in practice.
    """
    both = stored(links.filter("a != b").select(F.explode(F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))).select("col.a", "col.b").distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                    .select("node", F.least("node", "b").alias("component")))
    while True:
        near = (both.join(labels.withColumnsRenamed({"node": "b", "component": "near"}), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near")))
        heard = labels.join(near, "node")
        offers = heard.select(F.explode(F.array(
            F.struct("node", F.least("component", "near").alias("component")),
            F.struct(F.col("component").alias("node"), F.least("component", "near").alias("component"))))).select("col.*")
        hooked = stored(offers.groupBy("node").agg(F.min("component").alias("component")))
        onward = hooked.select(F.col("node").alias("component"), F.col("component").alias("next"))
        followed = hooked.join(onward, "component").select("node", F.col("next").alias("component"))
        after = stored(followed)
        changed = after.join(labels.withColumnRenamed("component", "before"), "node").filter("component != before")
        labels = after
        if changed.isEmpty():
            return labels
