"""Connected components of a similarity graph by min-label propagation.

Each pass gives every node the smallest label among itself and its
neighbours, then lets every node jump to its label's label (pointer
jumping), which shortens long chains quickly: a path of length L needs about
log L passes instead of L.  Labels are always ids of nodes in the same
component, so at the fixed point every component carries its smallest id.
Passes repeat until no label changes; each is a few joins and aggregations,
and the labels are stored in the shared folder every pass so lineage stays
short and a lost executor recomputes one pass, not all of them.  The result does
not depend on the number of passes.

What a pass costs the driver doesn't depend on the graph: labels are never
broadcast, and stored tables have their true size.  A checkpoint would keep
Spark's estimate of it, a number that gets twice as long with every pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neighborly.session import storage_root
from neighborly.sources.tables import publish_and_read


def connected_components(edges: DataFrame) -> DataFrame:
    """item_id → component_id (smallest reachable id) and component size.

    ``edges`` has undirected edges as (item_a, item_b).
    """
    both = edges.select(F.col("item_a").alias("src"), F.col("item_b").alias("dst")).unionByName(
        edges.select(F.col("item_b").alias("src"), F.col("item_a").alias("dst"))
    )
    store = f"{storage_root(edges.sparkSession)}/components"
    both = publish_and_read(both, f"{store}/edges")
    labels = both.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("label"))
    labels = publish_and_read(labels.withColumnRenamed("src", "item_id"), f"{store}/labels")
    while True:
        incoming = both.join(labels.withColumnRenamed("item_id", "src").hint("merge"), "src").groupBy(
            F.col("dst").alias("item_id")
        ).agg(F.min("label").alias("offer"))
        spread = labels.join(incoming.hint("merge"), "item_id", "left").select(
            "item_id", F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        spread = publish_and_read(spread, f"{store}/labels")
        parents = spread.select(F.col("item_id").alias("label"), F.col("label").alias("parent"))
        updated = spread.join(parents.hint("merge"), "label", "left").select(
            "item_id", F.least("label", F.coalesce("parent", "label")).alias("label")
        )
        updated = publish_and_read(updated, f"{store}/labels")
        changed = updated.join(labels.withColumnRenamed("label", "old").hint("merge"), "item_id").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = updated
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes.hint("merge"), "label").select(
        "item_id", F.col("label").alias("component_id"), "size"
    )
