"""Connected groups of a link table, computed with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.worktables import WorkTables


def connected_groups(links: DataFrame, work: WorkTables) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has columns ``a`` and ``b`` of one sortable type. Returns ``id``
    and ``root`` for every id in a link, as a table that ``work`` has saved.
    Each pass takes the smallest label among the neighbours and then follows
    that label's own label, so long chains shrink quickly; it ends when no label
    changes. A pass removes the tables of the pass before it.
    """
    both = links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a")).distinct()
    both = work.save(both, "links")
    first = both.groupBy("a").agg(F.min("b").alias("b"))
    labels = work.save(first.select(F.col("a").alias("id"), F.least("a", "b").alias("root")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy("a").agg(F.min("root").alias("seen"))
        lower = labels.join(near.withColumnRenamed("a", "id"), "id")
        lower = lower.select("id", F.col("root").alias("before"), F.least("root", "seen").alias("root"))
        lower = work.save(lower, "labels")
        jump = lower.select(F.col("id").alias("root"), F.col("root").alias("next"))
        after = lower.join(jump, "root", "left").withColumn("root", F.least("root", F.coalesce("next", "root")))
        after = work.save(after.select("id", "before", "root"), "labels")
        settled = after.where("before <> root").isEmpty()
        work.drop(labels, lower)
        labels = after
        if settled:
            work.drop(both)
            return labels.select("id", "root")
