"""Connected components by alternating large-star and small-star steps.

A component's links are rearranged into ever flatter stars until every node is
linked to the smallest node it can reach.  The number of steps grows with the
logarithm of a component's size, not with its longest chain.  Every step is an
aggregation with map-side partial results and an equi-join, whose hot keys
adaptive execution splits; no task holds a whole component.  Each step's links
are written to the cluster's shared folder, which also cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkflow.session import job_dir


def connected(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    Returns ``(node, label)`` for the nodes of all links between two different
    nodes; null nodes are ignored.  Links may repeat and have any direction.
    """
    spark = links.sparkSession
    folder = job_dir(spark, "components")

    def written(pairs: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        """The step's links, and what tells whether the next step changes them."""
        pairs.distinct().write.parquet(f"{folder}/{step}")
        out = spark.read.schema(pairs.schema).parquet(f"{folder}/{step}")
        return out, tuple(out.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    def star(pairs: DataFrame, both_ways: bool) -> DataFrame:
        """Link neighbours to the smallest node around; ``both_ways`` moves the larger ones, else the smaller ones."""
        around = pairs.union(pairs.select("v", "u")) if both_ways else pairs
        least = around.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
        joined = around.join(least, "u")
        if both_ways:
            return joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        return joined.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").union(least.select("u", F.col("m").alias("v")))

    first = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    pairs, state = written(first, 0)
    step, before = 0, None
    while state != before:
        step, before = step + 1, state
        pairs, state = written(star(star(pairs, True), False), step)
    # every node but the smallest is now linked to the smallest alone
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("label")).union(
        pairs.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct())


def components(edges: DataFrame, node: str = "node", via: str = "via") -> DataFrame:
    """Label nodes that share a ``via`` value, directly or through a chain, with the smallest of them.

    ``edges`` has columns ``node`` and ``via``; nodes without a ``via`` value
    should be passed with a null ``via`` to appear as singletons.  Returns
    ``(node, label)``.
    """
    e = edges.select(F.col(node).alias("n"), F.col(via).alias("v")).where(F.col("n").isNotNull())
    shared = e.where(F.col("v").isNotNull())
    stars = shared.join(shared.groupBy("v").agg(F.min("n").alias("m")), "v")
    labels = connected(stars, "n", "m")
    return (e.select("n").distinct().join(labels, F.col("n") == F.col("node"), "left")
            .select(F.col("n").alias(node), F.coalesce("label", "n").alias("label")))
