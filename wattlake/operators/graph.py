"""Connected components of an undirected edge list, as iterative DataFrame joins."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.session import work_dir


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Label every node that ends an edge (src, dst) with the smallest node of its component.

    In each round every node merges into the one that ranks first among itself
    and its neighbours, and the edges shrink to those between merged nodes.
    Ranks are drawn anew each round, so even a long chain loses a fixed share of
    its nodes. Each round's tables are written to the shared work folder. The
    loop ends when no edge is left. Returns (node, component).
    """
    folder = f"{work_dir(spark)}/components-{uuid.uuid4().hex}"

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    edges = saved(edges.filter("src IS NOT NULL AND dst IS NOT NULL").select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct(), "edges")
    groups = saved(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                   .withColumn("merged", F.col("node")), "groups")
    edges = edges.filter("a != b")
    step = 0
    while not edges.isEmpty():
        rank = lambda name: F.struct(F.xxhash64(F.lit(step), name).alias("rank"), F.col(name).alias("node"))
        first = F.least(rank("a"), rank("b"))
        into = saved(edges.select(F.explode(F.array(F.struct("a", first.alias("first")),
                                                    F.struct(F.col("b").alias("a"), first.alias("first")))).alias("e"))
                     .groupBy("e.a").agg(F.min("e.first").alias("first")).select("a", F.col("first.node").alias("into")), f"into-{step}")
        groups = saved(groups.join(into.withColumnRenamed("a", "merged"), "merged", "left")
                       .select("node", F.coalesce("into", "merged").alias("merged")), f"groups-{step}")
        edges = saved(edges.join(into, "a").withColumnRenamed("into", "c")
                      .join(into.withColumnRenamed("a", "b"), "b").filter("c != into")
                      .select(F.least("c", "into").alias("a"), F.greatest("c", "into").alias("b")).distinct(), f"edges-{step}")
        step += 1
    names = groups.groupBy("merged").agg(F.min("node").alias("component"))
    return groups.join(names, "merged").select("node", "component")
