"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tickerloom.llm.joins import skew_safe_left_join
from tickerloom.workspace import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    Each edge points from a ``node`` to a smaller ``parent``. Each iteration relinks a node from its
    minimum parent to that parent's minimum parent, and connects its other parents to the same tree.
    This roughly halves every path, until each component is a star (Liu and Tarjan, 2019).
    """
    edges = checkpointed(edges.select("node", "parent").distinct())
    while True:
        min_parents = edges.groupBy("node").agg(
            F.min("parent").alias("least"), F.count("*").alias("up")
        )
        child_counts = edges.groupBy("parent").agg(F.count("*").alias("down"))
        grandparents = min_parents.select(
            F.col("node").alias("parent"), F.col("least").alias("grandparent")
        )
        salt = F.xxhash64("node", "parent")
        joined = skew_safe_left_join(edges, min_parents, "node", "up", salt)
        joined = skew_safe_left_join(
            joined,
            child_counts.join(grandparents, "parent", "left"),
            "parent",
            "down",
            salt,
        )

        is_min_parent = F.col("parent") == F.col("least")
        endpoints = [
            F.when(is_min_parent, F.col("node")).otherwise(F.col("least")),
            F.coalesce("grandparent", "parent"),
        ]
        updated_edges = joined.select(
            F.greatest(*endpoints).alias("node"),
            F.least(*endpoints).alias("parent"),
            (~is_min_parent | F.col("grandparent").isNotNull()).alias("moved"),
        )
        observation = Observation()
        updated_edges = updated_edges.groupBy("node", "parent").agg(
            F.max("moved").alias("moved")
        )
        updated_edges = checkpointed(
            updated_edges.observe(observation, F.count_if("moved").alias("moves"))
        )
        edges = updated_edges.filter("node != parent").drop("moved")
        if not observation.get["moves"]:
            return edges.withColumnRenamed("parent", "root")
