"""Connected components of a graph that lives in DataFrames only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.batches import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; a component is named by its least node.

    Each round hooks every component that has a smaller neighbour onto the smallest of them, shortens the
    chains this makes to one step, and renames the edges. At least half of the unfinished components vanish
    in a round, so the number of rounds is logarithmic.
    """
    left = written(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "edges")
    labels = left.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not left.isEmpty():
        hooks = written(left.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root")), "hooks")
        while True:
            above = hooks.select(F.col("node").alias("root"), F.col("root").alias("_higher"))
            jumped = written(hooks.join(above, "root", "left").select("node", F.coalesce("_higher", "root").alias("root"),
                                                                      F.col("_higher").isNotNull().alias("_moved")), "hooks")
            hooks = jumped.drop("_moved")
            if jumped.where("_moved").isEmpty():
                break

        def renamed(frame: DataFrame, column: str, hooks: DataFrame = hooks) -> DataFrame:
            new = hooks.select(F.col("node").alias(column), "root")
            return frame.join(new, column, "left").withColumn(column, F.coalesce("root", column)).drop("root")

        labels = written(renamed(labels, "component").select("node", "component"), "labels")
        moved = renamed(renamed(left, "a"), "b")
        left = written(moved.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "edges")
    return labels
