"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.session import run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node of every linked node's component: ``node``, ``root``.

    ``links`` has the columns ``a`` and ``b``.  Nodes are hung below smaller ones in two
    alternating steps until every component is a star around its smallest node.  Each step writes
    its links to the shared folder, so lost executors cost one step at most and a
    node's neighbours never have to meet in one task.
    """
    spark, folder = links.sparkSession, run_folder(links.sparkSession, "components")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def hang(edges: DataFrame, name: str, larger: bool) -> DataFrame:
        """Link each node's neighbours, the larger or the smaller ones, to its smallest neighbour or itself."""
        low = edges.groupBy("u").agg(F.min("v").alias("low"))
        low = saved(low.select(F.col("u").alias("node"), F.least("u", "low").alias("low")), f"{name}-low")
        near = edges.join(low, F.col("u") == F.col("node"))
        if larger:
            moved = near.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        else:
            moved = near.select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
                low.select(F.col("node").alias("u"), F.col("low").alias("v"))
            )
        return saved(moved.where("u <> v").distinct(), name)

    down = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    down, turn, seen = saved(down.where("u <> v").distinct(), "links"), 0, None
    while True:
        both = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        up = hang(both, f"large-{turn}", True)
        down = hang(up, f"small-{turn}", False)
        state = down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen, turn = state, turn + 1
    roots = down.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.unionByName(down.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
