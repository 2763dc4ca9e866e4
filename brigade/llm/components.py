"""Connected components of a table of links, by repeated star contraction."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def connected(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """``node, root`` for every linked node: root is its component's smallest node.

    ``links`` has the columns a and b; repeats, self-links and nulls are
    allowed and add nothing.  Each pass links every node to the smallest
    neighbour it knows, which halves paths, and writes its edges to
    ``folder``, so a lost executor costs no more than one pass.  A node with
    very many links only meets its aggregated minimum, never its full list.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    turn = 0
    while True:
        edges.write.parquet(posixpath.join(folder, f"edges-{turn}"))
        edges = spark.read.parquet(posixpath.join(folder, f"edges-{turn}"))
        nodes, distinct, inner = _shape(edges)
        if nodes == distinct and not inner:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _to_smallest(large)
        edges = (
            small.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("edge"))
            .select("edge.*")
            .where("a <> b")
            .distinct()
        )
        turn += 1


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Every edge with the smallest node among its a and all of a's neighbours."""
    lowest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return edges.join(lowest, "a")


def _shape(edges: DataFrame) -> tuple[int, int, bool]:
    """Edges, their distinct upper nodes, and whether some lower node still has a lower one."""
    count, upper = edges.agg(F.count("*"), F.count_distinct("a")).first()
    inner = count == upper and bool(edges.select("b").distinct().join(edges.select("a"), F.col("b") == F.col("a"), "left_semi").head(1))
    return count, upper, inner
