"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import new_run_dir


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (a, b: long) to its component's smallest node.

    Alternates large-star and small-star steps, which connect each node's
    neighbours to the smallest of them, until the edges form one star for each
    component.  Edges never multiply, and a step needs only minima per node, so
    a hub with very many neighbours is pre-aggregated.  Returns (node, root)
    without the roots themselves; no edges give no rows.
    """
    folder = new_run_dir(spark, "components")
    ordered = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before, step = None, 0
    while True:
        ordered.distinct().write.parquet(f"{folder}/{step}")
        stored = spark.read.parquet(f"{folder}/{step}")
        state = stored.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stored.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, step = state, step + 1
        ordered = _small_star(_large_star(stored))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    joined = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return joined.union(least)
