"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.session import work_path


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component_id`` for every id in ``links`` (columns ``a``, ``b``).

    ``component_id`` is the smallest id that can be reached. Each step hangs the
    neighbours of a node on their smallest member, first those above the node,
    then those below, until every component is a star. Steps are written to the
    shared work folder, so a lost executor costs no more than one of them.
    """
    spark = links.sparkSession

    def written(df: DataFrame) -> DataFrame:
        path = work_path(spark, "components")
        df.write.parquet(path)
        return spark.read.parquet(path)

    def lowest_neighbours(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The smallest ``b`` of every ``a``, and the links with it beside them."""
        lowest = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        return lowest, edges.join(lowest, F.col("a") == F.col("node"))

    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    shape = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        _, near = lowest_neighbours(both)
        large = near.where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        lowest, near = lowest_neighbours(large)
        small = near.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(lowest.select(F.col("node").alias("a"), F.col("low").alias("b")))
        edges = written(small.where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == shape:
            break
        shape = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionAll(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
