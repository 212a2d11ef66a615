"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patientflow.operators.joins import lookup
from patientflow.workspace import ScratchTable


def find_component_roots(
    edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    Each iteration links nodes to their smallest neighbour, roughly halving path lengths without increasing the
    edge count. Smallest neighbours are found by aggregation, so high-degree nodes don't cause skew. The loop
    runs until convergence, with no iteration limit.
    """
    oriented = edges.select(
        F.greatest(src_column, dst_column).alias("node"),
        F.least(src_column, dst_column).alias("root"),
    )
    current = ScratchTable(
        oriented.filter(F.col("node") != F.col("root")).distinct(), F.count("*")
    )
    while any(current.totals):
        previous = current
        current = ScratchTable(
            _small_star(_large_star(current.rows)), F.count_if("moved")
        )
        previous.drop()
    return current.rows.select("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if it has a smaller one."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .withColumnRenamed("node", "root")
    )
    return lookup(edges, min_neighbours, "root").select(
        "node",
        F.coalesce("lowest", "root").alias("root"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's edge to its smallest neighbour, and link its other smaller neighbours to that neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    needs_relink = F.col("root") != F.col("lowest")
    return (
        lookup(edges, min_neighbours, "node")
        .select(
            F.when(needs_relink, F.col("root")).otherwise(F.col("node")).alias("node"),
            F.col("lowest").alias("root"),
            (F.col("moved") | needs_relink).alias("moved"),
        )
        .groupBy("node", "root")
        .agg(F.bool_or("moved").alias("moved"))
    )
