"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It never increases
the edge count, and the number of iterations grows only logarithmically with the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from doorstep.operators import kernels
from doorstep.operators.skew import skew_join
from doorstep.storage.scratch import materialize, materialize_large


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to the minimum node of its `component`, omitting the minimum itself."""
    src, dst = edges.columns
    oriented_edges = edges.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    stars = _contract(oriented_edges)
    while not _has_converged(stars):
        stars = _contract(_small_star(materialize_large(_large_star(stars))))
    return stars.selectExpr("high AS node", "low AS component")


def _contract(edges: DataFrame) -> DataFrame:
    """Contract paths locally within each partition, then materialize to truncate the lineage."""
    return materialize(
        edges.mapInArrow(kernels.contract_edges, edges.schema).distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    joined = skew_join(edges, min_neighbours, ["low"], "left", spread_by=["high"])
    return joined.selectExpr("high", "ifnull(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = skew_join(edges, min_neighbours, ["high"], spread_by=["low"])
    return joined.selectExpr("IF(low = least, high, low) AS high", "least AS low")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether the edges form stars, where any node that points to a smaller node has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(points_down) AND count(*) > 1").alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
