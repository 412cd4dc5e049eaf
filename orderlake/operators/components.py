"""Connected components by alternating large-star and small-star passes.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain
of n nodes takes about log n passes, and the number of edges never grows. Neighbourhoods are only
aggregated and joined, so high-degree nodes with millions of neighbours need no special handling.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from orderlake.functions.conditions import all_not_null
from orderlake.operators.joins import lookup_join
from orderlake.storage.scratch import materialize


def build_star_edges(df: DataFrame, node_col: str, group_col: str) -> DataFrame:
    """Build edges that connect all nodes with the same non-null `group_col` value.

    Each node links to its group's minimum node, giving one edge per node rather than one per pair.
    """
    members = df.select(col(node_col).alias("high"), group_col).filter(
        all_not_null(["high", group_col])
    )
    hubs = members.groupBy(group_col).agg(
        F.min("high").alias("low"), F.max("high").alias("last")
    )
    edges = lookup_join(members, hubs.filter("low < last"), [group_col], "inner")
    return edges.filter("low < high").select("high", "low")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-isolated `node` in a two-column edge list to its `component`'s minimum node."""
    endpoints = edges.columns
    ordered = edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    graph = materialize(ordered.filter("low < high").distinct(), "components")
    while not _is_star_forest(graph):
        graph = materialize(_small_star(_large_star(graph)), "components")
    roots = graph.select("low", "low").distinct()
    return graph.union(roots).toDF("node", "component")


def _large_star(graph: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = graph.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("least")
    )
    joined = lookup_join(
        graph, min_neighbours.withColumnRenamed("node", "low"), ["low"]
    )
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(graph: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    min_neighbours = graph.groupBy("high").agg(F.min("low").alias("least"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    edges = lookup_join(graph, min_neighbours, ["high"]).select(
        new_high.alias("high"), col("least").alias("low")
    )
    return edges.distinct()


def _is_star_forest(graph: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = graph.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lesser)"
    )
    not_converged = bool_or("has_lesser") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
