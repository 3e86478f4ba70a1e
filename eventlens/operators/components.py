"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long
chains converge in a few iterations, the edge count never grows, and no adjacency list is collected
in a single task, so high-degree nodes are not a bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.joins import lookup
from eventlens.workspace import materialize


def component_leaders(df: DataFrame) -> DataFrame:
    """Map each `node` of a two-column undirected edge list to the minimum node in its component.

    That minimum node is the `leader`. Leaders have no row of their own.
    """
    node_cols = df.columns
    edges_df = df.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("leader")
    )
    while True:
        edges_df = materialize(
            edges_df.filter("node <> leader").distinct(), "components"
        )
        neighbourhoods_df = _neighbourhoods(edges_df)
        # The graph has converged to stars once every node with a smaller neighbour has degree 1.
        if neighbourhoods_df.filter("least < node AND degree > 1").isEmpty():
            return edges_df
        edges_df = _small_star(_large_star(edges_df, neighbourhoods_df))


def _neighbourhoods(edges_df: DataFrame) -> DataFrame:
    """Return each node's degree and the minimum of the node and its neighbours."""
    endpoints_df = edges_df.select(
        F.explode(F.array("node", "leader")).alias("node"), "leader"
    )
    return endpoints_df.groupBy("node").agg(
        F.min("leader").alias("least"), F.count("*").alias("degree")
    )


def _large_star(edges_df: DataFrame, neighbourhoods_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_df = neighbourhoods_df.select(F.col("node").alias("leader"), "least")
    return lookup(edges_df, min_df, ["leader"], "inner").select(
        "node", F.col("least").alias("leader")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_df = edges_df.groupBy("node").agg(F.min("leader").alias("least"))
    return lookup(edges_df, min_df, ["node"], "inner").selectExpr(
        "IF(leader = least, node, leader) AS node", "least AS leader"
    )
