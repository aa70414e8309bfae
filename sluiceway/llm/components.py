"""Connected components via alternating large-star and small-star steps, using only DataFrame operations.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It never
increases the edge count, and a path of n nodes converges in about log n iterations. Neighbours are
aggregated to their minimum before each shuffle and joined back with a join that Spark can split on skew,
so a high-degree node does not overload a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from sluiceway.llm.frames import stored
from sluiceway.operators.keyed import join_per_key


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each `node` and its `component` (smallest reachable node), given undirected edges `src`, `dst`.

    Nodes may be of any orderable type. Isolated nodes and the smallest node of each component are omitted,
    as each is its own component ID. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    endpoint_cols = ("src", "dst")
    directed_df = edges_df.where("src != dst").select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("parent")
    )
    forest_df = stored(directed_df.distinct(), "edges")
    while not _is_star_forest(forest_df):
        forest_df = stored(
            _small_star(stored(_large_star(forest_df), "edges")).distinct(), "edges"
        )
    return forest_df.withColumnRenamed("parent", "component")


def with_component(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`."""
    return df.join(components_df, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _min_parents(forest_df: DataFrame) -> DataFrame:
    return forest_df.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(forest_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_per_key(
        forest_df,
        _min_parents(forest_df).withColumnRenamed("node", "parent"),
        ["parent"],
    )
    return joined_df.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(forest_df: DataFrame) -> DataFrame:
    """Keep each node's smallest parent and connect its other parents to that parent."""
    joined_df = join_per_key(forest_df, _min_parents(forest_df), ["node"])
    return joined_df.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )


def _is_star_forest(forest_df: DataFrame) -> bool:
    """Return whether every node with a parent has degree one."""
    endpoints_df = forest_df.selectExpr(
        "stack(2, node, 1, parent, 0) AS (end, has_parent)"
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        count("*").alias("edges"), F.max("has_parent").alias("has_parent")
    )
    return degrees_df.where("has_parent = 1 AND edges > 1").count() == 0
