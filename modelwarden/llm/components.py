"""Connected components by alternating star contraction (Kiveris et al., 2014), in a logarithmic number of rounds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr, greatest, least, posexplode

from modelwarden.llm.spreading import salted_join
from modelwarden.sources.workspace import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (`node`, `root`) edges, map each non-root `node` to its `root`, the smallest node in its component.

    Adjacency lists are never collected. Each node's minimum neighbour is aggregated and attached with a salted join,
    so high-degree nodes are spread across tasks instead of causing skew.
    """
    edges = edges.select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    edges = stage(edges.filter("node > root").distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = salted_join(
        edges,
        _find_min_neighbours(edges).withColumnRenamed("node", "root"),
        "root",
        "left",
    )
    return joined_df.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = salted_join(edges, _find_min_neighbours(edges), "node")
    return joined_df.selectExpr(
        "if(root = least, node, root) as node", "least as root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a root has exactly one and is not itself a root."""
    endpoints_df = edges.select(
        posexplode(array("node", "root")).alias("is_root", "end")
    )
    is_unresolved = expr("min(is_root) = 0 and count(*) > 1 as is_open")
    return endpoints_df.groupBy("end").agg(is_unresolved).filter("is_open").isEmpty()
