"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, posexplode

from tickmend.llm.frames import staged_result
from tickmend.operators.frames import look_up
from tickmend.session import stage


@staged_result
def connected_components(links: DataFrame) -> DataFrame:
    """Map each node in `links` (`doc_id`, `other_id`) to `component_id`, the smallest node id in its component.

    The smallest node of each component is omitted from the output. The number of iterations is logarithmic in the
    size of the largest component, and no step collects a node's full adjacency list.
    """
    oriented_edges = links.selectExpr(
        "greatest(doc_id, other_id) AS node", "least(doc_id, other_id) AS parent"
    )
    edges = stage(oriented_edges.filter("node > parent").distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges.selectExpr("node AS doc_id", "parent AS component_id")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    joined_df = look_up(
        edges, _min_parents(edges).withColumnRenamed("node", "parent"), "parent", "left"
    )
    return joined_df.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to the node's minimum parent."""
    joined_df = look_up(edges, _min_parents(edges), "node")
    return joined_df.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree one."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), count("*").alias("degree")
    )
    return degrees.filter("is_child = 1 AND degree > 1").count() == 0
