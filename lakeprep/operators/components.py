"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from lakeprep.workspace import stage, stage_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges ``a``-``b`` with its ``component``, identified by its smallest node.

    Each iteration contracts every node into its lowest-hash neighbour, itself included. This
    shrinks any graph, even a long chain, by a constant factor in expectation. It uses only aggregates
    and joins, so it tolerates skew such as one node having a third of all edges (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020). Each hash seed is used for two iterations:
    the first moves the centre of a star to its lowest-hash node, and the second collapses the star.
    """
    mappings: list[DataFrame] = []
    edges, n_edges = stage_with_count(_deduplicate_edges(edges))
    while n_edges:
        representatives = stage(_select_representatives(edges, seed=len(mappings) // 2))
        mappings.append(representatives)
        contracted = (
            edges.join(representatives.toDF("a", "leader_a"), "a")
            .join(representatives.toDF("b", "leader_b"), "b")
            .selectExpr("leader_a AS a", "leader_b AS b")
        )
        edges, n_edges = stage_with_count(_deduplicate_edges(contracted))
    if not mappings:
        return edges.toDF("node", "component")
    node_labels = mappings.pop().toDF("node", "component")
    for representatives in reversed(mappings):
        node_labels = with_component(
            representatives, "leader", node_labels, "label"
        ).selectExpr("node", "label AS component")
    node_labels = stage(node_labels.toDF("node", "label"))
    component_ids = stage(
        node_labels.groupBy("label").agg(F.min("node").alias("component"))
    )
    return node_labels.join(component_ids, "label").select("node", "component")


def with_component(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Add the component of ``node_col`` as ``output_col``. An isolated node is its own component."""
    lookup = components.selectExpr(
        f"node AS {node_col}", "component AS found_component"
    )
    return (
        df.join(lookup, node_col, "left")
        .withColumn(output_col, coalesce("found_component", node_col))
        .drop("found_component")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node",
            f"IF(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS leader",
        )
        .groupBy("node")
        .agg(expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader"))
    )
