"""Connected components of a graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.sql import aliased_columns
from rosterlake.operators.joins import can_broadcast, salted_left_join
from rosterlake.sources.scratch import materialize_as_parquet, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges ``a``-``b`` to its ``component`` representative.

    Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). In each iteration, every node merges into the node with the lowest hash among
    itself and its neighbors. The graph shrinks by a constant factor on average, so even a long chain
    takes a logarithmic number of iterations, and no task ever builds a node's adjacency list.
    """
    edges = materialize(edges.select("a", "b"))
    mappings, use_broadcast = [], False
    for iteration in count():
        endpoints = edges.selectExpr("explode(array(a, b)) AS node", "a", "b")
        min_priority = (
            f"least({_priority('a', iteration)}, {_priority('b', iteration)})"
        )
        mapping = materialize(
            endpoints.groupBy("node").agg(
                *aliased_columns(component=f"min({min_priority}).node")
            )
        )
        use_broadcast = use_broadcast or can_broadcast(mapping)
        mappings.append((mapping, use_broadcast))
        for endpoint in ("a", "b"):
            edges = _relabel_nodes(edges, mapping, endpoint, use_broadcast)
        edges = materialize_as_parquet(_simplify_edges(edges))
        if edges.isEmpty():
            break

    labels, use_broadcast = mappings.pop()
    for prev_mapping, prev_use_broadcast in reversed(mappings):
        labels = _relabel_nodes(prev_mapping, labels, "component", use_broadcast)
        use_broadcast = prev_use_broadcast
    return labels


def _priority(node: str, iteration: int) -> str:
    return f"struct(xxhash64({iteration}, {node}) AS hash, {node} AS node)"


def _relabel_nodes(
    df: DataFrame, mapping: DataFrame, column: str, use_broadcast: bool
) -> DataFrame:
    """Replace nodes in ``column`` with their mapped component, if any. Tolerates skew from hubs."""
    targets = mapping.selectExpr(f"node AS {column}", "component AS _target")
    if use_broadcast:
        joined_df = df.join(F.broadcast(targets), column, "left")
    else:
        joined_df = salted_left_join(
            df, targets, column, spread_by=", ".join(df.columns)
        )
    return joined_df.selectExpr(
        f"* EXCEPT ({column}, _target)", f"coalesce(_target, {column}) AS {column}"
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges."""
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
