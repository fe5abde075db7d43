"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is materialized to the shared scratch directory, which truncates the lineage and
limits the cost of a lost executor to one iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from rowtide.operators.skew import lookup_join
from rowtide.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges ``(node, peer)`` with its connected ``component``.

    The label is an arbitrary node of the component. Nodes that have only self-loops are omitted.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): every node merges into the neighbour with the lowest hash, which shrinks the
    graph by a constant factor per iteration regardless of its topology.
    """
    edges = materialize(_normalize_edges(edges))
    contractions = []
    while not edges.isEmpty():
        contraction = materialize(_min_hash_neighbour(edges, seed=len(contractions)))
        contractions.append(contraction)
        edges = materialize(
            _normalize_edges(_relabel_nodes(edges, ["node", "peer"], contraction))
        )

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for contraction in reversed(contractions):
        labels = materialize(_relabel_nodes(contraction, ["component"], labels))
    return labels.select("node", "component")


def resolve_chains(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Follow ``next`` from every ``node`` to the end of its chain, within ``scope``.

    Returns each node with its terminal node's ``value`` and the path ``length``, counting the node
    itself. Chains may merge but must be acyclic. Uses pointer jumping: each iteration doubles the
    distance covered and joins only the unresolved nodes.
    """
    paths = materialize(
        links.select(*scope, "node", "next", "value", expr("1L AS length"))
    )
    while not (unresolved_paths := paths.where("next IS NOT NULL")).isEmpty():
        successors = paths.selectExpr(
            *scope, "node AS next", "struct(next, value, length) AS rest"
        )
        extended_paths = lookup_join(
            unresolved_paths, successors, [*scope, "next"], "inner"
        ).selectExpr(
            *scope, "node", "rest.next", "rest.value", "length + rest.length AS length"
        )
        paths = materialize(paths.where("next IS NULL").unionByName(extended_paths))
    return paths.drop("next")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.selectExpr(
        "least(node, peer) AS node", "greatest(node, peer) AS peer"
    )
    return canonical_edges.where("node != peer").distinct()


def _min_hash_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to whichever of itself and its neighbours hashes lowest with ``seed``."""
    min_hash_endpoint = (
        f"if(xxhash64({seed}, node) < xxhash64({seed}, peer), node, peer)"
    )
    candidates = edges.selectExpr(
        "explode(array(node, peer)) AS member", f"{min_hash_endpoint} AS offer"
    )
    representative = expr(f"min(struct(xxhash64({seed}, offer), offer)).offer")
    return candidates.groupBy(col("member").alias("node")).agg(
        representative.alias("component")
    )


def _relabel_nodes(
    df: DataFrame, columns: Sequence[str], labels: DataFrame
) -> DataFrame:
    """Replace each node in ``columns`` with its component from ``labels``, if it has one."""
    relabelled_df = df
    for column in columns:
        lookup_df = labels.selectExpr(f"node AS {column}", "component AS label")
        joined_df = lookup_join(relabelled_df, lookup_df, [column], skewed_like=df)
        relabelled_df = joined_df.withColumn(column, coalesce("label", column)).drop(
            "label"
        )
    return relabelled_df
