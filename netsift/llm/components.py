"""Compute the connected components of an edge list by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.llm.skew import salted_join
from netsift.runtime import materialize_to_parquet, union_all

# Parent tables with up to this many rows (integer pairs) are broadcast; larger ones use a salted shuffle join.
MAX_BROADCAST_PARENTS = 100_000


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component, given edges as two integer columns.

    Root nodes are omitted. Each iteration links every node to its smallest neighbour and contracts the resulting
    trees into single nodes. Two iterations at least halve a component, so long chains are as cheap as star graphs.
    """
    edges = materialize_to_parquet(_normalize_edges(raw_edges))
    parent_tables = []
    while not edges.isEmpty():
        parent_tables.append(
            _compress_paths(
                materialize_to_parquet(
                    edges.groupBy("node").agg(F.min("root").alias("root"))
                )
            )
        )
        half_relabeled = _replace_roots_with_parents(edges, parent_tables[-1]).select(
            F.col("root").alias("node"), F.col("node").alias("root")
        )
        edges = materialize_to_parquet(
            _normalize_edges(
                _replace_roots_with_parents(half_relabeled, parent_tables[-1]).drop(
                    "moved"
                )
            )
        )
    return _compress_paths(union_all(parent_tables)) if parent_tables else edges


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Direct each edge from the larger node to the smaller, dropping self-loops and duplicates."""
    endpoint_cols = edges.columns
    directed = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    return directed.where("node != root").distinct()


def _replace_roots_with_parents(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each edge's ``root`` with its parent, if any, and flag the updated rows in ``moved``."""
    parent_lookup = parents.select(
        F.col("node").alias("root"), F.col("root").alias("parent")
    )
    if parents.count() <= MAX_BROADCAST_PARENTS:
        joined = edges.join(F.broadcast(parent_lookup), "root", "left")
    else:
        joined = salted_join(edges, parent_lookup, "root", spread_by="node")
    return joined.select(
        "node",
        F.coalesce("parent", "root").alias("root"),
        F.isnotnull("parent").alias("moved"),
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Link every node of a forest directly to its root by pointer jumping, which halves the depth with each join."""
    while (
        not (updated := _replace_roots_with_parents(parents, parents))
        .where("moved")
        .isEmpty()
    ):
        parents = materialize_to_parquet(updated.drop("moved"))
    return parents
