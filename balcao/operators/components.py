"""Connected components by iterative graph contraction."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from balcao.operators.joins import lookup
from balcao.scratch import materialize


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a `component`: the lowest-hashing node among itself and its neighbors."""
    a, b = (
        struct(xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    )
    return (
        edges.select(explode(array("a", "b")).alias("node"), least(a, b).alias("lower"))
        .groupBy("node")
        .agg(F.min("lower")["node"].alias("component"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace each endpoint with its representative, then drop self-loops and duplicate edges."""
    relabeled_edges = edges
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        endpoint_mapping = representatives.withColumnRenamed("node", endpoint)
        joined_df = lookup(
            relabeled_edges,
            endpoint_mapping,
            endpoint,
            "inner",
            spread_by=[other_endpoint],
            profile=edges,
        )
        relabeled_edges = joined_df.select(
            other_endpoint, col("component").alias(endpoint)
        )
    sorted_endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return relabeled_edges.filter("a <> b").select(*sorted_endpoints).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` in the edges (`a`, `b`) with a representative of its `component`.

    Each iteration merges nodes into a neighbor chosen by hash. This removes a constant fraction of
    the nodes regardless of graph shape, so even a long chain takes O(log n) iterations on a
    shrinking edge set (Bögeholz, Brand and Todor, "In-database connected component analysis").
    """
    mappings = []
    edges = materialize(edges)
    for seed in count():
        mappings.append(_select_representatives(edges, seed))
        edges = materialize(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = materialize(labels.toDF("component", "final"))
        joined_df = lookup(mapping, final_labels, "component", spread_by=["node"])
        labels = joined_df.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels
