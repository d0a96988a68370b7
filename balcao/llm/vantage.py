"""Exact Hamming self-joins of 64-bit fingerprints with vantage-point trees (Yianilos, 1993).

A node splits its fingerprints by their distance from a vantage point. By the triangle inequality, a
query can have neighbours across a boundary only if it is within the search radius of that boundary.
Spark builds the upper levels, whose leaves are shards, and each task builds the lower levels. In
each tree, a fingerprint is indexed in one shard (as a "member") and replicated as a query to the
shards whose boundaries it overlaps (as a "visitor").
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_count,
    col,
    count,
    explode,
    explode_outer,
    floor,
    lit,
    median,
    min_by,
    when,
    xxhash64,
)

from balcao.llm.batches import Batches, iter_run_bounds
from balcao.operators.joins import lookup
from balcao.scratch import materialize

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]

_QUERIES_PER_BATCH = 8192


@dataclass(frozen=True)
class IndexSizes:
    """Maximum number of fingerprints indexed per leaf and per shard. Neither affects results."""

    leaf: int = 96
    shard: int = 32_768

    def __post_init__(self) -> None:
        if min(self.leaf, self.shard) < 2:
            raise ValueError("leaves and shards need room for two fingerprints")


class _Node(NamedTuple):
    vantage: np.uint64
    boundary: int
    inner: "_Node | np.ndarray"
    outer: "_Node | np.ndarray"


class VantageTree:
    """A vantage-point tree over distinct unsigned fingerprints."""

    def __init__(self, points: np.ndarray, leaf: int) -> None:
        self.points, self._leaf = points, leaf
        self._root = self._grow(np.random.default_rng(0).permutation(len(points)))

    def within(self, queries: np.ndarray, radius: int) -> Pairs:
        """Yield batches of query and point indices for all pairs at most `radius` bits apart."""
        all_query_ids = np.arange(len(queries))
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            stack = [(self._root, all_query_ids[start : start + _QUERIES_PER_BATCH])]
            while stack:
                node, query_ids = stack.pop()
                if not len(query_ids):
                    continue
                if isinstance(node, _Node):
                    distances = np.bitwise_count(queries[query_ids] ^ node.vantage)
                    stack.append(
                        (node.inner, query_ids[distances < node.boundary + radius])
                    )
                    stack.append(
                        (node.outer, query_ids[distances + radius >= node.boundary])
                    )
                    continue
                is_match = (
                    np.bitwise_count(self.points[node, None] ^ queries[query_ids])
                    <= radius
                )
                point_pos, query_pos = np.divmod(
                    np.flatnonzero(is_match), len(query_ids)
                )
                if len(point_pos):
                    yield query_ids[query_pos], node[point_pos]

    def _grow(self, point_ids: np.ndarray) -> _Node | np.ndarray:
        if len(point_ids) <= self._leaf:
            return point_ids
        vantage = self.points[point_ids[len(point_ids) // 2]]
        distances = np.bitwise_count(self.points[point_ids] ^ vantage)
        boundary = int(np.median(distances))
        is_inside = distances < boundary
        return _Node(
            vantage,
            boundary,
            self._grow(point_ids[is_inside]),
            self._grow(point_ids[~is_inside]),
        )


def _partition_top_levels(
    fingerprints: DataFrame, radius: int, sizes: IndexSizes
) -> DataFrame:
    """Assign every fingerprint as a member of one branch in each of `radius + 1` trees.

    Unrelated fingerprints are about 32 bits apart, so most overlap any boundary, and in a single
    deep tree the visitor count would grow almost quadratically. However, two fingerprints within
    `radius` must be identical on at least one of `radius + 1` bit blocks. Each tree therefore
    starts by measuring distance on its own block, with one branch per distance, and the triangle
    inequality prunes every other branch. The first such level puts at most a quarter of the rows
    in one branch, and each further level roughly halves that.
    """
    depth = 1 + (fingerprints.count() // (8 * sizes.shard)).bit_length()
    vantages = (
        np.random.default_rng(0)
        .integers(2**64, size=depth, dtype=np.uint64)
        .view(np.int64)
    )
    differences = [
        col("fingerprint").bitwiseXOR(vantage) for vantage in vantages.tolist()
    ]
    branches = []
    for start, stop in pairwise(
        64 * block // (radius + 1) for block in range(radius + 2)
    ):
        block_mask = int(np.uint64((1 << stop) - (1 << start)).view(np.int64))
        distances = (
            bit_count(difference.bitwiseAND(block_mask)) for difference in differences
        )
        branches.append(xxhash64(lit(block_mask), *distances))
    shard = explode(array_distinct(array(*branches))).alias("shard")
    return fingerprints.select(shard, lit(False).alias("visitor"), "fingerprint")


def assign_shards(
    fingerprints: DataFrame, radius: int, sizes: IndexSizes = IndexSizes()
) -> DataFrame:
    """Return `shard`, `visitor` and `fingerprint`, with at most `sizes.shard` members per shard.

    Any two fingerprints within `radius` are co-located in a shard where at least one is a member.
    Oversized shards are split recursively at the median distance from one of their members.
    """
    distance = bit_count(col("fingerprint").bitwiseXOR(col("vantage")))
    boundary = col("boundary")
    is_visitor = col("visitor")
    is_inside = distance < boundary
    # Inner members near the boundary are replicated to the outer shard, so the reverse is not needed.
    route_to_inner = is_inside | is_visitor & (distance < boundary + radius)
    route_to_outer = distance + radius >= boundary
    sides = array_compact(
        array(when(route_to_inner, False), when(route_to_outer, True))
    )
    child_shard = when(boundary.isNull(), col("shard")).otherwise(
        xxhash64("shard", "outward")
    )
    is_child_visitor = is_visitor | (is_inside & col("outward")).eqNullSafe(True)

    assignments = _partition_top_levels(fingerprints, radius, sizes)
    while True:
        members = assignments.filter(~is_visitor)
        vantage = min_by("fingerprint", xxhash64("shard", "fingerprint")).alias(
            "vantage"
        )
        shard_stats = members.groupBy("shard").agg(vantage, count("*").alias("members"))
        oversized_shards = materialize(shard_stats.filter(col("members") > sizes.shard))
        if oversized_shards.isEmpty():
            return assignments
        splits = materialize(
            lookup(
                members, oversized_shards, "shard", "inner", spread_by=["fingerprint"]
            )
            .groupBy("shard", "vantage")
            .agg(floor(median(distance)).alias("boundary"))
        )
        assignments = materialize(
            lookup(assignments, splits, "shard", spread_by=["fingerprint"])
            .withColumn("outward", explode_outer(sides))
            .select(
                child_shard.alias("shard"),
                is_child_visitor.alias("visitor"),
                "fingerprint",
            )
        )


def _iter_all_pairs(
    tree: VantageTree, visitors: Iterator[np.ndarray], radius: int
) -> Pairs:
    for query_ids, point_ids in tree.within(tree.points, radius):
        dedup_mask = query_ids < point_ids
        yield tree.points[query_ids[dedup_mask]], tree.points[point_ids[dedup_mask]]
    for queries in visitors:
        for query_ids, point_ids in tree.within(queries, radius):
            yield queries[query_ids], tree.points[point_ids]


def _iter_spanning_pairs(
    tree: VantageTree, visitors: Iterator[np.ndarray], radius: int
) -> Pairs:
    """Pair each member with its component's root, and each visitor with its neighbours' roots."""
    n_points = len(tree.points)
    roots = np.arange(n_points)
    for query_ids, point_ids in tree.within(tree.points, radius):
        _union_groups(roots, query_ids, point_ids)
    is_non_root = roots != np.arange(n_points)
    yield tree.points[is_non_root], tree.points[roots[is_non_root]]
    for queries in visitors:
        matches = tree.within(queries, radius)
        edge_keys = [
            np.unique(query_ids * n_points + roots[point_ids])
            for query_ids, point_ids in matches
        ]
        if edge_keys:
            query_ids, point_ids = np.divmod(
                np.unique(np.concatenate(edge_keys)), n_points
            )
            yield queries[query_ids], tree.points[point_ids]


def _union_groups(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the components of each pair in place, using union-find with full path compression."""
    while (is_unmerged := roots[a] != roots[b]).any():
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _iter_shard_trees(
    batches: Batches, leaf: int
) -> Iterator[tuple[VantageTree, Iterator[np.ndarray]]]:
    """Yield each shard's tree and visitor stream. Input must be sorted by shard, members first."""

    def iter_runs() -> Iterator[tuple[int, bool, np.ndarray]]:
        for batch in batches:
            shard_ids, visitor_flags, fingerprints = (
                column.to_numpy(False) for column in batch.columns
            )
            for start, stop in iter_run_bounds(shard_ids):
                points = fingerprints[start:stop].view(np.uint64)
                is_visitor = visitor_flags[start:stop]
                for run_start, run_stop in iter_run_bounds(is_visitor):
                    yield shard_ids[start], is_visitor[run_start], points[
                        run_start:run_stop
                    ]

    for _, shard_runs in groupby(iter_runs(), itemgetter(0)):
        point_groups = (
            map(itemgetter(2), runs) for _, runs in groupby(shard_runs, itemgetter(1))
        )
        tree = VantageTree(np.concatenate([*next(point_groups)]), leaf)
        yield tree, next(point_groups, iter(()))


def _search(
    fingerprints: DataFrame,
    radius: int,
    sizes: IndexSizes,
    iter_pairs: Callable[..., Pairs],
) -> DataFrame:
    def search_partition(batches: Batches) -> Batches:
        for tree, visitors in _iter_shard_trees(batches, sizes.leaf):
            for pairs in iter_pairs(tree, visitors, radius):
                a, b = (side.view(np.int64) for side in pairs)
                yield pa.record_batch({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return (
        assign_shards(fingerprints, radius, sizes)
        .repartition("shard")
        .sortWithinPartitions("shard", "visitor", "fingerprint")
        .mapInArrow(search_partition, "a long, b long")
        .distinct()
    )


def find_near_pairs(
    fingerprints: DataFrame, radius: int, sizes: IndexSizes = IndexSizes()
) -> DataFrame:
    """Return all pairs `a` < `b` within `radius` bits, among distinct values of `fingerprint`."""
    return _search(fingerprints, radius, sizes, _iter_all_pairs)


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, sizes: IndexSizes = IndexSizes()
) -> DataFrame:
    """Return edges `a` < `b` with the same connected components as `find_near_pairs`.

    A dense cluster of near-duplicates produces about one edge per fingerprint instead of all pairs.
    """
    return _search(fingerprints, radius, sizes, _iter_spanning_pairs)
