"""Approximate nearest neighbours by cosine similarity, based on Sun et al., "SRS" (VLDB 2014).

Unit vectors are reduced with a Gaussian random projection. The Gaussian is 2-stable, so the ratio
of a pair's projected to true squared distance follows a chi-square distribution. A kd-tree yields
candidates in order of projected distance, and each is scored on the original vector. The search
stops once a better candidate would have been found with the configured confidence. That projected
distance is the query's search radius (`SearchConfig.horizon`).

The top levels of the tree partition candidates into regions, and tasks build the subtrees. Each
query searches its own region first, then is routed only to regions within the resulting radius.
Large regions are split into shards and their queries into blocks by hashing ids, so task memory
stays bounded even when the data is skewed.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from balcao.llm.batches import (
    Batches,
    to_list_array,
    concat_ranges,
    iter_run_bounds,
    slice_batches,
)
from balcao.llm.kd_trees import KdTree, RegionPartitioner
from balcao.scratch import materialize
from balcao.session import get_shuffle_partitions

# Allow for rounding error so that duplicates of the query, at distance zero, are not pruned.
_TOLERANCE = 1e-9
_SAMPLES_PER_REGION = 16
_COMPONENTS_PER_BATCH = 1 << 20
_VISITS_PER_BATCH = 1 << 17
_CELL_KEY = "region", "shard", "block", "length"


@dataclass(frozen=True)
class SearchConfig:
    """Recall and resource settings for the nearest neighbour search.

    Attributes:
        confidence: Minimum probability of finding any given true neighbour.
        projections: Number of kd-tree dimensions. Must be even.
        leaf_rows: Maximum number of vectors per kd-tree leaf.
        shard_rows: Target number of candidates indexed per task.
        block_rows: Target number of queries processed per task.
        sample_rows: Maximum number of candidates sampled to fit the regions. There is at most one
            region per 16 samples, which bounds the size of all broadcast data.
        seed: Random seed for the projections.
    """

    confidence: float = 0.95
    projections: int = 12
    leaf_rows: int = 128
    shard_rows: int = 16_384
    block_rows: int = 4_096
    sample_rows: int = 65_536
    seed: int = 0

    def horizon(self, floor: np.ndarray) -> np.ndarray:
        """Return the squared projected radius beyond which similarity >= `floor` is unlikely."""
        return (
            chi_square_quantile(self.confidence, self.projections) * (2 - 2 * floor)
            + _TOLERANCE
        )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert the chi-square CDF by bisection, using its closed form for even degrees of freedom."""
    if dof < 2 or dof % 2 or not 0 < probability < 1:
        raise ValueError(
            "needs even degrees of freedom and a probability between 0 and 1"
        )
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        half_mid = (low + high) / 4
        tail = math.exp(-half_mid) * sum(
            half_mid**n / math.factorial(n) for n in range(dof // 2)
        )
        low, high = (
            (2 * half_mid, high) if 1 - tail < probability else (low, 2 * half_mid)
        )
    return high


class _Vectors:
    """A batch of equal-length vectors sorted by id, with their norms and projections."""

    def __init__(self, rows: pa.Table, config: SearchConfig) -> None:
        self.rows = rows.sort_by("vec_id")
        self.ids = self.rows["vec_id"].to_numpy()
        values = pc.list_flatten(self.rows["embedding"]).to_numpy().astype(np.float64)
        values = values.reshape(len(self.ids), -1)
        # Power-of-two scaling preserves cosine similarity and avoids over/underflow when squaring.
        self.values = np.ldexp(values, -np.frexp(abs(values).max(axis=1))[1][:, None])
        self.norms = np.sqrt(np.einsum("ij,ij->i", self.values, self.values))
        shape = values.shape[1], config.projections
        projection_matrix = np.random.default_rng(config.seed).standard_normal(shape)
        self.projected = self.values @ projection_matrix / self.norms[:, None]

    @classmethod
    def stream(cls, batches: Batches, config: SearchConfig) -> Iterator["_Vectors"]:
        """Yield a partition's rows as size-limited batches of equal-length vectors."""
        for batch in slice_batches(batches, "embedding", _COMPONENTS_PER_BATCH):
            lengths = pc.list_value_length(batch["embedding"]).to_numpy()
            for length in np.unique(lengths):
                yield cls(pa.table(batch).filter(lengths == length), config)

    def earlier_copies(self) -> np.ndarray:
        """For each row, count the rows with the same vector and a smaller id."""
        row_keys = self.values.view(f"V{self.values[0].nbytes}").ravel()
        _, group_ids, sizes = np.unique(
            row_keys, return_inverse=True, return_counts=True
        )
        ranks = np.empty_like(group_ids)
        ranks[group_ids.argsort(kind="stable")] = concat_ranges(
            np.zeros_like(sizes), sizes
        )
        return ranks


class _TopKCandidates:
    """Tracks each query's top `k` candidates and the minimum score (`floor`) needed to qualify."""

    def __init__(self, floor: np.ndarray, k: int) -> None:
        self._heaps = [[(score, -math.inf)] * k for score in floor.tolist()]
        self.floor = floor.copy()

    def offer(
        self, query_indices: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        meets_threshold = scores >= self.floor[query_indices]
        columns = (
            column[meets_threshold].tolist()
            for column in (query_indices, vec_ids, scores)
        )
        for query_idx, vec_id, score in zip(*columns):
            heapq.heappushpop(self._heaps[query_idx], (score, -vec_id))
            self.floor[query_idx] = self._heaps[query_idx][0][0]

    def found(self, query_ids: np.ndarray) -> list[dict]:
        return [
            {"query_id": query_id, "vec_id": -negated_id, "score": score}
            for query_id, heap in zip(query_ids, self._heaps)
            for score, negated_id in heap
            if negated_id > -math.inf
        ]


def _search_shard(
    queries: _Vectors, shard: _Vectors, k: int, config: SearchConfig
) -> list[dict]:
    """Find each query's top `k` in a shard, scanning leaves nearest first in vectorised rounds."""
    tree = KdTree(shard.projected, config.leaf_rows)
    bounds = tree.lower_bounds(queries.projected)
    top_k = _TopKCandidates(queries.rows["floor"].to_numpy(), k)
    active = np.arange(len(queries.ids))
    for next_leaf in bounds.argsort(axis=1).T:
        radius_sq = config.horizon(top_k.floor)
        active = active[bounds[active, next_leaf[active]] <= radius_sq[active]]
        active = active[next_leaf[active].argsort()]
        for start, stop in iter_run_bounds(next_leaf[active]):
            query_idx = active[start:stop]
            leaf = next_leaf[active[start]]
            mask = (
                tree.distances(queries.projected[query_idx], leaf)
                <= radius_sq[query_idx, None]
            )
            mask &= queries.ids[query_idx, None] != shard.ids[tree.leaves[leaf]]
            rows, cols = mask.nonzero()
            rows = query_idx[rows]
            cols = tree.leaves[leaf][cols]
            dots = np.einsum("ij,ij->i", queries.values[rows], shard.values[cols])
            top_k.offer(
                rows, shard.ids[cols], dots / (queries.norms[rows] * shard.norms[cols])
            )
    return top_k.found(queries.ids)


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero embedding."""
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    return vectors_df.filter(is_valid).select(col("vec_id").cast("long"), "embedding")


def _deduplicate_vectors(vectors_df: DataFrame) -> DataFrame:
    return vectors_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _extended(rows: DataFrame, column_ddl: str) -> StructType:
    return StructType([*rows.schema, *StructType.fromDDL(column_ddl)])


def _hash_bucket(count_col: str) -> Column:
    """Hash `vec_id` to a bucket index, reading the number of buckets from `count_col`."""
    return pmod(xxhash64(lit(count_col), "vec_id"), count_col).cast("int")


def _explode_buckets(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col).cast("int") - 1))


def _fit_regions(
    vectors_df: DataFrame, rows: int, config: SearchConfig
) -> RegionPartitioner:
    """Fit about one region per shard needed for `rows` vectors, capped by the sample size."""

    def project_partition(batches: Batches) -> Batches:
        for chunk in _Vectors.stream(batches, config):
            points = to_list_array(
                chunk.projected.ravel(), np.full(len(chunk.ids), config.projections)
            )
            yield pa.record_batch({"vec_id": chunk.ids, "point": points})

    sample_key = xxhash64("vec_id") / 2.0**64 + 0.5
    sample = (
        vectors_df.filter(sample_key * rows < config.sample_rows)
        .mapInArrow(project_partition, "vec_id long, point array<double>")
        .orderBy(sample_key, "point")
        .limit(config.sample_rows)
        .toArrow()
    )
    points = pc.list_flatten(sample["point"]).to_numpy().reshape(-1, config.projections)
    target_depth = (rows // config.shard_rows).bit_length()
    max_depth = (len(points) // (2 * _SAMPLES_PER_REGION)).bit_length()
    return RegionPartitioner(points, min(target_depth, max_depth))


class NeighbourIndex:
    """A reusable `k`-nearest-neighbour index over candidates partitioned by region.

    Ties are broken by smallest id, so only the first `k + 1` duplicates of a vector can be returned
    (one extra because the query itself may be among them). Each task drops further duplicates.
    """

    def __init__(
        self, candidates_df: DataFrame, k: int, config: SearchConfig = SearchConfig()
    ) -> None:
        self._k, self._search = k, config
        self._regions = _fit_regions(
            _filter_valid_vectors(candidates_df), candidates_df.count(), config
        )
        assigned_df = self._placed(candidates_df, copies=k + 1)
        n_shards = ceil(count("*") / config.shard_rows).alias("shards")
        self._shards = broadcast(
            materialize(assigned_df.groupBy("region").agg(n_shards))
        )
        self._members = assigned_df.join(self._shards, "region").withColumn(
            "shard", _hash_bucket("shards")
        )

    def nearest(self, queries_df: DataFrame) -> DataFrame:
        """Return each query's approximate neighbours: `query_id`, `rank`, `vec_id` and `score`."""
        initial_df, probes_df = self.first_pass(queries_df)
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            initial_df.unionByName(self._answers(probes_df))
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(col("rank") <= self._k)
        )

    def first_pass(self, queries_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Search one shard of each query's own region, returning matches and remaining probes.

        A probe is a (query, shard) pair. The probe count indicates the remaining search cost.
        """
        assigned_df = self._placed(queries_df)
        initial_cols = {"shard": _hash_bucket("shards"), "floor": lit(-math.inf)}
        initial_df = materialize(
            self._answers(
                assigned_df.join(self._shards, "region").withColumns(initial_cols)
            )
        )
        kth_score = when(count("*") == self._k, F.min("score")).alias("floor")
        thresholds_df = initial_df.groupBy(col("query_id").alias("vec_id")).agg(
            kth_score
        )
        pending_df = assigned_df.join(thresholds_df, "vec_id", "left").fillna(
            -math.inf, "floor"
        )
        probes_df = (
            self._within_horizon(pending_df.withColumnRenamed("region", "home"))
            .join(self._shards, "region")
            .withColumn("shard", _explode_buckets("shards"))
            .filter(
                (col("region") != col("home"))
                | (col("shard") != _hash_bucket("shards"))
            )
        )
        return initial_df, probes_df

    def _placed(self, vectors_df: DataFrame, copies: float = math.inf) -> DataFrame:
        """Assign a `region` to each valid, deduplicated vector and materialize the result."""
        partitioner, config = self._regions, self._search

        def assign_regions(batches: Batches) -> Batches:
            for chunk in _Vectors.stream(batches, config):
                assigned = chunk.rows.append_column(
                    "region", pa.array(partitioner.homes(chunk.projected))
                )
                yield from assigned.filter(chunk.earlier_copies() < copies).to_batches()

        valid_df = _deduplicate_vectors(_filter_valid_vectors(vectors_df))
        return materialize(
            valid_df.mapInArrow(assign_regions, _extended(valid_df, "region int"))
        )

    def _within_horizon(self, queries_df: DataFrame) -> DataFrame:
        """Replicate each query to every `region` that may hold a match scoring at least `floor`."""
        partitioner, config = self._regions, self._search
        step = max(1, _VISITS_PER_BATCH >> partitioner.depth)

        def route_partition(batches: Batches) -> Batches:
            slices = (
                batch.slice(n, step)
                for batch in batches
                for n in range(0, len(batch), step)
            )
            for chunk in _Vectors.stream(slices, config):
                radius_sq = config.horizon(chunk.rows["floor"].to_numpy())
                query_idx, region_ids = partitioner.within(chunk.projected, radius_sq)
                routes = to_list_array(
                    region_ids, np.bincount(query_idx, minlength=len(chunk.ids))
                )
                yield from chunk.rows.append_column("route", routes).to_batches()

        routed_df = queries_df.mapInArrow(
            route_partition, _extended(queries_df, "route array<int>")
        )
        return (
            materialize(routed_df).withColumn("region", explode("route")).drop("route")
        )

    def _answers(self, probes_df: DataFrame) -> DataFrame:
        """For each probe, return the top `k` candidates in its shard scoring at least `floor`."""
        k, config = self._k, self._search
        n_blocks = ceil(count("*") / F.max("shards") / config.block_rows).alias(
            "blocks"
        )
        block_counts_df = broadcast(
            materialize(probes_df.groupBy("region").agg(n_blocks))
        )

        def group_by_cell(
            vectors_df: DataFrame, block: Column, *extra_cols: str
        ) -> GroupedData:
            return (
                vectors_df.join(block_counts_df, "region")
                .withColumns({"block": block, "length": size("embedding")})
                .select(*_CELL_KEY, "vec_id", "embedding", *extra_cols)
                # An explicit partition count stops AQE from coalescing small but CPU-heavy cells.
                .repartition(
                    get_shuffle_partitions(vectors_df.sparkSession), *_CELL_KEY
                )
                .groupBy(*_CELL_KEY)
            )

        def search_cell(block: pa.Table, shard: pa.Table) -> pa.Table:
            matches = []
            if len(block) and len(shard):
                matches = _search_shard(
                    _Vectors(block, config), _Vectors(shard, config), k, config
                )
            fields = {
                "query_id": pa.int64(),
                "vec_id": pa.int64(),
                "score": pa.float64(),
            }
            return pa.Table.from_pylist(matches, pa.schema(fields))

        return (
            group_by_cell(probes_df, _hash_bucket("blocks"), "floor")
            .cogroup(group_by_cell(self._members, _explode_buckets("blocks")))
            .applyInArrow(search_cell, "query_id long, vec_id long, score double")
        )


def nearest_neighbours(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, `rank`, `vec_id` and cosine `score`.

    Both inputs require `vec_id` and `embedding`. Self-matches are excluded, only vectors of equal
    length are compared, and ties are broken by smallest id. Rows are dropped if the id is null or
    the vector is null, empty, all zeros, or has a null or non-finite component. Rows are
    deduplicated by id, keeping the maximum vector. With fewer than `k` candidates, all are
    returned; with none, the result is empty. Other columns are ignored.
    """
    return NeighbourIndex(candidates_df, k, config).nearest(queries_df)
