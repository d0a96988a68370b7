import math

import numpy as np
import pytest

from balcao.llm.kd_trees import KdTree, RegionPartitioner
from balcao.llm.neighbours import (
    NeighbourIndex,
    SearchConfig,
    chi_square_quantile,
    nearest_neighbours,
)
from balcao.llm.queries import embedding_neighbours
from tests.llm.support import read_sample_table
from tests.support.frames import create_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(results, ids, vectors, query_ids):
    """Return recall@5, asserting that scores are exact cosine similarities in rank order."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        cosines = dict(zip(ids, unit_vectors @ unit_vectors[ids.index(query_id)]))
        del cosines[query_id]
        rows = sorted(
            (row for row in results if row.query_id == query_id), key=lambda r: -r.score
        )
        assert [row.rank for row in rows] == [1, 2, 3, 4, 5]
        assert [r.score for r in rows] == pytest.approx(
            [cosines[r.vec_id] for r in rows], 1e-12
        )
        hits += len(
            {row.vec_id for row in rows} & set(sorted(cosines, key=cosines.get)[-5:])
        )
    return hits / (5 * len(query_ids))


@pytest.mark.parametrize(
    ("degrees", "quantile"), [(2, 5.991), (6, 12.592), (12, 21.026)]
)
def test_chi_square_quantile_matches_reference_values(degrees, quantile):
    assert chi_square_quantile(0.95, degrees) == pytest.approx(quantile, abs=1e-3)


def test_leaf_lower_bounds_do_not_exceed_point_distances():
    points, queries = np.random.default_rng(0).normal(size=(2, 200, 4))
    tree = KdTree(points, leaf_rows=8)
    assert sorted(np.concatenate(tree.leaves)) == list(range(200))
    for leaf, bounds in enumerate(tree.lower_bounds(queries).T):
        assert (bounds <= tree.distances(queries, leaf).min(axis=1) + 1e-9).all()


@pytest.mark.parametrize("sampled", [0, 3, 100])
def test_radius_search_covers_regions_of_all_points_in_range(sampled):
    points, queries = np.random.default_rng(0).normal(size=(2, 400, 3))
    partitioner = RegionPartitioner(points[:sampled], depth=5)
    query_region_pairs = set(
        zip(*partitioner.within(queries, np.full(len(queries), 0.3)))
    )
    query_indices, point_indices = (
        ((queries[:, None] - points) ** 2).sum(2) <= 0.3
    ).nonzero()
    assert query_region_pairs >= set(
        zip(query_indices, partitioner.homes(points)[point_indices])
    )


def test_recall_on_sample_data_is_at_least_90_percent(spark, samples):
    rows = read_sample_table(samples, "embeddings", "sf0.1")
    ids = [row["vec_id"] for row in rows]
    vectors = np.array([row["embedding"] for row in rows])
    results = embedding_neighbours(spark, str(samples / "sf0.1")).collect()
    assert compute_recall(results, ids, vectors, [n for n in ids if n % 50 == 0]) >= 0.9


def test_recall_depends_on_confidence_not_sharding_or_blocking(spark):
    vectors = (
        np.random.default_rng(1).normal(size=(900, 32)) * np.arange(1, 901)[:, None]
    )
    vectors_df = create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    recalls = []
    for config in (
        SearchConfig(0.999, leaf_rows=16, shard_rows=300, block_rows=20),
        SearchConfig(0.05, 2, 4),
    ):
        results = nearest_neighbours(
            vectors_df.filter("vec_id < 50"), vectors_df, 5, config
        ).collect()
        recalls.append(compute_recall(results, list(range(900)), vectors, range(50)))
    assert recalls[0] == 1 and recalls[1] < 0.5


def test_queries_on_clustered_data_probe_few_shards(spark_at_scale):
    rng = np.random.default_rng(2)
    vectors = np.tile(rng.normal(size=(255, 32)), (8, 1)) + rng.normal(
        0, 0.03, (2040, 32)
    )
    vectors_df = create_df(spark_at_scale, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    index = NeighbourIndex(vectors_df, 5, SearchConfig(shard_rows=64))
    queries_df = vectors_df.filter("vec_id < 100")
    _, probes_df = index.first_pass(queries_df)
    assert 0 < probes_df.count() < 100 * (2040 / 64) / 4
    assert (
        compute_recall(
            index.nearest(queries_df).collect(), [*range(2040)], vectors, range(100)
        )
        >= 0.9
    )


def test_heavily_duplicated_vector_returns_smallest_ids(spark):
    vectors = np.random.default_rng(3).normal(size=(900, 8))
    vectors[::3] = vectors[0]
    vectors_df = create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    config = SearchConfig(shard_rows=50, block_rows=40, sample_rows=64)
    neighbours_df = nearest_neighbours(
        vectors_df.filter("vec_id % 3 = 0"), vectors_df, 3, config
    )
    expected = [
        (query_id, rank, vec_id)
        for query_id in range(0, 900, 3)
        for rank, vec_id in enumerate([n for n in (0, 3, 6, 9) if n != query_id][:3], 1)
    ]
    assert sorted(row[:3] for row in neighbours_df.collect()) == expected


def test_query_searches_all_shards_when_its_own_shard_is_too_small(spark):
    vectors_df = create_df(
        spark,
        VECTORS_SCHEMA,
        enumerate(np.random.default_rng(4).normal(size=(70, 4)).tolist()),
    )
    neighbours_df = nearest_neighbours(
        vectors_df.filter("vec_id = 0"), vectors_df, 100, SearchConfig(shard_rows=5)
    )
    assert sorted(row.vec_id for row in neighbours_df.collect()) == [*range(1, 70)]


def test_breaks_ties_by_smallest_id_and_excludes_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [*enumerate(invalid_vectors), (None, [1.0, 0.0]), (9, [1.0, 0.0, 0.0])]
    rows += [(n, [1e300, 0.0]) for n in (13, 12, 12, 11, 10)] + [(14, [0.0, 1e-300])]
    vectors_df = create_df(spark, VECTORS_SCHEMA, rows).selectExpr(
        "*", "1 AS shard", "2 AS score"
    )
    results = sorted(
        map(
            tuple,
            nearest_neighbours(
                vectors_df, vectors_df, 2, SearchConfig(leaf_rows=1)
            ).collect(),
        )
    )
    assert {query_id for query_id, *_ in results} == {10, 11, 12, 13, 14}
    assert results[:2] == [(10, 1, 11, 1.0), (10, 2, 12, 1.0)]
    assert results[-4:] == [
        (13, 1, 10, 1.0),
        (13, 2, 11, 1.0),
        (14, 1, 10, 0.0),
        (14, 2, 11, 0.0),
    ]
    assert (
        nearest_neighbours(vectors_df.filter("vec_id = 14"), vectors_df, 9).count() == 4
    )
