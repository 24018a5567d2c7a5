"""Test the Voronoi top-k join against a brute-force reference."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from channelmart.llm import queries, top_k_join, voronoi
from channelmart.llm.top_k_join import TilingConfig, quantize
from channelmart.sources.datasets import create_local_df
from tests.builders import values
from tests.llm.corpora import with_conflicting_columns

SMALL_TILES = TilingConfig(tile_bytes=4000)


def reference_top_k(query_rows, data_rows, k, exclude_own_id=True):
    query_rows, data_rows = (
        [row for row in rows if None not in row and None not in row[1]]
        for rows in (query_rows, data_rows)
    )
    results = Counter()
    for query_id, query in query_rows:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in data_rows
            if vec_id != query_id or not exclude_own_id
        ]
        top_k = sorted(
            (-sum(x * y for x, y in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in candidates
        )[:k]
        results.update(
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, start=1)
        )
    return results


def joined(spark, query_rows, data_rows, *args, **kwargs):
    dfs = (
        create_local_df(spark, rows, "vec_id long, vector array<long>").coalesce(2)
        for rows in (query_rows, data_rows)
    )
    conflicting_dfs = (
        with_conflicting_columns(df).withColumn("cell", F.lit("extra")) for df in dfs
    )
    return Counter(values(top_k_join.top_k_join(*conflicting_dfs, *args, **kwargs)))


@pytest.fixture
def dealt(monkeypatch):
    """Capture the DataFrame of rows that each join replicates across its tiles."""
    tiled_dfs = []
    assign_tiles = top_k_join._deal_tiles
    monkeypatch.setattr(
        top_k_join,
        "_deal_tiles",
        lambda *args: tiled_dfs.append(assign_tiles(*args)) or tiled_dfs[-1],
    )
    return tiled_dfs


def test_pruning_limits_replication_of_clustered_data(spark, dealt):
    rng = np.random.default_rng(1)
    centres = 1000 * np.vstack([np.eye(6), -np.eye(6)])
    vectors = centres[rng.integers(0, 12, 1500)] + rng.normal(0, 6, (1500, 6))
    rows = list(enumerate(vectors.astype(int).tolist()))
    assert joined(spark, rows[::3], rows, 4, layout=SMALL_TILES) == reference_top_k(
        rows[::3], rows, 4
    )
    # The 500 queries span at least ten blocks, so without pruning each vector would be replicated ten times.
    assert dealt[0].filter("NOT is_query").count() < 3 * len(rows)


def test_outliers_do_not_degrade_cluster_pruning(spark, dealt):
    rng = np.random.default_rng(3)
    clustered = np.vstack([np.eye(16), -np.eye(16)])[
        rng.integers(0, 12, 1800)
    ] + rng.normal(0, 0.004, (1800, 16))
    vectors = np.vstack([clustered, rng.normal(0, 1, (200, 16))])
    rows = list(
        enumerate(
            (1000 * vectors / np.linalg.norm(vectors, axis=1)[:, None])
            .astype(int)
            .tolist()
        )
    )
    assert joined(spark, rows[::4], rows, 4, layout=SMALL_TILES) == reference_top_k(
        rows[::4], rows, 4
    )
    # The 500 queries span at least twenty blocks, and 10% are outliers for which nothing can be pruned.
    assert dealt[0].filter("NOT is_query").count() < 7 * len(rows)


@pytest.mark.parametrize("seed", range(20))
def test_bounds_never_prune_true_neighbours(seed):
    rng = np.random.default_rng(seed)
    points = rng.integers(-20, 21, (400, 2)) / 5
    query_points = points[:150]
    data_points = points[100:]
    pivots = np.unique(points[::8], axis=0)
    query_to_pivot = voronoi.pairwise_distances(query_points, pivots)
    data_to_pivot = voronoi.pairwise_distances(data_points, pivots)
    query_dists = query_to_pivot.min(axis=1)
    data_cells = data_to_pivot.argmin(axis=1)
    data_dists = data_to_pivot.min(axis=1)
    query_cells = query_to_pivot.argmin(axis=1) + len(pivots) * (
        query_dists > voronoi.INNER_RADIUS
    )
    cell_stats = voronoi.CellStats.of(
        [
            (cell, 1, query_dists[query_cells == cell].max())
            for cell in set(query_cells)
        ],
        2 * len(pivots),
    )
    bounds = voronoi.compute_pruning_bounds(
        pivots, cell_stats, list(zip(data_cells, data_dists, strict=True)), 3
    )

    pair_dists = voronoi.pairwise_distances(query_points, data_points)
    is_candidate = data_dists >= bounds[query_cells][:, data_cells]
    assert is_candidate[pair_dists <= np.sort(pair_dists, axis=1)[:, 2:3] + 1e-9].all()
    assert np.isposinf(bounds[query_cells]).any() and is_candidate.mean() < 0.5


def test_duplicate_vectors_break_ties_by_id_without_tile_skew(spark, dealt):
    rng = np.random.default_rng(2)
    vectors = (
        rng.integers(-3, 4, (600, 6)) * rng.integers(1, 9, (600, 1))
    ).tolist() + [[20] * 6] * 300
    rows = list(zip(rng.permutation(900).tolist(), vectors, strict=True))
    assert joined(spark, rows[::4], rows, 5, layout=SMALL_TILES) == reference_top_k(
        rows[::4], rows, 5
    )
    assert max(values(dealt[0].groupBy("tile").count(), "count")) < 150


@pytest.mark.parametrize(
    ("k", "exclude_own_id"), [(2, True), (3, False), (50, True), (500, True)]
)
def test_edge_case_rows_match_brute_force(spark, k, exclude_own_id):
    rows = [
        (1, None),
        (2, []),
        (3, [0, 0]),
        (4, [1, None]),
        (None, [9, 9]),
        (5, [7, 1]),
        (5, [7, 1]),
        (5, [7, 2]),
    ]
    rows += [
        (6, [-1]),
        (7, [1] * 5000),
        (-(2**63), [2**30 + 1, 1]),
        (2**63 - 1, [2**30 + 1, 2]),
    ]
    assert joined(spark, rows, rows, k, exclude_own_id) == reference_top_k(
        rows, rows, k, exclude_own_id
    )


@pytest.mark.parametrize("number_type", [np.float32, np.float64, np.int64])
@pytest.mark.parametrize("k", [1, 7, top_k_join.MAX_PASSES + 1])
@pytest.mark.parametrize("width", [0, 3, 500])
def test_tile_top_k_matches_stable_sort(number_type, k, width):
    scores = np.random.default_rng(k).integers(-9, 9, (6, width))
    top_indices, top_scores = top_k_join._take_top_k(scores.astype(number_type), k)
    assert top_indices.tolist() == [
        sorted(range(width), key=(-row).__getitem__)[:k] for row in scores
    ]
    assert top_scores.tolist() == [
        sorted(row, reverse=True)[:k] for row in scores.tolist()
    ]


def test_empty_or_single_row_input_returns_no_rows_and_overflow_raises(spark):
    rows = [(1, [1, 2])]
    assert (
        not joined(spark, rows, [], 5)
        and not joined(spark, [], rows, 5)
        and not joined(spark, rows, rows, 5)
    )
    with pytest.raises(ValueError, match="overflow"):
        joined(spark, [(1, [2**40])], [(2, [2**40])], 1)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [None], [math.nan], [1.0, -math.inf]]
    df = create_local_df(spark, enumerate(vectors), "id int, vector array<float>")
    assert values(df.select("id", quantize(F.col("vector"), 256))) == list(
        enumerate([[128, -1], [], *[None] * 4])
    )


def test_sample_embedding_neighbours_match_brute_force(spark, sample_dir):
    embeddings = values(
        spark.read.parquet(f"{sample_dir}/embeddings.parquet"), "vec_id", "embedding"
    )
    rows = [
        (vec_id, [math.floor(256 * x) for x in embedding])
        for vec_id, embedding in embeddings
    ]
    expected = reference_top_k([row for row in rows if row[0] % 50 == 0], rows, 5)
    assert Counter(values(queries.nearest_embeddings(spark, sample_dir))) == expected
