"""Exact top-k inner product search using a Voronoi-partitioned k-nearest-neighbour join.

1. Assign each query and data vector to its nearest pivot's cell. Outlier queries go to that pivot's outer cell.
2. Use cell statistics to bound the distance to a query's neighbours; see ``voronoi``.
3. Group neighbouring query cells, and replicate each data vector only to the groups that may need it.
4. Split each group into tiles of bounded size, score each tile by matrix multiplication, and merge the top-k results.

Pivots are fitted on a sample, which affects pruning but never the result. Clustered vectors prune well. Uniformly
distributed high-dimensional vectors do not, in which case each query block is scored against all the data.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from channelmart.llm import voronoi
from channelmart.llm.batches import Columns, map_batches
from channelmart.operators.skew import top_per_group
from channelmart.session import run_concurrently, shuffle_partitions
from channelmart.sources.datasets import create_local_df
from channelmart.sources.scratch import materialize

# The pruning bounds hold two values per pivot pair and are sent to every task: 16 MB at most.
MAX_PIVOTS = 1024
SAMPLE_PER_PIVOT = 8
# Tasks batch vectors so that each matrix product yields about this many scores or distances.
SCORES_PER_STEP = 1 << 21
# Up to this many neighbours, one argmax pass per neighbour is faster than sorting the scores.
MAX_PASSES = 200
# Sentinel below every valid score, exactly representable in every dtype used for scoring.
_RULED_OUT = -3 * 2**61


class TilingConfig(NamedTuple):
    """Partitioning settings: up to ``max_pivots`` pivots, and ``tile_bytes`` each of queries and data per tile."""

    max_pivots: int = MAX_PIVOTS
    tile_bytes: int = 16 << 20


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if any component is null or non-finite."""
    components = vector.cast("array<double>")
    is_finite = F.forall(components, lambda component: F.abs(component) < math.inf)
    return F.when(
        is_finite, F.transform(components, lambda component: F.floor(scale * component))
    )


def top_k_join(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    layout: TilingConfig | None = None,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` top-scoring data rows per query.

    Both inputs need a ``vec_id`` and an integer ``vector``, so that scores are exact; see ``quantize``. Ties are broken
    by ascending ``vec_id``. Rows with a null id, vector or component are dropped. Shorter or empty vectors are
    zero-padded. Duplicate rows are treated as separate queries or candidates, and ``exclude_own_id`` excludes
    every row with the query's id. If either input is empty, so is the result. Other columns are ignored. Raises
    ``ValueError`` if the vectors are large enough that a score could overflow 64 bits.
    """
    spark = data.sparkSession
    layout = layout or TilingConfig()
    if k < 1 or not 1 <= layout.max_pivots <= MAX_PIVOTS:
        raise ValueError(
            f"k must be positive, and there must be from 1 to {MAX_PIVOTS} pivots"
        )
    vectors = _filter_valid_vectors(queries, is_query=True).union(
        _filter_valid_vectors(data, is_query=False)
    )
    norm = F.sqrt(
        F.aggregate(
            F.col("vector").cast("array<double>"),
            F.lit(0.0),
            lambda acc, x: acc + x * x,
        )
    )
    aggregates = (
        F.count("*").alias("rows"),
        F.max(F.size("vector")).alias("dimensions"),
        F.max(norm).alias("norm"),
    )
    stats = sorted(vectors.groupBy("is_query").agg(*aggregates).collect())
    if len(stats) < 2:
        return create_local_df(
            spark, [], "query_id long, rank int, vec_id long, score long"
        )
    data_stats, query_stats = stats
    if (max_score := data_stats.norm * query_stats.norm) >= 2**62:
        raise ValueError(
            "scores could overflow; quantize the vectors with a smaller scale"
        )

    sphere = voronoi.Sphere(
        max(data_stats.dimensions, query_stats.dimensions, 1), data_stats.norm
    )
    pivots = _fit_pivots(
        vectors, data_stats.rows + query_stats.rows, sphere, layout.max_pivots
    )
    assigned = materialize(
        _assign_cells(vectors, sphere, pivots).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    query_cells, data_cells, witnesses = _summarize_cells(
        assigned, len(pivots), k + exclude_own_id
    )
    bounds = voronoi.compute_pruning_bounds(
        pivots, query_cells, witnesses, k + exclude_own_id
    )
    tile_rows = max(layout.tile_bytes // (8 * sphere.dimensions + 32), 1)
    tiles = _deal_tiles(assigned, query_cells, data_cells, bounds, tile_rows)

    # Floating-point multiplication is much faster, and exact while every partial sum fits the 24- or 53-bit mantissa.
    dtype = (
        np.float32
        if max_score < 2**23
        else np.float64 if max_score < 2**52 else np.int64
    )
    solver = _TileSolver(bounds, sphere.dimensions, dtype, k, exclude_own_id)
    candidates = tiles.groupBy("tile").applyInArrow(
        lambda tile: solver.solve(tile), _TileSolver.RESULT
    )
    rank = F.row_number().over(
        Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(rows: DataFrame, is_query: bool) -> DataFrame:
    if not isinstance(
        rows.select("vector").schema[0].dataType.elementType, IntegralType
    ):
        raise ValueError("vectors must hold integers; quantize them first")
    typed = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid = typed.filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))
    return valid.withColumn("is_query", F.lit(is_query))


def _fit_pivots(
    vectors: DataFrame, rows: int, sphere: voronoi.Sphere, max_pivots: int
) -> np.ndarray:
    """Fit pivots on the lowest-hash vectors, ``SAMPLE_PER_PIVOT`` per pivot. Higher dimensions get fewer pivots."""
    num_pivots = min(
        math.isqrt(rows), max_pivots, SCORES_PER_STEP // sphere.dimensions + 1
    )
    row_hash = F.shiftrightunsigned(F.xxhash64("vec_id", "is_query"), 1)
    # Pre-filter so only a few times the sample size is sorted, regardless of task count. Use one cell if none remain.
    candidates = vectors.filter(
        row_hash <= 2.0**63 * 4 * SAMPLE_PER_PIVOT * num_pivots / rows
    )
    if not (
        sample := candidates.orderBy(row_hash)
        .limit(SAMPLE_PER_PIVOT * num_pivots)
        .toArrow()
    ):
        return np.zeros((1, sphere.dimensions + 1))
    return voronoi.choose_pivots(_project_to_sphere(sample, sphere), num_pivots)


def _assign_cells(
    vectors: DataFrame, sphere: voronoi.Sphere, pivots: np.ndarray
) -> DataFrame:
    """Add each vector's ``cell`` and its ``distance`` from that cell's pivot."""

    def find_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        step = SCORES_PER_STEP // max(pivots.shape) + 1
        for chunk in (
            batch[start : start + step]
            for batch in batches
            for start in range(0, len(batch), step)
        ):
            distances = voronoi.pairwise_distances(
                _project_to_sphere(pa.table(chunk), sphere), pivots
            )
            is_outer = chunk["is_query"].to_numpy(zero_copy_only=False) & (
                distances.min(axis=1) > voronoi.INNER_RADIUS
            )
            yield *chunk.columns, distances.argmin(axis=1) + len(
                pivots
            ) * is_outer, distances.min(axis=1)

    schema = (
        "vec_id long, vector array<long>, is_query boolean, cell int, distance double"
    )
    return map_batches(vectors, find_cells, schema)


def _summarize_cells(
    assigned: DataFrame, num_pivots: int, num_neighbours: int
) -> tuple[voronoi.CellStats, voronoi.CellStats, list[tuple]]:
    """Return query and data cell statistics, plus witnesses: the data rows nearest each pivot, deduplicated by id."""
    cell_stats = assigned.groupBy("is_query", "cell").agg(
        F.count("*"), F.max("distance")
    )
    data = assigned.filter(~F.col("is_query")).select(
        "vec_id", "cell", "distance", "row"
    )
    nearest = top_per_group(data, ["cell"], ["distance", "row"], num_neighbours, "rank")
    cells, nearest_rows = run_concurrently(
        assigned.sparkSession, cell_stats.collect, nearest.collect
    )
    query_stats, data_stats = (
        [cell[1:] for cell in cells if cell.is_query == side] for side in (True, False)
    )
    witnesses = {row.vec_id: (row.cell, row.distance) for row in nearest_rows}
    return (
        voronoi.CellStats.of(query_stats, 2 * num_pivots),
        voronoi.CellStats.of(data_stats, num_pivots),
        list(witnesses.values()),
    )


def _deal_tiles(
    assigned: DataFrame,
    query_cells: voronoi.CellStats,
    data_cells: voronoi.CellStats,
    bounds: np.ndarray,
    tile_rows: int,
) -> DataFrame:
    """Replicate each vector to the tiles that need it.

    A group's tiles form a grid: its queries are hashed into blocks, and its candidate data into slices. Both are
    hashed by row id, so even a cell of identical vectors is split up. The routing table has one entry per cell and
    group that needs it, which is at most two entries per pivot pair.
    """
    spark = assigned.sparkSession
    groups = voronoi.group_cells(query_cells, data_cells, bounds, tile_rows)
    min_slices = math.ceil(
        spark.sparkContext.defaultParallelism
        / math.ceil(query_cells.sizes.sum() / tile_rows)
    )
    routes, num_tiles = [], 0
    for cells in groups:
        min_distances = bounds[cells].min(axis=0)
        candidate_cells = np.flatnonzero(
            (data_cells.sizes > 0) & (data_cells.radii >= min_distances)
        ).tolist()
        blocks = math.ceil(query_cells.sizes[cells].sum() / tile_rows)
        slices = max(
            math.ceil(data_cells.sizes[candidate_cells].sum() / tile_rows), min_slices
        )
        routes += [(True, cell, 0.0, num_tiles, blocks, slices) for cell in cells]
        routes += [
            (False, cell, min_distances[cell], num_tiles, blocks, slices)
            for cell in candidate_cells
        ]
        num_tiles += blocks * slices

    schema = "is_query boolean, cell int, least_distance double, first_tile long, blocks long, slices long"
    routed = assigned.join(
        F.broadcast(create_local_df(spark, routes, schema)), ["is_query", "cell"]
    )
    blocks, slices, row_hash = F.col("blocks"), F.col("slices"), F.xxhash64("row")
    query_offsets = F.sequence(
        F.pmod(row_hash, blocks) * slices, (F.pmod(row_hash, blocks) + 1) * slices - 1
    )
    data_offsets = F.sequence(F.pmod(row_hash, slices), blocks * slices - 1, slices)
    tile_offset = F.explode(
        F.when(F.col("is_query"), query_offsets).otherwise(data_offsets)
    )
    replicated = routed.filter(F.col("distance") >= F.col("least_distance")).withColumn(
        "place", tile_offset
    )
    tiled = replicated.select(
        *assigned.columns,
        (F.col("first_tile") + F.col("place")).cast("int").alias("tile"),
    )
    return tiled.repartitionById(min(num_tiles, 16 * shuffle_partitions(spark)), "tile")


class _TileSolver(NamedTuple):
    bounds: np.ndarray
    dimensions: int
    number_type: type
    k: int
    exclude_own_id: bool

    RESULT = "row long, query_id long, vec_id long, score long"

    def solve(self, tile: pa.Table) -> pa.Table:
        """Return each query's top-k matches in a tile. Queries are batched in cell order and skip pruned data."""
        is_query = tile["is_query"].to_numpy()
        queries = tile.filter(is_query).sort_by("cell")
        data = tile.filter(~is_query).sort_by("vec_id")
        query_vecs, data_vecs = (
            _to_matrix(side, self.dimensions).astype(self.number_type)
            for side in (queries, data)
        )
        row_ids, query_ids, query_cells = (
            queries[name].to_numpy() for name in ("row", "vec_id", "cell")
        )
        ids, cells, distances = (
            data[name].to_numpy() for name in ("vec_id", "cell", "distance")
        )

        results = [np.empty((4, 0), np.int64)]
        step = SCORES_PER_STEP // (len(data) + 1) + 1
        for chunk in (
            slice(start, start + step) for start in range(0, len(queries), step)
        ):
            unpruned = np.flatnonzero(
                distances
                >= self.bounds[np.unique(query_cells[chunk])].min(axis=0)[cells]
            )
            candidates, scores = (
                ids[unpruned],
                query_vecs[chunk]
                @ (
                    data_vecs[unpruned] if len(unpruned) < len(data_vecs) else data_vecs
                ).T,
            )
            if self.exclude_own_id:
                starts, ends = (
                    candidates.searchsorted(query_ids[chunk], side)
                    for side in ("left", "right")
                )
                for query in np.flatnonzero(starts < ends):
                    scores[query, starts[query] : ends[query]] = _RULED_OUT
            columns, top_scores = _take_top_k(scores, self.k)
            query, _ = valid = np.nonzero(top_scores > _RULED_OUT)
            results.append(
                [
                    row_ids[chunk][query],
                    query_ids[chunk][query],
                    candidates[columns[valid]],
                    top_scores[valid],
                ]
            )
        return pa.table(
            list(np.hstack(results)), names=["row", "query_id", "vec_id", "score"]
        )


def _take_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each row's top ``k`` scores.

    Ties are broken by ascending column index. May modify ``scores`` in place.
    """
    if k > MAX_PASSES:
        columns = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        return columns, np.take_along_axis(scores, columns, axis=1).astype(np.int64)
    rows = np.arange(len(scores))
    columns, top_scores = np.empty((2, len(scores), min(k, scores.shape[1])), np.int64)
    for rank in range(columns.shape[1]):
        columns[:, rank] = scores.argmax(axis=1)
        top_scores[:, rank] = scores[rows, columns[:, rank]]
        scores[rows, columns[:, rank]] = _RULED_OUT
    return columns, top_scores


def _project_to_sphere(rows: pa.Table, sphere: voronoi.Sphere) -> np.ndarray:
    return sphere.place(
        _to_matrix(rows, sphere.dimensions), rows["is_query"].to_numpy()
    )


def _to_matrix(rows: pa.Table, dimensions: int) -> np.ndarray:
    vectors = rows["vector"].combine_chunks()
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix
