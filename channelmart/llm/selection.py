"""Distributed selection of the k-th smallest key without a sort or shuffle, and global row ranking.

Selection uses the weighted median of medians (Saukas and Song, 1998). Each part (a partition, or a chunk of one)
reports the median of its remaining keys. The pivot is the median of those medians, weighted by part size. At least a
quarter of the keys lie on either side of it, so each iteration discards at least that fraction regardless of skew.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmart.llm.batches import Columns, map_batches
from channelmart.sources.datasets import create_local_df
from channelmart.sources.scratch import IterationCheckpointer, materialize

# Larger partitions are split into several parts to bound task memory.
KEYS_PER_PART = 1 << 21
# Checkpoint the remaining keys whenever they shrink by this factor, so all iterations total only a few full scans.
SHRINKAGE = 16

Key = tuple[int, ...]


class Part(NamedTuple):
    median: Key
    size: int


def key_at_rank(keys: DataFrame, rank: int) -> Key:
    """Return the key at the 1-based ``rank`` in lexicographic order. All columns must be non-null longs.

    Duplicate rows count separately. Raises ``ValueError`` if the rank is out of range.
    """
    _, _, parts = _partition_by_pivot(keys, pivot=None)
    checkpointer = IterationCheckpointer()
    stored_count = _total_size(parts)
    if not 1 <= rank <= stored_count:
        raise ValueError(f"there is no rank {rank} among {stored_count} keys")
    while True:
        pivot = weighted_median(parts)
        below, equal, above = _partition_by_pivot(keys, pivot)
        if rank <= _total_size(below):
            parts = below
            keys = keys.filter(F.array(*keys.columns) < key_literal(pivot))
        elif (rank := rank - _total_size(below) - _total_size(equal)) > 0:
            parts = above
            keys = keys.filter(F.array(*keys.columns) > key_literal(pivot))
        else:
            return pivot
        if _total_size(parts) * SHRINKAGE <= stored_count:
            keys = checkpointer.store(keys)
            stored_count = _total_size(parts)


def key_literal(key: Key) -> Column:
    """Convert a key to an array literal, which Spark compares in the same order as ``key_at_rank``."""
    return F.array(*[F.lit(value).cast("long") for value in key])


def weighted_median(parts: Sequence[Part]) -> Key:
    """Return the smallest median at which the cumulative part size reaches half of all keys."""
    sorted_parts = sorted(parts)
    total = _total_size(parts)
    cumulative_sizes = accumulate(part.size for part in sorted_parts)
    return next(
        part.median
        for part, size in zip(sorted_parts, cumulative_sizes, strict=True)
        if 2 * size >= total
    )


def with_rank(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add a global 1-based ``rank`` by ``order``, which must have no ties.

    Range partitions are sorted in parallel; only their sizes and start positions are collected to the driver.
    """
    position_columns = {
        "range": F.spark_partition_id(),
        "position": F.monotonically_increasing_id(),
    }
    indexed = materialize(rows.orderBy(*order).withColumns(position_columns))
    ranges = sorted(
        indexed.groupBy("range").agg(F.min("position"), F.count("*")).collect()
    )
    first_ranks = accumulate((size for _, _, size in ranges), initial=1)
    offsets = [
        (partition_id, rank - start)
        for (partition_id, start, _), rank in zip(ranges, first_ranks, strict=False)
    ]
    joined = indexed.join(
        F.broadcast(
            create_local_df(rows.sparkSession, offsets, "range int, shift long")
        ),
        "range",
    )
    return joined.select(
        *rows.columns, (F.col("position") + F.col("shift")).alias("rank")
    )


def _total_size(parts: Iterable[Part]) -> int:
    return sum(part.size for part in parts)


def _partition_by_pivot(keys: DataFrame, pivot: Key | None) -> list[list[Part]]:
    """Return the median and count of each part's keys below, equal to and above the pivot.

    A single scan yields both the counts and the medians needed for the next pivot.
    """

    def summarize_sides(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for columns in _iter_key_chunks(batches):
            sides = (
                _compare(columns, pivot)
                if pivot
                else np.ones(columns.shape[1], np.int8)
            )
            for side in np.unique(sides).tolist():
                side_keys = columns[:, sides == side]
                yield [side], [_median(side_keys)], [side_keys.shape[1]]

    stats = map_batches(
        keys, summarize_sides, "side int, median array<long>, size long"
    ).collect()
    return [
        [
            Part(tuple(median), size)
            for part_side, median, size in stats
            if part_side == side
        ]
        for side in (-1, 0, 1)
    ]


def _iter_key_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield a partition's keys in chunks of about ``KEYS_PER_PART``, as arrays of shape (columns, keys)."""
    buffer, count = [], 0
    for batch in batches:
        buffer.append(np.array([column.to_numpy() for column in batch.columns]))
        if (count := count + len(batch)) >= KEYS_PER_PART:
            yield np.hstack(buffer)
            buffer, count = [], 0
    if count:
        yield np.hstack(buffer)


def _compare(columns: np.ndarray, pivot: Key) -> np.ndarray:
    sides = np.zeros(columns.shape[1], np.int8)
    for column, value in zip(columns, pivot, strict=True):
        sides = np.where(
            sides == 0, (column > value).astype(np.int8) - (column < value), sides
        )
    return sides


def _median(columns: np.ndarray) -> list[int]:
    """Return the lower median in linear time, searching each column only among keys tied on the preceding columns."""
    median_index = (columns.shape[1] - 1) // 2
    for column_index in range(len(columns)):
        value = np.partition(columns[column_index], median_index)[median_index]
        median_index -= np.count_nonzero(columns[column_index] < value)
        columns = columns[:, columns[column_index] == value]
    return columns[:, 0].tolist()
