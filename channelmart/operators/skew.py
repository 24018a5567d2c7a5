"""Per-group operations that stay parallel under data skew.

A single channel, post or text can dominate a table, so these operations never send a whole group to one task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from channelmart.session import shuffle_partitions
from channelmart.sources import storage
from channelmart.sources.scratch import materialize, write_scratch

SALTS = 256
# Hash-sampled split points produce uneven blocks, so each partition needs many blocks to balance the load.
CUTS_PER_PARTITION = 16
MAX_CUT_BITS = 16
MAX_HOT_KEYS = 1000
MAX_BROADCAST_BYTES = 32 << 20
ROW_OVERHEAD_BYTES = 32


def task_salt() -> Column:
    """Return a partition-based salt that spreads even duplicate rows, with one partial result per task and group."""
    return F.spark_partition_id() % SALTS


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order``. Aggregates partially before the shuffle."""
    other_columns = [name for name in rows.columns if name not in (*keys, *order)]
    latest = F.max(F.struct(*order, *other_columns)).alias("latest")
    return (
        rows.groupBy(*keys).agg(latest).select(*keys, "latest.*").select(*rows.columns)
    )


def top_rows(
    rows: DataFrame, order: Sequence[Column | str], limit: int, rank: str
) -> DataFrame:
    """Return the top ``limit`` rows, numbered from 1 in column ``rank``. The window is applied after the limit."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(limit).select(row_number.alias(rank), "*")


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group, numbered from 1 in column ``rank``. ``order`` must have no ties.

    Each salt bucket is limited first, so the final ranking processes at most ``SALTS * limit`` rows per group.
    """
    salted_rank = F.row_number().over(Window.partitionBy(*keys, "salt").orderBy(*order))
    group_rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    candidates = (
        rows.withColumn("salt", task_salt())
        .withColumn(rank, salted_rank)
        .filter(F.col(rank) <= limit)
    )
    return (
        candidates.drop("salt")
        .withColumn(rank, group_rank)
        .filter(F.col(rank) <= limit)
    )


def top_with_count(
    rows: DataFrame,
    keys: Sequence[str],
    descending: Mapping[str, bool],
    limit: int,
    rank: str,
    count: str,
) -> DataFrame:
    """Like ``top_per_group``, but add each group's row count as column ``count`` in the same pass.

    ``descending`` maps each sort column to whether it sorts descending. Each task sorts and numbers its rows so that
    a group's top rows come last, and emits only those. A group's size within the task is the position of its top
    row minus that of the previous group's top row.
    """
    order, reverse = (
        [F.desc(c) if desc != flip else F.asc(c) for c, desc in descending.items()]
        for flip in (0, 1)
    )
    position_columns = {
        "task": F.spark_partition_id().cast("long"),
        "position": F.monotonically_increasing_id(),
    }
    numbered = rows.sortWithinPartitions(*keys, *reverse).withColumns(position_columns)
    local_rank = F.row_number().over(
        Window.partitionBy(*keys, "task").orderBy(F.desc("position"))
    )
    candidates = materialize(
        numbered.withColumn(rank, local_rank).filter(F.col(rank) <= limit)
    )

    # monotonically_increasing_id starts at partition_id * 2**33 in each partition.
    previous_position = F.lag("position").over(
        Window.partitionBy("task").orderBy("position")
    )
    partial_count = F.col("position") - F.coalesce(
        previous_position, F.shiftleft("task", 33) - 1
    )
    partial_counts = candidates.filter(F.col(rank) == 1).select(
        *keys, partial_count.alias(count)
    )
    ranked = top_per_group(candidates.select(*rows.columns), keys, order, limit, rank)
    return ranked.join(
        partial_counts.groupBy(*keys).agg(F.sum(count).alias(count)), list(keys)
    )


def approx_frequent_values(
    rows: DataFrame, value: Column | str, limit: int
) -> DataFrame:
    """Return the most frequent values as ``item``, with an estimated ``count`` and the exact ``total`` row count.

    Tasks build fixed-size sketches that are merged in two stages, so raw values are never shuffled. The error in
    each count is less than ``total / limit / 2``.
    """
    capacity = F.lit(6 * limit)
    sketch = F.call_function("approx_top_k_accumulate", value, capacity).alias("sketch")
    partial_sketches = rows.groupBy(task_salt()).agg(sketch, F.count("*").alias("rows"))
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", capacity).alias(
        "sketch"
    )
    estimates = F.call_function("approx_top_k_estimate", "sketch", F.lit(limit))
    # Spark cannot merge zero sketches. Grouping by a constant makes empty tasks skip the merge.
    combined = partial_sketches.groupBy(F.lit("all")).agg(
        merged_sketch, F.sum("rows").alias("total")
    )
    return combined.select(F.inline(estimates), "total")


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    positions: DataFrame | None = None,
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the preceding row in the group, or null for the first row.

    ``order`` must have no ties within a group. Large groups are range-partitioned into blocks, numbered in the
    added ``block`` column. The row at each split point is copied into the next block and dropped there after the
    lag is computed, so blocks can be processed independently.

    If given, ``positions`` is used to sample the split points. It should be a cheaper table with the same keys and
    order values, such as the input before deduplication.
    """
    position = F.struct(*order)
    bits = min(
        (CUTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)).bit_length(),
        MAX_CUT_BITS,
    )
    splits = _sample_split_points(
        rows if positions is None else positions, keys, position, most=2**bits - 1
    )
    with_blocks = _search_split_points(rows, splits, keys, position, bits)

    block_offsets = F.when(
        F.get("cuts", F.col("block")) == position, F.lit([0, 1])
    ).otherwise(F.lit([0]))
    previous = F.lag(F.struct(*columns)).over(
        Window.partitionBy(*keys, "block").orderBy(*order)
    )
    return (
        with_blocks.select(
            *rows.columns, "block", F.explode(block_offsets).alias("shift")
        )
        .withColumn("block", F.col("block") + F.col("shift"))
        .withColumn("previous", previous)
        .filter(F.col("shift") == 0)
        .drop("shift")
    )


def with_range_block(
    rows: DataFrame, keys: Sequence[str], position: Column, bounds: DataFrame, bits: int
) -> DataFrame:
    """Add ``block``, the number of split points in ``bounds`` that precede the row's ``position`` in its group.

    At most ``2**bits - 1`` split points are broadcast. The rest are ignored, resulting in larger blocks.
    """
    splits = _collect_split_points(
        bounds.select(*keys, position.alias("cut")), keys, most=2**bits - 1
    )
    return _search_split_points(rows, splits, keys, position, bits).drop("cuts")


def _search_split_points(
    rows: DataFrame, splits: DataFrame, keys: Sequence[str], position: Column, bits: int
) -> DataFrame:
    """Add the group's split points as ``cuts`` and the number preceding the row as ``block``, using binary search."""
    with_blocks = rows.join(F.broadcast(splits), list(keys), "left").withColumn(
        "block", F.lit(0)
    )
    for bit in reversed(range(bits)):
        candidate_block = F.col("block") + 2**bit
        is_after_split = F.get("cuts", candidate_block - 1) < position
        with_blocks = with_blocks.withColumn(
            "block", F.when(is_after_split, candidate_block).otherwise(F.col("block"))
        )
    return with_blocks


def _sample_split_points(
    rows: DataFrame, keys: Sequence[str], position: Column, most: int
) -> DataFrame:
    """Sample up to ``most`` split points in total, returned as a sorted ``cuts`` array per group.

    Sampling by hash gives each group split points in proportion to its size and is deterministic across task retries.
    """
    sample_interval = 2 * rows.count() // most + 1
    sampled = (
        rows.select(*keys, position.alias("cut"))
        .filter(F.xxhash64(*keys, "cut") % sample_interval == 0)
        .distinct()
    )
    return _collect_split_points(sampled, keys, most)


def _collect_split_points(
    candidates: DataFrame, keys: Sequence[str], most: int
) -> DataFrame:
    limited = candidates.orderBy(*keys, "cut").limit(most)
    return limited.groupBy(*keys).agg(F.sort_array(F.collect_list("cut")).alias("cuts"))


def with_running_sum(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Add ``running``, the group's cumulative sum of ``value`` including the current row, and the group ``total``.

    The input needs a ``block`` column that is non-decreasing along ``order``. Blocks are summed independently, and
    only their subtotals are combined in a single task.
    """
    group_window = Window.partitionBy(*keys)
    offsets = (
        rows.groupBy(*keys, "block")
        .agg(F.sum(value).alias("subtotal"))
        .select(
            *keys,
            "block",
            (
                F.sum("subtotal").over(group_window.orderBy("block"))
                - F.col("subtotal")
            ).alias("offset"),
            F.sum("subtotal").over(group_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rows.withColumn("running", F.sum(value).over(running_window))
        .join(offsets, [*keys, "block"])
        .withColumn("running", F.col("running") + F.col("offset"))
        .drop("offset")
    )


def exact_median(
    histogram: DataFrame, keys: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Compute each group's exact ``median`` from a histogram, averaging the middle two. Values must fit in 33 bits."""
    with_blocks = histogram.withColumn("block", F.floor(F.col(value) / 2**16))
    cumulative = with_running_sum(with_blocks, keys, [value], weight)
    reaches_midpoint = 2 * F.col("running") >= F.col("total")
    starts_by_midpoint = 2 * (F.col("running") - F.col(weight)) <= F.col("total")
    median = (F.min(value).cast("double") + F.max(value)) / 2
    return (
        cumulative.filter(reaches_midpoint & starts_by_midpoint)
        .groupBy(*keys)
        .agg(median.alias("median"))
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if they take at most ``MAX_BROADCAST_BYTES`` in memory."""
    materialized, is_small = _materialize_and_check_size(rows)
    return F.broadcast(materialized) if is_small else materialized


def filter_scan_by_keys(scan: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter a Parquet scan with a left_semi or left_anti join to ``keys``, shuffling only the key columns.

    Joining the key columns yields a bitmap of matching row indexes per file. At one bit per row, the bitmap can be
    broadcast even when the key set is far too large, and is then used to filter the scan. Files are identified by
    a hash of their path.
    """
    word_key = {
        "file_hash": F.xxhash64("_metadata.file_path"),
        "row_word": F.shiftright("_metadata.row_index", 6),
    }
    indexed = scan.withColumns(
        word_key | {"row_bit": F.expr("shiftleft(1L, int(_metadata.row_index % 64))")}
    )
    bitmap = (
        indexed.join(keys, keys.columns, "left_semi")
        .groupBy(*word_key)
        .agg(F.bit_or("row_bit").alias("marked_bits"))
    )
    is_match = F.zeroifnull("marked_bits").bitwiseAND(F.col("row_bit")) != 0
    predicate = {"left_semi": is_match, "left_anti": ~is_match}[how]
    return (
        indexed.join(broadcast_if_small(bitmap), list(word_key), "left")
        .filter(predicate)
        .select(*scan.columns)
    )


def _materialize_and_check_size(rows: DataFrame) -> tuple[DataFrame, bool]:
    materialized, scratch_dir = write_scratch(rows)
    is_small_on_disk = (
        storage.size_in_bytes(rows.sparkSession, scratch_dir.path)
        <= MAX_BROADCAST_BYTES
    )
    return (
        materialized,
        is_small_on_disk
        and _estimate_memory_bytes(materialized) <= MAX_BROADCAST_BYTES,
    )


def _estimate_memory_bytes(rows: DataFrame) -> int:
    """Estimate the size of ``rows`` in a hash table. File size is unreliable because sorted keys compress very well."""
    row_bytes = F.lit(ROW_OVERHEAD_BYTES + 8 * len(rows.columns))
    for i, field in enumerate(rows.schema):
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.zeroifnull(F.octet_length(rows[i])).cast("long")
        elif isinstance(field.dataType, ArrayType | MapType | StructType | VariantType):
            row_bytes += 3 * F.zeroifnull(F.octet_length(rows[i].cast("string"))).cast(
                "long"
            )
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


class SkewAwareLookup:
    """A lookup table with few rows per key, for joining to fact tables whose join keys may be skewed.

    The table is materialized and its in-memory size estimated. Up to ``MAX_BROADCAST_BYTES`` it is broadcast, which
    avoids shuffling the facts. Larger tables use a shuffle join with the facts' hot keys salted.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.rows, self.is_small = _materialize_and_check_size(rows)

    def join_to(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join with ``facts`` on the left; ``how`` is inner, left, left_semi or left_anti."""
        if self.is_small:
            return facts.join(F.broadcast(self.rows), self.keys, how)
        key_hash = F.xxhash64(
            *[F.col(key).try_cast(self.rows.schema[key].dataType) for key in self.keys]
        )
        is_hot = key_hash.isin(
            [
                row.item
                for row in approx_frequent_values(
                    facts, key_hash, MAX_HOT_KEYS
                ).collect()
            ]
        )
        salted = facts.withColumn("salt", F.when(is_hot, task_salt()).otherwise(0))
        replicas = self.rows.withColumn(
            "salt",
            F.explode(F.sequence(F.lit(0), F.when(is_hot, SALTS - 1).otherwise(0))),
        )
        return salted.join(replicas, [*self.keys, "salt"], how).drop("salt")
