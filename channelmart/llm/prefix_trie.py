"""Prefix trie over conversation turns, with per-node statistics on shared prefixes and deduplication savings.

A node's ID is a digest of the turns in its prefix. Each conversation emits a *visit* row for every node on its path,
and the visits are partitioned into shards. A shard indexes its distinct digests with a minimal perfect hash, aggregates
the visit counts into flat arrays, and rolls them up from children to parents, starting at the deepest level.

Two rules prevent skewed shards, regardless of the shape of the trie:

* Nodes shared by many conversations form the *trunk*. A conversation is sharded by its first non-trunk node, so a
  common system prompt or a heavily duplicated conversation is spread over all shards. The per-shard partial aggregates
  of a trunk node are then summed.
* A long conversation is split into *bands* of turns, which are sharded independently. The last node of one band is
  also the first node of the next, and the totals of deeper bands are propagated up to it.

Only digests and sizes are shuffled, except for the text of turns that tie for the same position in a conversation.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmart.llm import ragged
from channelmart.llm.batches import Columns, map_batches, as_utf8_text
from channelmart.llm.perfect_hash import PerfectHash
from channelmart.operators.skew import SkewAwareLookup, with_running_sum
from channelmart.session import shuffle_partitions
from channelmart.sources.scratch import materialize

VISITS_PER_SHARD = 500_000
# Log2 of the block size used to number turns and to serialize the IDs of conversations that end at a node.
BLOCK_BITS = 12

_TOTALS = ("n_leaves", "saved_bytes")
_SHARES = """
    node_id binary, depth long, conv_id long, parent_conv_id long, opens_band boolean,
    n_convs long, n_children long, n_leaves long, saved_bytes long"""


class PrefixTrie(NamedTuple):
    """``nodes`` has a row per node; see ``build_prefix_trie``. ``ends`` maps ``conv_id`` to its last ``node_id``."""

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    trunk_members: int = 64,
    band_turns: int = 2048,
) -> PrefixTrie:
    """Build a trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``, with an empty root at depth 0.

    A node's members are the conversations that start with its prefix. Each node has a ``node_id`` and ``depth``, its
    minimum member ID (``conv_id``), its parent's minimum member ID (``parent_conv_id``), and counts of its members
    (``n_convs``) and children (``n_children``). Over its subtree, including the node itself, ``n_leaves`` counts leaf
    nodes and ``saved_bytes`` counts the UTF-8 bytes of text saved by storing each turn once. ``conversations`` may list
    additional IDs; those without turns end at the root.

    See ``number_turns`` for the handling of nulls, ties and duplicate rows. Texts are compared in full, and an empty
    text still counts as a turn. With no conversations the trie is empty and has no root. Other columns are ignored.
    ``trunk_members`` and ``band_turns`` only affect sharding: their product bounds the visits that must be co-located.
    """
    if min(trunk_members, band_turns) < 1:
        raise ValueError("trunk_members and band_turns must be positive")
    prefixes = materialize(_build_prefixes(turns, conversations))
    row_count, max_depth = prefixes.agg(
        F.count("*"), F.zeroifnull(F.max("depth"))
    ).first()
    shards = max(
        row_count // VISITS_PER_SHARD + 1, shuffle_partitions(turns.sparkSession)
    )
    visits = _assign_shards(prefixes, shards, trunk_members, band_turns)
    if max_depth > band_turns:
        visits = _with_deeper_band_totals(materialize(visits), shards, band_turns)

    # Avoid double counting: a boundary node's subtree totals are already on its visits in the previous band.
    is_counted = ~F.col("opens_band") | (F.col("depth") == 0)
    nodes = (
        _aggregate_shards(visits, shards)
        .groupBy("node_id")
        .agg(
            *[
                F.min(name).alias(name)
                for name in ("depth", "conv_id", "parent_conv_id")
            ],
            *[F.sum(name).alias(name) for name in ("n_convs", "n_children")],
            *[F.sum(F.when(is_counted, F.col(name))).alias(name) for name in _TOTALS],
        )
    )
    return PrefixTrie(nodes, prefixes.filter("is_end").select("conv_id", "node_id"))


def number_turns(turns: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return each turn's ``conv_id``, 1-based ``depth``, conversation length ``n_turns`` and ``extra_cols``.

    Turns are ordered by ``turn`` (nulls first), then by role and text (nulls treated as empty). Duplicate rows count as
    separate turns. Rows with a null ``conv_id`` are dropped.
    """
    turn_keys = ["conv_id", "has_turn", "turn"]
    df = turns.dropna(subset="conv_id").select(
        F.col("conv_id").cast("long"),
        F.isnotnull("turn").alias("has_turn"),
        F.coalesce(F.col("turn").cast("long"), F.lit(-(2**63))).alias("turn"),
        *[as_utf8_text(name).alias(name) for name in ("role", "text")],
    )
    ties = SkewAwareLookup(
        df.groupBy(*turn_keys)
        .agg((F.count("*") > 1).alias("is_tied"))
        .filter("is_tied"),
        turn_keys,
    )
    projected = ties.join_to(df, "left").select(
        *turn_keys,
        F.when(F.col("is_tied"), F.struct("role", "text")).alias("tiebreak"),
        F.shiftright("turn", BLOCK_BITS).alias("block"),
        F.lit(1).alias("one"),
        F.struct(*extra_cols).alias("kept"),
    )
    numbered = with_running_sum(
        projected, ["conv_id"], ["has_turn", "turn", "tiebreak"], "one"
    )
    return numbered.select(
        "conv_id",
        F.col("running").alias("depth"),
        F.col("total").alias("n_turns"),
        "kept.*",
    )


def digest_ends(ends: DataFrame) -> DataFrame:
    """Compute ``ends_sha256``: the hex digest of the sorted, comma-joined conversation IDs ending at each ``node_id``.

    Blocks of IDs are sorted and serialized in parallel. Hashing is sequential, so a node's blocks then stream through
    a single task, which holds only one batch in memory at a time.
    """

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, str]]:
        blocks = chain.from_iterable(
            zip(*batch.to_pydict().values(), strict=True) for batch in batches
        )
        for node_id, node_blocks in groupby(blocks, itemgetter(0)):
            digest = hashlib.sha256(next(node_blocks)[1])
            for _, ids in node_blocks:
                digest.update(b"," + ids)
            yield node_id, digest.hexdigest()

    def hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            list(zip(*rows, strict=True))
            for rows in batched(iter_digests(batches), 10_000)
        )

    ids_csv = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    ).cast("binary")
    blocks = ends.groupBy(
        "node_id", F.shiftright("conv_id", BLOCK_BITS).alias("block")
    ).agg(ids_csv.alias("ids"))
    sorted_blocks = (
        blocks.repartition("node_id")
        .sortWithinPartitions("node_id", "block")
        .drop("block")
    )
    return map_batches(sorted_blocks, hash_blocks, "node_id binary, ends_sha256 string")


def _build_prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one row per conversation and depth, with the ``node_id`` and ``parent_id`` of that prefix.

    A prefix's digest is derived from the sum of 96-bit hashes of its turns and their depths. Unlike a hash chain, a sum
    can be computed in blocks.
    """
    turn_hash = F.unhex(
        F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    ).alias("said")
    numbered = materialize(
        number_turns(
            turns, turn_hash, F.octet_length("text").cast("long").alias("bytes")
        )
    )
    term = F.xxhash64("depth", "said").cast("decimal(19)") * F.lit(2**32).cast(
        "decimal(10)"
    ) + F.hash("depth", "said")
    hashed_turns = numbered.withColumns(
        {"step": term, "block": F.shiftright("depth", BLOCK_BITS)}
    ).drop("said")
    prefixes = with_running_sum(hashed_turns, ["conv_id"], ["depth"], "step").select(
        "conv_id",
        "depth",
        _node_id(F.col("running")).alias("node_id"),
        _node_id(F.col("running") - F.col("step")).alias("parent_id"),
        "bytes",
        (F.col("depth") == F.col("n_turns")).alias("is_end"),
    )
    root_members = numbered.filter("depth = 1").select(
        "conv_id", F.lit(False).alias("is_end")
    )
    if conversations is not None:
        extra_members = conversations.dropna(subset="conv_id").select(
            F.col("conv_id").cast("long"), F.lit(True)
        )
        root_members = (
            root_members.union(extra_members)
            .groupBy("conv_id")
            .agg(F.min("is_end").alias("is_end"))
        )
    root_id = _node_id(F.lit(0))
    return prefixes.union(
        root_members.select("conv_id", F.lit(0), root_id, root_id, F.lit(0), "is_end")
    )


def _node_id(hash_sum: Column) -> Column:
    return F.unhex(F.md5(hash_sum.cast("string")))


def _assign_shards(
    prefixes: DataFrame, shards: int, trunk_members: int, band_turns: int
) -> DataFrame:
    """Assign each visit a ``band``, a ``level`` within the band and a ``shard``, and attach global trunk aggregates."""
    trunk_aggs = F.min("conv_id").alias("trunk_conv_id"), F.min("is_end").alias(
        "is_trunk_leaf"
    )
    nodes = prefixes.groupBy("node_id").agg(F.count("*").alias("members"), *trunk_aggs)
    trunk = SkewAwareLookup(
        nodes.filter(F.col("members") > trunk_members).drop("members"), ["node_id"]
    )

    depth = F.col("depth")
    band = F.floor(F.col("depth") / band_turns)
    bands = F.when(
        (depth > 0) & (depth % band_turns == 0), F.array(band - 1, band)
    ).otherwise(F.array(band))
    non_trunk_depth = F.when(F.isnull("trunk_conv_id"), depth)
    branch_hash = F.min_by(F.xxhash64("node_id"), non_trunk_depth).over(
        Window.partitionBy("conv_id", "band")
    )
    return (
        trunk.join_to(prefixes, "left")
        .withColumn("band", F.explode(bands))
        .select(
            F.pmod(
                F.coalesce(branch_hash, F.xxhash64("conv_id", "band")), F.lit(shards)
            )
            .cast("int")
            .alias("shard"),
            "node_id",
            "parent_id",
            "depth",
            "band",
            (depth - F.col("band") * band_turns).alias("level"),
            "bytes",
            F.col("conv_id").alias("visitor"),
            F.coalesce("trunk_conv_id", "conv_id").alias("conv_id"),
            F.coalesce("is_trunk_leaf", "is_end").alias("may_be_leaf"),
            *[F.lit(0).cast("long").alias(name) for name in _TOTALS],
        )
    )


def _with_deeper_band_totals(
    visits: DataFrame, shards: int, band_turns: int
) -> DataFrame:
    """Add the totals of all deeper bands to the visits at the end of each band.

    The subtree totals below a band's first node are attributed to that node's minimum ``conv_id``. All of the node's
    ancestors are on that conversation's path, so each ancestor counts the totals exactly once.
    """
    join_keys = ["visitor", "depth"]
    band_roots = _aggregate_shards(visits.filter("band > 0"), shards).filter(
        "opens_band"
    )
    sum_exprs = [F.sum(name).alias(name) for name in _TOTALS]
    band_totals = (
        band_roots.withColumnRenamed("conv_id", "visitor")
        .groupBy(*join_keys)
        .agg(*sum_exprs)
    )
    depth_window = Window.partitionBy("visitor").orderBy(F.desc("depth"))
    is_band_end = F.col("level") == band_turns
    band_ends = (
        visits.filter(is_band_end).drop(*_TOTALS).join(band_totals, join_keys, "left")
    )
    rolled_up = band_ends.withColumns(
        {name: F.zeroifnull(F.sum(name).over(depth_window)) for name in _TOTALS}
    )
    return visits.filter(~is_band_end).unionByName(rolled_up)


def _aggregate_shards(visits: DataFrame, shards: int) -> DataFrame:
    return (
        visits.drop("band")
        .repartitionById(shards, "shard")
        .groupBy("shard")
        .applyInArrow(_aggregate_shard, _SHARES)
    )


def _aggregate_shard(visits: pa.Table) -> pa.Table:
    """Compute partial aggregates for every node visited in one shard."""
    # A boundary node gets separate slots as the first node of one band and the last node of the previous band.
    visit_levels = visits["level"].to_numpy()
    digests, parent_digests = (
        ragged.from_arrow(visits[name].combine_chunks(), np.uint64)[0].reshape(-1, 2)
        ^ (visit_levels == level)[:, None]
        for level, name in enumerate(["node_id", "parent_id"])
    )
    node_index = PerfectHash(
        ragged.from_arrow(_as_bytes(digests).unique(), np.uint64)[0].reshape(-1, 2)
    )
    slots = node_index.slots(digests)

    def reduce_by_node(reducer: np.ufunc, values: np.ndarray | str) -> np.ndarray:
        result = np.full(
            len(node_index), 0 if reducer is np.add else np.iinfo(np.int64).max
        )
        reducer.at(
            result,
            slots,
            (visits[values].to_numpy() if isinstance(values, str) else values).astype(
                np.int64
            ),
        )
        return result

    visit_parents = np.where(visit_levels > 0, node_index.slots(parent_digests), -1)
    parents = reduce_by_node(np.minimum, visit_parents)
    if np.any(parents[slots] != visit_parents) or np.any(
        visit_parents[visit_levels > 0] < 0
    ):
        raise RuntimeError("two different prefixes have one digest")
    levels, depths, conv_ids = (
        reduce_by_node(np.minimum, name) for name in ("level", "depth", "conv_id")
    )
    is_counted = (levels > 0) | (depths == 0)
    n_convs = np.bincount(slots) * is_counted
    # When a node spans shards, only the shard holding its minimum conv_id counts the node itself.
    is_owner = is_counted & (reduce_by_node(np.minimum, "visitor") == conv_ids)
    n_leaves = reduce_by_node(np.add, "n_leaves") + is_owner * reduce_by_node(
        np.minimum, "may_be_leaf"
    )
    saved_bytes = reduce_by_node(np.add, "saved_bytes") + (
        n_convs - is_owner
    ) * reduce_by_node(np.minimum, "bytes")

    level_order = np.argsort(levels, kind="stable")
    for nodes in reversed(np.split(level_order, np.bincount(levels).cumsum()[:-1])[1:]):
        np.add.at(n_leaves, parents[nodes], n_leaves[nodes])
        np.add.at(saved_bytes, parents[nodes], saved_bytes[nodes])
    return pa.table(
        {
            "node_id": _as_bytes(node_index.digests ^ (levels == 0)[:, None]).cast(
                pa.binary()
            ),
            "depth": depths,
            "conv_id": conv_ids,
            "parent_conv_id": pa.array(conv_ids[parents], mask=levels == 0),
            "opens_band": levels == 0,
            "n_convs": n_convs,
            "n_children": np.bincount(
                parents[is_owner & (levels > 0)], minlength=len(node_index)
            ),
            "n_leaves": n_leaves,
            "saved_bytes": saved_bytes,
        }
    )


def _as_bytes(digests: np.ndarray) -> pa.Array:
    return ragged.to_arrow(digests.ravel(), 2 * np.arange(len(digests) + 1))
