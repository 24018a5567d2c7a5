"""Joins and connected components for tables with heavily skewed keys."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmart.operators.graphs import connected_components
from channelmart.operators.skew import SkewAwareLookup
from channelmart.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def join_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    aggregates: Sequence[Column] = (),
    finish: Callable[[DataFrame], DataFrame] = lambda summary: summary,
) -> DataFrame:
    """Join each group's ``aggregates`` back to its rows. ``finish`` can filter the summary or add columns to it.

    Unlike a window function, this never shuffles a whole group into one task. Each row gets one of 64 salts, tasks
    pre-aggregate before the shuffle, and a group's summary is replicated once per salt that its rows use.
    """
    salted = df.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(64)).cast("int"))
    summary = finish(
        salted.groupBy(key).agg(
            F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts"), *aggregates
        )
    )
    used_salts = F.filter(
        F.lit(list(range(64))), lambda salt: F.getbit("salts", salt) == 1
    )
    return salted.join(
        summary.withColumn("salt", F.explode(used_salts)).drop("salts"), [key, "salt"]
    ).drop("salt")


def exclude_documents(documents: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Drop documents listed in ``excluded_ids`` using a null-safe anti join on ``doc_id``, preserving all columns."""
    join_keys = F.isnull("doc_id").alias("lacks_id"), F.zeroifnull(
        F.col("doc_id").cast("long")
    ).alias("id")
    keyed = documents.select(*join_keys, F.struct("*").alias("document"))
    return (
        SkewAwareLookup(excluded_ids.select(*join_keys), ["lacks_id", "id"])
        .join_to(keyed, "left_anti")
        .select("document.*")
    )


def classes_of(edges: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Assign each ``doc_id`` in an edge list a ``class_id``: the minimum id in its connected component.

    Edges are hash-partitioned into groups of bounded size, and each group's components are computed in memory. This
    handles star graphs of any size. Conflicting labels across partitions are then merged in distributed passes.
    """
    edges = materialize(edges.toDF("doc_id", "other"))
    n_partitions = max(-(-edges.count() // edges_per_task), 1)
    partitioned = edges.withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "other"), F.lit(n_partitions))
    ).groupBy("part")
    local_labels = partitioned.applyInArrow(
        _local_components, "doc_id long, class_id long"
    )
    return (
        local_labels
        if n_partitions == 1
        else _merge_local_components(materialize(local_labels))
    )


def _local_components(edges: pa.Table) -> pa.Table:
    ids, endpoints = np.unique(
        [edges["doc_id"].to_numpy(), edges["other"].to_numpy()], return_inverse=True
    )
    parents = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
    return pa.table({"doc_id": ids, "class_id": ids[parents]})


def _merge_local_components(local_labels: DataFrame) -> DataFrame:
    min_class_id = F.min("class_id").alias("node")
    conflicts = join_group_aggregates(
        local_labels, "doc_id", "class_id", [min_class_id]
    ).filter(F.col("class_id") != F.col("node"))
    components = materialize(
        connected_components(
            conflicts.select("class_id", "node").toDF("source", "target")
        )
    )
    merged = join_group_aggregates(
        components, "component", "node", [F.min("node").alias("class_id")]
    ).drop("component")
    joined = SkewAwareLookup(merged, ["node"]).join_to(
        local_labels.groupBy("doc_id").agg(min_class_id), "left"
    )
    return joined.select("doc_id", F.coalesce("class_id", "node").alias("class_id"))
