"""Graph algorithms on edge tables with the columns ``source`` and ``target``.

Each iteration is checkpointed to shared storage, which truncates lineage: a lost executor costs at most one iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmart.operators.skew import SkewAwareLookup, broadcast_if_small
from channelmart.sources.scratch import IterationCheckpointer

STEPS_PER_PASS = 6
MIN_TOLERANCE = 1e-12
EDGES_PER_SLICE = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` that has an edge. Nodes share a ``component`` if and only if a path connects them.

    Each iteration maps every node to its minimum neighbour and contracts the graph to the resulting groups.
    Iterations alternate between natural order, which collapses star graphs immediately, and hash order, which
    shrinks any graph by a constant factor, so even a long chain needs only O(log n) iterations.
    """
    mappings = []
    checkpointer = IterationCheckpointer()
    edges = checkpointer.store(edges.select("source", "target"))
    for iteration in count():
        mappings.append(
            SkewAwareLookup(
                _min_neighbours(edges, seed=iteration if iteration % 2 else None),
                ["node"],
            )
        )
        edges = checkpointer.store(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break

    # A label can be reused in a later iteration, so each finished component is tagged with its iteration number.
    labels = None
    for iteration, mapping in reversed(list(enumerate(mappings))):
        members = mapping.rows.toDF("member", "node")
        component = F.struct(F.lit(iteration).alias("pass"), "node")
        if labels is not None:
            members = SkewAwareLookup(labels, ["node"]).join_to(members, "left")
            component = F.coalesce("component", component)
        labels = members.select(
            F.col("member").alias("node"), component.alias("component")
        )
    return labels


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the weighted PageRank of each ``node`` as ``rank``, normalized to sum to 1. Edges need a ``weight``.

    Besides its incoming contributions, every node gets a base rank: a uniform share of the teleport mass and of
    the rank of dangling nodes. Ranks are scaled so that this base is 1. Each step is then ``1 + sum(contributions)``,
    which needs no global aggregate, so one iteration runs several steps as a single job. The algorithm stops when
    an iteration's L1 change is less than ``tolerance`` times the total rank.
    """
    if not 0 <= damping < 1 or tolerance < MIN_TOLERANCE:
        raise ValueError(
            f"ranks converge only for a damping below 1 and a tolerance of at least {MIN_TOLERANCE}"
        )
    # Salt the edges of high-degree sources into slices, and replicate the source's rank to each slice.
    num_slices = F.ceil(F.count("*") / EDGES_PER_SLICE).alias("slices")
    outgoing = SkewAwareLookup(
        edges.groupBy("source").agg(F.sum("weight").alias("total"), num_slices),
        ["source"],
    )
    links = broadcast_if_small(
        outgoing.join_to(edges).select(
            F.col("source").alias("node"),
            F.pmod(F.xxhash64("target"), F.col("slices")).alias("slice"),
            "target",
            (damping * F.col("weight") / F.col("total")).alias("share"),
        )
    )
    sources = outgoing.rows.select(F.col("source").alias("node"), "slices")
    ranks = nodes.join(sources, "node", "left").withColumns(
        {"rank": F.lit(1.0), "before": F.lit(0.0)}
    )
    rank = F.col("rank")
    checkpointer = IterationCheckpointer()
    aggregates = [
        F.count("*"),
        F.sum(rank),
        F.sum(F.when(F.col("slices").isNull(), rank).otherwise(0.0)),
        F.sum(F.abs(rank - F.col("before"))),
    ]
    while True:
        ranks = checkpointer.store(ranks)
        num_nodes, total_rank, dangling_rank, delta = ranks.agg(*aggregates).first()
        if num_nodes == 0 or delta < tolerance * total_rank:
            return ranks.select("node", (rank / total_rank).alias("rank"))
        base_rank = ((1 - damping) * total_rank + damping * dangling_rank) / num_nodes
        ranks = _propagate_rank(ranks.withColumn("rank", rank / base_rank), links)


def _propagate_rank(start: DataFrame, links: DataFrame) -> DataFrame:
    """Run one iteration and return the updated ranks, with the starting ranks as ``before``."""
    base_ranks = start.select(
        "node", "slices", F.col("rank").alias("before"), F.lit(1.0).alias("rank")
    )
    slice_ids = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
    contribution_cols = [
        F.col("target"),
        F.lit(None),
        F.lit(None),
        F.col("rank") * F.col("share"),
    ]
    aggregates = [
        F.max("slices").alias("slices"),
        F.max("before").alias("before"),
        F.sum("rank").alias("rank"),
    ]
    ranks = start
    for _ in range(STEPS_PER_PASS):
        contributions = (
            ranks.select("*", slice_ids)
            .join(links, ["node", "slice"])
            .select(*contribution_cols)
        )
        ranks = base_ranks.union(contributions).groupBy("node").agg(*aggregates)
    return ranks


def _min_neighbours(edges: DataFrame, seed: int | None) -> DataFrame:
    """Assign each node a ``group``: the minimum of itself and its neighbours, ordered by hash if a seed is given."""
    endpoints = ("source", "target")
    sort_keys = [
        F.struct(
            (F.lit(0) if seed is None else F.xxhash64(col, F.lit(seed))).alias("order"),
            F.col(col).alias("end"),
        )
        for col in endpoints
    ]
    candidates = edges.select(
        F.explode(F.array(*endpoints)).alias("node"), F.least(*sort_keys).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["end"].alias("group"))


def _contract_edges(edges: DataFrame, groups: SkewAwareLookup) -> DataFrame:
    source_mapped = (
        groups.join_to(edges.toDF("node", "target"))
        .select("group", "target")
        .toDF("other", "node")
    )
    cross_group_edges = groups.join_to(source_mapped).filter(
        F.col("group") != F.col("other")
    )
    endpoints = F.least("group", "other").alias("source"), F.greatest(
        "group", "other"
    ).alias("target")
    return cross_group_edges.select(*endpoints).distinct()
