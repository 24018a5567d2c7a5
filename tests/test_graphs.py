"""Test graph algorithms against exact solutions."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from channelmart.operators import graphs
from channelmart.queries import analyses, shared_sql
from channelmart.sources.datasets import create_local_df
from tests.builders import values
from tests.comparison import connect


def exact_page_rank(weights: np.ndarray) -> np.ndarray:
    num_nodes = len(weights)
    adjusted_weights = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transitions = adjusted_weights / adjusted_weights.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )


def test_connected_components_of_long_chains_star_and_pairs(spark):
    shuffled = random.Random(4).sample(range(1000, 1200), 200)
    chains = [list(range(300)), shuffled, [2000, 2001], [2003, 2002]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:], strict=False)]
    edges += [(3100, leaf) for leaf in range(3000, 3100)]
    components = defaultdict(list)
    for node, component in values(
        graphs.connected_components(
            create_local_df(spark, edges, "source INT, target INT")
        )
    ):
        components[component].append(node)
    assert sorted(components.values()) == [
        *map(sorted, chains),
        list(range(3000, 3101)),
    ]


def test_page_rank_with_closed_cycle_and_edges_split_across_slices(spark, monkeypatch):
    monkeypatch.setattr(graphs, "EDGES_PER_SLICE", 2)
    edges = [
        (0, 1, 1),
        (1, 0, 1),
        *[(2, target, target + 1) for target in (0, 3, 4, 5, 6)],
        (3, 2, 1),
    ]
    weights = np.zeros((8, 8))
    for source, target, weight in edges:
        weights[source, target] = weight
    edges_df = create_local_df(spark, edges, "source LONG, target LONG, weight INT")
    ranks = graphs.page_rank(spark.range(8).toDF("node"), edges_df)
    assert [rank for _, rank in values(ranks)] == pytest.approx(
        exact_page_rank(weights), abs=1e-8
    )


def test_mention_rank_matches_exact_solution(spark, data_dir):
    posts = (
        connect(data_dir)
        .sql(f"WITH {shared_sql.POSTS} SELECT channel_name, message_text FROM posts")
        .fetchall()
    )
    names = sorted({channel for channel, _ in posts})
    weights = np.zeros((len(names), len(names)))
    for channel, text in posts:
        for mentioned in set(re.findall(r"@(\w+)", text, re.ASCII)) & set(names) - {
            channel
        }:
            weights[names.index(channel), names.index(mentioned)] += 1
    channels, mentioned_by, influence = zip(
        *values(analyses.channel_mention_rank(spark, data_dir)), strict=True
    )
    assert (list(channels), list(mentioned_by)) == (
        names,
        list((weights > 0).sum(axis=0)),
    )
    assert influence == pytest.approx(exact_page_rank(weights), abs=1e-8)
