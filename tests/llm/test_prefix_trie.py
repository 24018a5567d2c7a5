"""Test the prefix trie against a dict-based reference implementation. All conversations are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from channelmart.llm import prefix_trie
from channelmart.llm.perfect_hash import PerfectHash
from channelmart.llm.prefix_trie import build_prefix_trie, digest_ends
from channelmart.sources.datasets import create_local_df
from tests.builders import values
from tests.llm.corpora import generate_text, with_conflicting_columns

NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_bytes",
)


def reference_conversations(rows):
    """Map each non-null conversation ID to its (role, text) pairs in turn order."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def reference_nodes(conversations):
    nodes = []

    def visit(conv_ids, depth, parent_conv_id, text_bytes):
        children = defaultdict(list)
        for conv_id in conv_ids:
            children[tuple(conversations[conv_id][depth : depth + 1])].append(conv_id)
        ends_digest = hashlib.sha256(
            ",".join(map(str, children.pop((), []))).encode()
        ).hexdigest()
        child_stats = [
            visit(group, depth + 1, conv_ids[0], len(text.encode()))
            for ((_, text),), group in children.items()
        ]
        num_leaves = sum(n for n, _ in child_stats) or 1
        saved_bytes = sum(n for _, n in child_stats) + (len(conv_ids) - 1) * text_bytes
        nodes.append(
            (
                conv_ids[0],
                depth,
                parent_conv_id,
                len(conv_ids),
                len(children),
                num_leaves,
                saved_bytes,
                ends_digest,
            )
        )
        return num_leaves, saved_bytes

    visit(sorted(conversations), 0, None, 0)
    return Counter(nodes)


def make_turns_df(spark, rows):
    turns_df = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return with_conflicting_columns(turns_df.coalesce(2)).withColumns(
        {"depth": F.lit("extra"), "node_id": F.lit("extra")}
    )


def collect_nodes(trie):
    nodes_df = trie.nodes.join(digest_ends(trie.ends), "node_id", "left").fillna(
        hashlib.sha256().hexdigest()
    )
    return Counter(values(nodes_df, *NODE_COLUMNS, "ends_sha256"))


@pytest.mark.parametrize("size", [0, 1, 2, 50_000])
def test_perfect_hash_is_minimal_and_detects_unknown_keys(size):
    digests = np.random.default_rng(size).integers(0, 2**64, (size + 500, 2), np.uint64)
    table = PerfectHash(digests[:size])
    slots = table.slots(digests)
    assert sorted(slots[:size]) == list(range(size)) and set(slots[size:]) == {-1}
    assert np.array_equal(table.digests[slots[:size]], digests[:size])


def test_perfect_hash_rejects_duplicate_digests():
    with pytest.raises(ValueError, match="differ"):
        PerfectHash(np.ones((2, 2), np.uint64))


@pytest.mark.parametrize(("trunk_members", "band_turns"), [(64, 2048), (3, 4), (1, 1)])
def test_trie_is_independent_of_sharding_parameters(
    spark, monkeypatch, trunk_members, band_turns
):
    monkeypatch.setattr(prefix_trie, "BLOCK_BITS", 2)
    rng, rows = random.Random(3), []
    for conv_id in rng.sample(range(-500, 500), 300):
        is_duplicate = rng.random() < 1 / 3
        texts = (
            "aaaaaaaa"
            if is_duplicate
            else rng.choices(["a", "bé", ""], [8, 1, 1], k=rng.randint(1, 14))
        )
        rows += [
            (conv_id, 3 * turn - 5, "user", text) for turn, text in enumerate(texts)
        ]
    trie = build_prefix_trie(
        make_turns_df(spark, rows), None, trunk_members, band_turns
    )
    assert collect_nodes(trie) == reference_nodes(reference_conversations(rows))


def test_handles_nulls_ties_duplicates_and_empty_conversations(spark):
    long_text = generate_text("long", 100_000)
    rows = [
        *[
            (1, None, None, None),
            (1, 0, "user", long_text),
            (1, 1, "assistant", "same"),
            (1, 1, "assistant", "same"),
        ],
        *[
            (2, -(2**63), "user", long_text),
            (2, None, "", ""),
            (2, 5, "b", "z"),
            (2, 5, "assistant", "same"),
        ],
        *[
            (3, 0, "", ""),
            (3, 1, "user", f"{long_text}."),
            (4, 0, "a:b", "c"),
            (5, 0, "a", "b:c"),
        ],
        *[
            (None, 0, "user", "lost"),
            (-(2**63), 0, "user", "💊"),
            (2**63 - 1, 2**63 - 1, "user", "💊"),
        ],
    ]
    conv_ids_df = create_local_df(
        spark, [(1,), (9,), (9,), (10,), (None,)], "conv_id int"
    )
    expected = reference_nodes(reference_conversations(rows) | {9: [], 10: []})
    assert (
        collect_nodes(build_prefix_trie(make_turns_df(spark, rows), conv_ids_df))
        == expected
    )


def test_empty_input_produces_no_nodes(spark):
    assert not collect_nodes(build_prefix_trie(make_turns_df(spark, [])))


def test_shards_stay_balanced_with_shared_prefix_duplicates_and_long_conversation(
    spark,
):
    rows = [
        (n, turn, "user", f"{n}" if turn else "the one opening")
        for n in range(1000)
        for turn in range(3)
    ]
    rows += [
        (n, turn, "user", "copied") for n in range(1000, 2000) for turn in range(3)
    ]
    rows += [(-1, turn, "user", "and on") for turn in range(4000)]
    sharded_df = prefix_trie._assign_shards(
        prefix_trie._build_prefixes(make_turns_df(spark, rows), None),
        10,
        trunk_members=64,
        band_turns=32,
    )
    shard_sizes = values(sharded_df.groupBy("shard").count(), "count")
    assert len(shard_sizes) == 10 and max(shard_sizes) < 1.5 * sum(shard_sizes) / 10
