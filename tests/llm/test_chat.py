"""Exact round-trip tests for the chat template and prefix trees. All conversations are synthetic."""

import json
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from channelmart.llm.chat_template import OTHER_CONTROL_STRINGS, ChatTemplate, Turn
from channelmart.llm.chat_trees import (
    build_chat_trees,
    read_chat_trees,
    token_sharing_stats,
)
from channelmart.llm.tokens import Decoder, Vocabulary
from channelmart.sources.datasets import create_local_df
from tests.builders import values
from tests.llm.corpora import generate_text, with_conflicting_columns

TEMPLATE = ChatTemplate()
CONTROL_STRINGS = (
    TEMPLATE.start,
    TEMPLATE.separator,
    TEMPLATE.end,
    *OTHER_CONTROL_STRINGS,
)
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\<|>[\né", "<|im_", "end|>"]), max_size=8
).map("".join)


def table(spark, rows):
    return with_conflicting_columns(
        create_local_df(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(st.builds(Turn, ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4))
def test_escaping_prevents_marker_injection(turns):
    assert (
        TEMPLATE.parse("".join(part for turn in turns for part in TEMPLATE.parts(turn)))
        == turns
    )
    assert not any(
        control in TEMPLATE.escape(turn.text)
        for turn in turns
        for control in CONTROL_STRINGS
    )


@pytest.mark.parametrize("end", ["#", "a\\b", "###"])
def test_rejects_unescapable_markers(end):
    with pytest.raises(ValueError):
        ChatTemplate(end=end)


@pytest.mark.parametrize("changes", [{}, {"decoder": None}])
def test_decoder_matches_tokenizer(vocabulary, tmp_path, changes):
    (path := tmp_path / "tokenizer.json").write_text(
        json.dumps(json.loads(vocabulary.definition) | changes)
    )
    modified_vocabulary = Vocabulary(str(path))
    decoder = Decoder(modified_vocabulary)
    tokenizer = modified_vocabulary.tokenizer()
    all_ids = np.random.default_rng(0).permutation(modified_vocabulary.size)
    for ids in (
        all_ids[:0],
        *np.array_split(all_ids, 500),
        np.array(tokenizer.encode("💊 é\0\n<|endoftext|>").ids),
    ):
        assert decoder.decode(ids) == tokenizer.decode(
            ids.tolist(), skip_special_tokens=False
        )


def test_each_conversation_attends_to_exactly_its_own_tokens(spark, vocabulary, ids_of):
    rng = random.Random(0)
    roles = ["user", "assistant"] * 3
    conversations = {
        n: [
            Turn(role, rng.choice(["Yes", "No </s>"]))
            for role in roles[: rng.randint(1, 5)]
        ]
        for n in range(60)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    trees = build_chat_trees(table(spark, rows), vocabulary, TEMPLATE).collect()

    prefixes = {
        tuple(turns[: i + 1])
        for turns in conversations.values()
        for i in range(len(turns))
    }
    assert len(trees) == 2 and sum(len(tree.turns) for tree in trees) == len(prefixes)
    assert sum(turn.shared_by for tree in trees for turn in tree.turns) == len(rows)
    assert sorted(
        conv_id for tree in trees for conv_id, _ in tree.conversations
    ) == list(conversations)
    for tree in trees:
        for conv_id, last_turn in tree.conversations:
            attended_indices = [
                i
                for start, end in tree.turns[last_turn].attends
                for i in range(start, end)
            ]
            expected = [
                (token, turn.role == "assistant" and part_index == 1)
                for turn in conversations[conv_id]
                for part_index, part in enumerate(TEMPLATE.parts(turn))
                for token in ids_of(part)
            ]
            assert [
                (tree.ids[i], tree.loss_mask[i]) for i in attended_indices
            ] == expected
            assert [tree.positions[i] for i in attended_indices] == list(
                range(len(expected))
            )


def test_skewed_prefix_is_split_into_trees_of_bounded_size(spark, vocabulary):
    rows = [(n, 0, "system", "Be brief.") for n in range(300)]
    rows += [(n, 1, "user", "same" if n < 200 else f"{n:0100}") for n in range(300)]
    trees_df = build_chat_trees(
        table(spark, rows),
        vocabulary,
        TEMPLATE,
        max_characters=1000,
        max_conversations=50,
    )
    sizes = [
        (len(conversations), len(turns))
        for conversations, turns in values(trees_df, "conversations", "turns")
    ]
    assert sum(size for size, _ in sizes) == 300 and all(
        size <= 50 and num_turns <= 11 for size, num_turns in sizes
    )


def skewed_conversations():
    """Generate conversations that share one system turn.

    A third are duplicates of a conversation that is longer than a block boundary key.
    """
    rng = random.Random(1)
    answers = [
        ["Yes"] * 20 if n % 3 == 0 else rng.choices(["Yes", "No", ""], k=n % 5)
        for n in range(300)
    ]
    return {
        n: [Turn("system", "Be brief."), *(Turn("user", text) for text in texts)]
        for n, texts in enumerate(answers)
    }


def test_trees_are_independent_of_partitioning(spark, vocabulary):
    conversations = skewed_conversations()
    results = []
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    for num_partitions in (1, 7):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        turns_df = table(session, rows).repartition(num_partitions)
        trees_df = build_chat_trees(
            turns_df, vocabulary, TEMPLATE, block_conversations=20
        )
        results.append(sorted(trees_df.collect()))
    assert results[0] == results[1]
    assert max(len(tree.conversations) for tree in results[0]) < 100
    assert values(
        read_chat_trees(trees_df, vocabulary, TEMPLATE), "conv_id", "turns"
    ) == list(conversations.items())


def test_repeated_token_count_equals_excess_over_single_unbounded_tree(
    spark, vocabulary, ids_of
):
    conversations = skewed_conversations()
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    prefixes = [
        tuple(turns[: i + 1])
        for turns in conversations.values()
        for i in range(len(turns))
    ]
    token_counts = {
        turns: sum(len(ids_of(part)) for part in TEMPLATE.parts(turns[-1]))
        for turns in set(prefixes)
    }
    trees_df = build_chat_trees(
        table(spark, rows),
        vocabulary,
        TEMPLATE,
        max_conversations=30,
        block_conversations=50,
    )
    emitted = sum(map(len, values(trees_df, "ids")))
    minimum = sum(token_counts.values())

    assert emitted > minimum
    assert values(token_sharing_stats(trees_df)) == [
        (sum(map(token_counts.get, prefixes)), emitted, emitted - minimum)
    ]
    assert values(token_sharing_stats(trees_df.limit(0))) == [(0, 0, 0)]


def test_edge_case_rows_round_trip_in_deterministic_order(spark, vocabulary):
    long_text = generate_text("long", 30_000)
    rows = [
        (1, None, "assistant", "last\\"),
        (1, 0, None, None),
        (1, 1, "user", "tied"),
        (1, 1, "assistant", "💊</s>"),
    ]
    rows += [(2, 0, "assistant", "twice")] * 2 + [
        (None, 5, "<|im_sep|>", long_text),
        (3, 0, "assistant", ""),
    ]
    result_df = read_chat_trees(
        build_chat_trees(table(spark, rows), vocabulary, TEMPLATE), vocabulary, TEMPLATE
    )
    assert values(result_df, "conv_id", "turns", "loss_text") == [
        (None, [("<|im_sep|>", long_text)], ""),
        (
            1,
            [
                ("", ""),
                ("assistant", "💊</s>"),
                ("user", "tied"),
                ("assistant", "last\\"),
            ],
            "💊</s>last\\",
        ),
        (2, [("assistant", "twice")] * 2, "twicetwice"),
        (3, [("assistant", "")], ""),
    ]
    assert read_chat_trees(
        build_chat_trees(table(spark, []), vocabulary, TEMPLATE), vocabulary, TEMPLATE
    ).isEmpty()
